"""Stored tables belong to their input folder and answer lookups without it."""

import os

import pytest

from corpforest import jobs
from corpforest.operators.hierarchy import children_of
from corpforest.sources import store

RELATIONS = "company_id string, name string, parent string"


def write_inputs(spark, folder, relations, ownership):
    spark.createDataFrame(relations, RELATIONS).write.parquet(f"{folder}/company_relations.parquet")
    spark.createDataFrame(ownership, "land_id string, company_id string").write.parquet(
        f"{folder}/land_ownership.parquet")


def test_each_input_has_its_own_stored_table(spark, scratch_dir):
    for name in "AB":
        write_inputs(spark, f"{scratch_dir}/{name}", [(name, f"Company {name}", None), (name + "1", "Child", name)],
                     [("L1", name)])
        jobs.rebuild_enriched(spark, f"{scratch_dir}/{name}")
        os.rename(f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-gone")
    for name, other in ("AB", "BA"):
        rows = jobs.lookup_report(spark, f"{scratch_dir}/{name}", name + "1").collect()
        assert [r.company_id for r in sorted(rows, key=lambda r: r.line_no)] == [name, name + "1"]
        assert not jobs.lookup_report(spark, f"{scratch_dir}/{name}", other).collect()


def test_lookup_without_a_stored_table_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        jobs.lookup_report(spark, f"{scratch_dir}/never", "X")


def test_deep_chain_is_read_back(spark, scratch_dir):
    write_inputs(spark, scratch_dir, [(f"C{i:04}", None, f"C{i - 1:04}" if i else None) for i in range(1000)],
                 [("L1", "C0000")])
    jobs.rebuild_enriched(spark, scratch_dir)
    assert jobs.lookup_report(spark, scratch_dir, "C0500").count() == 1000


def test_only_known_companies_have_children(spark):
    relations = spark.createDataFrame([("P", "p", ""), ("A", "a", "P"), ("B", "b", "lost"), ("T", "t", None)], RELATIONS)
    requests = spark.createDataFrame([(1, ""), (2, None), (3, "lost"), (4, "P")], "request_id long, company_id string")
    assert [tuple(r) for r in children_of(relations, requests).collect()] == [(4, "A")]


def test_rejected_files_are_stored(spark, scratch_dir):
    spark.createDataFrame([("land_ownership_20240101_000001.csv", 1, "land_id,company_id"),
                           ("land_ownership_20240101_000001.csv", 2, "L1,C1,more"),
                           ("land_ownership_20240101_000002.csv", 1, "land_id,company_id"),
                           ("land_ownership_20240101_000002.csv", 2, "L2,C2")],
                          "file_name string, line_no long, line string").write.parquet(
        f"{scratch_dir}/delivery_lines.parquet")
    assert [r.land_id for r in jobs.ownership_csv_scan_strict(spark, scratch_dir).collect()] == ["L2"]
    rejected = store.read_latest_parquet(spark, jobs.output_dir(spark, scratch_dir, "land_ownership_rejected")).collect()
    assert [(r.file_name, r.first_bad_line) for r in rejected] == [("land_ownership_20240101_000001.csv", 2)]
