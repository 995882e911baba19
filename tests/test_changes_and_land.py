"""Relation history, deliveries, land movements, sketches and CSV inputs on small invented tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpforest import jobs
from corpforest.operators import analytics as A
from corpforest.operators import nested as N
from corpforest.operators.hierarchy import hierarchy_index
from corpforest.sources import store
from tests.golden import ownership_df, relations_df, write_inputs


def _day(n):
    return dt.datetime(2024, 1, n)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id long, company_id string, op string, name string, parent string, "
                                       "changed_at timestamp")


def test_sketches_stay_near_the_truth(spark):
    index = hierarchy_index(relations_df(spark, [("A", "", None), ("B", "", "A"), ("C", "", None), ("D", "", None)]))
    owned = spark.range(60_000).select(F.concat(F.lit("L"), F.col("id") % 20_000).alias("land_id"),
                                       F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("company_id"))
    owned = owned.unionByName(ownership_df(spark, [("L1", "C"), ("L1", "C"), ("L2", "C"), (None, "D"), ("L9", None)]))
    found = {r.root_id: r.approx_parcels for r in A.approx_distinct_parcels_per_group(index, owned).collect()}
    assert abs(found.pop("A") - 20_000) < 2_000 and found == {"C": 2, "D": 0}


def test_group_size_percentiles(spark):
    rows = [(f"T{i}", "", None) for i in range(9)] + [(f"M{i}", "", "T0") for i in range(4)]
    found = A.approx_group_size_percentiles(hierarchy_index(relations_df(spark, rows)))
    assert {r.percentile: r.group_size for r in found.collect()} == {0.5: 1, 0.9: 5, 0.99: 5, 1.0: 5}


def test_delivered_records_are_merged_once(spark, scratch_dir):
    write_inputs(spark, scratch_dir, [("A", "old", None), ("A", "older", None), ("B", "b", "A")], [("L1", "A")])
    files = {"company_relations_20240101_000001.csv": ["company_id,name,parent", "A,first,", "C,c,A", "C,c2,A"],
             "company_relations_20240102_000001.csv": ["company_id,name,parent", "A,second,"],
             "company_relations_20240103_000001.csv": ["company_id,name,parent", "A,third"],
             "land_ownership_20240101_000001.csv": ["land_id,company_id", "L1,A", "L2,C"],
             "land_ownership_20240102_000001.csv": ["company_id,land_id", "A,L3"]}
    spark.createDataFrame([(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)],
                          "file_name string, line_no long, line string").write.parquet(f"{scratch_dir}/delivery_lines.parquet")
    for _ in range(2):
        assert {(r.company_id, r.description) for r in jobs.delivery_refresh(spark, scratch_dir).collect()} == {
            ("A", "A ;second ;owner of 2 land parcels"), ("C", "C ;c2 ;owner of 1 land parcels"),
            ("B", "B ;b ; No information about land parcels ownership number")}
    refused = store.read_latest_parquet(spark, jobs.output_dir(spark, scratch_dir, "delivery_refresh") + "/not_accepted")
    assert {r.file_name for r in refused.collect()} == {"company_relations_20240103_000001.csv",
                                                        "land_ownership_20240102_000001.csv"}


@pytest.mark.parametrize("record", ["B,b", "B,b,A,more"])
def test_csv_records_of_another_length_stop_the_job(spark, scratch_dir, record):
    with open(f"{scratch_dir}/company_relations.csv", "w") as file:
        file.write(f"company_id,name,parent\nA,a,\n{record}\n")
    with open(f"{scratch_dir}/land_ownership.csv", "w") as file:
        file.write("land_id,company_id\nL1,A\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.rebuild_from_csv(spark, scratch_dir)


def test_a_large_group_is_written_by_several_tasks(spark):
    members = spark.range(3000).select(F.when(F.col("id") < 2900, "A").alias("root_id"),
                                       F.col("id").cast("string").alias("company_id"))
    texts = spark.createDataFrame([("A", "x" * 200_000)], "root_id string, hierarchical_structure string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = N.member_hierarchy(members, texts).withColumn("task", F.spark_partition_id()).agg(
            F.count_distinct("company_id"), F.count(F.lit(1)), F.count_distinct("task")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows[:2] == (2900, 2900) and rows[2] > 1


def test_parcels_of_a_large_owner_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(A, "PIECE_ROWS", 10)
    companies = spark.createDataFrame([("A", "R1"), ("A", "R2"), ("B", "R1"), ("E", "R1")], "company_id string, root_id string")
    rows = [(f"L{i}", "A") for i in range(95)] + [("L1", "A"), (None, "A"), ("L1", "B"), ("L2", "C"), ("L3", None)]
    ownership = spark.createDataFrame(rows, "land_id string, company_id string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        held = A.with_parcels(companies, ownership, "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    assert sorted((r.company_id, r.land_id, r.root_id or "") for r in held) == sorted(
        [("A", f"L{i}", root) for i in range(95) for root in ("R1", "R2")] + [("B", "L1", "R1"), ("C", "L2", "")])
    assert len({r.task for r in held if r.company_id == "A"}) > 1


def test_parcel_analytics_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(A, "PIECE_ROWS", 10)
    index = spark.createDataFrame([("A", "A"), ("A", "B")], "root_id string, company_id string")
    ownership = ownership_df(spark, [(f"L{i % 150}", "AB"[i % 2]) for i in range(200)] + [("L1", "B"), (None, "A")])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        held = A.group_parcels(index, ownership)
        tasks, rows = held.rdd.getNumPartitions(), held.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert tasks == 21 and sorted(map(tuple, rows)) == sorted(("A", f"L{i}") for i in range(150))
