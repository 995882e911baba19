"""Group texts reach every member without one task, or one stored row per member, holding them all."""

import pandas as pd
from pyspark.sql import functions as F

from corpforest import jobs
from corpforest.functions import nested_text
from corpforest.operators import hierarchy as H
from corpforest.operators import nested as N
from corpforest.plans import spread
from corpforest.sources import store


def test_each_task_makes_a_bounded_stretch_of_joined_texts(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_CHARS", 20_000, raising=False)
    monkeypatch.setattr(spread, "LEAST_CHARS", 1_000, raising=False)
    texts = spark.range(30).select(F.col("id").alias("g"), F.repeat(F.lit("x"), F.col("id").cast("int") * 20 + 1).alias("t"))
    rows = spark.range(3000).select("id", F.when(F.col("id") % 31 < 30, F.col("id") % 31).alias("g"))
    joined = spread.join_group_texts(rows, texts, "g", "t", "left").select("id", "g", "t", F.spark_partition_id().alias("p")).collect()
    assert sorted((r.id, r.g, r.t) for r in joined) == [
        (i, *((i % 31, "x" * (i % 31 * 20 + 1)) if i % 31 < 30 else (None, None))) for i in range(3000)]
    made, lengths = {}, {}
    for r in joined:
        made[r.p] = made.get(r.p, 0) + len(r.t or "")
        lengths.setdefault(r.p, []).append(len(r.t or ""))
    assert max(made.values()) < 2 * 20_000
    assert all(found == sorted(found, reverse=True) for found in lengths.values())  # long texts first


def test_a_group_text_is_stored_once(spark, scratch_dir):
    spark.createDataFrame([("A", "a", None), ("B", "b", "A"), ("C", "c", "A"), ("D", "d", "lost")],
                          "company_id string, name string, parent string").write.parquet(f"{scratch_dir}/company_relations.parquet")
    spark.createDataFrame([("L1", "B")], "land_id string, company_id string").write.parquet(
        f"{scratch_dir}/land_ownership.parquet")
    rebuilt = jobs.rebuild_enriched(spark, scratch_dir).collect()
    text = "{'A': {'B': None, 'C': None}}"
    assert {r.company_id: r.hierarchical_structure for r in rebuilt} == {"A": text, "B": text, "C": text, "D": None}
    assert sorted(jobs.enriched_reload(spark, scratch_dir).collect(), key=str) == sorted(rebuilt, key=str)
    stored = store.read_latest_parquet(spark, jobs.output_dir(spark, scratch_dir, "enriched_store") + "/enriched")
    assert stored.where(F.col("hierarchical_structure").isNotNull()).count() == 1


def test_a_long_text_is_read_back_in_pieces():
    read, ids = nested_text._reader(), [f"C{i:05}" for i in range(25_000)]
    text = "{'A': {" + ", ".join(f"'{i}': None" for i in ids) + "}}"
    pieces = list(read([pd.DataFrame({"t": [text]})]))
    assert max(map(len, pieces)) <= 10_000
    assert [c for piece in pieces for c in piece["company_id"]] == ["A", *ids]


def test_a_part_asked_for_many_times_is_repeated_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 500, raising=False)
    index = spark.range(200).select(F.lit("T").alias("root_id"), F.concat(F.lit("C"), "id").alias("company_id")).select(
        "*", F.lit(1).alias("depth"), F.array("root_id", "company_id").alias("path"))
    requests = spark.range(60).select(F.col("id").alias("request_id"), F.when(F.col("id") < 50, "T").otherwise("C7").alias("company_id"))
    rows = H.subtree(index, requests).select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.request_id, r.root_id, *r.path, r.company_id, r.depth) for r in rows) == sorted(
        [(i, "T", "T", f"C{k}", f"C{k}", 1) for i in range(50) for k in range(200)]
        + [(i, "T", "T", "C7", "C7", 0) for i in range(50, 60)])
    tasks = [r.task for r in rows]
    assert max(tasks.count(task) for task in set(tasks)) < len(rows) / 4


def test_the_text_of_a_part_is_put_together_once_for_all_requests(spark, monkeypatch):
    pieces = []
    concat = N.ordered_concat
    monkeypatch.setattr(N, "ordered_concat", lambda df, *rest: pieces.append(df.count()) or concat(df, *rest))
    ordered = H.ordered_index(H.hierarchy_index(spark.createDataFrame(
        [("A", "", None), ("B", "", "A"), ("C", "", "B")], "company_id string, name string, parent string")))
    requests = spark.range(40).select(F.col("id").alias("request_id"), F.lit("B").alias("company_id"))
    rows = N.subtree_nested(ordered, requests).collect()
    assert sorted(map(tuple, rows)) == [(i, "A", ["A", "B"], "{'B': {'C': None}}") for i in range(40)]
    assert pieces == [2]
