"""Text expressions against Python itself, and stored tables round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpforest.functions.text import python_literal, with_python_literal
from corpforest.sources import store

ODD_TEXTS = ["plain", "it's", 'say "hi"', "both ' and \"", "back\\slash", "tab\there",
             "line\nbreak", "cr\r", "nbsp ", "ideo　space", "zero​width",
             "bom﻿", "bell\x07", "del\x7f", "c1\x85", "emoji\U0001F600", "", " padded ",
             "full-width ＡＢＣ", "accent é", "sep "]


def test_python_literal_matches_repr(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    got = {r.t: r.q for r in df.select("t", python_literal(F.col("t")).alias("q")).collect()}
    assert got == {t: repr(t) for t in ODD_TEXTS}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_python_literal_random(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in with_python_literal(df, "t", "q").collect():
        assert r.q == repr(r.t)


def test_versions_replace_without_deleting(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    first = store.publish_parquet(spark.createDataFrame([(1,)], "x int"), table)
    second = store.publish_parquet(spark.createDataFrame([(2,)], "x int"), table)
    assert store.latest_version(spark, table) == second
    assert [r.x for r in store.read_latest_parquet(spark, table).collect()] == [2]
    assert [r.x for r in spark.read.parquet(first).collect()] == [1]
