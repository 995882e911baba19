"""Work dealt out to as many tasks as its size calls for, whatever the session's number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.plans.ordering import running_sums
from corpforest.session import materialize_with_metrics

#: Characters of joined rows that one task makes at most.
TASK_CHARS = 1 << 28
#: Characters below which a further task is not worth its start.
LEAST_CHARS = 1 << 20
#: Counted for every row besides its group's text.
ROW_CHARS = 100
#: Joined rows that one task makes, about.
TASK_ROWS = 1 << 19


def usual_tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal_out(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` in ``tasks`` partitions by ``keys``, if the session would make fewer.

    Aggregations and joins by the same keys use these partitions and shuffle nothing again.
    """
    return df.repartition(tasks, *keys) if tasks > usual_tasks(df) else df


def join_in_pieces(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Inner join by ``key``, where many rows of one key may meet many others.

    Rows of a key that makes very many joined rows are dealt out in pieces, and each piece meets the others in a
    task of its own.  ``rows`` is read more than once, so it should be stored.
    """
    held, met = (side.groupBy(key).agg(F.count(F.lit(1)).alias(n)) for side, n in ((rows, "_held"), (others, "_met")))
    joined = F.col("_held") * F.col("_met")
    sizes, seen = materialize_with_metrics(
        held.join(met, key).select(key, joined.alias("_joined")), {"rows": F.sum("_joined")}, "join_sizes")
    tasks = (seen["rows"] or 0) // TASK_ROWS + 1
    # At most one key per TASK_ROWS joined rows: a small table by construction.
    large = F.broadcast(sizes.select(key, F.ceil(F.col("_joined") / TASK_ROWS).alias("_pieces")).where("_pieces > 1"))
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn("_piece", F.pmod(F.xxhash64(*rows.columns), pieces)).drop("_pieces")
    copies = others.join(large, key, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1))).drop("_pieces")
    dealt, copies = (deal_out(side, tasks, key, "_piece") for side in (dealt, copies))
    return dealt.join(copies, [key, "_piece"]).drop("_piece")


def join_group_texts(rows: DataFrame, texts: DataFrame, key: str, text_col: str, how: str = "inner") -> DataFrame:
    """``rows`` with the text of their group; no task makes the whole output of a large group.

    ``texts`` has one row per group and is read more than once, so it should be stored.  All joined rows
    are thought of as laid end to end, groups with long texts first, and every task makes one stretch of that line.
    So each task, and each file written from it, repeats few long texts in unbroken runs, which
    Parquet keeps once per file.  With ``how='left'``, rows of no group stay and are dealt out over all tasks.
    """
    held = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    length = F.length(text_col)
    sizes = texts.select(key, (-length).alias("_order"), (length + ROW_CHARS).alias("_each")).join(held, key).select(
        F.lit(0).alias("_line"), key, "_order", (F.col("_rows") * F.col("_each")).alias("_chars"), "_rows")
    ends = running_sums(sizes.withColumn("_size", F.col("_chars")), ["_line"], ["_order", key], _end="_size")
    seats, seen = materialize_with_metrics(
        ends.select(key, "_order", "_chars", (F.col("_end") - F.col("_chars")).alias("_start")),
        {"chars": F.sum("_chars")}, "group_places")
    tasks, chars = usual_tasks(rows), seen["chars"] or 0
    stretch = min(TASK_CHARS, max(LEAST_CHARS, chars // tasks + 1))
    tasks = max(tasks, chars // stretch + 1)

    def task(place):
        return F.floor(place / stretch).cast("int")

    row = F.xxhash64(*rows.columns)
    placed = rows.join(seats, key, "left").withColumn("_task", F.coalesce(
        task(F.col("_start") + F.pmod(row, "_chars")), F.pmod(row, F.lit(tasks)).cast("int"))).withColumn(
        "_order", F.coalesce("_order", F.lit(0))).drop("_start", "_chars")
    copies = texts.join(seats, key).withColumn("_task", F.explode(F.sequence(
        task(F.col("_start")), task(F.col("_start") + F.col("_chars") - 1)))).drop("_start", "_chars")
    placed, copies = (side.repartitionById(tasks, F.col("_task")) for side in (placed, copies))
    # A merge join sorts both sides, so rows of one text stay together.
    return placed.join(copies.hint("merge"), ["_task", "_order", key], how).drop("_task", "_order")
