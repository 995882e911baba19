"""Skew-safe numbering and ordered concatenation within groups.

A window partitioned by group would put a whole corporate group into one task;
one conglomerate may hold a large share of all rows, so both helpers here split
hot groups across tasks instead:

* ``number_in_order`` range-partitions by (group, order) -- the sampler cuts a
  hot group into many ranges -- numbers rows per partition, and turns the
  per-partition counts (one row per partition, a proven small table) into
  global offsets.
* ``running_sums`` adds up values in order in the same way.
* ``ordered_concat`` joins texts in order in two levels: fixed-size chunks of
  consecutive rows first, then the chunk texts per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpforest.session import materialize

CHUNK_ROWS = 4096


def number_in_order(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    out: str = "line_no") -> DataFrame:
    """Add ``out``: the 1-based rank of each row within its group by ``order_cols``.

    (group_cols + order_cols) must be unique per row, so the rank is a total
    order and the numbering is deterministic.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    ranged = (df.repartitionByRange(*[F.col(c) for c in keys])
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    # Freeze partition boundaries and in-partition positions.
    tagged = materialize(ranged)

    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_row").alias("_first_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first_row",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a small table by construction.
    positioned = (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn("_pos", F.col("_offset") + F.col("_row") - F.col("_first_row"))
                  .drop("_offset", "_row", "_first_row"))

    part_start = positioned.groupBy("_part", *group_cols).agg(F.min("_pos").alias("_pmin"))
    group_start = part_start.groupBy(*group_cols).agg(F.min("_pmin").alias("_gstart"))
    starts = part_start.join(group_start, group_cols).select("_part", *group_cols, "_gstart")
    return (positioned.join(starts, ["_part", *group_cols])
            .withColumn(out, (F.col("_pos") - F.col("_gstart") + 1).cast("bigint"))
            .drop("_part", "_pos", "_gstart"))


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **sums: str) -> DataFrame:
    """Replace each column of ``sums`` (new name to old) by its sum over all rows of the group up to this one.

    (group_cols + order_cols) must be unique per row and group_cols not NULL.  A large group lies in several
    ranges, each summed by a task of its own.
    """
    keys = [*group_cols, *order_cols]
    placed = materialize(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    # One row per group and range.
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part", *group_cols).agg(*(F.sum(old).alias(f"_{new}") for new, old in sums.items()))
    totals = totals.select("_part", *group_cols, *(
        F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums))
    kept = [c for c in df.columns if c not in sums.values()]
    return placed.join(totals, ["_part", *group_cols]).select(
        *kept, *((F.sum(old).over(within) + F.col(f"_{new}")).alias(new) for new, old in sums.items()))


def ordered_concat(df: DataFrame, group_cols: Sequence[str], seq_col: str, text_col: str,
                   out: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Concatenate ``text_col`` per group in ``seq_col`` order (1-based, dense).

    First level: chunks of ``chunk_rows`` consecutive rows; second level: the
    chunk texts of each group.  No task ever sorts more than one chunk list.
    """
    group_cols = list(group_cols)
    chunk = F.floor((F.col(seq_col) - 1) / chunk_rows).cast("bigint")
    chunks = (df.groupBy(*group_cols, chunk.alias("_chunk"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col(seq_col).alias("k"),
                                                        F.col(text_col).alias("t"))))
                   .alias("_items"))
              .select(*group_cols, "_chunk",
                      F.array_join(F.transform("_items", lambda x: x["t"]), "").alias("_text")))
    return (chunks.groupBy(*group_cols)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("k"),
                                                      F.col("_text").alias("t"))))
                 .alias("_items"))
            .select(*group_cols,
                    F.array_join(F.transform("_items", lambda x: x["t"]), "").alias(out)))
