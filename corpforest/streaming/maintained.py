"""A stored hierarchy index that follows the change feed group by group.

Each batch of changes rebuilds only the groups that it can alter and appends their rows; of every
group the newest rows count.  A small list of the folders written so far is published last, so readers
see whole batches only, and a batch that is repeated after a restart takes the place of its first attempt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpforest.operators.changes import apply_winners, latest_changes
from corpforest.operators.hierarchy import INDEX_COLUMNS, company_edges, hierarchy_index, is_top_parent
from corpforest.session import materialize
from corpforest.sources import store

#: Batch number of what was stored before the first change.
START = -1
#: After so many folders a table is written anew as one.
MOST_FOLDERS = 64


class GroupLog:
    """A stored table whose rows are replaced by whole groups, those with equal ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark, self.folder, self.key = spark, folder, key

    def _written(self, before: int | None) -> list[tuple[int, str]]:
        if store.latest_version(self.spark, f"{self.folder}/folders") is None:
            return []
        rows = store.read_latest_parquet(self.spark, f"{self.folder}/folders").collect()  # one row per batch
        return sorted((r.batch, r.path) for r in rows if before is None or r.batch < before)

    def rows(self, before: int | None = None) -> DataFrame | None:
        """The newest rows of every group, or those that held before a batch."""
        written = self._written(before)
        if not written:
            return None
        every = reduce(DataFrame.unionByName, [
            self.spark.read.parquet(path).withColumn("_batch", F.lit(batch)) for batch, path in written])
        newest = every.groupBy(self.key).agg(F.max("_batch").alias("_batch"))
        return every.join(newest, [self.key, "_batch"]).where("_present").drop("_batch", "_present")

    def replace(self, batch: int, groups: DataFrame, rows: DataFrame) -> None:
        """Store ``rows`` in place of all earlier rows of ``groups`` (their keys); the rest stays as it is."""
        marks = groups.select(self.key).distinct().withColumn("_present", F.lit(False))
        path = store.publish_parquet(rows.withColumn("_present", F.lit(True)).unionByName(
            marks, allowMissingColumns=True), f"{self.folder}/rows")
        self._publish([*self._written(batch), (batch, path)])
        if len(self._written(None)) > MOST_FOLDERS:
            path = store.publish_parquet(self.rows().withColumn("_present", F.lit(True)), f"{self.folder}/rows")
            self._publish([(batch, path)])

    def _publish(self, written: list[tuple[int, str]]) -> None:
        store.publish_parquet(self.spark.createDataFrame(written, "batch long, path string"), f"{self.folder}/folders")


def affected_groups(index: DataFrame, edges: DataFrame, moved: DataFrame) -> DataFrame:
    """``root_id`` of every group that can differ once the ``moved`` companies have their new ``edges``."""
    own = edges.join(moved, "company_id", "left_semi")
    above = own.where(~is_top_parent(F.col("parent"))).select(F.col("parent").alias("company_id"))
    return (index.join(moved.unionByName(above).distinct(), "company_id", "left_semi").select("root_id")
            .unionByName(own.where(is_top_parent(F.col("parent"))).select(F.col("company_id").alias("root_id"))).distinct())


def rebuild_groups(index: DataFrame, edges: DataFrame, groups: DataFrame) -> DataFrame:
    """New index rows of some groups, from the links of their members and of companies without a group."""
    # A member with another parent outside all groups can bring its part of the group along.
    grouped = index.select("company_id").distinct()
    torn = (edges.where(~is_top_parent(F.col("parent"))).join(grouped, "company_id", "left_semi")
            .join(grouped.withColumnRenamed("company_id", "parent"), "parent", "left_anti").select("company_id"))
    open_groups = index.join(torn, "company_id", "left_semi").select("root_id").unionByName(groups).distinct()
    members = index.join(open_groups, "root_id", "left_semi").select("company_id").distinct()
    elsewhere = grouped.join(members, "company_id", "left_anti")
    return hierarchy_index(edges.join(elsewhere, "company_id", "left_anti")).join(groups, "root_id", "left_semi").select(
        *INDEX_COLUMNS)


def apply_batch(relations: DataFrame, changes: DataFrame, batch: int, folder: str) -> None:
    """Bring the index stored in ``folder`` up to date with one batch of change messages."""
    spark = relations.sparkSession
    index_log, change_log = GroupLog(spark, f"{folder}/index", "root_id"), GroupLog(spark, f"{folder}/changes", "company_id")
    if index_log.rows(batch) is None:
        start = hierarchy_index(relations).select(*INDEX_COLUMNS)
        index_log.replace(START, start.limit(0), start)
    new, earlier = latest_changes(changes.where(F.col("company_id").isNotNull())), change_log.rows(batch)
    if earlier is None:
        earlier = new.limit(0)
    # A late change may lose to one that came before it.
    both = earlier.join(new.select("company_id"), "company_id", "left_semi").unionByName(new)
    winners = materialize(latest_changes(both), "winners")
    before = company_edges(apply_winners(relations, earlier))
    edges = materialize(company_edges(apply_winners(relations, earlier.join(winners, "company_id", "left_anti").unionByName(
        winners))), "links")
    changed = [side.join(winners, "company_id", "left_semi") for side in (before, edges)]
    moved = materialize(changed[0].exceptAll(changed[1]).unionByName(changed[1].exceptAll(changed[0])).select(
        "company_id").distinct(), "moved")
    if not moved.isEmpty():
        index = index_log.rows(batch)
        groups = materialize(affected_groups(index, edges, moved), "affected_groups")
        index_log.replace(batch, groups, rebuild_groups(index, edges, groups))
    change_log.replace(batch, winners, winners)


def maintained_index_stream(relations: DataFrame, changes: DataFrame, folder: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the index of ``relations`` in ``folder`` current while ``changes`` stream in."""
    writer = changes.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(
        lambda batch, number: apply_batch(relations, batch, number, folder))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_maintained_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index after the last complete batch."""
    return GroupLog(spark, f"{folder}/index", "root_id").rows().select(*INDEX_COLUMNS)
