"""Group profiles and land analytics over the hierarchy index.

Ownership rows are reduced to distinct (owner, parcel) pairs or per-owner
counts before any join with group membership, and counts per group aggregate
map-side, so a group or owner holding a large share of all rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpforest.operators.hierarchy import group_members, leaf_flags
from corpforest.operators.ownership import parcel_counts
from corpforest.plans.spread import deal_out
from corpforest.session import materialize

# Registers (as a power of two) of the distinct-parcel sketches: a standard error of about 1.6 %.
SKETCH_LOG_REGISTERS = 12
# Percentiles of group sizes reported by approx_group_size_percentiles.
SIZE_PERCENTILES = [0.5, 0.9, 0.99, 1.0]
#: Ownership rows that one task handles, about; those of a larger company are joined with its groups in pieces.
PIECE_ROWS = 1 << 20


def parcel_tasks(ownership: DataFrame) -> int:
    """Tasks that the ownership rows are worth."""
    return ownership.count() // PIECE_ROWS + 1


def owned_parcels(ownership: DataFrame, tasks: int) -> DataFrame:
    """Distinct (company_id, land_id) with both set."""
    owned = ownership.where(F.col("company_id").isNotNull() & F.col("land_id").isNotNull()).select("company_id", "land_id")
    return deal_out(owned, tasks, "company_id", "land_id").distinct()


def with_parcels(companies: DataFrame, ownership: DataFrame, how: str = "inner") -> DataFrame:
    """``owned_parcels`` joined with ``companies`` by ``company_id``.

    Parcels of a company that holds very many are dealt out in pieces, each joined by a task of its own.
    """
    tasks = parcel_tasks(ownership)
    # At most one row per PIECE_ROWS ownership rows: a small table by construction.
    large = F.broadcast(ownership.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.ceil(F.count(F.lit(1)) / PIECE_ROWS).alias("_pieces")).where("_pieces > 1"))
    pieces = F.coalesce("_pieces", F.lit(1))
    owned = owned_parcels(ownership, tasks).join(large, "company_id", "left").withColumn(
        "_piece", F.pmod(F.xxhash64("land_id"), pieces)).drop("_pieces")
    copies = companies.join(large, "company_id", "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1))).drop("_pieces")
    owned, copies = (deal_out(side, tasks, "company_id", "_piece") for side in (owned, copies))
    return owned.join(copies, ["company_id", "_piece"], how).drop("_piece")


def group_parcels(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Distinct (root_id, land_id) held by any member of the group."""
    held = with_parcels(group_members(index), ownership).select("root_id", "land_id")
    return deal_out(held, parcel_tasks(ownership), "root_id", "land_id").distinct()


def group_summary(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Per group: members, nodes, max_depth, leaves, parcel_rows, distinct_parcels."""
    shape = (leaf_flags(index).groupBy("root_id")
             .agg(F.count(F.lit(1)).alias("nodes"),
                  F.max("depth").alias("max_depth"),
                  F.count(F.when(F.col("is_leaf"), 1)).alias("leaves")))
    members = group_members(index)
    held = (members.join(parcel_counts(ownership).where(F.col("company_id").isNotNull()),
                         "company_id", "left")
            .groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.coalesce(F.sum("parcel_count"), F.lit(0)).alias("parcel_rows")))
    distinct = group_parcels(index, ownership).groupBy("root_id").agg(
        F.count(F.lit(1)).alias("distinct_parcels"))
    return (shape.join(held, "root_id").join(distinct, "root_id", "left")
            .select("root_id", F.col("members").cast("bigint"), F.col("nodes").cast("bigint"),
                    F.col("max_depth").cast("int"), F.col("leaves").cast("bigint"),
                    F.col("parcel_rows").cast("bigint"),
                    F.coalesce("distinct_parcels", F.lit(0)).cast("bigint")
                    .alias("distinct_parcels")))


def group_parcel_totals(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Per index row: its own parcel rows and those of its whole subtree."""
    counts = parcel_counts(ownership).where(F.col("company_id").isNotNull())
    own = (index.join(counts, "company_id", "left")
           .select("root_id", "path", "company_id",
                   F.coalesce("parcel_count", F.lit(0)).alias("own_parcels")))
    # Each row's count goes to every prefix of its path, itself included.
    prefixes = own.where(F.col("own_parcels") > 0).select(
        "root_id", "own_parcels",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("path")),
                              lambda k: F.slice(F.col("path"), 1, k))).alias("path"))
    totals = prefixes.groupBy("root_id", "path").agg(F.sum("own_parcels").alias("total_parcels"))
    return (own.join(totals, ["root_id", "path"], "left")
            .select("root_id", "path", "company_id", F.col("own_parcels").cast("bigint"),
                    F.coalesce("total_parcels", F.lit(0)).cast("bigint").alias("total_parcels")))


def top_landholding_groups(summary: DataFrame, n: int = 20) -> DataFrame:
    """The n groups holding the most distinct parcels (ties: least root_id)."""
    top = summary.orderBy(F.desc("distinct_parcels"), F.asc("root_id")).limit(n)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("distinct_parcels"), F.asc("root_id")))
    return top.select(rank.cast("int").alias("rank"), "root_id", "distinct_parcels")


def parcel_controlling_groups(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Per (parcel, group): the number of distinct group members owning it."""
    return (with_parcels(group_members(index), ownership)
            .groupBy("land_id", "root_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("owners")))


def cross_group_shared_parcels(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Parcels whose owners belong to two or more groups or independent owners."""
    units = (with_parcels(group_members(index), ownership, "left")
             .select("land_id", "company_id",
                     F.when(F.col("root_id").isNotNull(),
                            F.struct(F.lit(1).alias("kind"), F.col("root_id").alias("id")))
                     .otherwise(F.struct(F.lit(2).alias("kind"), F.col("company_id").alias("id")))
                     .alias("unit")))
    per_parcel = units.groupBy("land_id").agg(
        F.count_distinct("unit").cast("bigint").alias("units"),
        F.array_sort(F.collect_set("company_id")).alias("owners"))
    return per_parcel.where(F.col("units") >= 2).select("land_id", "units", "owners")


def joint_landholding_groups(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Pairs of groups or independent owners with parcels in common, and how many each of them holds.

    An owner stands for each of its groups, or for itself if it is in none.  Only parcels of two or more such
    units are paired, and pairs are counted before they are shuffled.
    """
    held = materialize(with_parcels(group_members(index), ownership, "left").select(
        "land_id", F.coalesce("root_id", "company_id").alias("unit")).distinct(), "held_parcels")
    sizes = held.groupBy("unit").agg(F.count(F.lit(1)).alias("parcels"))
    joint = held.groupBy("land_id").agg(F.count(F.lit(1)).alias("units")).where("units > 1").select("land_id")
    shared = held.join(joint, "land_id", "left_semi")
    pairs = shared.withColumnRenamed("unit", "unit_a").join(shared.withColumnRenamed("unit", "unit_b"), "land_id").where(
        "unit_a < unit_b").groupBy("unit_a", "unit_b").agg(F.count(F.lit(1)).alias("shared_parcels"))
    a, b = (sizes.withColumnsRenamed({"unit": f"unit_{s}", "parcels": f"parcels_{s}"}) for s in "ab")
    return pairs.join(a, "unit_a").join(b, "unit_b").select("unit_a", "unit_b", "shared_parcels", "parcels_a", "parcels_b")


def depth_histogram(index: DataFrame) -> DataFrame:
    """Per depth: index rows and distinct companies."""
    return (index.groupBy("depth")
            .agg(F.count(F.lit(1)).cast("bigint").alias("nodes"),
                 F.count_distinct("company_id").cast("bigint").alias("companies"))
            .select(F.col("depth").cast("int"), "nodes", "companies"))


def approx_distinct_parcels_per_group(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Per group, a HyperLogLog estimate of the distinct parcels its members hold.

    Every owner's parcels become one small sketch, map-side first, and only sketches
    meet the groups; parcel ids are never shuffled.  Groups without land get exactly 0.
    """
    owned = (ownership.where(F.col("company_id").isNotNull() & F.col("land_id").isNotNull())
             .groupBy("company_id").agg(F.hll_sketch_agg("land_id", SKETCH_LOG_REGISTERS).alias("sketch")))
    return (group_members(index).join(owned, "company_id", "left")
            .groupBy("root_id").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("root_id", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint")
                    .alias("approx_parcels")))


def approx_group_size_percentiles(index: DataFrame) -> DataFrame:
    """Approximate percentiles of group member counts (one global sketch)."""
    sizes = group_members(index).groupBy("root_id").agg(F.count(F.lit(1)).alias("size"))
    values = sizes.agg(F.percentile_approx("size", SIZE_PERCENTILES, 10000).alias("v"))
    pcts = F.array(*[F.lit(p) for p in SIZE_PERCENTILES])
    return (values.where(F.col("v").isNotNull())
            .select(F.posexplode("v").alias("i", "size"))
            .select(F.element_at(pcts, F.col("i") + 1).cast("double").alias("percentile"),
                    F.col("size").cast("bigint").alias("group_size")))


def conglomerate_exposure(index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Members and distinct parcels of the largest group at each depth, and parcels held deeper still.

    The largest group has the most distinct members; of equals, the least root id.  A company or
    parcel found at two depths counts at both.
    """
    largest = (index.groupBy("root_id").agg(F.count_distinct("company_id").alias("n"))
               .orderBy(F.desc("n"), "root_id").limit(1).select("root_id"))
    members = index.join(F.broadcast(largest), "root_id", "left_semi").select(
        "root_id", "company_id", "depth").distinct()
    held = (ownership.where(F.col("land_id").isNotNull()).join(members, "company_id")
            .select("land_id", "depth").distinct())
    at = held.groupBy("depth").agg(F.count(F.lit(1)).alias("parcels"))
    deepest = (held.groupBy("land_id").agg(F.max("depth").alias("depth"))
               .groupBy("depth").agg(F.count(F.lit(1)).alias("deepest")))
    depths = members.groupBy("root_id", "depth").agg(F.count(F.lit(1)).alias("members"))
    # One row per depth is left, so the running sum is small whatever the group's size.
    deeper = Window.partitionBy("root_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    return depths.join(at, "depth", "left").join(deepest, "depth", "left").select(
        "root_id", "depth", "members", F.coalesce("parcels", F.lit(0)).alias("parcels"),
        F.coalesce(F.sum("deepest").over(deeper), F.lit(0)).alias("parcels_deeper"))


def group_land_movements(before_index: DataFrame, after_index: DataFrame, ownership: DataFrame) -> DataFrame:
    """Groups whose distinct parcels differ between two hierarchy indexes, with gains and losses.

    Only groups with other members than before can differ, so only their parcels are looked up.
    """
    def members(index: DataFrame, was: int) -> DataFrame:
        return group_members(index).select("root_id", "company_id", F.lit(was).alias("was"), F.lit(1 - was).alias("is"))

    sides = members(before_index, 1).unionByName(members(after_index, 0)).groupBy("root_id", "company_id").agg(
        F.max("was").alias("was"), F.max("is").alias("is"))
    changed = sides.where("was != is").select("root_id").distinct()
    held = with_parcels(sides.join(changed, "root_id", "left_semi"), ownership)
    held = (deal_out(held, parcel_tasks(ownership), "root_id", "land_id")
            .groupBy("root_id", "land_id").agg(F.max("was").alias("was"), F.max("is").alias("is")))
    return held.groupBy("root_id").agg(
        F.sum("was").alias("parcels_before"), F.sum("is").alias("parcels_after"),
        F.count(F.when(F.col("is") > F.col("was"), 1)).alias("gained"),
        F.count(F.when(F.col("is") < F.col("was"), 1)).alias("lost")).where("gained + lost > 0")


def group_control_chain(ordered: DataFrame, ownership: DataFrame) -> DataFrame:
    """For each parcel and owner, every company from the controlling top company down to the owner.

    ``ordered`` is the index with ``line_no``, which tells two paths to one owner apart.
    """
    paths = ordered.select("root_id", F.col("line_no").alias("owner_line_no"), "company_id", "path")
    return with_parcels(paths, ownership).withColumnRenamed("company_id", "owner_id").select(
        "land_id", "root_id", "owner_line_no", "owner_id", F.posexplode("path").alias("level", "company_id")).select(
        "land_id", "root_id", "owner_line_no", "level", "owner_id", "company_id")
