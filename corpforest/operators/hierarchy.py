"""The hierarchy index and the structural operators built on it.

The hierarchy index has one row per (top company, path) -- ``root_id``,
``company_id``, ``depth``, ``path`` -- where ``path`` lists the ids from the
top company down to ``company_id``.  Group membership, subtrees, report order
and the nested text are all relational queries over it.

It is built bottom-up by path doubling: round k joins the upward segments of
exactly 2**k links with the segments (open or finished) that start where they
end.  A chain of depth d therefore needs about log2(d) rounds, each a single
distributed join, instead of one round (or one Spark action) per level or per
node.  Every round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpforest.plans.ordering import number_in_order
from corpforest.plans.spread import join_in_pieces
from corpforest.session import materialize, materialize_with_metrics

INDEX_COLUMNS = ["root_id", "company_id", "depth", "path"]
#: Unfinished chains of so many ids in all are few enough to be sent to every task.
FEW_IDS = 100_000


def is_top_parent(parent: Column) -> Column:
    """A NULL or empty parent marks a top company; ' ' does not."""
    return parent.isNull() | (parent == "")


def company_edges(relations: DataFrame) -> DataFrame:
    """Distinct (company_id, parent) rows with a non-NULL company_id."""
    return (relations.where(F.col("company_id").isNotNull())
            .select("company_id", "parent").distinct())


def root_companies(relations: DataFrame) -> DataFrame:
    """Distinct companies with at least one row whose parent is NULL or ''."""
    return (relations.where(F.col("company_id").isNotNull() & is_top_parent(F.col("parent")))
            .select("company_id").distinct())


def _tail(seg: Column) -> Column:
    return F.slice(seg, 2, F.size(seg) - 1)


def climb(tops: DataFrame, links: DataFrame, meets: Column | None = None, merged: Sequence[Column] = ()) -> DataFrame:
    """All chains of links from any company up to a top company, by path doubling.

    ``tops`` and ``links`` have ``start, end, seg`` (child first) and maybe further columns.  Two chains, ``a``
    and ``b`` above it, are joined if ``meets`` holds, and ``merged`` makes the further columns of both.  A company
    already on a chain is not entered again.

    A chain can continue others only if it starts at a company that has children, so those of childless
    companies, the most, are not looked at again.  Once few chains are unfinished, they go to the finished ones,
    which then stay where they are.
    """
    unfinished = {"ids": F.sum(F.when(~F.col("done"), F.size("seg")))}
    parents = links.select(F.col("end").alias("start")).distinct().withColumn("is_parent", F.lit(True))
    chains = tops.withColumn("done", F.lit(True)).unionByName(links.withColumn("done", F.lit(False)))
    first, seen = materialize_with_metrics(chains.join(parents, "start", "left").withColumn(
        "is_parent", F.col("is_parent").isNotNull()), unfinished, "segments")
    read, folders, reach = tops.sparkSession.read.schema(first.schema), [first.work_path], 1
    while seen["ids"]:
        a = read.parquet(folders[-1]).where("not done").hint("broadcast" if seen["ids"] <= FEW_IDS else "merge").alias("a")
        # Finished chains of any length, and open ones of the last round, which are the longest.
        b = read.parquet(*folders).where(F.col("is_parent") & (F.col("done") | (F.size("seg") > reach))).alias("b")
        joined = a.join(b, F.col("a.end") == F.col("b.start")).where(
            ~F.arrays_overlap(F.col("a.seg"), _tail(F.col("b.seg"))))
        joined = (joined if meets is None else joined.where(meets)).select(
            F.col("a.start").alias("start"), F.col("b.end").alias("end"),
            F.concat(F.col("a.seg"), _tail(F.col("b.seg"))).alias("seg"), *merged, F.col("b.done").alias("done"), F.col("a.is_parent").alias("is_parent"))
        joined, seen = materialize_with_metrics(joined, unfinished, "segments")
        folders.append(joined.work_path)
        reach *= 2
    return read.parquet(*folders).where("done").drop("done", "is_parent")


def hierarchy_index(relations: DataFrame) -> DataFrame:
    """Every top company expanded to all descendants, one row per path.

    Rules: distinct edges; ids match exactly; a company already on a path is
    not entered again (cycles end there); a company with two parents appears
    once per path, possibly in two groups; companies reached from no top
    company have no row.  No depth limit.
    """
    top = is_top_parent(F.col("parent"))
    edges = company_edges(relations)
    # Open segments of exactly 2**k links, child first: [start, ..., end].
    links = edges.where(~top & (F.col("company_id") != F.col("parent"))).select(
        F.col("company_id").alias("start"), F.col("parent").alias("end"),
        F.array("company_id", "parent").alias("seg"))
    # Finished segments end at a top company; a top company alone is one.
    segments = climb(edges.where(top).select(
        F.col("company_id").alias("start"), F.col("company_id").alias("end"),
        F.array("company_id").alias("seg")).distinct(), links)
    return segments.select(
        F.element_at("seg", -1).alias("root_id"),
        F.col("start").alias("company_id"),
        (F.size("seg") - 1).alias("depth"),
        F.reverse("seg").alias("path"))


def parent_path(path: Column) -> Column:
    return F.slice(path, 1, F.size(path) - 1)


def child_counts(index: DataFrame) -> DataFrame:
    """Number of index rows directly below each (root_id, path)."""
    return (index.where(F.col("depth") > 0)
            .groupBy("root_id", parent_path(F.col("path")).alias("path"))
            .agg(F.count(F.lit(1)).alias("children")))


def leaf_flags(index: DataFrame) -> DataFrame:
    """Index rows with ``is_leaf``: no child row in the same group."""
    return (index.join(child_counts(index), ["root_id", "path"], "left")
            .withColumn("is_leaf", F.col("children").isNull())
            .drop("children"))


def descendant_counts(index: DataFrame) -> DataFrame:
    """Children and all descendants below each index row.

    Every row is counted once under each of its proper path prefixes; the
    aggregation combines map-side, so a hot group costs no single task.
    """
    prefixes = index.select(
        "root_id",
        F.explode(F.transform(F.filter(F.sequence(F.lit(0), F.col("depth")), lambda k: k > 0),
                              lambda k: F.slice(F.col("path"), 1, k))).alias("path"))
    below = prefixes.groupBy("root_id", "path").agg(F.count(F.lit(1)).alias("descendants"))
    return (index.join(child_counts(index), ["root_id", "path"], "left")
            .join(below, ["root_id", "path"], "left")
            .select("root_id", "path", "company_id",
                    F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


def tree_order(index: DataFrame) -> DataFrame:
    """Index rows with ``line_no``: depth-first, parent first, siblings by id.

    Paths compare element by element in binary string order and a path sorts
    before its extensions, which is exactly Spark's array ordering.
    """
    return number_in_order(index, ["root_id"], ["path"], "line_no")


def ordered_index(index: DataFrame) -> DataFrame:
    """Index rows with ``line_no``, ``next_depth`` and ``is_leaf``, materialized once.

    ``next_depth`` is the depth of the following line of the group, NULL at the end; a company is a leaf
    where that is no deeper.  The join is on (root_id, line_no), so a hot group is spread over many tasks.
    """
    ordered = tree_order(index)
    following = ordered.select("root_id", (F.col("line_no") - 1).alias("line_no"), F.col("depth").alias("next_depth"))
    return materialize(ordered.join(following, ["root_id", "line_no"], "left").withColumn(
        "is_leaf", F.coalesce(F.col("next_depth") <= F.col("depth"), F.lit(True))))


def group_members(index: DataFrame) -> DataFrame:
    """Distinct (root_id, company_id) pairs of the index."""
    return index.select("root_id", "company_id").distinct()


def children_of(relations: DataFrame, requests: DataFrame) -> DataFrame:
    """Direct subsidiaries of each requested company (exact id match).

    NULL, '' and ids that are no company have none, whatever parent values say.
    """
    known = relations.where(F.col("company_id") != "").select(
        F.col("company_id").alias("requested")).distinct()
    children = (relations.where(F.col("company_id").isNotNull() & F.col("parent").isNotNull())
                .select(F.col("parent").alias("requested"), F.col("company_id").alias("child_id"))
                .distinct())
    req = requests.where(F.col("company_id").isNotNull()).select(
        "request_id", F.col("company_id").alias("requested"))
    return req.join(known, "requested", "left_semi").join(children, "requested").select(
        "request_id", "child_id")


def child_lists(relations: DataFrame) -> DataFrame:
    """Per parent value (NULL, '' and ' ' are separate groups), the sorted child ids.

    Repeats are kept; NULL ids are dropped.  The list of one parent value is by
    definition held in one row.
    """
    return (relations.groupBy("parent")
            .agg(F.sort_array(F.collect_list("company_id")).alias("company_list")))


def subtree(index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the index rows at and below each occurrence of its company.

    Each index row is listed under every requested id on its path, with depth counted from the requested
    company.  A large part that is asked for many times is repeated by many tasks.
    """
    req = requests.where(F.col("company_id").isNotNull()).select(
        "request_id", F.col("company_id").alias("ancestor"))
    on_path = index.select("path", F.posexplode("path").alias("k", "ancestor"))
    below = materialize(on_path.join(req.select("ancestor").distinct(), "ancestor", "left_semi"), "requested_parts")
    return join_in_pieces(below, req, "ancestor").select(
        "request_id", F.element_at("path", 1).alias("root_id"), "path", F.element_at("path", -1).alias("company_id"),
        (F.size("path") - 1 - F.col("k")).cast("int").alias("depth"))


def ancestor_chain(index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, every path from a top company down to the company."""
    req = requests.where(F.col("company_id").isNotNull()).select("request_id", "company_id")
    return req.join(index, "company_id").select("request_id", "root_id", "path", "depth")
