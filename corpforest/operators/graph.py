"""Graph algorithms over parent links: connected clusters and ownership loops.

All of them are iterative DataFrame jobs whose round count grows with the
logarithm of the longest chain (or with the cluster diameter), never with the
number of companies, and every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.session import materialize, materialize_with_metrics, release


def parent_links(relations: DataFrame) -> DataFrame:
    """Distinct links (v -> u) from each non-NULL company_id to its non-NULL parent."""
    return (relations.where(F.col("company_id").isNotNull() & F.col("parent").isNotNull())
            .select(F.col("company_id").alias("v"), F.col("parent").alias("u")).distinct())


# --- connected clusters ------------------------------------------------------

def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges stored once as (hi, lo), hi > lo, without self-edges."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        edges.select(F.col("lo").alias("a"), F.col("hi").alias("b")))
    least_nb = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    # Every larger neighbour of a is linked to the least node around a.
    return _canonical(both.where(F.col("b") > F.col("a")).join(least_nb, "a")
                      .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least_nb = edges.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("m"))
    joined = edges.join(least_nb, "hi")
    # The node and its smaller neighbours are all linked to the least of them.
    return _canonical(
        joined.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
            joined.select(F.col("hi").alias("a"), F.col("m").alias("b"))))


def _star_violations(edges: DataFrame) -> int:
    roles = (edges.select(F.col("hi").alias("n"), F.lit(1).alias("h"), F.lit(0).alias("l"))
             .unionByName(edges.select(F.col("lo").alias("n"), F.lit(0).alias("h"),
                                       F.lit(1).alias("l"))))
    per_node = roles.groupBy("n").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    return per_node.where((F.col("h") > 1) | ((F.col("h") > 0) & (F.col("l") > 0))).count()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is the least node.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set is a forest
    of stars around each component's least node.
    """
    current = materialize(_canonical(edges.select("a", "b")), "cc")
    while _star_violations(current) > 0:
        large = materialize(_large_star(current), "cc")
        release(current)
        current = materialize(_small_star(large), "cc")
        release(large)
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centers = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return leaves.unionByName(centers).distinct()


def weak_components(relations: DataFrame) -> DataFrame:
    """Clusters of companies linked by parent links in either direction.

    Nodes are company ids and parent values that are not blank; the cluster id
    is its least node (possibly a parent value that is no company); the size
    counts the distinct company ids in it.
    """
    parent_ok = F.col("parent").isNotNull() & ~F.col("parent").rlike(r"^\s*$")
    companies = relations.where(F.col("company_id").isNotNull()).select(
        F.col("company_id").alias("node")).distinct()
    edges = relations.where(F.col("company_id").isNotNull() & parent_ok).select(
        F.col("company_id").alias("a"), F.col("parent").alias("b"))
    labels = connected_labels(edges)
    labelled = (companies.join(labels, "node", "left")
                .select(F.col("node").alias("company_id"),
                        F.coalesce("component", "node").alias("component_id")))
    labelled = materialize(labelled, "components")
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(
        "company_id", "component_id", F.col("component_size").cast("bigint"))


# --- ownership loops -----------------------------------------------------------

def walk_powers(links: DataFrame) -> list[DataFrame]:
    """Pairs (v, u) joined by a walk of exactly 2**k links, for k = 0, 1, ...

    Stops once the sets of walk starts and walk ends stop shrinking: then
    every walk that can get longer can get longer without end, i.e. it runs
    into a loop.  The number of rounds is about log2 of the longest finite walk.
    """
    powers = [materialize(links.select("v", "u"), "walks")]
    sizes = powers[0].agg(F.count_distinct("v"), F.count_distinct("u")).first()
    while True:
        last = powers[-1]
        a, b = last.alias("a"), last.alias("b")
        nxt = materialize(a.join(b, F.col("a.u") == F.col("b.v"))
                          .select(F.col("a.v").alias("v"), F.col("b.u").alias("u")).distinct(),
                          "walks")
        new_sizes = nxt.agg(F.count_distinct("v"), F.count_distinct("u")).first()
        powers.append(nxt)
        if tuple(new_sizes) == tuple(sizes):
            return powers
        sizes = new_sizes


def _propagate(links: DataFrame, labels: DataFrame, forward: bool) -> DataFrame:
    """Least label reaching each node along the links (or against them)."""
    src, dst = ("v", "u") if forward else ("u", "v")
    current = labels
    while True:
        pushed = (links.join(current.withColumnRenamed("node", src), src)
                  .select(F.col(dst).alias("node"), "label"))
        merged = current.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label"))
        merged, seen = materialize_with_metrics(
            merged.join(current.withColumnRenamed("label", "old"), "node", "left")
            .select("node", "label",
                    (F.col("old").isNull() | (F.col("label") < F.col("old"))).alias("changed")),
            {"changed": F.count(F.when(F.col("changed"), 1))}, "labels")
        current = merged.drop("changed")
        if seen["changed"] == 0:
            return current


def strongly_connected(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, scc_id) for ``nodes`` using only links inside them; scc_id = least node.

    Forward-backward colouring: labels spread forward (the least node that
    reaches each node); each label's own node collects, backwards within its
    colour, the nodes that reach it -- one strongly connected component per
    colour and phase.  Found components leave, the rest repeat.
    """
    remaining = nodes.select("node")
    inside = links
    found = []
    while True:
        remaining = materialize(remaining, "scc")
        if remaining.isEmpty():
            break
        inside = materialize(inside.join(remaining.withColumnRenamed("node", "v"), "v", "left_semi")
                             .join(remaining.withColumnRenamed("node", "u"), "u", "left_semi"),
                             "scc")
        colour = _propagate(inside, remaining.select("node", F.col("node").alias("label")),
                            forward=True)
        same = (inside.join(colour.select(F.col("node").alias("v"), F.col("label").alias("cv")), "v")
                .join(colour.select(F.col("node").alias("u"), F.col("label").alias("cu")), "u")
                .where(F.col("cv") == F.col("cu")).select("v", "u"))
        pivots = colour.where(F.col("node") == F.col("label"))
        # Backward reach from each pivot within its colour: label = pivot.
        back = _propagate(same, pivots.select("node", "label"), forward=False)
        scc = back.join(colour.select("node", F.col("label").alias("colour")), "node") \
            .where(F.col("label") == F.col("colour")).select("node", F.col("label").alias("scc_id"))
        scc = materialize(scc, "scc")
        found.append(scc)
        remaining = remaining.join(scc, "node", "left_anti")
    if not found:
        return nodes.sparkSession.createDataFrame([], "node string, scc_id string")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def cycle_members(relations: DataFrame) -> DataFrame:
    """Companies that reach themselves by following parent links.

    cycle_id is the least company of the loop (the strongly connected set of
    companies that reach each other); cycle_size its number of companies.
    """
    links = materialize(parent_links(relations), "links")
    return cycle_members_from(links, walk_powers(links))


def cycle_members_from(links: DataFrame, powers: list[DataFrame]) -> DataFrame:
    """cycle_members given the links and their walk powers."""
    last = powers[-1]
    core = (last.select(F.col("v").alias("node")).distinct()
            .join(last.select(F.col("u").alias("node")).distinct(), "node"))
    scc = strongly_connected(links, core)
    sizes = scc.groupBy("scc_id").agg(F.count(F.lit(1)).alias("cycle_size"))
    self_loops = links.where(F.col("v") == F.col("u")).select(F.col("v").alias("node"))
    on_loop = (scc.join(sizes, "scc_id")
               .join(self_loops.withColumn("self", F.lit(True)), "node", "left")
               .where((F.col("cycle_size") > 1) | F.col("self").isNotNull()))
    return on_loop.select(F.col("node").alias("company_id"), F.col("scc_id").alias("cycle_id"),
                          F.col("cycle_size").cast("bigint"))


def reaches_any(links: DataFrame, flagged: DataFrame, powers: list[DataFrame]) -> DataFrame:
    """Nodes from which some flagged node can be reached (itself included).

    ``powers`` are the walk powers of ``links``; using power k extends the
    known reach from walks shorter than 2**k to walks shorter than 2**(k+1).
    Single links then run to a fixed point, which only matters for long paths
    between loops.
    """
    hit = materialize(flagged.select("node").distinct(), "reach")
    for power in powers:
        via = (power.join(hit.withColumnRenamed("node", "u"), "u", "left_semi")
               .select(F.col("v").alias("node")))
        hit = materialize(hit.unionByName(via).distinct(), "reach")
    while True:
        via = (links.join(hit.withColumnRenamed("node", "u"), "u", "left_semi")
               .select(F.col("v").alias("node")).join(hit, "node", "left_anti").distinct())
        via, seen = materialize_with_metrics(via, {"new": F.count(F.lit(1))}, "reach")
        if seen["new"] == 0:
            return hit
        hit = materialize(hit.unionByName(via), "reach")


def missing_parent_companies(relations: DataFrame) -> DataFrame:
    """Companies with a parent that equals no company id and is more than spaces."""
    ids = relations.where(F.col("company_id").isNotNull()).select(
        F.col("company_id").alias("parent")).distinct()
    return (relations.where(F.col("company_id").isNotNull() & F.col("parent").isNotNull()
                            & (F.trim("parent") != ""))
            .select("company_id", "parent").distinct()
            .join(ids, "parent", "left_anti"))


def unreachable_companies(relations: DataFrame, index: DataFrame) -> DataFrame:
    """Companies in no group, with the reason: 'cycle', 'missing_parent' or 'blank_parent'.

    The reason looks at the company and everything above it: a loop wins over
    a parent that names no company; otherwise the chain ends at a parent of spaces only.
    """
    companies = relations.where(F.col("company_id").isNotNull()).select(
        F.col("company_id").alias("node")).distinct()
    unreached = materialize(companies.join(
        index.select(F.col("company_id").alias("node")), "node", "left_anti"), "unreached")
    # Only links among unreached companies matter: a company reached from a
    # top company is never above an unreached one.
    links = materialize(parent_links(relations)
                        .join(unreached.withColumnRenamed("node", "v"), "v", "left_semi"), "links")
    powers = walk_powers(links)
    loops = cycle_members_from(links, powers).select(F.col("company_id").alias("node"))
    in_loop = reaches_any(links, loops, powers).withColumn("cycle", F.lit(True))
    missing = missing_parent_companies(relations).select(F.col("company_id").alias("node"))
    dead_end = reaches_any(links, missing.join(unreached, "node", "left_semi"), powers) \
        .withColumn("missing", F.lit(True))
    reason = (F.when(F.col("cycle").isNotNull(), "cycle")
              .when(F.col("missing").isNotNull(), "missing_parent")
              .otherwise("blank_parent"))
    return (unreached.join(in_loop, "node", "left").join(dead_end, "node", "left")
            .select(F.col("node").alias("company_id"), reason.alias("reason")))
