"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures.  Sets are put into size bands one similarity ratio
wide; every set takes part in its own band and the next.  Two similar sets of a band differ in at
most ``k`` features, so when the feature domain is hashed into ``k + 1 + spare`` partitions, at
least ``spare + 1`` of them hold the same features in both sets.  A signature is the content of
one partition, or of each pair of partitions where sets are small; similar sets share several, and
sets that share too few with all others are done.

Sets that share signatures form families.  A family is compared in blocks of bounded size, each
pair of blocks in a task of its own, which returns a spanning forest of the links it finds
instead of all pairs.  Equal sets are joined beforehand and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.bit_table import bit_table, may_hold
from corpforest.llm.words import SPACE_SEPARATED, as_lists, mix, ngrams, slices, split_words
from corpforest.operators.graph import connected_labels
from corpforest.session import materialize, release

NGRAM = 5
PERCENT = 80
#: Up to this many differences, signatures are pairs of partitions.
PAIRED_UPTO = 6
#: Partitions beyond those that differences can spoil; without pairs, one for every so many
#: differences.  More of them turn away sets that only have a passage in common.
SPARE, SPARE_PAIRED, SPARE_EVERY = 3, 2, 8
#: A family is compared in blocks of about this many sets and features at most.
BLOCK_SETS = 2048
BLOCK_FEATURES = 1 << 21
COLUMNS_AT_ONCE = 4096


def word_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct ``n``-word shingles of each text; shorter texts are one shingle."""
    words, out = split_words(texts, SPACE_SEPARATED), []
    shingles = ngrams(words.hash, n)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= n:
            out.append(np.unique(shingles[low:high - n + 1]))
        else:
            out.append(ngrams(words.hash[low:high], high - low) if high > low else shingles[:0])
    return out


def set_key(features: np.ndarray) -> np.int64:
    """A 64-bit fingerprint of a set."""
    with np.errstate(over="ignore"):
        total = np.array([features.sum(dtype=np.uint64) + np.uint64(len(features))])
        return (mix(total) ^ mix(np.bitwise_xor.reduce(mix(features), keepdims=True))).view(np.int64)[0]


class SizeBands:
    """Size bands for a similarity of ``percent``, and the most differences within each."""

    def __init__(self, percent: int):
        self.percent, self.lower = percent, [1]

    def band(self, size: int) -> int:
        while self.lower[-1] <= size:
            self.lower.append(max(self.lower[-1] + 1, 100 * self.lower[-1] // self.percent + 1))
        return int(np.searchsorted(self.lower, size, "right")) - 1

    def differences(self, band: int) -> int:
        """Most features by which a set of the band and a similar one of the band below can differ.

        Similar sets of the band below itself differ less, so this holds for all who take part.
        """
        while len(self.lower) < band + 2:
            self.band(self.lower[-1])
        sizes = self.lower[band] - 1 + self.lower[band + 1] - 1
        return (100 - self.percent) * sizes // (100 + self.percent)


def signatures(features: np.ndarray, band: int, k: int) -> tuple[np.ndarray, int]:
    """Signatures of a set in one band whose similar sets differ in at most ``k >= 1`` features.

    Also returns how many of them, at least, every similar set shares.
    """
    paired = k <= PAIRED_UPTO
    spare = SPARE_PAIRED if paired else max(SPARE, k // SPARE_EVERY)
    parts = k + 1 + spare
    with np.errstate(over="ignore"):
        part = (mix(features + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        content = np.zeros(parts, dtype=np.uint64)
        np.add.at(content, part, mix(features ^ np.uint64(0x5851F42D4C957F2D)))
        size = np.bincount(part, minlength=parts).astype(np.uint64)
        content = mix(content + size + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        full = size > 0
        empty = int((~full).sum())
        if empty > spare:  # too few partitions with features for the guarantee: empty ones count too,
            full[:], empty = True, spare  # but a similar set may have just ``spare`` and leave them out
        if not paired:
            return content[full], spare + 1 - empty
        pairs = np.array(list(combinations(range(parts), 2)))
        pairs = pairs[full[pairs].any(axis=1)]
        return mix(content[pairs[:, 0]] * np.uint64(3) + content[pairs[:, 1]]), 3 - (empty == 2)


def _signed_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document: its set's size and key, and per band a node with signatures and peers.

    Of the sets that share a signature within a run of rows, the first carries it on and the
    others name that one as their peer, so a signature that many sets have leaves each task
    only a few times.  ``missing`` is how many more signatures a set must share to have a partner.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = word_sets(part.column("text"), n)
                keys = [set_key(s) if len(s) else None for s in sets]
                nodes, owners, found, need, seen = [], [], [], [], set()
                for i, (features, key) in enumerate(zip(sets, keys)):
                    if key is None or key in seen:
                        continue
                    seen.add(key)
                    own = bands.band(len(features))
                    for band in (own, own + 1):
                        k = bands.differences(band)
                        if k:
                            signed, least = signatures(features, band, k)
                            found.append(signed)
                            need.append(least)
                            owners.append(i)
                            nodes.append((key, band))
                count = np.array([len(f) for f in found], dtype=np.int64)
                flat = np.concatenate(found) if found else np.zeros(0, np.uint64)
                who = np.repeat(np.arange(len(found)), count)
                _, first, group, times = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
                leads = np.zeros(len(flat), dtype=bool)
                leads[first] = True
                peer = who[first][group]
                met = np.bincount(who, weights=times[group] > 1, minlength=len(found)).astype(int)
                at = np.searchsorted(who, np.arange(len(found) + 1))
                per_row = [[] for _ in sets]
                for v, owner in enumerate(owners):
                    own = slice(at[v], at[v + 1])
                    others = {nodes[p][0] for p in np.unique(peer[own][~leads[own]]).tolist()}
                    per_row[owner].append({"band": nodes[v][1], "signatures": flat[own][leads[own]].view(np.int64),
                                           "peers": list(others - {nodes[v][0]}),
                                           "missing": need[v] - int(met[v])})
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.int64()), pa.array(per_row, _NODES)],
                    ["id", "text_key", "size", "set_key", "nodes"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, text_key bigint, size bigint, set_key bigint, nodes "
                                 "array<struct<band:int,signatures:array<bigint>,peers:array<bigint>,missing:int>>")


_NODES = pa.list_(pa.struct([("band", pa.int32()), ("signatures", pa.list_(pa.int64())),
                             ("peers", pa.list_(pa.int64())), ("missing", pa.int32())]))


def _families(signed: DataFrame) -> DataFrame:
    """``family, set_key, size`` of every set that shares enough signatures with others."""
    nodes = signed.where("size(nodes) > 0").select("set_key", "size", F.explode("nodes").alias("n")).select(
        F.xxhash64("set_key", "n.band").alias("node"), "set_key", "size", "n.*")
    groups = materialize(  # a short hash of the node is enough to tell whether a signature has several
        nodes.select(F.hash("node").alias("short"), F.explode("signatures").alias("signature")).groupBy("signature")
        .agg(F.min("short").alias("low"), F.max("short").alias("high")).where("low != high").select("signature"),
        "signature_groups")
    shared = signed.sparkSession.sparkContext.broadcast(bit_table(groups, "signature"))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("signatures")
            flat = lists.flatten().to_numpy()
            held = may_hold(shared.value, flat)
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            yield pa.record_batch([batch.column("node").take(pa.array(owner[held])), pa.array(flat[held])],
                                  ["node", "signature"])

    members = materialize(nodes.select("node", "signatures").mapInArrow(thin, "node bigint, signature bigint")
                          .join(groups, "signature"), "signature_members")
    firsts = members.groupBy("signature").agg(F.min("node").alias("first"))
    met = members.groupBy("node").agg(F.count(F.lit(1)).alias("met"))
    alive = materialize(nodes.join(met, "node", "left").where(F.coalesce("met", F.lit(0)) >= F.col("missing"))
                        .select("node", "set_key", "size", "band", "peers"), "signed_nodes")
    near = alive.select(F.col("node").alias("a"), "band", F.explode("peers").alias("peer")).select(
        "a", F.xxhash64("peer", "band").alias("b"))
    # The first of a group and the peer of a live set may be done themselves; they still connect the others.
    linked = alive.select("node").unionByName(near.select(F.col("b").alias("node")))
    edges = near.unionByName(members.join(linked, "node", "left_semi").join(firsts, "signature").select(
        F.col("node").alias("a"), F.col("first").alias("b")))
    labels = connected_labels(edges.where("a != b").distinct())
    return alive.select("node", "set_key", "size").distinct().join(labels, "node").select(
        F.col("component").alias("family"), "set_key", "size")


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, size, features``: sets that can still have a partner, less their features of no other set.

    Whatever a set shares with a similar one occurs at least twice, so a set with too few such
    features is done.  This spares the comparison all documents that only have a passage in common.
    """
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64))], ["feature"])

    repeated = sets.select("features").mapInArrow(single, "feature bigint").groupBy("feature").count().where("count > 1")
    shared = sets.sparkSession.sparkContext.broadcast(bit_table(repeated, "feature"))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.frombuffer(f, np.uint64) for f in batch.column("features").to_pylist()]
            common = [f[may_hold(shared.value, f)] for f in whole]
            live = [i for i, (f, c) in enumerate(zip(whole, common)) if 100 * len(c) >= percent * len(f)]
            yield pa.record_batch([batch.column("set_key").take(pa.array(live, pa.int64())),
                                   pa.array([len(whole[i]) for i in live], pa.int64()),
                                   pa.array([common[i].tobytes() for i in live], pa.binary())],
                                  ["set_key", "size", "features"])

    return sets.mapInArrow(thin, "set_key bigint, size bigint, features binary")


def link_forest(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges between positions of ``sets`` that connect all sets joined by similar pairs.

    ``sizes`` count all features of each set; those that no other set has may be left out of ``sets``.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    features, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    while True:  # features of one set alone never meet; without enough others a set has no partner
        common = np.bincount(row, weights=seen[column] > 1, minlength=len(sets))
        live = 100 * common >= percent * sizes
        kept = live[row] & (seen[column] > 1)
        if kept.all():
            break
        row, column = row[kept], column[kept]
        seen = np.bincount(column, minlength=len(features))
        sizes = np.where(live, sizes, np.iinfo(np.int32).max)
    used, column = np.unique(column, return_inverse=True)
    rows, row = np.unique(row, return_inverse=True)
    if not len(rows):
        return []
    shared = np.zeros((len(rows), len(rows)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, len(used), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        held = np.zeros((len(rows), min(COLUMNS_AT_ONCE, len(used) - low)), dtype=np.float32)
        held[row[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    union = sizes[rows][:, None] + sizes[rows][None, :] - shared
    linked = 100 * shared.astype(np.int64) >= percent * union.astype(np.int64)
    edges, waiting = [], np.ones(len(rows), dtype=bool)
    while waiting.any():
        found = [int(np.argmax(waiting))]
        waiting[found[0]] = False
        while found:
            i = found.pop()
            new = np.nonzero(linked[i] & waiting)[0]
            waiting[new] = False
            edges += [(int(rows[i]), int(rows[j])) for j in new]
            found += new.tolist()
    return edges


def _compare(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between set keys, enough to connect every similar pair of a family."""
    families = families.drop("size").join(sets.select("set_key", "size"), "set_key")
    blocks = families.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_FEATURES)).alias("blocks"))
    placed = families.join(blocks, "family").withColumn("block", F.pmod("set_key", "blocks"))
    pairs = placed.select("set_key", "family", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("o"))
    pairs = pairs.select("set_key", F.xxhash64("family", F.least("block", "o"), F.greatest("block", "o")).alias("task"))

    def compare(_, frame):
        import pandas as pd

        features = [np.frombuffer(f, np.uint64) for f in frame["features"]]
        keys = frame["set_key"].to_numpy()
        edges = link_forest(features, frame["size"].to_numpy(), percent) if len(keys) > 1 else []
        return pd.DataFrame({"a": [keys[i] for i, _ in edges], "b": [keys[j] for _, j in edges]}, dtype="int64")

    return pairs.join(sets, "set_key").groupBy("task").applyInPandas(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """``id, text_key, size, component, component_id`` for every row of ``docs``."""
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                       F.col(text_col).alias("text"))
    signed = materialize(_signed_sets(docs, n, percent), "signed_sets")
    families = materialize(_families(signed), "families")
    with_signatures, signed = signed, materialize(signed.drop("nodes"), "keyed_sets")
    release(with_signatures)

    wanted = families.select("set_key").distinct()
    texts = signed.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(F.min("text_key").alias("text_key"))
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(texts, "text_key"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(shared.value, batch.column("text_key").to_numpy())))
            for part in slices(batch, "text"):
                sets = {set_key(s): s for s in word_sets(part.column("text"), n)}
                yield pa.record_batch([pa.array(list(sets), pa.int64()),
                                       pa.array([s.tobytes() for s in sets.values()], pa.binary())],
                                      ["set_key", "features"])

    found = docs.select("text_key", "text").mapInArrow(features, "set_key bigint, features binary")
    sets = materialize(found.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(
        F.first("features").alias("features")), "feature_sets")
    sets = materialize(_with_partners(sets, percent), "partner_sets")
    labels = connected_labels(_compare(families, sets, percent))

    firsts = signed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    named = firsts.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = named.join(least, "component").select("set_key", "component", "component_id")
    return signed.select("id", "text_key", "size", "set_key").join(labelled, "set_key", "left").select(
        "id", "text_key", "size", "component", F.coalesce("component_id", "id").alias("component_id"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM,
                   percent: int = PERCENT) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``n``-word shingles (A-Z lower-cased, split
    at white space) have a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id reachable by links, the document's own included.  A text of fewer than ``n`` words is
    one shingle.  Null, empty and blank texts have no shingles and are linked with nothing.  Rows
    with repeated ids each keep a row.
    """
    return _grouped(docs, id_col, text_col, n, percent).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM,
                           percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of every group of similar ones.

    Documents without words are alike to none and stay.  Of rows with equal id and text one stays.
    """
    lone = F.coalesce("component", F.xxhash64("id", "text_key", F.lit("lone")))
    kept = _grouped(docs, id_col, text_col, n, percent).groupBy(lone.alias("component")).agg(
        F.min(F.struct("id", "text_key")).alias("least"), F.count(F.lit(1)).alias("rows")).select(
        F.col("least.id").alias("kept_id"), F.col("least.text_key").alias("kept_text"), "rows")
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(
        kept, F.col(f"row.{id_col}").eqNullSafe(F.col("kept_id"))
        & (F.xxhash64(f"row.{text_col}") == F.col("kept_text")))
    # Only members of larger groups can be repeated rows, so all others skip the shuffle.
    single = rows.where("rows = 1").select("row")
    first = rows.where("rows > 1").groupBy("kept_id", "kept_text").agg(F.first("row").alias("row")).select("row")
    return single.unionByName(first).select("row.*")
