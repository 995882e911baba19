"""Hard negatives for contrastive training: other labels' vectors that score almost like a positive.

Every row is stored with its norm and its angles to a few reference directions.  By the triangle
inequality the angle between two vectors is at least the difference of their angles to a reference and
at most their sum, which bounds the cosine; times the norms, and widened against rounding, it bounds the
integer score.  Rows lie in blocks of similar angles, and an anchor is scored only with blocks
whose bounds reach into a score window that it still has room in.

All rows are dealt to parts of bounded size.  A part stays in the memory of its task while all anchors
stream past it, so neither side has to fit on one machine, and a label or a vector that most rows share
is split like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpforest.session import materialize_with_metrics

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between so many percent of its positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90

REFERENCES = 8
#: Reference directions are chosen among about this many rows; they change the work, never the result.
SAMPLE_ROWS = 1_000
#: Two vectors of this norm have a score below 2**53, which a double holds exactly.
LARGEST_NORM = 2.0**26
#: More than the error of a cosine from two stored angles.
ROUNDING = 1e-6
PART_BYTES = 64 << 20
#: Smaller inputs are dealt to every core in parts of at least this many rows.
PART_ROWS = 1024
BLOCK_ROWS = 256
ANCHORS_AT_ONCE = 1024

_INDEX = "row bigint, id bigint, label bigint, norm double, angles array<float>, vector array<int>"


def as_matrix(lists: pa.ListArray, width: int = 0, fill: float = 0.0) -> np.ndarray:
    """Rows of a list column, filled up with ``fill`` to the longest."""
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.full((len(lists), max(width, int(counts.max(initial=0)))), fill)
    out[np.arange(out.shape[1]) < counts[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def angles_to(values: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference direction; a right angle for rows without a direction."""
    width = max(values.shape[1], references.shape[1])
    values, references = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, references))
    cosines = values @ references.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def choose_references(sample: np.ndarray, most: int = REFERENCES) -> np.ndarray:
    """Unit vectors of the sample that lie far from each other, each the farthest from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    chosen, nearest = units[:1], np.full(len(units), -2.0)
    while 0 < len(chosen) < most:
        nearest = np.maximum(nearest, units @ chosen[-1])
        if nearest.min() > 1 - 1e-6:
            break
        chosen = np.vstack([chosen, units[nearest.argmin()]])
    return chosen


@dataclass
class Vectors:
    """Rows of the index as arrays."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    norm: np.ndarray
    angles: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int = 0) -> Vectors:
        plain = {c: table.column(c).to_numpy() for c in ("row", "id", "label", "norm")}
        lists = [table.column(c) for c in ("angles", "vector")]
        angles, values = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in lists)
        return cls(**plain, angles=as_matrix(angles), values=as_matrix(values, width))

    def take(self, at: np.ndarray | slice) -> Vectors:
        return Vectors(*(getattr(self, c)[at] for c in ("row", "id", "label", "norm", "angles", "values")))


class Blocks:
    """Vectors in blocks of one label and similar angles."""

    def __init__(self, vectors: Vectors, size: int = BLOCK_ROWS):
        if vectors.angles.shape[1]:
            nearest, angle = vectors.angles.argmin(axis=1), vectors.angles.min(axis=1)
            vectors = vectors.take(np.lexsort((angle, nearest, vectors.label)))
        self.vectors = vectors
        ends = [0, *(np.nonzero(np.diff(vectors.label))[0] + 1), len(vectors.label)]
        self.begin = np.concatenate([np.arange(a, b, size) for a, b in zip(ends, ends[1:])]).astype(np.int64)
        self.end = np.append(self.begin[1:], len(vectors.label))
        self.label = vectors.label[self.begin]
        self.norms, self.angles = ([np.minimum.reduceat(v, self.begin), np.maximum.reduceat(v, self.begin)]
                                   for v in (vectors.norm, vectors.angles))

    def score_bounds(self, anchors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Integers that the scores of each anchor with each block cannot fall below or exceed."""
        least = np.full((len(anchors.norm), len(self.begin)), -1.0)
        most = np.ones_like(least)
        for k in range(anchors.angles.shape[1]):
            angle, low, high = anchors.angles[:, k, None], self.angles[0][:, k], self.angles[1][:, k]
            apart = np.maximum(np.maximum(low - angle, angle - high), 0)
            short_of_opposite = np.maximum(np.maximum(np.pi - angle - high, angle + low - np.pi), 0)
            most = np.minimum(most, np.cos(apart))
            least = np.maximum(least, -np.cos(short_of_opposite))
        small, large = (n * anchors.norm[:, None] for n in self.norms)
        slack = ROUNDING * large + 1
        return (np.floor(least * np.where(least < 0, large, small) - slack),
                np.ceil(most * np.where(most < 0, small, large) + slack))


def first_in_windows(anchors: Vectors, blocks: Blocks, low: np.ndarray, high: np.ndarray, count: int,
                     same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first ``count`` rows by score, then by id, in every score window of every anchor.

    ``low`` and ``high`` have a row per anchor and a column per window.  Rows have the anchor's label or
    another one; the anchor itself is left out.  Returns anchor, window, place among the rows and score.
    """
    least, last_id = low.copy(), np.full(low.shape, np.iinfo(np.int64).max)
    bound_low, bound_high = blocks.score_bounds(anchors)
    rows, windows = blocks.vectors, low.shape[1]
    found = np.zeros((3, 0), dtype=np.int64)  # window number, place, score
    new: list[np.ndarray] = []

    def settle() -> None:
        """Keep the first rows of each window; full ones ask more of the rows to come."""
        nonlocal found
        found = np.concatenate([found, *new], axis=1)
        new.clear()
        found = found[:, np.lexsort((rows.row[found[1]], rows.id[found[1]], -found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        found, rank = found[:, rank < count], rank[rank < count]
        full = found[:, rank == count - 1]
        least.flat[full[0]], last_id.flat[full[0]] = full[2], rows.id[full[1]]

    for b, (begin, end) in enumerate(zip(blocks.begin, blocks.end)):
        open_ = (bound_high[:, b, None] >= least) & (bound_low[:, b, None] <= high)
        near = np.nonzero(open_.any(axis=1) & ((anchors.label == blocks.label[b]) == same_label))[0]
        if not len(near):
            continue
        scores = anchors.values[near] @ rows.values[begin:end].T
        for w in range(windows):
            a, place = np.nonzero((scores >= least[near, w, None]) & (scores <= high[near, w, None]))
            score, a, place = scores[a, place], near[a], place + begin
            better = ((score > least[a, w]) | (rows.id[place] <= last_id[a, w])) & (rows.row[place] != anchors.row[a])
            new.append(np.array([a * windows + w, place, score], dtype=np.int64)[:, better])
        if sum(n.shape[1] for n in new) > found.shape[1]:
            settle()
    settle()
    return found[0] // windows, found[0] % windows, found[1], found[2]


def index_vectors(vectors: DataFrame, scale: int = SCALE, sample_rows: int = SAMPLE_ROWS) -> tuple[DataFrame, dict]:
    """Store all usable rows of ``id, label, vector`` as integers with norms and angles; also their number and bytes."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
    share = min(1.0, sample_rows / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector")
    references = choose_references(as_matrix(sample.limit(4 * sample_rows).toArrow().column(0).combine_chunks()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = np.floor(scale * as_matrix(lists))
            norms = np.linalg.norm(values, axis=1)
            kept = norms <= LARGEST_NORM
            values, norms, batch = values[kept], norms[kept], batch.filter(pa.array(kept))
            angles = angles_to(values, norms, references).astype(np.float32)
            yield pa.record_batch([batch.column("row"), batch.column("id"), batch.column("label"), pa.array(norms),
                                   pa.array(list(angles), pa.list_(pa.float32())),
                                   pa.array(list(values.astype(np.int32)), pa.list_(pa.int32()))],
                                  ["row", "id", "label", "norm", "angles", "vector"])

    index = usable.withColumn("row", F.monotonically_increasing_id()).mapInArrow(measure, _INDEX)
    return materialize_with_metrics(index, {
        "rows": F.count("*"), "bytes": F.sum(8 * F.size("vector").cast("bigint"))}, "vectors")


def _search(index: DataFrame, anchors: DataFrame, parts: int, count: int, same_label: bool) -> DataFrame:
    """``row, window, id, score``: the first ``count`` rows of all in the windows of each anchor.

    ``anchors`` are rows of the index with ``low, high``, a list of windows each.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, blocks = None, [], None
        for batch in batches:
            key = 2 * batch.column("part").to_numpy() + pc.is_valid(batch.column("low")).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.nonzero(np.diff(key))[0] + 1), len(key)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                own = batch.slice(begin, end - begin)
                if key[begin] // 2 != part:
                    part, held, blocks = key[begin] // 2, [], None
                if key[begin] % 2 == 0:
                    held.append(own)
                    continue
                if held:
                    blocks, held = Blocks(Vectors.of(pa.Table.from_batches(held))), []
                if blocks is None:
                    continue
                width = blocks.vectors.values.shape[1]
                for at in range(0, own.num_rows, ANCHORS_AT_ONCE):
                    some = own.slice(at, ANCHORS_AT_ONCE)
                    asked = Vectors.of(some, width)
                    asked.values = asked.values[:, :width]  # the rest meets only zeros
                    low, high = as_matrix(some.column("low"), fill=np.inf), as_matrix(some.column("high"))
                    a, window, place, score = first_in_windows(asked, blocks, low, high, count, same_label)
                    yield pa.record_batch([pa.array(asked.row[a]), pa.array(window.astype(np.int32)),
                                           pa.array(blocks.vectors.id[place]), pa.array(score)],
                                          ["row", "window", "id", "score"])

    none = F.lit(None).cast("array<double>")
    dealt = index.select("*", none.alias("low"), none.alias("high"), F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
    everywhere = F.expr(f"explode(sequence(0L, {parts - 1}L))").alias("part")
    dealt = dealt.unionByName(anchors.select(*index.columns, "low", "high", everywhere))
    found = (dealt.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", F.col("low").isNotNull())
             .mapInArrow(search, "row bigint, window int, id bigint, score bigint"))
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of every anchor.

    ``anchors`` is a condition on ``id_col``, an integer column like ``label_col``.  A score is the inner product
    of two vectors whose components are multiplied by ``SCALE`` and rounded down.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; for each, the ``negatives`` highest rows of
    other labels follow that score from ``least_percent`` to ``most_percent`` of it.  Equal scores go by id.

    Rows with a null id, label, vector or component, with one that is not finite, or with a norm above
    ``LARGEST_NORM`` (which has no exact score) take no part.  Shorter vectors count as filled up with zeros.
    Repeated rows are rows of their own.  Anchors without positives, and positives without negatives, have no
    rows.  All other columns are ignored.
    """
    index, size = index_vectors(vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias(
        "label"), F.col(vector_col).cast("array<double>").alias("vector")))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-(size["bytes"] or 0) // PART_BYTES), min(2 * cores, size["rows"] // PART_ROWS))
    chosen = index.withColumn(id_col, F.col("id")).where(anchors).select(index.columns)

    everything = [F.array(F.lit(x)).alias(name) for name, x in (("low", -2.0**53), ("high", 2.0**53))]
    best = _search(index, chosen.select("*", *everything), parts, positives, same_label=True)
    best = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    best, _ = materialize_with_metrics(chosen.join(best, "row"), name="positives")

    # Whole scores from least to most percent of the positive one; none where that is negative.
    limits = [F.expr(f"transform(positives, p -> if(p.score < 0, {none}, double({whole} div 100)))").alias(name)
              for name, none, whole in (("low", "double(1)", f"(p.score * {least_percent} + 99)"),
                                        ("high", "double(0)", f"(p.score * {most_percent})"))]
    found = _search(index, best.select(*index.columns, *limits), parts, negatives, same_label=False)
    positive = F.col("positives")[F.col("window")]
    return found.withColumnRenamed("id", "negative").join(best.select("row", "id", "positives"), "row").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
