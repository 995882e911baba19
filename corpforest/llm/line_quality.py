"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own features and those of the lines around it, together with the
labels next to it, give the probability that it is good (forward-backward marginals); weighted by the
lines' lengths these add up to the quality of a document.  Training starts from the document labels
and then lets single lines of bad documents change sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpforest.llm.labelled import SAMPLE_ROWS, labelled_sample
from corpforest.llm.words import SPACE_SEPARATED, slices, split_words

#: Training documents are cut into chains of at most so many lines.
CHAIN_LINES = 64
STEPS = 120
ROUNDS = 2

_LINE = np.ones(256, dtype=bool)
_LINE[ord("\n")] = False


def _bytes_where(low: int, high: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[low:high + 1] = True
    return table


_CAPITALS, _SMALL, _DIGITS = _bytes_where(65, 90), _bytes_where(97, 122), _bytes_where(48, 57)
_MARKS = _bytes_where(33, 47) | _bytes_where(58, 64) | _bytes_where(91, 96) | _bytes_where(123, 126)
_MARKS[[ord(c) for c in ".,;:'\"-()"]] = False
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?:"]] = True


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that holds a word, the lines' lengths in bytes, and where each text's begin.

    All features lie between 0 and 1; the first is 1.  The second and third blocks of columns are
    those of the line before and after, 0 at the ends of a text.
    """
    words = split_words(texts, SPACE_SEPARATED, lower=False)
    lines = split_words(texts, _LINE, lower=False)
    low, high = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    full = high > low
    first = np.concatenate([[0], np.cumsum(full)])[lines.first]
    start, end, low, high, keys = (x[full] for x in (lines.start, lines.end, low, high, lines.hash))
    size, count = end - start, high - low

    def share(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[lines.data], dtype=np.int64)])
        return (total[end] - total[start]) / size

    again = np.concatenate([[0, 0], np.cumsum(words.hash[1:] == words.hash[:-1])])[:len(words.hash) + 1]
    repeated = (again[high] - again[np.minimum(low + 1, high)]) / count
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((np.arange(len(keys)), keys, doc))
    seen = np.zeros(len(keys))
    seen[order[1:]] = (keys[order][1:] == keys[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    own = np.column_stack([
        np.minimum(4 * share(_CAPITALS), 1), np.minimum(8 * share(_MARKS), 1), np.minimum(5 * share(_DIGITS), 1),
        share(_SMALL), np.minimum(2 * repeated, 1), seen, np.minimum(np.log1p(count) / 6, 1),
        np.minimum(size / count / 20, 1), _ENDS[lines.data[end - 1]], count < 4]) if len(size) else np.zeros((0, 10))
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = doc[1:] == doc[:-1]
    before[1:][inner] = own[:-1][inner]
    after[:-1][inner] = own[1:][inner]
    return np.column_stack([np.ones(len(own)), own, before, after]), size, first


@dataclass
class LineField:
    """Weights for a line being good, and for equal or unequal labels next to each other."""

    weights: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, and summed probabilities of neighbouring labels.

        Runs over line numbers, for all texts that have such a line at once.
        """
        good = np.exp(np.clip(features @ self.weights, -30, 30))
        local = np.column_stack([np.ones(len(good)), good])
        local /= local.sum(axis=1, keepdims=True)
        step, counts = np.exp(self.transition), np.diff(first)
        order = np.argsort(-counts, kind="stable")
        begins, counts = first[:-1][order], counts[order]
        alive = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), "right")
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(alive):
            at = begins[:n] + t
            forward[at] = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(alive) - 1, 0, -1):
            at = begins[:alive[t]] + t
            ahead = local[at] * backward[at]
            joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = ahead @ step.T
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def quality(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines of each text; 0 for a text without words."""
        good, _ = self.marginals(features, first)
        total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[first])
        return np.clip(total(good * size) / np.maximum(total(size), 1), 0, 1)

    def probability(self, quality: np.ndarray) -> np.ndarray:
        """The quality as the probability of a good label."""
        return 1 / (1 + np.exp(-(self.slope * quality + self.shift)))


def fit_field(texts: list[str | None], labels: np.ndarray) -> LineField:
    """Fit the field to documents labelled good (1) or bad (0), by gradient ascent with momentum."""
    features, size, first = line_features(pa.array(texts, pa.string()))
    document = np.repeat(labels.astype(float), np.diff(first))
    cuts = [np.arange(a, b, CHAIN_LINES) for a, b in zip(first[:-1], first[1:])]
    chains = np.append(np.concatenate([*cuts, np.zeros(0, np.int64)]), first[-1]).astype(np.int64)
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    inner = np.ones(max(len(document) - 1, 0), dtype=bool)
    inner[chains[1:-1] - 1] = False
    target = document
    for _ in range(ROUNDS if len(document) else 0):
        label = (target > 0.5).astype(int)
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (label[:-1][inner], label[1:][inner]), 1)
        speed_w, speed_t = np.zeros_like(field.weights), np.zeros((2, 2))
        for _ in range(STEPS):
            good, expected = field.marginals(features, chains)
            speed_w = 0.9 * speed_w + features.T @ (label - good) / len(label) - 1e-4 * field.weights
            speed_t = 0.9 * speed_t + (pairs - expected) / len(label) - 1e-3 * field.transition
            field.weights = field.weights + 1.0 * speed_w
            field.transition = field.transition + 0.5 * speed_t
        good, _ = field.marginals(features, chains)
        target = np.where(document > 0.5, 1.0, good > 0.8)
    quality = field.quality(features, size, first)
    for _ in range(500):  # logistic curve from quality to label, by Newton steps with a small prior
        p = field.probability(quality)
        x = np.column_stack([quality, np.ones(len(quality))])
        slope = x.T @ (labels - p) - 0.01 * np.array([field.slope, field.shift])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        change = np.clip(np.linalg.solve(curve, slope), -2, 2)
        field.slope, field.shift = field.slope + change[0], field.shift + change[1]
        if np.abs(change).max() < 1e-6:
            break
    return field


def score_line_quality(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
                       text_col: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id_col, quality, score`` for every row of ``docs``.

    ``quality`` is the length-weighted share of good lines and ``score`` the probability of a good
    label.  The field is fitted on about ``sample_rows`` labelled rows that meet ``usable``, a condition on
    the id, and then sent to every task.  Null, empty and blank texts have quality 0.
    """
    sample = labelled_sample(docs, labels, label, usable, id_col, text_col, sample_rows)
    field = docs.sparkSession.sparkContext.broadcast(_fit_on_one_task(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                quality = field.value.quality(*line_features(part.column("text")))
                yield pa.record_batch([part.column("id"), pa.array(quality), pa.array(field.value.probability(quality))],
                                      ["id", "quality", "score"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {id_type}, quality double, score double").withColumnRenamed("id", id_col)


def _fit_on_one_task(sample: DataFrame) -> LineField:
    """Fit on the bounded sample in a single task, and bring only the weights to the driver."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["id"], r["text"], r["label"]) for batch in batches for r in batch.to_pylist()),
                      key=lambda r: (str(r[0]), r[1] or ""))
        field = fit_field([r[1] for r in rows], np.array([r[2] for r in rows]))
        yield pa.record_batch([pa.array([field.weights.tolist()]), pa.array([field.transition.ravel().tolist()]),
                               pa.array([float(field.slope)]), pa.array([float(field.shift)])],
                              ["weights", "transition", "slope", "shift"])

    row = sample.repartition(1).mapInArrow(
        fit, "weights array<double>, transition array<double>, slope double, shift double").first()
    if row is None:
        return fit_field([], np.zeros(0))
    return LineField(np.array(row.weights), np.array(row.transition).reshape(2, 2), row.slope, row["shift"])
