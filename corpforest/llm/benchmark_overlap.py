"""Find passages of benchmark items in training documents with a positional inverted index.

1. Every document's postings -- (term, position) of each word that some benchmark item
   uses -- are stored in the shared folder.  The index is split by document, so hot terms
   and long lists never meet in one task and no posting crosses the network.
2. For every window of consecutive item words, the posting lists are intersected starting
   at the window's rarest term: its positions minus its offset in the window give candidate
   starts, which each further term, by rising frequency, must confirm.

The benchmark is the query set: it is taken in blocks of bounded size, each small enough to
send to every task, and all blocks together are matched with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpforest.llm.words import ALPHANUMERIC, as_lists, slices, split_words
from corpforest.session import materialize

WINDOW_WORDS = 10
#: Terms of a window all within so many words of its rarest term make a proximity match.
NEAR_WORDS = 15
BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Distinct word windows of benchmark items; ``terms[w, k]`` is the k-th term of window ``w`` or -1."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: list[list[object]]

    @classmethod
    def of(cls, items: list[object], texts: list[str | None], size: int) -> Windows:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        vocabulary, term = np.unique(words.hash, return_inverse=True)
        found: dict[tuple[int, ...], list[object]] = {}
        for item, low, high in zip(items, words.first[:-1], words.first[1:]):
            own = term[low:high].tolist()
            for k in range(max(len(own) - size, 0) + 1 if own else 0):
                found.setdefault(tuple(own[k:k + size]), []).append(item)
        terms = np.full((len(found), size), -1, dtype=np.int64)
        for w, window in enumerate(found):
            terms[w, :len(window)] = window
        return cls(vocabulary, terms, (terms >= 0).sum(axis=1), list(found.values()))


class _TermLookup:
    """Numbers of words in a sorted vocabulary; a bit table turns most other words away first."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[vocabulary >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.nonzero(self.maybe[hashes >> np.uint64(44)])[0]
        wanted = hashes[at]
        term = np.minimum(np.searchsorted(self.vocabulary, wanted), len(self.vocabulary) - 1)
        right = self.vocabulary[term] == wanted
        return at[right], term[right]


def build_index(docs: DataFrame, vocabulary: np.ndarray, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Store the postings of every document for the words of ``vocabulary``.

    One row per document: ``row`` (its number in the scan), ``id, n_words, terms,
    positions``, sorted by term and position.  Each task adds a row with a null ``n_words``
    that holds how many postings it made of each term.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, names = _TermLookup(shared.value), ["row", "id", "n_words", "terms", "positions"]
        made, kind = np.zeros(len(shared.value), dtype=np.int64), None
        for batch in batches:
            kind = batch.column("id").type
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC)
                at, term = lookup(words.hash)
                doc = np.searchsorted(words.first, at, "right") - 1
                order = np.argsort(doc * len(made) + term, kind="stable")
                made += np.bincount(term, minlength=len(made))
                ends = np.searchsorted(doc, np.arange(part.num_rows + 1))
                yield pa.record_batch([part.column("row"), part.column("id"), pa.array(words.counts, pa.int64()),
                                       as_lists(term[order].astype(np.int32), ends, pa.int32()),
                                       as_lists((at - words.first[doc])[order].astype(np.int32), ends, pa.int32())],
                                      names)
        if made.any():
            terms = np.nonzero(made)[0]
            ends = np.array([0, len(terms)])
            yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, kind), pa.nulls(1, pa.int64()),
                                   as_lists(terms.astype(np.int32), ends, pa.int32()),
                                   as_lists(np.minimum(made[terms], 2**31 - 1).astype(np.int32), ends, pa.int32())],
                                  names)

    return materialize(docs.mapInArrow(index, f"row bigint, id {id_type}, n_words bigint, terms array<int>, "
                                              "positions array<int>"), "postings")


def _term_counts(index: DataFrame, terms: int) -> np.ndarray:
    """Postings of each term; as many numbers as the vocabulary of one block has words."""
    counts = np.zeros(terms, dtype=np.int64)
    rows = (index.where("n_words is null").select(F.explode(F.arrays_zip("terms", "positions")).alias("t"))
            .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.positions").alias("n")).collect())
    for r in rows:
        counts[r.term] = r.n
    return counts


class _Matcher:
    """Intersects the posting lists of a batch of documents for every window."""

    def __init__(self, windows: Windows, counts: np.ndarray):
        self.windows = windows
        common = np.where(windows.terms >= 0, counts[windows.terms], np.iinfo(np.int64).max)
        self.order = np.argsort(common, axis=1, kind="stable")  # offsets from the rarest term on
        rarest = windows.terms[np.arange(len(self.order)), self.order[:, 0]]
        self.by_rarest = np.argsort(rarest, kind="stable")
        self.begin = np.searchsorted(rarest[self.by_rarest], np.arange(len(counts) + 1))

    def _starts(self, doc, term, position):
        """Every posting of a rarest term with every window that begins its search there."""
        n = (self.begin[1:] - self.begin[:-1])[term]
        at = np.repeat(np.arange(len(term)), n)
        turn = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        window = self.by_rarest[self.begin[term[at]] + turn]
        return doc[at], position[at], window

    def __call__(self, doc, term, position, near: int):
        """(document, start, window) of phrase matches, (document, window) of proximity matches."""
        span = int(position.max(initial=0)) + 2 * near + len(self.order[0]) + 2
        slot = lambda d, t, p: (d * len(self.begin) + t) * span + p + near
        keys = slot(doc, term, position)
        d, p, w = self._starts(doc, term, position)
        start = p - self.order[w, 0]
        exact = start >= 0
        close = np.ones(len(d), dtype=bool)
        for k in range(1, self.order.shape[1]):
            offset = self.order[w, k]
            wanted = self.windows.terms[w, offset]
            there = wanted >= 0
            for kept, low, high in ((exact, start + offset, start + offset), (close, p - near, p + near)):
                test = np.nonzero(kept & there)[0]
                low_key, high_key = slot(d[test], wanted[test], low[test]), slot(d[test], wanted[test], high[test])
                found = np.minimum(np.searchsorted(keys, low_key), len(keys) - 1)
                kept[test] = (keys[found] >= low_key) & (keys[found] <= high_key)
            live = exact | close
            if not live.all():
                d, p, w, start, exact, close = (x[live] for x in (d, p, w, start, exact, close))
        return (d[exact], start[exact], w[exact]), (d[close], w[close])


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and a <= spans[-1]["end"]:
            spans[-1]["end"] = max(b, spans[-1]["end"])
        else:
            spans.append({"start": a, "end": b})
    return spans


def _match_block(docs: DataFrame, block: DataFrame, id_col: str, text_col: str, size: int, near: int) -> DataFrame:
    rows = block.collect()
    windows = Windows.of([r.item for r in rows], [r.text for r in rows], size)
    index = build_index(docs, windows.vocabulary, id_col, text_col)
    counts = _term_counts(index, len(windows.vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(_Matcher(windows, counts) if len(windows.items) else None)
    id_type = index.schema["id"].dataType.simpleString()
    item_type = block.schema["item"].dataType.simpleString()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                n = batch.num_rows
                items, spans, close = [[] for _ in range(n)], [[] for _ in range(n)], [[] for _ in range(n)]
                lists = batch.column("terms")
                term = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                if len(term):
                    position = batch.column("positions").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                    doc = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
                    (d, start, w), (near_d, near_w) = matcher(doc, term, position, near)
                    order = np.argsort(d, kind="stable")
                    d, start, w = d[order], start[order], w[order]
                    for i in np.unique(d):
                        own = slice(*np.searchsorted(d, [i, i + 1]))
                        spans[i] = _merge(start[own], start[own] + matcher.windows.lengths[w[own]])
                        items[i] = list({x for k in np.unique(w[own]) for x in matcher.windows.items[k] if x is not None})
                    for i, k in set(zip(near_d.tolist(), near_w.tolist())):
                        close[i] += [x for x in matcher.windows.items[k] if x is not None]
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row"), "id": batch.column("id"), "n_words": batch.column("n_words"),
                    "items": items, "spans": spans, "near_items": [list(set(x)) for x in close]}, schema=pa.schema([
                        ("row", pa.int64()), ("id", batch.column("id").type), ("n_words", pa.int64()),
                        ("items", pa.list_(item_kind)),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("near_items", pa.list_(item_kind))]))

    item_kind = pa.string() if item_type == "string" else pa.int64()
    return index.where("n_words is not null").mapInArrow(
        match, f"row bigint, id {id_type}, n_words bigint, items array<{item_type}>, "
               f"spans array<struct<start:bigint,end:bigint>>, near_items array<{item_type}>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", size: int = WINDOW_WORDS, near: int = NEAR_WORDS,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The benchmark items found in each document, and where.

    One row per row of ``docs``: ``id_col, n_words, items`` (with an exact window of
    ``size`` words, or of all its words if it has fewer), ``spans`` (word ranges that
    exact windows cover, end exclusive) and ``near_items`` (all words of a window within
    ``near`` words of its rarest, in any order; exact matches included).  Null or empty texts
    have no words and no matches; items without words match nothing, and those with a null id
    count for the spans only.  Ids of items are text or 64-bit numbers.
    """
    item = F.col(item_col) if dict(benchmark.dtypes)[item_col] == "string" else F.col(item_col).cast("bigint")
    items = benchmark.select(item.alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = [_match_block(docs, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k),
                          id_col, text_col, size, near) for k in range(blocks)]
    result = found[0]
    if blocks > 1:
        for more in found[1:]:
            result = result.unionByName(more)
        gathered = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        result = result.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                           gathered("items"), gathered("spans"), gathered("near_items"))
    return result.drop("row").withColumnRenamed("id", id_col)


def count_item_words(text: str) -> Column:
    """Number of words in a text column, split as for matching."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def covered_words(spans: str) -> Column:
    """How many words lie in at least one of the ranges of an array column."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda done, s: F.struct((done.n + F.greatest(s.end - F.greatest(s.start, done.upto), F.lit(0))).alias("n"),
                                 F.greatest(done.upto, s.end).alias("upto")),
        lambda done: done.n)
