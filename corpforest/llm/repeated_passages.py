"""Long passages that occur more than once in a corpus, found with a sparse suffix array.

Only suffixes that begin at anchors are kept: word positions whose 8-word hash is the least within some run
of ``SPACING`` positions.  The choice depends on the words alone: the least of the first ``SPACING``
positions of a window of ``MIN_WORDS`` words is an anchor wherever the window occurs, with ``SHARED`` words
of the window to its right.  A passage counts from ``MIN_WORDS`` words on, so it is repeated exactly where all
its windows of that length are.

1. Anchors are counted by a fingerprint of their next ``SHARED`` words; those that occur once are done.
2. The other suffixes are sorted by the words that follow.  Each is compared with its neighbours of the same
   fingerprint and extended left and right, which tells the windows that both places hold.
3. A fingerprint with more than ``COMMON`` places, such as a licence text, would have too many neighbours.
   Its windows are counted by their hash instead, which combines map-side and is as exact.
4. The words of a document's repeated windows are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.bit_table import bit_table, may_hold
from corpforest.llm.words import SPACE_SEPARATED, Words, as_lists, ngrams, slices, split_words
from corpforest.session import materialize, release

MIN_WORDS = 50
ANCHOR_WORDS = 8
SPACING = 24
SHARED = MIN_WORDS - SPACING + 1
#: Words on each side of the shared ones that decide which windows two places have in common.
CONTEXT = MIN_WORDS - SHARED
#: Suffixes of fingerprints with up to so many places are compared with all their neighbours.
COMMON = 32
#: Stands for a place with the window number ``stay`` of ``merge_windows``.
PLACE = MIN_WORDS + 1


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = choose(values[:-step], values[step:])
        have += step
    return values


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions of anchors with ``SHARED`` words left in their text, their fingerprints, and their windows.

    The third value tells for each anchor and number of words whether the window that begins so many words
    before it is its own: one whose least position it is.
    """
    keys = ngrams(words.hash, ANCHOR_WORDS)
    if len(keys) < 2 * SPACING:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, SPACING), bool)
    least = _sliding(keys, SPACING, np.minimum)
    reach = np.concatenate([np.zeros(SPACING - 1, np.uint64), least, np.zeros(SPACING - 1, np.uint64)])
    at = np.nonzero(_sliding(reach, SPACING, np.maximum) == keys)[0]
    text = np.searchsorted(words.first, at, "right") - 1
    whole = at + SHARED <= words.first[text + 1]
    at, text = at[whole], text[whole]
    begin = at[:, None] - np.arange(SPACING)
    own = (begin >= words.first[text][:, None]) & (begin + MIN_WORDS <= words.first[text + 1][:, None])
    own &= least[np.clip(begin, 0, len(least) - 1)] == keys[at][:, None]
    return at, ngrams(words.hash, SHARED)[at], own


def _padded(texts: pa.Array) -> Words:
    """Words of the texts, with room behind the last so that its anchors are found too."""
    filler = " ".join(str(i) for i in range(2 * MIN_WORDS + 2 * SPACING))
    return split_words(pa.concat_arrays([texts, pa.array([filler], texts.type)]), SPACE_SEPARATED)


def _repeated_fingerprints(docs: DataFrame) -> DataFrame:
    """``fingerprint, n`` of all anchors that occur more than once."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _padded(part.column("text"))
                at, prints, own = anchors(words)
                inside = (at < words.first[part.num_rows]) & own.any(axis=1)
                prints, n = np.unique(prints[inside], return_counts=True)
                yield pa.record_batch([pa.array(prints.view(np.int64)), pa.array(n)], ["fingerprint", "n"])

    found = docs.select("text").mapInArrow(scan, "fingerprint bigint, n bigint")
    return materialize(found.groupBy("fingerprint").agg(F.sum("n").alias("n")).where("n > 1"), "fingerprints")


def _binary_rows(values: np.ndarray) -> pa.Array:
    """A binary column with one entry for each row of a matrix."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (values.shape[1] * values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(values), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def _suffixes(docs: DataFrame, repeated: np.ndarray, common: np.ndarray) -> DataFrame:
    """``fingerprint, after, before, own, key, position`` of anchors that may be repeated but aren't common.

    ``after`` and ``before`` hold a 32-bit number for each word next to the shared ones, 0 outside the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((repeated, common))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = np.arange(CONTEXT)
        for batch in batches:
            for part in slices(batch, "text"):
                words = _padded(part.column("text"))
                at, prints, own = anchors(words)
                held = may_hold(shared.value[0], prints) & ~may_hold(shared.value[1], prints) & own.any(axis=1)
                held &= at < words.first[part.num_rows]
                at, prints, own = at[held], prints[held], own[held]
                doc = np.searchsorted(words.first, at, "right") - 1
                number = (words.hash >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                right, left = at[:, None] + SHARED + step, at[:, None] - 1 - step
                after = np.where(right < words.first[doc + 1][:, None], number[np.minimum(right, len(number) - 1)], 0)
                before = np.where(left >= words.first[doc][:, None], number[np.maximum(left, 0)], 0)
                yield pa.record_batch([
                    pa.array(prints.view(np.int64)), _binary_rows(after.astype(">u4")), _binary_rows(before.astype(">u4")),
                    pa.array(own @ (1 << np.arange(SPACING))), part.column("key").take(pa.array(doc)),
                    pa.array((at - words.first[doc]).astype(np.int32))],
                    ["fingerprint", "after", "before", "own", "key", "position"])

    return docs.select("key", "text").mapInArrow(
        scan, "fingerprint bigint, after binary, before binary, own bigint, key bigint, position int")


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two rows of context share; the end of a text ends the match."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), a.shape[1], np.argmin(same, axis=1))


def compare_neighbours(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every repeated window of whole groups of suffixes, sorted by fingerprint.

    The least key keeps a window where it has it first.
    """
    prints, key, position, own = (rows.column(c).to_numpy() for c in ("fingerprint", "key", "position", "own"))
    after, before = (np.frombuffer(b"".join(rows.column(c).to_pylist()), ">u4").reshape(-1, CONTEXT).astype(np.uint32)
                     for c in ("after", "before"))
    offset = np.arange(SPACING)
    repeated = np.zeros((len(prints), SPACING), dtype=bool)
    keeper = np.repeat(key[:, None], SPACING, axis=1)
    earliest = np.repeat(position[:, None], SPACING, axis=1)
    step = 1
    while len(one := np.nonzero(prints[step:] == prints[:-step])[0]):
        two = one + step
        right, left = SHARED + _agreeing(after[one], after[two]), _agreeing(before[one], before[two])
        both = (offset <= left[:, None]) & (MIN_WORDS - offset <= right[:, None])
        both &= ((key[one] != key[two]) | (position[one] != position[two]))[:, None]  # a repeated row is one document
        inside = both & (key[one] == key[two])[:, None]
        for a, b in ((one, two), (two, one)):
            repeated[a] |= both
            keeper[a] = np.where(both, np.minimum(keeper[a], key[b][:, None]), keeper[a])
            earliest[a] = np.where(inside, np.minimum(earliest[a], position[b][:, None]), earliest[a])
        step += 1
    repeated &= (own[:, None] >> offset) & 1 == 1
    row, x = np.nonzero(repeated)
    # Where a window overlaps its own first place, as in a word said over and over, the overlap stays.
    overlap = np.maximum(earliest[row, x] + MIN_WORDS - position[row], 0)
    stay = np.where(keeper[row, x] == key[row], overlap, 0)
    return row, (position[row] - x).astype(np.int64) * PLACE + stay


def _compared(suffixes: DataFrame) -> DataFrame:
    """``key, places`` of the windows that suffixes share with their neighbours."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def places(rows: pa.Table) -> pa.RecordBatch:
            row, place = compare_neighbours(rows)
            some, first = np.unique(row, return_index=True)
            return pa.record_batch([rows.column("key").combine_chunks().take(pa.array(some)),
                                    as_lists(place, np.append(first, len(place)), pa.int64())], ["key", "places"])

        for batch in batches:
            if not batch.num_rows:
                continue
            prints = batch.column("fingerprint").to_numpy()
            last = int(np.searchsorted(prints, prints[-1]))  # the last group may go on in the next batch
            if last or (held and held[-1].column("fingerprint")[-1].as_py() != prints[0]):
                yield places(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield places(pa.Table.from_batches(held))

    order = suffixes.repartition("fingerprint").sortWithinPartitions("fingerprint", "after")
    return order.mapInArrow(compare, "key bigint, places array<bigint>")


def candidate_windows(words: Words, n_texts: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, text and hash of the windows in the first ``n_texts`` texts whose anchor the table may hold."""
    at, prints, own = anchors(words)
    held = may_hold(table, prints) & (at < words.first[n_texts])
    begin = np.unique((at[held, None] - np.arange(SPACING))[own[held]])
    return begin, np.searchsorted(words.first, begin, "right") - 1, ngrams(words.hash, MIN_WORDS)[begin]


def _windows(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``window, key, position, earliest``: windows that may be repeated.

    ``earliest`` is where the same window begins for the first time in the document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _padded(part.column("text"))
                begin, text, window = candidate_windows(words, part.num_rows, shared.value)
                order = np.lexsort((window, text))  # stable, so equal windows of a text stay in order
                begin, text, window = begin[order], text[order], window[order]
                new = np.ones(len(begin), dtype=bool)
                new[1:] = (window[1:] != window[:-1]) | (text[1:] != text[:-1])
                position = begin - words.first[text]
                earliest = position[new][np.cumsum(new) - 1]
                yield pa.record_batch([
                    pa.array(window.view(np.int64)), part.column("key").take(pa.array(text)),
                    pa.array(position.astype(np.int32)), pa.array(earliest.astype(np.int32))],
                    ["window", "key", "position", "earliest"])

    return docs.select("key", "text").mapInArrow(scan, "window bigint, key bigint, position int, earliest int")


def merge_windows(begin: np.ndarray, stay: np.ndarray) -> list[tuple[int, int, bool]]:
    """Spans ``(start, end, stays)`` of the words in a text's repeated windows.

    The first ``stay`` words of each window need not be cut for it; a word stays if no window cuts it.
    """
    low = int(begin.min())
    held, cut = np.zeros((2, int(begin.max()) - low + MIN_WORDS + 1), dtype=np.int64)
    for change, start in ((held, begin), (cut, begin + stay)):
        np.add.at(change, start - low, 1)
        np.add.at(change, begin - low + MIN_WORDS, -1)
    state = (np.cumsum(held) > 0).astype(np.int8) + (np.cumsum(cut) > 0)  # 0 outside, 1 stays, 2 goes
    edges = np.concatenate([[0], np.nonzero(np.diff(state))[0] + 1])
    return [(a + low, b + low, kind == 1)
            for a, b, kind in zip(edges.tolist(), edges[1:].tolist(), state[edges].tolist()) if kind]


def _merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, spans = [], []
        for i, places in enumerate(batch.column("places")):
            begin, stay = np.divmod(places.values.to_numpy(), PLACE)
            own = merge_windows(begin, stay)
            at += [i] * len(own)
            spans += own
        start, end, first = zip(*spans) if spans else ((), (), ())
        yield pa.record_batch([batch.column("key").take(pa.array(at, pa.int64())), pa.array(start, pa.int32()),
                               pa.array(end, pa.int32()), pa.array(first, pa.bool_())],
                              ["key", "start", "end", "is_first"])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))


def _counted(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``key, places`` of the repeated windows of common fingerprints."""
    windows = _windows(docs, common)
    again = F.col("position") > F.col("earliest")
    repeated = materialize(
        windows.groupBy("window").agg(F.min("key").alias("keeper"), F.max("key").alias("last"), F.max(again).alias("again"))
        .where("keeper != last or again").select("window", "keeper"), "repeated_windows")
    overlap = F.greatest(F.col("earliest") + MIN_WORDS - F.col("position"), F.lit(0))
    stay = F.when(F.col("key") == F.col("keeper"), overlap).otherwise(0)
    return windows.join(repeated, "window").select(
        "key", F.array(F.col("position").cast("bigint") * PLACE + stay).alias("places"))


def _spans(docs: DataFrame) -> DataFrame:
    """``key, start, end, is_first``.

    The least document keeps a window where it has it first.  Each word that is cut is thus held by a
    lesser place, and the least of all places of a word is never cut.
    """
    prints = _repeated_fingerprints(docs)
    repeated, common = (bit_table(prints.where(some), "fingerprint") for some in (f"n <= {COMMON}", f"n > {COMMON}"))
    release(prints)
    places = [_compared(_suffixes(docs, repeated, common))]
    if common.any():
        places.append(_counted(docs, common))
    return reduce(DataFrame.unionByName, places).groupBy("key").agg(
        F.flatten(F.collect_list("places")).alias("places")).mapInArrow(
        _merge_rows, "key bigint, start int, end int, is_first boolean")


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, start, end, is_first``: word spans (end exclusive) that occur elsewhere in the corpus too.

    Words are split at white space and A-Z is lower-cased.  A passage of ``MIN_WORDS`` words or
    more is found wherever it occurs, also twice in one document; ``is_first`` marks the words that
    stay when the others are cut.  Rows with equal id and text count as one document, also if the id is
    null.  Texts that are null, empty or shorter have no passages; very long ones are searched as a whole.
    """
    keyed = _keyed(docs, id_col, text_col)
    ids = keyed.select("key", "id").dropDuplicates(["key"])
    return _spans(keyed).join(ids, "key").select(F.col("id").alias(id_col), "start", "end", "is_first")


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage left in one place only; all rows and columns are kept."""
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    cuts = _spans(_keyed(docs, id_col, text_col)).where("not is_first").groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text"), batch.column("cuts").to_pylist()
            out = []
            for i, own in enumerate(spans):
                text = texts[i].as_py()
                if own:
                    words = split_words(texts.slice(i, 1), SPACE_SEPARATED)
                    data, kept, done = words.data.tobytes(), [], 0
                    for s in sorted(own, key=lambda s: s["start"]):
                        kept.append(data[done:max(done, words.start[s["start"]])])
                        done = max(done, int(words.end[s["end"] - 1]))
                    text = b"".join([*kept, data[done:]]).decode()
                out.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, texts.type)], ["row", "text"])

    others = [c for c in docs.columns if c != text_col]
    row = docs.select(key.alias("key"), F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    row = row.join(cuts, "key", "left")
    done = row.select("row", "text", "cuts").mapInArrow(cut, f"row {row.schema['row'].dataType.simpleString()}, "
                                                             "text string")
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                         for c in docs.columns))
