"""Packing documents into training sequences in their given order.

The token stream of consecutive documents is cut into windows of at most ``limit``
tokens.  Cuts may fall at document ends, sentence ends and, inside overlong sentences,
at fixed steps.  Dynamic programming picks the cuts with the least total of padding and
truncation penalties: with ``cost[i] = penalty[i] + limit - at[i] + min(cost[j] + at[j])``
over the cuts ``j`` less than a window before ``i``, a monotone queue gives each minimum in
constant time.  A second queue lets two windows share one cut inside a sentence where that
saves more padding than it costs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.tokenizer import encode, load_encoding, vocabulary_path

SEQUENCE_TOKENS = 1024
DOCUMENT_END = 0
#: Penalties, in tokens of padding, for cutting a document after a sentence and inside one.
AFTER_SENTENCE = 1
INSIDE_SENTENCE = 8
#: Sentences longer than this many steps may be cut at every step.
STEP = 64
CHUNK_TOKENS = 1 << 20
#: Sequence numbers of one partition start at its number times this.
PARTITION_SEQUENCES = 1 << 40


def choose_cuts(at: np.ndarray, penalty: np.ndarray, limit: int,
                inside: int = INSIDE_SENTENCE) -> list[int]:
    """Window ends that cut ``0:at[-1]`` at the least padding plus penalties.

    ``at`` holds the allowed cuts in rising order, the end included, with gaps of at most
    ``limit``.  Returned ends are rising and at most ``limit`` apart; besides members of
    ``at`` they may hold cuts a full window after one, each at the price ``inside``.
    """
    position, price = [0, *at.tolist()], [0, *penalty.tolist()]
    key, origin = [0] * len(position), [0] * len(position)
    near, far = deque([0]), deque()
    waiting = 0
    for i in range(1, len(position)):
        p = position[i]
        while position[near[0]] < p - limit:
            near.popleft()
        while position[waiting] < p - limit:
            k = key[waiting]
            while far and key[far[-1]] >= k:
                far.pop()
            far.append(waiting)
            waiting += 1
        while far and position[far[0]] < p - 2 * limit:
            far.popleft()
        j = near[0]
        best = key[j]
        if far and key[far[0]] + limit + inside < best:
            j = far[0]
            best = key[j] + limit + inside
        k = key[i] = best + limit + price[i]  # cost + position
        origin[i] = j
        while near and key[near[-1]] >= k:
            near.pop()
        near.append(i)
    ends, i = [], len(position) - 1
    while i:
        ends.append(position[i])
        if position[i] - position[origin[i]] > limit:
            ends.append(position[origin[i]] + limit)
        i = origin[i]
    return ends[::-1]


def unpadded_lengths(tokens: int) -> list[int]:
    """Powers of two that add up to ``tokens``; sequences of such lengths need no padding."""
    return [1 << b for b in range(tokens.bit_length() - 1, -1, -1) if tokens >> b & 1]


def _allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray,
                  limit: int) -> tuple[np.ndarray, np.ndarray]:
    step = min(STEP, limit)
    price = np.full(len(ids) + 1, -1, dtype=np.int64)
    price[1:][sentence_end[ids]] = AFTER_SENTENCE
    price[doc_ends] = DOCUMENT_END
    price[len(ids)] = DOCUMENT_END
    at = np.nonzero(price >= 0)[0]
    before = np.concatenate([[0], at[:-1]])
    gaps = at - before
    long = gaps > min(2 * step, limit)
    if long.any():
        extra = np.concatenate([np.arange(a + step, b, step) for a, b in zip(before[long], at[long])])
        price[extra] = INSIDE_SENTENCE
        at = np.nonzero(price >= 0)[0]
    at = at[at > 0]
    return at, price[at]


def pack_in_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer_dir: str | None = None, limit: int = SEQUENCE_TOKENS,
                  separator: int = 0) -> DataFrame:
    """Pieces of documents, each a run of token ids that lies in one sequence.

    A document is the ids of its whole text followed by ``separator``; a null or empty
    text is the separator alone.  Columns: ``id_col, start`` (ids of the document before
    the piece), ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset``.  Sequences hold at most ``limit`` ids (a power of two).  Documents
    keep their order within a partition, rows with equal ids are packed each on their own,
    and the last ids of a partition go to sequences of power-of-two lengths instead of a
    padded one.  The result depends on how the input is partitioned, never on timing.
    """
    vocabulary = vocabulary_path(tokenizer_dir)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        sentence_end = np.zeros(encoding.n_vocab, dtype=bool)
        for i in range(encoding.n_vocab):
            try:
                token = encoding.decode_single_token_bytes(i)
            except KeyError:
                continue
            sentence_end[i] = token.strip().endswith((b".", b"!", b"?")) or b"\n" in token
        sequence = TaskContext.get().partitionId() * PARTITION_SEQUENCES
        held: list[tuple[object, int, np.ndarray, int]] = []  # id, start, ids, tokens of the document

        def cut(last: bool) -> pa.RecordBatch:
            """Pack what is held; unless it is the last, the final window waits for more."""
            nonlocal sequence, held
            ids = np.concatenate([h[2] for h in held])
            doc_ends = np.cumsum([len(h[2]) for h in held])
            ends = choose_cuts(*_allowed_cuts(ids, doc_ends, sentence_end, limit), limit)
            tail = ends[-2] if len(ends) > 1 else 0
            ends = ends[:-1]
            if last:
                ends += (tail + np.cumsum(unpadded_lengths(len(ids) - tail))).tolist()
            begins = np.array([0, *ends], dtype=np.int64)
            doc_begins = np.concatenate([[0], doc_ends[:-1]])
            edges = np.union1d(begins, doc_ends[doc_ends < begins[-1]])
            low, high = edges[:-1], edges[1:]
            doc = np.searchsorted(doc_ends, low, "right")
            window = np.searchsorted(begins, low, "right") - 1
            packed = ids.astype("<u4", copy=False)
            out = pa.record_batch([
                pa.array([held[d][0] for d in doc], id_type),
                pa.array(low - doc_begins[doc] + np.array([held[d][1] for d in doc], dtype=np.int64), pa.int64()),
                pa.array(high - low, pa.int64()),
                pa.array([packed[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                pa.array([held[d][3] for d in doc], pa.int64()),
                pa.array(sequence + window, pa.int64()),
                pa.array(low - begins[window], pa.int64()),
            ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(begins) - 1
            rest, done = [], begins[-1]
            for (i, start, x, n), begin, end in zip(held, doc_begins, doc_ends):
                if end > done:
                    skip = max(done - begin, 0)
                    rest.append((i, start + skip, x[skip:].copy(), n))
            held = rest
            return out

        id_type, size = None, 0
        for batch in batches:
            id_type = batch.column("id").type
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = np.append(encode(encoding, text.as_py()), np.uint32(separator))
                held.append((i, 0, ids, len(ids)))
                size += len(ids)
                if size >= CHUNK_TOKENS:
                    yield cut(last=False)
                    size = sum(len(h[2]) for h in held)
        if held:
            yield cut(last=True)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(pack, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)
