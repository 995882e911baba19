"""Fixed-width training matrices: documents packed by best-fit decreasing.

Each task packs its own documents, in groups of bounded size: longest first, each piece
into the fullest sequence that still has room.  A segment tree over the free capacities
finds that sequence in about log2(width) steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.tokenizer import encode, load_encoding, vocabulary_path

WIDTH = 2048
GROUP_TOKENS = 2 << 20
PARTITION_SEQUENCES = 1 << 40


class CapacityTree:
    """How many open sequences have each free capacity ``0..width``."""

    def __init__(self, width: int):
        self.size = 1 << width.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, capacity: int, n: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += n
            node >>= 1

    def least_from(self, need: int) -> int | None:
        """The smallest capacity of at least ``need`` that an open sequence has."""
        node = need + self.size
        if self.count[node]:
            return need
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def best_fit_decreasing(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Sequences, each a list of indices into ``lengths`` that together fit ``width``."""
    tree, open_with, sequences = CapacityTree(width), [[] for _ in range(width + 1)], []
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        capacity = tree.least_from(sizes[i])
        if capacity is None:
            capacity = width
            sequences.append([])
            sequence = len(sequences) - 1
        else:
            sequence = open_with[capacity].pop()
            tree.add(capacity, -1)
        sequences[sequence].append(i)
        open_with[capacity - sizes[i]].append(sequence)
        tree.add(capacity - sizes[i], 1)
    return sequences


def pack_matrices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer_dir: str | None = None, width: int = WIDTH, separator: int = 0) -> DataFrame:
    """One row per packed sequence of ``width`` token ids.

    ``sequence_id; doc_ids`` and ``doc_starts`` (which document each segment comes from and
    how many of its ids came before); ``cu_seqlens`` (cumulative segment lengths from 0);
    ``input_ids`` and ``position_ids``, little-endian unsigned integers of ``id_bytes`` each,
    padded with ``separator``.  Positions restart at 0 with every segment.  A document is
    the ids of its whole text and ``separator``, alone if the text is null or empty; one longer
    than ``width`` is split into full segments and a rest, without losing an id.
    """
    vocabulary = vocabulary_path(tokenizer_dir)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        kind = np.dtype("<u2" if max(encoding.n_vocab, width) <= 1 << 16 else "<u4")
        sequence = TaskContext.get().partitionId() * PARTITION_SEQUENCES
        pieces: list[tuple[object, int, np.ndarray]] = []

        def matrix(id_kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            groups = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), width)
            columns: list[list] = [[] for _ in range(5)]
            for group in groups:
                own = [pieces[i] for i in group]
                ids = np.full(width, separator, dtype=kind)
                positions = np.zeros(width, dtype=kind)
                ends = np.cumsum([0, *(len(p[2]) for p in own)])
                for (_, _, x), a, b in zip(own, ends, ends[1:]):
                    ids[a:b] = x
                    positions[a:b] = np.arange(b - a)
                for column, value in zip(columns, ([p[0] for p in own], [p[1] for p in own], ends.tolist(),
                                                   ids.tobytes(), positions.tobytes())):
                    column.append(value)
            out = pa.record_batch([
                pa.array(np.arange(sequence, sequence + len(groups)), pa.int64()),
                pa.array(columns[0], pa.list_(id_kind)), pa.array(columns[1], pa.list_(pa.int64())),
                pa.array(columns[2], pa.list_(pa.int32())), pa.array(columns[3], pa.binary()),
                pa.array(columns[4], pa.binary()), pa.array([kind.itemsize] * len(groups), pa.int32())],
                ["sequence_id", "doc_ids", "doc_starts", "cu_seqlens", "input_ids", "position_ids", "id_bytes"])
            sequence += len(groups)
            return out

        size = 0
        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = np.append(encode(encoding, text.as_py()), np.uint32(separator)).astype(kind)
                for start in range(0, len(ids), width):
                    pieces.append((i, start, ids[start:start + width]))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    yield matrix(batch.column("id").type)
                    pieces, size = [], 0
        if pieces:
            yield matrix(batch.column("id").type)

    return docs.mapInArrow(pack, f"sequence_id bigint, doc_ids array<{id_type}>, doc_starts array<bigint>, "
                                 "cu_seqlens array<int>, input_ids binary, position_ids binary, id_bytes int")
