"""Token counts of documents without their token ids.

A text's tokens are those of its pieces, so each distinct piece is encoded once and
a document's count is the sum over its pieces.  A bounded dictionary of frequent
pieces, taken from a sample, goes to every task and settles most of a text in place;
the rest is joined by piece.  The sample decides only which way a piece takes, never
the count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.tokenizer import encode, load_encoding, split_pieces, vocabulary_path
from corpforest.session import materialize

FREQUENT_PIECES = 100_000
SAMPLE_DOCUMENTS = 5_000


def frequent_pieces(texts: DataFrame, vocabulary: str, most: int = FREQUENT_PIECES,
                    sample: int = SAMPLE_DOCUMENTS) -> dict[str, int]:
    """Token counts of the ``most`` commonest pieces (of 64 characters at most) of a sample."""
    total = texts.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, found = load_encoding(vocabulary), Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(split_pieces(encoding, text.as_py() or "") or ())
            if len(found) > 20 * most:
                found = Counter(dict(found.most_common(4 * most)))
        kept = [(p, n) for p, n in found.items() if len(p) <= 64]
        yield pa.record_batch([pa.array([p for p, _ in kept], pa.string()),
                               pa.array([n for _, n in kept], pa.int64())], ["piece", "n"])

    sampled = texts.sample(min(1.0, sample / max(total, 1)), seed=7).limit(2 * sample)
    rows = (sampled.mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(most).select("piece").collect())
    encoding = load_encoding(vocabulary)
    return {r.piece: len(encode(encoding, r.piece)) for r in rows}


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row of ``docs``.

    A null or empty text has 0 bytes and 0 tokens.  Rows are counted one by one, so
    repeated or null ids keep their rows; other columns are ignored.
    """
    spark, vocabulary = docs.sparkSession, vocabulary_path(tokenizer_dir)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = spark.sparkContext.broadcast(frequent_pieces(docs.select("text"), vocabulary))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, head = load_encoding(vocabulary), known.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                tokens, rare, times = [], [], []
                for text in part.column("text"):
                    text = text.as_py() or ""
                    pieces = split_pieces(encoding, text)
                    if pieces is None:
                        tokens.append(len(encode(encoding, text)))
                        rare.append([])
                        times.append([])
                        continue
                    found = Counter(pieces)
                    rest = {p: n for p, n in found.items() if p not in head}
                    tokens.append(sum(head[p] * n for p, n in found.items() if p not in rest))
                    rare.append(list(rest))
                    times.append(list(rest.values()))
                yield pa.record_batch([part.column("id"), pa.array(tokens, pa.int64()),
                                       pa.array(rare, pa.list_(pa.string())),
                                       pa.array(times, pa.list_(pa.int32()))],
                                      ["id", "known_tokens", "pieces", "times"])

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            sizes = [len(encode(encoding, p)) for p in batch.column("piece").to_pylist()]
            yield pa.record_batch([batch.column("piece"), pa.array(sizes, pa.int32())], ["piece", "size"])

    id_type = docs.schema["id"].dataType.simpleString()
    sized = docs.select("id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    tallied = sized.select(F.struct("id", "n_bytes").alias("id"), "text").mapInArrow(
        tally, f"id struct<id:{id_type},n_bytes:bigint>, known_tokens bigint, pieces array<string>, times array<int>")
    tallied = materialize(tallied.withColumn("row", F.monotonically_increasing_id()), "piece_counts")
    rare = tallied.select("row", F.explode(F.arrays_zip("pieces", "times")).alias("p")).select(
        "row", F.col("p.pieces").alias("piece"), F.col("p.times").alias("times"))
    sizes = rare.select("piece").distinct().mapInArrow(encode_once, "piece string, size int")
    rest = rare.join(sizes, "piece").groupBy("row").agg(F.sum(F.col("times") * F.col("size")).alias("rare_tokens"))
    return tallied.select("row", "id", "known_tokens").join(rest, "row", "left").select(
        F.col("id.id").alias(id_col), F.col("id.n_bytes").alias("n_bytes"),
        (F.col("known_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens"))
