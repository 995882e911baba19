"""Ready-to-run corpus jobs: ``(spark, input_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpforest.llm.benchmark_overlap import covered_words, find_benchmark_passages
from corpforest.llm.best_fit_packing import pack_matrices
from corpforest.llm.fill_in_middle import fill_in_middle, restore_text
from corpforest.llm.html_text import extract_main_text
from corpforest.llm.jaccard_join import similar_groups
from corpforest.llm.labelled import fold
from corpforest.llm.line_quality import score_line_quality
from corpforest.llm.ordered_packing import pack_in_order
from corpforest.llm.quality_rules import judge_documents
from corpforest.llm.repeated_passages import find_repeated_passages
from corpforest.llm.secret_scan import NOVEL, PATTERNS, find_secrets
from corpforest.llm.token_counts import count_tokens
from corpforest.llm.toxicity import score_toxicity

#: Documents of more tokens do not fit the short training context.
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the short context."""
    counts = count_tokens(_table(spark, input_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def ordered_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_in_order(_table(spark, input_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_matrices(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents as fixed-width token matrices with segment lengths and position ids."""
    return pack_matrices(_table(spark, input_dir, "documents"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The measures behind the quality rules for every document, and whether it is kept."""
    return judge_documents(_table(spark, input_dir, "documents").select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_benchmark_passages(_table(spark, input_dir, "documents"), _table(spark, input_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = covered_words("spans")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents joined by a Jaccard similarity of 0.85 or more over 4-word shingles."""
    return similar_groups(_table(spark, input_dir, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others or repeat themselves."""
    return find_repeated_passages(_table(spark, input_dir, "documents"))


def _with_prediction(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for testing."""
    held_out = fold("doc_id", 4) == 2
    scores = score_line_quality(_table(spark, input_dir, "documents"), _table(spark, input_dir, "labels"), ~held_out)
    return _with_prediction(scores, held_out, 0.7)


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for testing."""
    held_out = fold("doc_id", 5) == 0
    scores = score_toxicity(_table(spark, input_dir, "documents"), _table(spark, input_dir, "labels"), ~held_out)
    return _with_prediction(scores, held_out, 0.5)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, input_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def middle_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of its new and restored text."""
    made = fill_in_middle(_table(spark, input_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document, as ``kind:start:end``, with counts by pattern."""
    found = find_secrets(_table(spark, input_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != NOVEL)), 256).alias(
        "base_sha256"), listed(F.col("secrets")).alias("spans"))
