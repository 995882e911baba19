"""The corpus pipeline: from raw documents to packed training sequences.

Quality rules, near-duplicate removal, removal of repeated passages, benchmark decontamination and
packing, each over all documents that the stage before it kept.  Every stage is stored in the shared
folder and read back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpforest.llm.benchmark_overlap import WINDOW_WORDS, count_item_words, find_benchmark_passages
from corpforest.llm.jaccard_join import keep_one_of_each_group
from corpforest.llm.ordered_packing import pack_in_order
from corpforest.llm.quality_rules import judge_documents
from corpforest.llm.repeated_passages import cut_repeated_passages
from corpforest.session import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules; null and empty texts don't.  Rows with equal or null ids are judged each."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")  # safe from clashing names
    judged = judge_documents(docs.select(others, "text"), measures=False).where("kept")
    return judged.select("row.*", "text").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose 5-word shingles are similar to 0.8 or more."""
    return keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more stay in one place only; documents left without words go."""
    cut = cut_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item.

    Shorter items, such as the answer "yes", stand in clean documents too and drop none.  Every row is
    judged by its own text, also where an id is null or repeated.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(count_item_words("text") >= WINDOW_WORDS)
    row = F.xxhash64(*docs.columns)
    keyed = docs.select(row.alias("row"), "text")
    found = find_benchmark_passages(keyed, benchmark, id_col="row").where("size(spans) > 0").select("row").distinct()
    return docs.withColumn("found_row", row).join(found, F.col("found_row") == found["row"], "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of at most 1,024."""
    return pack_in_order(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
