"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def hash_sample(frame: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of all their columns: no more at any size, and the same in every run."""
    share = min(1.0, rows / max(frame.count(), 1))
    return frame.where(F.pmod(F.xxhash64(*frame.columns), F.lit(1 << 30)) < int(share * (1 << 30))).limit(4 * rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, id_col: str = "doc_id",
                    text_col: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id, text, label`` (0.0 or 1.0) of about ``rows`` labelled documents, chosen by a hash of their id.

    ``usable`` is a condition on ``id_col`` that keeps test rows out.
    """
    known = labels.where(F.col(label).isin(0, 1) & usable).select(
        F.col(id_col).alias("id"), F.col(label).cast("double").alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(
        chosen.limit(2 * rows)), "id")
