"""Parcel counts and company descriptions.

Counts are of ownership *rows*: repeated rows, rows with a NULL parcel id and
shared parcels all count, and only direct ownership is counted.  Owner ids
match exactly (no trimming, case matters).  Counting aggregates map-side
before the shuffle, so the conglomerate that owns a large share of all rows
costs no single task more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.functions.text import company_description as description_expr
from corpforest.functions.text import ownership_label as label_expr


def parcel_counts(ownership: DataFrame) -> DataFrame:
    """One row per owner value (NULL is one group): its number of ownership rows."""
    return (ownership.groupBy("company_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("parcel_count")))


def ownership_label(counts: DataFrame) -> DataFrame:
    """Each owner's count as 'owner of <n> land parcels'."""
    return counts.select("company_id", label_expr("parcel_count").alias("count_result"))


def company_parcels(relations: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct company rows with their parcel count; NULL when they own nothing."""
    rows = relations.distinct()
    owned = counts.where(F.col("company_id").isNotNull())
    return (rows.join(owned, "company_id", "left")
            .select("company_id", "name", "parent", "parcel_count"))


def company_description(relations: DataFrame, ownership: DataFrame) -> DataFrame:
    """Distinct company rows with their description text."""
    return describe(company_parcels(relations, parcel_counts(ownership)))


def describe(parcels: DataFrame) -> DataFrame:
    return parcels.select(
        "company_id", "name",
        description_expr("company_id", "name", "parcel_count").alias("description"))


def report_descriptions(described: DataFrame) -> DataFrame:
    """One description per company id for reports: the least non-NULL one."""
    return (described.where(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(F.min("description").alias("description")))
