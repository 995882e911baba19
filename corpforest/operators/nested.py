"""The nested dictionary text of a group, e.g. {'A': {'B': None}}.

Without recursion: in report order each node emits one token -- its quoted id
and ': ', then '{' if it has children, else 'None', the closing braces down to
the next node's depth and ', ' if a node follows.  The tokens of a group
joined in order, wrapped in braces, give the text.  The text parses back, as a
Python literal, to exactly the group's edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpforest.functions.text import with_python_literal
from corpforest.operators.hierarchy import INDEX_COLUMNS
from corpforest.plans.ordering import ordered_concat
from corpforest.plans.spread import join_group_texts
from corpforest.session import materialize


def _token(quoted_id: Column, is_leaf: Column, depth: Column, next_depth: Column) -> Column:
    closing = F.repeat(F.lit("}"), depth - F.coalesce(next_depth, F.lit(0)))
    separator = F.when(next_depth.isNotNull(), F.lit(", ")).otherwise(F.lit(""))
    leaf = F.concat(F.lit("None"), closing, separator)
    return F.concat(quoted_id, F.lit(": "), F.when(is_leaf, leaf).otherwise(F.lit("{")))


def nested_hierarchy(ordered: DataFrame) -> DataFrame:
    """One row per group: (root_id, hierarchical_structure)."""
    quoted = with_python_literal(ordered, "company_id", "quoted_id")
    tokens = quoted.select("root_id", "line_no", _token(
        F.col("quoted_id"), F.col("is_leaf"), F.col("depth"), F.col("next_depth")).alias("t"))
    texts = ordered_concat(tokens, ["root_id"], "line_no", "t", "_body")
    return texts.select("root_id", F.concat(F.lit("{"), "_body", F.lit("}"))
                        .alias("hierarchical_structure"))


def subtree_nested(ordered: DataFrame, requests: DataFrame) -> DataFrame:
    """Nested text of the part of a group at and below each requested company.

    One row per request and occurrence of the company in the index (root_id
    and the occurrence's path); the requested company is outermost.  The text of each occurrence is put together
    once, however many requests name the company.
    """
    req = requests.where(F.col("company_id").isNotNull()).select(
        "request_id", F.col("company_id").alias("requested"))
    rel_depth = F.col("depth") - F.col("k")
    rel_next = F.when(F.col("next_depth") - F.col("k") > 0, F.col("next_depth") - F.col("k"))
    rows = with_python_literal(ordered, "company_id", "quoted_id").select(
        "path", "depth", "quoted_id", "line_no", "is_leaf", "next_depth", F.posexplode("path").alias("k", "requested"))
    tokens = rows.select("requested", F.slice("path", 1, F.col("k") + 1).alias("path"), "line_no",
                         _token(F.col("quoted_id"), F.col("is_leaf"), rel_depth, rel_next).alias("t")).join(
        req.select("requested").distinct(), "requested", "left_semi")
    texts = materialize(ordered_concat(tokens, ["path"], "line_no", "t", "_body").select(
        "path", F.concat(F.lit("{"), "_body", F.lit("}")).alias("hierarchical_structure")), "part_texts")
    asked = req.join(texts.select("path", F.element_at("path", -1).alias("requested")), "requested").select("request_id", "path")
    return join_group_texts(asked, texts, "path", "hierarchical_structure").select(
        "request_id", F.element_at("path", 1).alias("root_id"), "path", "hierarchical_structure")


def member_hierarchy(members: DataFrame, nested: DataFrame) -> DataFrame:
    """Every group member with its whole group's text (quadratic by definition)."""
    texts = materialize(nested, "group_texts")
    return join_group_texts(members, texts, "root_id", "hierarchical_structure").select(
        "company_id", "root_id", "hierarchical_structure")
