"""Tree reports, lookups and request handling.

A report has one line per index row, in tree order:
``mark * depth + ' ' + description`` where the mark is '├──' for a node with
children and '└──' for a leaf.  Reports for one company, for a table of
requests or for every group at once are the same join over the ordered index;
no Spark action is issued per request or per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.functions.text import branch_line
from corpforest.plans.spread import join_group_texts
from corpforest.session import materialize

#: Reports of whole groups are joined in pieces of so many lines.
PIECE_LINES = 1024


def tree_lines(ordered: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The ordered index joined to one description per company."""
    return ordered.join(descriptions, "company_id", "left")


def tree_report(lines: DataFrame) -> DataFrame:
    """One text line per node of every group: (root_id, line_no, company_id, line)."""
    return lines.select("root_id", "line_no", "company_id",
                        branch_line("depth", "is_leaf", "description").alias("line"))


def most_landed_owner(ownership: DataFrame) -> DataFrame:
    """One row: the non-NULL owner with the most ownership rows (ties: least id)."""
    counts = (ownership.where(F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.desc("n"), F.asc("company_id")).limit(1).select(
        F.col("company_id").alias("requested_id"))


def groups_of(index: DataFrame, requested: DataFrame, id_col: str) -> DataFrame:
    """The requested rows with every root_id whose group contains their id."""
    roots = index.select(F.col("company_id").alias(id_col), "root_id").distinct()
    return requested.join(roots, id_col)


def company_tree(report: DataFrame, index: DataFrame, requested: DataFrame) -> DataFrame:
    """Whole group reports of the requested companies (column ``requested_id``).

    Every member of a group gets the same report starting at its top company;
    a company in two groups gets both; unknown or ungrouped ids get no rows.
    """
    wanted = groups_of(index, requested.select("requested_id").distinct(), "requested_id")
    return wanted.join(report, "root_id").select(
        "requested_id", "root_id", "line_no", "company_id", "line")


def report_batch(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer report requests: whole group, or the subtree of the company.

    ``lines`` is the ordered index with descriptions.  Extra indent adds marks
    to every line; line numbers stay those of the full group report.
    """
    req = requests.where(F.col("company_id").isNotNull()).select(
        "request_id", F.col("company_id").alias("requested"), "from_root",
        F.coalesce(F.col("indent"), F.lit(0)).alias("indent"))
    # from_root: all lines of each group holding the company, in pieces so that a large group
    # asked for many times is answered by many tasks.
    holders = lines.select(F.col("company_id").alias("requested"), "root_id").distinct()
    piece = F.floor((F.col("line_no") - 1) / PIECE_LINES).alias("piece")
    pieces = lines.select("root_id", piece).distinct()
    whole = (req.where(F.col("from_root")).join(holders, "requested").join(pieces, "root_id")
             .join(lines.select("*", piece), ["root_id", "piece"])
             .select("request_id", "root_id", "line_no", "company_id",
                     (F.col("depth") + F.col("indent")).alias("d"), "is_leaf", "description"))
    # subtree: lines whose path holds the company, depth counted from it.
    on_path = lines.select("root_id", "line_no", "company_id", "depth", "is_leaf",
                           "description", F.posexplode("path").alias("k", "requested"))
    below = (req.where(~F.col("from_root")).join(on_path, "requested")
             .select("request_id", "root_id", "line_no", "company_id",
                     (F.col("depth") - F.col("k") + F.col("indent")).alias("d"),
                     "is_leaf", "description"))
    return whole.unionByName(below).select(
        "request_id", "root_id", "line_no", "company_id",
        branch_line("d", "is_leaf", "description").alias("line"))


def report_lengths(index: DataFrame, ids: DataFrame) -> DataFrame:
    """``company_id, whole, below``: lines of the reports of each id, from the top and from itself.

    Lines are counted from group sizes and paths; no report is made.
    """
    ids = ids.select("company_id").distinct()
    sizes = index.groupBy("root_id").agg(F.count(F.lit(1)).alias("n"))
    whole = (index.select("company_id", "root_id").distinct().join(ids, "company_id", "left_semi")
             .join(sizes, "root_id").groupBy("company_id").agg(F.sum("n").alias("whole")))
    below = (index.select(F.explode("path").alias("company_id")).groupBy("company_id")
             .agg(F.count(F.lit(1)).alias("below")))
    return whole.join(below, "company_id")


def request_outcomes(relations: DataFrame, index: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of every request ('missing', 'unknown', 'ungrouped', 'ok') and its line count."""
    known = (relations.where(F.col("company_id").isNotNull())
             .select("company_id").distinct().withColumn("_known", F.lit(True)))
    grouped = index.select("company_id").distinct().withColumn("_grouped", F.lit(True))
    lines = report_lengths(index, requests)
    length = F.when(F.col("from_root"), F.col("whole")).otherwise(F.col("below"))
    status = (F.when(F.col("company_id").isNull() | (F.col("company_id") == ""), "missing")
              .when(F.col("_known").isNull(), "unknown")
              .when(F.col("_grouped").isNull(), "ungrouped")
              .otherwise("ok"))
    return (requests.select("request_id", "company_id", "from_root")
            .join(known, "company_id", "left")
            .join(grouped, "company_id", "left")
            .join(lines, "company_id", "left")
            .select("request_id", status.alias("status"),
                    F.coalesce(length, F.lit(0)).cast("bigint").alias("lines")))


def description_lookup(described: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct descriptions (NULL included) of each requested company."""
    per_id = described.select("company_id", "description").distinct()
    req = requests.where(F.col("company_id").isNotNull()).select("request_id", "company_id")
    return req.join(per_id, "company_id").select("request_id", "description")


def hierarchy_lookup(index: DataFrame, nested: DataFrame, requests: DataFrame) -> DataFrame:
    """The nested text of every group holding each requested company."""
    req = requests.where(F.col("company_id").isNotNull()).select("request_id", "company_id")
    texts = materialize(nested, "group_texts")
    return (join_group_texts(groups_of(index, req, "company_id"), texts, "root_id", "hierarchical_structure")
            .select("request_id", "root_id", "hierarchical_structure"))
