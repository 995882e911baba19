"""Fixed all-text schemas of the inputs and readers for them.

Inputs arrive either as Parquet tables or as headed CSV files.  Columns are
bound by position with a fixed schema, nothing is trimmed, and every column is
a nullable string, so dirty values survive unchanged into the checks that
report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpforest.session import materialize
from corpforest.sources.store import read_csv_folder

RELATIONS_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent", T.StringType()),
])

OWNERSHIP_SCHEMA = T.StructType([
    T.StructField("land_id", T.StringType()),
    T.StructField("company_id", T.StringType()),
])

ENRICHED_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("hierarchical_structure", T.StringType()),
])

RELATIONS = "company_relations"
OWNERSHIP = "land_ownership"
CHANGES = "relation_changes"
REQUESTS = "report_requests"
DELIVERY_LINES = "delivery_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of an input folder."""
    return spark.read.parquet(table_path(base_dir, name))


def _fixed_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([df[f.name].cast("string").alias(f.name) for f in schema.fields])


def read_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company relations with the fixed schema (company_id, name, parent)."""
    return _fixed_text(read_table(spark, base_dir, RELATIONS), RELATIONS_SCHEMA)


def read_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land ownership with the fixed schema (land_id, company_id)."""
    return _fixed_text(read_table(spark, base_dir, OWNERSHIP), OWNERSHIP_SCHEMA)


def read_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CHANGES)


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REQUESTS)


def read_delivery_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DELIVERY_LINES)


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a fixed all-text schema, failing on any record of another length.

    Columns bind by position and an empty field is NULL, quoted or not.  All columns are read and
    stored at once: a scan of fewer columns would not notice records that lack the others.
    """
    rows = materialize(read_csv_folder(spark, path, schema), "csv_input")
    return rows.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in rows.columns])


def read_csv_input(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One CSV input of a folder, a file or a folder of files."""
    return read_csv_strict(spark, f"{base_dir.rstrip('/')}/{name}.csv", schema)


def project_inputs(relations: DataFrame) -> DataFrame:
    """The relations input with its id column renamed, every row kept."""
    return relations.select(
        relations["company_id"].alias("company_id_cr"), "name", "parent")
