"""Stored tables published as immutable versions.

Each write goes to a new version folder ``<table>/v=<time>-<uuid>``; Spark's
commit writes ``_SUCCESS`` last, and readers take the newest version that has
it.  A rerun publishes a new, identical version; an interrupted run leaves an
incomplete folder that no reader ever sees.  Nothing is ever deleted: the
newest complete version replaces earlier ones for all readers.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a stored table, or None."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(root)
         if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)),
        reverse=True)
    for name in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def publish_parquet(df: DataFrame, table_dir: str, *folders_by: str) -> str:
    """Write ``df`` as a new version of the table, split by the columns ``folders_by``; return the version path."""
    path = new_version_path(table_dir)
    df.write.parquet(path, partitionBy=list(folders_by) or None)
    return path


def read_latest_parquet(spark: SparkSession, table_dir: str,
                        schema: T.StructType | None = None) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table in {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# CSV options that keep every value intact: outer blanks are not trimmed,
# quotes are doubled, line breaks stay inside quoted fields, NULL is an empty
# field and the empty string is "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def publish_csv(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as headed CSV into a new version folder; return its path."""
    path = new_version_path(table_dir)
    writer = df.write
    for key, value in CSV_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return path


# Stands for a quoted empty field while reading, so it is told apart from an
# unquoted empty field (NULL); it is turned back into '' right after the scan.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a fixed schema, binding columns by position.

    An unquoted empty field reads as NULL and a quoted one ("") as ''.
    """
    reader = spark.read.schema(schema).option("emptyValue", _EMPTY_MARK)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.select([
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def compare_age(stored: DataFrame, inputs: list[DataFrame]) -> DataFrame:
    """One row: when a stored table and the newest of its inputs were written, and whether it is older."""
    written = F.col("_metadata.file_modification_time")
    times = [stored.agg(F.min(written).alias("stored_at"))] + [t.agg(F.max(written).alias("inputs_at")) for t in inputs]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), times)
    return rows.agg(F.max("stored_at").alias("stored_at"), F.max("inputs_at").alias("inputs_at")).withColumn(
        "is_older", F.col("stored_at") < F.col("inputs_at"))
