"""Session helpers: the shared work folder and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, the same in every session.

    Only a local session without that setting gets a folder under the SQL
    warehouse directory; on a cluster, where such a folder might be local to
    one machine, a missing setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_corpforest_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """This session's own checkpoint folder: the one already set, or one below the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def materialize_with_metrics(df: DataFrame, metrics: dict[str, Column] | None = None,
                             name: str = "stage") -> tuple[DataFrame, dict]:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage (plans of iterative jobs stay small) and survives the
    loss of executors, since the data no longer lives on them.  Unlike
    ``Dataset.checkpoint`` the plan runs once.  ``metrics`` are aggregate
    columns observed during the same write, so loop conditions need no extra
    Spark action.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    observation = None
    if metrics:
        observation = Observation(name)
        df = df.observe(observation, *[m.alias(k) for k, m in metrics.items()])
    df.write.parquet(path)
    values = dict(observation.get) if observation is not None else {}
    table = spark.read.parquet(path)
    table.work_path = path
    return table, values


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """``materialize_with_metrics`` without metrics."""
    return materialize_with_metrics(df, None, name)[0]


def release(table: DataFrame) -> None:
    """Delete the files of a table that ``materialize`` wrote, once nothing reads it any more.

    Any other DataFrame, one derived from such a table included, is left alone.
    """
    path = getattr(table, "work_path", None)
    if path is None:
        return
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
