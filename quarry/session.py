"""Session helpers: a local session for tests and tools, and output locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, skew handling splits hot join keys, and a
# UTC session zone keeps timestamp arithmetic free of daylight-saving gaps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "quarry") -> SparkSession:
    """A single-machine session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there. On a cluster the setting must point
    at shared storage; a session on one machine gets a folder of its own without it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local["):
        path = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The plan starts anew at the files, so it stays small in loops, and a lost
    executor does not set off the earlier work again.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    ``spark.quarry.output.dir`` if set, else a ``quarry`` folder in the SQL
    warehouse directory.
    """
    root = spark.conf.get("spark.quarry.output.dir", None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/quarry"


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run's result table ``name``.

    Each run writes beside earlier ones instead of overwriting them, so a
    job never deletes data it did not create in the same run.
    """
    import datetime as _dt

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df, spark: SparkSession, name: str, fmt: str = "parquet"):
    """Write ``df`` as a new run of table ``name`` and return the table read back."""
    path = fresh_output_path(spark, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)
