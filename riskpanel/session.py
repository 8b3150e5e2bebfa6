"""Shared-storage helpers.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  Where that setting is absent they
use a folder inside the session's warehouse, which all executors share too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set inside the warehouse only if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/riskpanel/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later reads prune columns, and a lost executor costs no recomputation.
    Writers and readers hold a whole row group in memory, so row groups are
    small: a task needs no more memory when its part of the table is larger.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
