"""Idempotent keyed merges of table versions.

A merge writes a new version of the target: rows of the current version
whose key is not in the batch, plus the batch rows.  Applying the same batch
again yields the same table, so a retried merge changes nothing.  The batch
side is de-duplicated by key first; the key anti-join is a shuffle join that
adaptive execution turns into a broadcast when the batch is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` not replaced by ``batch`` (by ``key``) plus the batch rows."""
    batch = batch.dropDuplicates([key])
    kept = current.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Materialise a table version at ``path`` (overwritten) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
