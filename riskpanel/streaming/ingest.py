"""Continuous statement ingest into the denoised panel.

Statement files are read as a stream with the declared raw schema.  Repeated
deliveries are removed by a streaming ``dropDuplicates`` on statement_id
whose state lives in the checkpoint (use the RocksDB state store provider for
large state).  No watermark is set: late statements are never dropped for
lateness.  Each micro-batch validates, denoises and writes its rows into a
folder named by the batch id, so a batch replayed after a failure overwrites
its own output: restarting from the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskpanel.operators.clean import denoise, panel_long, quarantine, rejection_reason
from riskpanel.spec import STATEMENT_ID, PanelSpec


def start_statement_ingest(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    panel_out: str,
    quarantine_out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest over files landing under ``landing``; processes what is available, then stops."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deduped = reader.parquet(landing).dropDuplicates([STATEMENT_ID])
    spec = PanelSpec.from_schema(schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.filter(rejection_reason(batch).isNull())
        denoise(valid, spec).write.mode("overwrite").parquet(f"{panel_out}/batch={batch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_out}/batch={batch_id}")
        batch.unpersist()

    return (
        deduped.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested_panel(spark: SparkSession, panel_out: str) -> DataFrame:
    """The denoised panel written so far, one row per statement and feature."""
    panel = spark.read.parquet(panel_out).drop("batch")
    return panel_long(panel, PanelSpec.from_schema(panel.schema))


def read_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    return spark.read.parquet(quarantine_out).drop("batch")
