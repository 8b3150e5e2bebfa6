"""Continuous consensus vote counts over arriving prediction files.

Lines of the shared submission files are de-duplicated by (file, customer)
with state in the checkpoint, so a repeated line never counts twice, and
counted per customer by a stateful streaming aggregate in update mode.  Each
micro-batch writes the changed counts into a folder named by its batch id;
the current table takes each customer's count from its latest batch.  A
replayed batch overwrites its own folder, so restarts do not double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskpanel.functions.scalar import threshold_flag
from riskpanel.sources.predictions import SUBMISSION_PREFIX

KEY = "customer_ID"


def start_consensus_votes(
    spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str, t: float = 0.5
) -> StreamingQuery:
    lines = spark.readStream.schema(schema).parquet(landing)
    subs = lines.filter(F.col("src_file").startswith(SUBMISSION_PREFIX)).dropDuplicates(["src_file", KEY])
    votes = subs.groupBy(KEY).agg(F.count_if(threshold_flag(F.col("prediction"), t)).alias("default_count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        votes.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_consensus(spark: SparkSession, out: str, template: DataFrame, n_files: int = 10) -> DataFrame:
    """Latest count per customer, conformed to the template: votes, the rest, and the share of n_files."""
    counts = spark.read.parquet(out).groupBy(KEY).agg(F.max_by("default_count", "batch").alias("_dc"))
    dc = F.coalesce(F.col("_dc"), F.lit(0)).cast("long")
    return template.select(KEY).distinct().join(counts, KEY, "left").select(
        KEY,
        dc.alias("default_count"),
        (F.lit(n_files) - dc).cast("long").alias("no_default_count"),
        (dc / F.lit(float(n_files))).alias("default_pct"),
    )
