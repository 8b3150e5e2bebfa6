"""Default scores that follow the statement stream.

The stream keeps a handful of values for each customer: the number of
statements, the latest date, the last known inputs by statement order and the
mean of one measure.  None of them depends on the order of arrival, so late
statements, other batch sizes and restarts lead to the same scores.  Repeated
deliveries are removed by statement_id before they count; both states live in
the checkpoint.  Each micro-batch writes the customers that it changed into a
folder named by the batch id, which a replay after a failure overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskpanel.functions.ordering import last_non_null, order_key
from riskpanel.operators.clean import denoise, rejection_reason
from riskpanel.operators.models import logistic_score
from riskpanel.spec import DATE, KEY, STATEMENT_ID, PanelSpec

STATISTICS = {"last": lambda c: last_non_null(c, order_key(DATE, STATEMENT_ID)), "mean": F.avg}


def start_score_refresh(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    scores_out: str,
    checkpoint: str,
    bias: float,
    weights: dict[str, float],
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score customers as statement files land under ``landing``; processes what is available, then stops.

    ``weights`` belong to columns named '<measure>_last' or '<measure>_mean'.
    """
    inputs = {name: name.rsplit("_", 1) for name in weights}
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing)
    valid = raw.where(rejection_reason(raw).isNull()).dropDuplicates([STATEMENT_ID])
    used = PanelSpec(features=tuple(sorted({measure for measure, _ in inputs.values()})))
    customers = denoise(valid, used).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("statements"), F.max(DATE).alias("last_date"),
        *[STATISTICS[stat](F.col(measure).cast("double")).alias(name) for name, (measure, stat) in inputs.items()],
    )
    scored = customers.select(KEY, "statements", "last_date", logistic_score(customers, bias, weights).alias("prediction"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{scores_out}/batch={batch_id}")

    return (
        scored.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def current_scores(spark: SparkSession, scores_out: str) -> DataFrame:
    """The newest score of every customer: customer_ID, statements, last_date, prediction."""
    changes = spark.read.parquet(scores_out)
    newest = changes.groupBy(KEY).agg(*[F.max_by(c, "batch").alias(c) for c in ("statements", "last_date", "prediction")])
    return newest.select(F.col(KEY).alias("customer_ID"), "statements", "last_date", "prediction")
