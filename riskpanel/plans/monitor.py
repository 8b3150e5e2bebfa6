"""Month-by-month replay of who was at risk of default, from what had been loaded by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.functions.ordering import last_non_null, order_key
from riskpanel.operators.clean import denoise, distinct_statements, rejection_reason
from riskpanel.operators.models import MISSING_SENTINEL
from riskpanel.plans.statements import raw_statements
from riskpanel.session import scratch_path
from riskpanel.spec import DATE, KEY, STATEMENT_ID, PanelSpec

USED = ("P_2", "D_39", "B_1")
RISK_LIMIT = 200


def load_month(loaded_at: Column) -> Column:
    """First day of the month of a load time as stored, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86400).cast("int")), "month")


def monthly_risk(statements: DataFrame) -> DataFrame:
    """Risk, alert and main driver of every customer at the end of every month since its first load.

    ``statements`` holds denoised statements with ``month``, the first day of
    the month they were loaded in.  They are merged by customer and month
    first; running values over those few rows then hold until the customer's
    next load, so quiet months are written out but never computed.  The risk is
    2 D_39 - 2 P_2 + mean B_1, compared with the limit in whole numbers.
    """
    at = order_key(DATE, STATEMENT_ID)
    loads = statements.groupBy(KEY, "month").agg(
        *[last_non_null(F.col(c).cast("double"), at).alias(c) for c in ("P_2", "D_39")],
        *[F.max(F.when(F.col(c).isNotNull(), at)).alias(f"_{c}_at") for c in ("P_2", "D_39")],
        F.sum(F.col("B_1").cast("double")).alias("_sum"), F.count("B_1").alias("_n"),
    )
    last_month = statements.agg(F.max("month")).scalar()
    by_month = Window.partitionBy(KEY).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    missing = F.lit(float(MISSING_SENTINEL))

    def newest(c: str) -> Column:
        known = F.when(F.col(f"_{c}_at").isNotNull(), F.struct(f"_{c}_at", c))
        return F.coalesce(F.max(known).over(so_far)[c], missing)

    held = loads.select(
        KEY, "month", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month).alias("_until"),
        (-2 * newest("P_2")).alias("_p"), (2 * newest("D_39")).alias("_d"),
        F.sum("_n").over(so_far).alias("_count"), F.sum("_sum").over(so_far).alias("_total"),
    )
    held = held.select(
        KEY, "month", "_until", "_p", "_d",
        F.greatest("_count", F.lit(1)).alias("_n"), F.when(F.col("_count") > 0, F.col("_total")).otherwise(missing).alias("_b"),
    )
    p, d, n, b = (F.col(c) for c in ("_p", "_d", "_n", "_b"))
    risky = held.select(
        KEY, "month", "_until", (1 / (1 + F.exp(1 - (p + d + b / n) / RISK_LIMIT))).alias("prediction"), (n * (p + d) + b > RISK_LIMIT * n).alias("at_risk"),
        F.when((p >= d) & (n * p >= b), "P_2").when(n * d >= b, "D_39").otherwise("B_1").alias("_driver"),
    )
    before = F.coalesce(F.lag("at_risk").over(by_month), F.lit(False))
    alert = F.when(F.col("at_risk") & ~before, "raised").when(~F.col("at_risk") & before, "cleared")
    months = risky.withColumn("_alert", alert).withColumn("_each", F.explode(F.expr("sequence(month, _until, interval 1 month)")))
    return months.select(
        F.date_format("_each", "yyyy-MM").alias("month"), F.col(KEY).alias("customer_ID"), "prediction", "at_risk",
        F.when(F.col("_each") == F.col("month"), F.col("_alert")).alias("alert"), F.when(F.col("at_risk"), F.col("_driver")).alias("driver"),
    )


def risk_monitor_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the monthly risk table (``risk``) and one notification for each raised alert (``notifications``)."""
    out = out or scratch_path(spark, "risk-monitor")
    raw = raw_statements(spark, data_dir).select(KEY, DATE, STATEMENT_ID, "loaded_at", "D_63", "D_64", *USED)
    raw = distinct_statements(raw)
    valid = raw.where(rejection_reason(raw).isNull()).withColumn("month", load_month(F.col("loaded_at")))
    monthly_risk(denoise(valid, PanelSpec(features=USED), keep=("month",))).write.mode("overwrite").parquet(f"{out}/risk")
    risk = spark.read.parquet(f"{out}/risk")
    risk.where("alert = 'raised'").select("month", "customer_ID", "driver", "prediction").write.mode("overwrite").parquet(f"{out}/notifications")
    return risk
