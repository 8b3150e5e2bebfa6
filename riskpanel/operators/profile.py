"""Data profiles of the raw and denoised statements, labels and tuning logs.

Per-column profiles unpivot the table into (column, flags/value) rows and
group by column: map-side partial aggregation reduces every input split to
one row per column before the shuffle, and the plan stays small however wide
the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.spec import DATE, KEY, STATEMENT_ID, family_of, role_of

FLOATING = (T.DoubleType, T.FloatType)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, NaN count (0 unless floating point), row count and missing share."""
    parts = []
    for f in df.schema.fields:
        nan = f"isnan(`{f.name}`)" if isinstance(f.dataType, FLOATING) else "false"
        parts.append(f"'{f.name}', `{f.name}` IS NULL, coalesce({nan}, false)")
    long = df.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS (column_name, is_null, is_nan)")
    agg = long.groupBy("column_name").agg(
        F.count_if("is_null").alias("null_count"),
        F.count_if("is_nan").alias("nan_count"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "column_name", "null_count", "nan_count", "rows",
        ((F.col("null_count") + F.col("nan_count")) / F.col("rows")).alias("missing_share"),
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count of non-missing values (NaN counts as missing), mean, sample std, min and max per column.

    Plus a '*' row whose count is the table's row count.
    """
    parts = ", ".join(f"'{c}', CASE WHEN isnan(`{c}`) THEN NULL ELSE CAST(`{c}` AS DOUBLE) END" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, value)")
    v = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    total = df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("*").alias("column_name"), "count", *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "max")]
    )
    return stats.unionByName(total)


def class_balance(labels: DataFrame, label: str = "target") -> DataFrame:
    """Distinct customers and their share per label value (each customer once)."""
    per = labels.select(KEY, label).distinct().groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    # One row per label value: a bounded table, so the total is taken on the driver.
    rows = per.collect()
    total = sum(r["customers"] for r in rows)
    data = [(r[label], r["customers"], r["customers"] / total) for r in rows]
    return labels.sparkSession.createDataFrame(data, "target int, customers bigint, share double")


def customer_periods(panel: DataFrame, labels: DataFrame, template: DataFrame) -> DataFrame:
    """Each panel customer's period: 'train' if labelled, else 'test' if in the template, else 'other'."""
    keys = panel.select(KEY).distinct()
    lab = labels.select(KEY).distinct().withColumn("_lab", F.lit(True))
    tpl = template.select(KEY).distinct().withColumn("_tpl", F.lit(True))
    j = keys.join(lab, KEY, "left").join(tpl, KEY, "left")
    return j.select(
        KEY,
        F.when(F.col("_lab"), F.lit("train")).when(F.col("_tpl"), F.lit("test")).otherwise(F.lit("other")).alias("period"),
    )


def time_range(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """First and last statement date, statements and customers per period."""
    j = panel.select(KEY, DATE, STATEMENT_ID).join(periods, KEY)
    return j.groupBy("period").agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count_distinct(STATEMENT_ID).alias("statements"),
        F.count_distinct(KEY).alias("customers"),
    )


def column_roles(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Role and family of every column of a statement schema (one row per column)."""
    rows = [(f.name, role_of(f.name), family_of(f.name)) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, role string, family string")


def surrogate_keys(df: DataFrame) -> DataFrame:
    """Distinct identifiers with their MD5 hex digest and the integer value of its first 15 hex digits."""
    keys = df.select(KEY).distinct()
    digest = F.md5(F.col(KEY))
    return keys.select(
        KEY, digest.alias("key_md5"), F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("key_long")
    )


def trial_leaderboard(trials: DataFrame, k: int = 20) -> DataFrame:
    """Top k finished trials per study by value (higher is better), ties by trial number then id.

    ``row_number() <= k`` lets the optimizer insert a per-partition group limit
    before the shuffle, so only k candidates per study and input split move.
    """
    cand = trials.dropDuplicates(["trial_id"]).filter(
        (F.col("state") == "COMPLETE") & F.col("value").isNotNull() & ~F.isnan("value")
    )
    w = Window.partitionBy("study").orderBy(F.col("value").desc(), F.col("trial_number").asc(), F.col("trial_id").asc())
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "study", F.col("rank").cast("int"), F.col("trial_id").cast("long"), F.col("trial_number").cast("long"),
        "value", "params", "duration_s", F.col("started_at").cast("timestamp").alias("started_at"),
    )


def hot_customer_profile(panel: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most statements: statements, statement days and the busiest day's count.

    Sizes the hot-key threshold of the per-customer feature jobs.  Per-day
    counts are pre-aggregated, and the top-k ordering keeps only k rows per
    partition before the final merge.
    """
    per_day = panel.groupBy(KEY, DATE).agg(F.count(F.lit(1)).alias("_n"))
    per_customer = per_day.groupBy(KEY).agg(
        F.sum("_n").cast("long").alias("statements"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.max("_n").cast("long").alias("max_per_day"),
    )
    top = per_customer.orderBy(F.col("statements").desc(), F.col(KEY).asc()).limit(k)
    w = Window.orderBy(F.col("statements").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "statements", "days", "max_per_day")
