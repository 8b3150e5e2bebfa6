"""Profiles, keys, label checks, tuning leaderboards and customer splits over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import profile as pf
from riskpanel.operators import split as sp
from riskpanel.operators.clean import clean_labels
from riskpanel.plans.statements import panel, panel_spec, raw_statements
from riskpanel.sources.tables import read_table
from riskpanel.spec import DATE, KEY, STATEMENT_ID, PanelSpec


def _labels(spark, data_dir):
    return read_table(spark, data_dir, "default_labels")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_profile(read_table(spark, data_dir, "card_statements"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "card_statements")
    return pf.describe_columns(raw, list(PanelSpec.from_schema(raw.schema).numeric))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_balance(_labels(spark, data_dir))


def usable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labels(_labels(spark, data_dir))


def statement_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    periods = pf.customer_periods(p, _labels(spark, data_dir), read_table(spark, data_dir, "score_template"))
    return pf.time_range(p, periods)


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: volumes, customers per role, label rate, date range and missingness."""
    raw = read_table(spark, data_dir, "card_statements")
    numeric = list(PanelSpec.from_schema(raw.schema).numeric)
    prof = pf.null_profile(raw.select(*numeric)).agg(
        F.sum(F.col("null_count") + F.col("nan_count")).alias("_missing")
    ).collect()[0]
    volumes = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(STATEMENT_ID).alias("statements"),
        F.count_distinct(KEY).alias("customers"),
    ).collect()[0]
    labels = _labels(spark, data_dir).select(KEY, "target").distinct()
    lab = labels.agg(
        F.count_distinct(KEY).alias("labelled"),
        F.count_distinct(F.when(F.col("target") == 1, F.col(KEY))).alias("_pos"),
    ).collect()[0]
    template = read_table(spark, data_dir, "score_template").count()
    dates = panel(spark, data_dir).agg(F.min(DATE).alias("a"), F.max(DATE).alias("b")).collect()[0]
    rows = volumes["rows"]
    row = (
        rows, volumes["statements"], volumes["customers"], lab["labelled"], template,
        (lab["_pos"] / lab["labelled"]) if lab["labelled"] else None,
        dates["a"], dates["b"],
        ((prof["_missing"] or 0) / (len(numeric) * rows)) if rows and numeric else None,
    )
    schema = (
        "rows bigint, statements bigint, customers bigint, labelled bigint, template bigint, "
        "positive_share double, first_date date, last_date date, missing_share double"
    )
    return spark.createDataFrame([row], schema)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.column_roles(spark, read_table(spark, data_dir, "card_statements").schema)


def customer_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.surrogate_keys(read_table(spark, data_dir, "card_statements"))


def trial_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return pf.trial_leaderboard(read_table(spark, data_dir, "tuning_trials"), k)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.labelled_customers(panel(spark, data_dir), _labels(spark, data_dir))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.kfold(labelled(spark, data_dir), 5, 42)


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_kfold(labelled(spark, data_dir), 2, 6474)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.holdout_split(labelled(spark, data_dir), (0.8, 0.5), 42)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.ordered_split(labelled(spark, data_dir), 0.7)


def exact_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.exact_subsample(labelled(spark, data_dir), 0.3, 42)


def class_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.class_weights(labelled(spark, data_dir))


def hot_customer_profile(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return pf.hot_customer_profile(panel(spark, data_dir), k)
