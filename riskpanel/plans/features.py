"""Feature tables over the denoised panel of a data folder.

Each function reads the raw tables of ``data_dir``, builds the denoised panel
and returns one feature table in long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.ordering import value_ranges
from riskpanel.functions.scalar import year_month
from riskpanel.operators import features as fx
from riskpanel.operators.drift import feature_drift
from riskpanel.operators.exact_ranks import exact_month_rank_features
from riskpanel.operators.models import usable_labels
from riskpanel.plans.statements import panel, panel_spec
from riskpanel.session import scratch_path, stored
from riskpanel.sources.tables import read_table
from riskpanel.spec import DATE, KEY, STATEMENT_ID


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "default_labels")


def baseline_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features of every panel customer plus label rows, written sorted by customer."""
    p = panel(spark, data_dir)
    arrays, pairs = fx.baseline_arrays(p, panel_spec(p))
    rows = fx.labelled_rows(stored(arrays, "baseline-arrays"), pairs, usable_labels(_labels(spark, data_dir)))
    path = scratch_path(spark, "baseline_features")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def lag_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features plus first values and last-minus-first / last-over-first per feature."""
    p = panel(spark, data_dir)
    return fx.baseline_features(p, panel_spec(p), labels=_labels(spark, data_dir), lag=True)


def numeric_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.numeric_feature_set(p, panel_spec(p))


def categorical_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.categorical_feature_set(p, panel_spec(p))


def diff_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.diff_feature_set(p, panel_spec(p))


def rank_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.rank_feature_set(p, panel_spec(p))


def month_rank_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.month_rank_feature_set(p, panel_spec(p))


def exact_month_rank_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-rank features whose every value is the exact number of quantisation steps."""
    p = panel(spark, data_dir)
    statements = read_table(spark, data_dir, "card_statements").count()
    return exact_month_rank_features(p, panel_spec(p), value_ranges(statements))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares and stability index of every feature between labelled customers and those still to be scored."""
    labelled = _labels(spark, data_dir).select(KEY, F.lit(True).alias("is_train"))
    waiting = read_table(spark, data_dir, "score_template").select(KEY, F.lit(False).alias("is_train"))
    periods = labelled.unionByName(waiting).groupBy(KEY).agg(F.max("is_train").alias("is_train"))
    p = panel(spark, data_dir)
    return feature_drift(p.join(periods, KEY), panel_spec(p))


def last3_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.last3_feature_sets(p, panel_spec(p))


def last6_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.last6_feature_set(p, panel_spec(p))


def last_k_statement_rows(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Each customer's most recent k statements by date, for every k (tied dates kept together)."""
    p = panel(spark, data_dir).select(STATEMENT_ID, KEY, DATE)
    clusters = fx.cluster_by_entity(p)
    out = None
    for k in ks:
        part = clusters.apply(lambda rows, h, k=k: fx.last_k(rows, k, h)).select(
            F.lit(k).cast("int").alias("k"), STATEMENT_ID, KEY, DATE
        )
        out = part if out is None else out.unionByName(part)
    return out


def statement_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every measure from the customer's previous statement, one row per statement and measure."""
    p = panel(spark, data_dir)
    spec = panel_spec(p)
    dcols = ["diff_" + m for m in spec.measures]

    def build(rows: DataFrame, hot: bool) -> DataFrame:
        d = fx.with_diffs(rows, spec, hot)
        return fx.unpivot(d, dcols, [STATEMENT_ID, KEY], list(spec.measures))

    return fx.per_entity(p, build).select(STATEMENT_ID, KEY, "feature", F.col("value").alias("diff"))


def entity_rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.entity_pct_rank(p, panel_spec(p)).select(STATEMENT_ID, KEY, "feature", "pct_rank")


def month_rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.month_pct_rank(p, panel_spec(p)).select(STATEMENT_ID, "month", "feature", "pct_rank")


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, Monday-0 weekday and yyyy-MM text of every statement date."""
    p = panel(spark, data_dir)
    d = F.col(DATE)
    return p.select(
        STATEMENT_ID,
        KEY,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("weekday"),
        year_month(d).alias("year_month"),
    )
