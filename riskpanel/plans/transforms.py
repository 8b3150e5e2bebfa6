"""Encoders, imputation, binning, interactions, merged feature blocks and scaling over a data folder.

Training rows are those of customers in ``default_labels``; everything is
fitted on them and applied unchanged to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import encode as enc
from riskpanel.operators import features as fx
from riskpanel.operators import fill
from riskpanel.operators import transform as tf
from riskpanel.operators.histories import feature_rows
from riskpanel.plans.statements import panel, panel_spec
from riskpanel.session import scratch_path
from riskpanel.sources.tables import read_table
from riskpanel.spec import KEY, STATEMENT_ID, PanelSpec

INTERACTION_COLUMNS = ("P_2_mean", "D_39_mean", "B_1_mean", "B_2_mean", "R_1_mean")
MODE_FILLED = ("B_30_last", "B_38_last", "D_63_last", "D_64_last")


def _labels(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "default_labels")


def _train_keys(spark, data_dir) -> DataFrame:
    return _labels(spark, data_dir).select(KEY).distinct()


def _train_rows(p: DataFrame, keys: DataFrame) -> DataFrame:
    return p.join(keys, KEY, "left_semi")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    spec = panel_spec(p)
    return enc.onehot_rows(p, fx.fit_vocabulary(p, spec.categorical))


def ordinal_encode(spark: SparkSession, data_dir: str, min_count: int = 10, max_categories: int = 100) -> DataFrame:
    p = panel(spark, data_dir)
    spec = panel_spec(p)
    codes = enc.ordinal_codes(_train_rows(p, _train_keys(spark, data_dir)), spec.categorical, min_count, max_categories)
    return enc.ordinal_encode(p, codes)


def threshold_one_hot(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    p = panel(spark, data_dir)
    spec = panel_spec(p)
    vocab = enc.frequent_values(_train_rows(p, _train_keys(spark, data_dir)), spec.categorical, min_count)
    return enc.onehot_rows(p, vocab)


def impute_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    spec = panel_spec(p)
    med = enc.train_medians(_train_rows(p, _train_keys(spark, data_dir)), spec.measures)
    return enc.impute_rows(p, spec.measures, med)


def drop_incomplete_rows(spark: SparkSession, data_dir: str, thresh: int = 150) -> DataFrame:
    """Statements with at least ``thresh`` non-null numeric features (measures and coded categoricals)."""
    p = panel(spark, data_dir)
    cols = list(panel_spec(p).numeric)
    counted = p.select(STATEMENT_ID, KEY, enc.present_count(cols).cast("int").alias("present"))
    return counted.filter(F.col("present") >= thresh)


def _baseline_rows(spark, data_dir) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.baseline_features(p, panel_spec(p))


def quantile_bin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _baseline_rows(spark, data_dir)
    train = rows.join(_train_keys(spark, data_dir), "customer_ID", "left_semi")
    edges = enc.decile_edges(train, ["feature", "stat"])
    return enc.apply_bins(rows, edges, ["feature", "stat"])


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _baseline_rows(spark, data_dir)
    train = rows.join(_train_keys(spark, data_dir), "customer_ID", "left_semi")
    edges = enc.approx_decile_edges(train, ["feature", "stat"])
    return enc.apply_bins(rows, edges, ["feature", "stat"])


def interaction_features(spark: SparkSession, data_dir: str, cols=INTERACTION_COLUMNS) -> DataFrame:
    """Products of chosen baseline features; only the columns they name are aggregated."""
    p = panel(spark, data_dir)
    spec = panel_spec(p)
    wanted = {c.rsplit("_", 1)[0] for c in cols}
    named = tuple(c for c in spec.features if c in wanted)
    sub = PanelSpec(features=named, categorical=tuple(c for c in spec.categorical if c in named))
    long = fx.baseline_features(p.select(KEY, "S_2", STATEMENT_ID, *sub.features), sub)
    wide = fx.pivot_features(long, list(cols))
    return enc.interactions(wide, list(cols))


def feature_blocks_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return tf.merge_feature_blocks(p, panel_spec(p), _labels(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    merged, pairs = tf.merged_arrays(p, panel_spec(p), _labels(spark, data_dir))
    return feature_rows(tf.standard_scale(merged), pairs, ("split", KEY))


def fill_missing_features_job(spark: SparkSession, data_dir: str, strategies: dict[str, str] | None = None, out: str | None = None) -> DataFrame:
    """Learn fill values from the training features and fill both feature tables with them.

    Features without a strategy take their mean, codes in ``MODE_FILLED`` their
    mode.  Below ``out``: the saved ``fill_values``, and the filled ``train``
    and ``score`` tables with one column per feature.
    """
    out = out or scratch_path(spark, "filled-features")
    train = read_table(spark, data_dir, "train_features")
    chosen = {c: "mode" if c in MODE_FILLED else "mean" for c in train.columns if c not in (KEY, "target")} | (strategies or {})
    fill.fit_fill_values(train, chosen).write.mode("overwrite").parquet(f"{out}/fill_values")
    values = fill.fill_map(spark.read.parquet(f"{out}/fill_values"))
    cells = None
    for part, table in (("train", train), ("score", read_table(spark, data_dir, "score_features"))):
        fill.fill_features(table, values).write.mode("overwrite").parquet(f"{out}/{part}")
        mine = fill.filled_cells(table, values, KEY).select(F.lit(part).alias("part"), KEY, "feature", "value", "imputed")
        cells = mine if cells is None else cells.unionByName(mine)
    return cells
