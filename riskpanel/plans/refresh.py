"""Keeping the baseline feature table up to date: only customers that a new load touches are rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import features as fx
from riskpanel.operators.clean import denoised_panel
from riskpanel.operators.merge import upsert, write_version
from riskpanel.plans.statements import panel_spec, raw_statements
from riskpanel.session import scratch_path
from riskpanel.spec import KEY, STATEMENT_ID


def refresh_features(features: DataFrame, panel: DataFrame, load: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Merge a denoised ``load`` into ``panel`` and rebuild the features of its customers alone.

    Writes the new panel and the new feature table (with ``refreshed``) below
    ``out`` and returns them.  Late statements may be older than ones already
    used; all of a touched customer's statements are read again, so repeating a
    load changes nothing.
    """
    panel = write_version(upsert(panel, load, STATEMENT_ID), f"{out}/panel")
    touched = load.select(KEY).distinct()
    rebuilt = fx.baseline_features(panel.join(touched, KEY, "left_semi"), panel_spec(panel))
    kept = features.drop("refreshed").join(touched, KEY, "left_anti")
    updated = kept.withColumn("refreshed", F.lit(False)).unionByName(rebuilt.withColumn("refreshed", F.lit(True)))
    return write_version(updated, f"{out}/features"), panel


def incremental_feature_refresh_job(spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Build features of the statements loaded before ``cutoff``, then bring them up to date with the later load."""
    out = out or scratch_path(spark, "feature-refresh")
    raw, late = raw_statements(spark, data_dir), F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")
    panel = write_version(denoised_panel(raw.where(~late)), f"{out}/before/panel")
    features = write_version(fx.baseline_features(panel, panel_spec(panel)), f"{out}/before/features")
    load = write_version(denoised_panel(raw.where(late)), f"{out}/load")
    return refresh_features(features, panel, load, f"{out}/after")[0]
