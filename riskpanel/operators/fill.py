"""Filling gaps of wide feature tables with statistics learned once from training customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.ordering import order_statistics, value_ranges
from riskpanel.functions.scalar import nan_to_null
from riskpanel.operators.encode import literal_map
from riskpanel.operators.features import unpivot

STRATEGIES = ("mean", "median", "mode")


def _known(train: DataFrame, features: list[str]) -> DataFrame:
    return unpivot(train, features, []).select("feature", nan_to_null(F.col("value")).alias("value")).where(F.col("value").isNotNull())


def fit_fill_values(train: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """One row per feature: its strategy and the value that fills its gaps, null if no training value is known.

    ``strategies`` names 'mean', 'median' or 'mode' for each feature.  Null and
    NaN are gaps.  The mode is the most frequent value, the smallest of equally
    frequent ones; the median of an even count is the mean of the middle two.
    """
    unknown = set(strategies.values()) - set(STRATEGIES)
    if unknown:
        raise ValueError(f"unknown strategies: {sorted(unknown)}")
    mean, median, mode = ([f for f, s in strategies.items() if s == kind] for kind in STRATEGIES)
    fitted = _known(train, mean).groupBy("feature").agg(F.avg("value").alias("fill"))
    if median:
        middle = {"_low": F.floor((F.col("_n") + 1) / 2), "_high": F.floor(F.col("_n") / 2) + 1}
        both = order_statistics(_known(train, median), ["feature"], "value", middle, value_ranges(train.count()))
        fitted = fitted.unionByName(both.select("feature", ((F.col("_low") + F.col("_high")) / 2).alias("fill")))
    counts = _known(train, mode).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    commonest = counts.groupBy("feature").agg(F.max(F.struct("_n", (-F.col("value")).alias("_less"))).alias("_top"))
    fitted = fitted.unionByName(commonest.select("feature", (-F.col("_top._less")).alias("fill")))
    names = train.sparkSession.createDataFrame(list(strategies.items()), "feature string, strategy string")
    return names.join(fitted, "feature", "left")


def fill_map(values: DataFrame) -> dict[str, float | None]:
    """Saved fill values by feature; there is one for each column."""
    return {r["feature"]: r["fill"] for r in values.collect()}


def filled(column: str, value: float | None) -> Column:
    return F.coalesce(nan_to_null(F.col(f"`{column}`").cast("double")), F.lit(value).cast("double"))


def fill_features(table: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """The table with every gap of the features in ``fills`` filled; other columns stay as they are."""
    return table.select(*[filled(c, fills[c]).alias(c) if c in fills else F.col(f"`{c}`") for c in table.columns])


def filled_cells(table: DataFrame, fills: Mapping[str, float | None], key: str) -> DataFrame:
    """One row per customer and feature: the given or the filled value, and which of them it is."""
    given = nan_to_null(F.col("value"))
    known = {f: v for f, v in fills.items() if v is not None}
    fill = literal_map(known.items())[F.col("feature")] if known else F.lit(None).cast("double")
    return unpivot(table, list(fills), [key]).select(key, "feature", F.coalesce(given, fill).alias("value"), given.isNull().alias("imputed"))
