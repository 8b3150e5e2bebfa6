"""How far features have moved between two periods: population stability over training deciles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.operators.features import unpivot
from riskpanel.spec import PanelSpec

LEAST_SHARE = 0.0001


def _share(count: Column, total: Column) -> Column:
    return F.when(total > 0, count / total)


def feature_drift(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Missing shares and population stability index of every feature.

    ``statements`` holds panel rows with a boolean column ``is_train``; false
    marks the scoring period.  Equal values are counted together first, in both
    periods at once, so the panel is read once and everything later works on
    one row for each distinct value.  A measure's bins are the deciles of its
    training values; a value with b of n training values below it lies above
    floor(10 b / n) of the nine edges, at most 9, so no edge has to be looked
    up.  Each value of a categorical is a bin of its own, and so is null.  A
    feature without rows in a period has null for what needs that period.
    """
    long = unpivot(statements, spec.features, ["is_train"])
    train = F.col("is_train")
    values = long.groupBy("feature", "value").agg(F.count_if(train).alias("_train"), F.count_if(~train).alias("_score"))
    known = F.when(F.col("value").isNotNull(), F.col("_train")).otherwise(F.lit(0))
    smaller = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = values.select(
        "*", F.coalesce(F.sum(known).over(smaller), F.lit(0)).alias("_below"), F.sum(known).over(Window.partitionBy("feature")).alias("_n")
    )
    decile = F.when(F.col("_n") > 0, F.least(F.lit(9), F.floor(F.col("_below") * 10 / F.col("_n")))).otherwise(F.lit(0)).cast("double")
    own = F.col("feature").isin(*spec.categorical)
    bins = placed.groupBy("feature", F.when(F.col("value").isNotNull(), F.when(own, F.col("value")).otherwise(decile)).alias("_bin")).agg(
        F.sum("_train").alias("_train"), F.sum("_score").alias("_score")
    )
    whole = Window.partitionBy("feature")
    shares = bins.select(
        "feature", "_bin",
        _share(F.col("_train"), F.sum("_train").over(whole)).alias("_p"), _share(F.col("_score"), F.sum("_score").over(whole)).alias("_q"),
        F.sum("_train").over(whole).alias("_trains"), F.sum("_score").over(whole).alias("_scores"),
    )
    p, q = (F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(LEAST_SHARE))) for c in ("_p", "_q"))
    missing = F.col("_bin").isNull()
    report = shares.groupBy("feature").agg(
        F.when(F.max("_trains") > 0, F.coalesce(F.max(F.when(missing, F.col("_p"))), F.lit(0.0))).alias("missing_train"),
        F.when(F.max("_scores") > 0, F.coalesce(F.max(F.when(missing, F.col("_q"))), F.lit(0.0))).alias("missing_score"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
    )
    names = statements.sparkSession.createDataFrame([(f,) for f in spec.features], "feature string")
    return names.join(report, "feature", "left")
