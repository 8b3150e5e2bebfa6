"""Blends of prediction files and consensus pseudo-labels.

Inputs are long tables ``(model, customer_ID, prediction)`` with one row per
model and customer.  Rows are always matched by customer, never by position,
and every blend is computed on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.ordering import average_rank
from riskpanel.functions.scalar import clip, threshold_flag
from riskpanel.spec import MISSING_SENTINEL

KEY = "customer_ID"


def select_models(preds: DataFrame, models: Sequence[str] | None) -> DataFrame:
    return preds if models is None else preds.filter(F.col("model").isin(list(models)))


def clipped(preds: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    return preds.withColumn("prediction", clip(F.col("prediction"), lo, hi))


def conform_to_template(template: DataFrame, scores: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exactly one row per template customer; customers without a score get NULLs."""
    return template.select(KEY).join(scores, KEY, "left").select(KEY, *cols)


def mean_ensemble(preds: DataFrame, template: DataFrame, models=None, clip_scores: bool = False) -> DataFrame:
    """Mean of the non-null scores per template customer and the number of models used."""
    p = select_models(preds, models).join(template.select(KEY), KEY, "left_semi")
    if clip_scores:
        p = clipped(p)
    agg = p.groupBy(KEY).agg(
        F.avg("prediction").alias("prediction"), F.count("prediction").cast("int").alias("models_used")
    )
    out = conform_to_template(template, agg, ["prediction", "models_used"])
    return out.withColumn("models_used", F.coalesce(F.col("models_used"), F.lit(0)).cast("int"))


def rank_ensemble(
    preds: DataFrame, template: DataFrame, models=None, clip_scores: bool = False, buckets: int = 16
) -> DataFrame:
    """Mean over models of each model's average rank / count of the customer's score.

    Only template customers with a non-null score count.  Ranks are computed per
    model from counts of distinct scores split into value buckets, so no task
    sorts a whole prediction file.
    """
    p = select_models(preds, models).join(template.select(KEY), KEY, "left_semi")
    if clip_scores:
        p = clipped(p)
    p = p.filter(F.col("prediction").isNotNull())
    r = average_rank(p, ["model"], "prediction", buckets=buckets)
    agg = r.groupBy(KEY).agg(
        F.avg(F.col("avg_rank") / F.col("n_values")).alias("prediction"),
        F.count(F.lit(1)).cast("int").alias("models_used"),
    )
    out = conform_to_template(template, agg, ["prediction", "models_used"])
    return out.withColumn("models_used", F.coalesce(F.col("models_used"), F.lit(0)).cast("int"))


def weighted_ensemble(
    preds: DataFrame, template: DataFrame, weights: Mapping[str, float], clip_scores: bool = False
) -> DataFrame:
    """``sum(weight * score)`` over the weighted models, not renormalised.

    NULL unless every weighted model has a non-null score for the customer.  The
    weights are a small literal map inlined into the plan.
    """
    wmap = F.create_map(*[x for m, w in weights.items() for x in (F.lit(m), F.lit(float(w)))])
    p = preds.filter(F.col("model").isin(list(weights))).join(template.select(KEY), KEY, "left_semi")
    if clip_scores:
        p = clipped(p)
    agg = p.groupBy(KEY).agg(
        F.sum(wmap[F.col("model")] * F.col("prediction")).alias("_s"),
        F.count("prediction").alias("_n"),
    )
    scored = agg.select(KEY, F.when(F.col("_n") == len(weights), F.col("_s")).alias("prediction"))
    return conform_to_template(template, scored, ["prediction"])


def consensus_vote(preds: DataFrame, template: DataFrame, n_files: int, t: float = 0.5) -> DataFrame:
    """Per template customer: files voting default (score strictly above t), the rest, and the share.

    The share divides by the number of files, not by the scores found; a NULL
    score or a missing line is a no-default vote.
    """
    votes = (
        preds.join(template.select(KEY), KEY, "left_semi")
        .groupBy(KEY)
        .agg(F.count_if(threshold_flag(F.col("prediction"), t)).alias("_votes"))
    )
    out = template.select(KEY).join(votes, KEY, "left")
    dc = F.coalesce(F.col("_votes"), F.lit(0)).cast("long")
    return out.select(
        KEY,
        dc.alias("default_count"),
        (F.lit(n_files) - dc).cast("long").alias("no_default_count"),
        (dc / F.lit(float(n_files))).alias("default_pct"),
    )


def consensus_labels(votes: DataFrame, threshold: float = 0.9) -> DataFrame:
    """1 when the share exceeds the threshold, 0 when below its complement, else -127 (abstain)."""
    pct = F.col("default_pct")
    target = (
        F.when(pct > F.lit(threshold), F.lit(1))
        .when(pct < F.lit(1 - threshold), F.lit(0))
        .otherwise(F.lit(MISSING_SENTINEL))
    )
    return votes.select(KEY, target.cast("int").alias("target"), F.col("no_default_count"))


def drop_abstained(labels: DataFrame, label: str = "target") -> DataFrame:
    """Keep rows with a usable label: not the abstain sentinel and not NULL."""
    return labels.filter(F.col(label).isNotNull() & (F.col(label) != MISSING_SENTINEL))
