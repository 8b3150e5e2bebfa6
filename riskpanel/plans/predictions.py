"""Prediction files: scanning, consensus labels, blends and out-of-fold evaluation.

Every function reads the tables of a data folder and returns a DataFrame;
the job functions also write their CSV outputs (header, no index column) to
fresh folders under the shared checkpoint location or to given paths.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.scalar import clip
from riskpanel.operators import ensemble as ens
from riskpanel.operators import metrics as mx
from riskpanel.operators.clean import clean_labels
from riskpanel.plans.statements import panel
from riskpanel.session import scratch_path, stored
from riskpanel.sources.predictions import SUBMISSION_PREFIX, oof_scores, scan_predictions, submissions
from riskpanel.sources.tables import read_table

# Weights of the two-model weighted blend (model name -> weight).
BLEND_WEIGHTS = {"sub_01_gbdt_depth4_seed42": 0.67, "sub_08_gbdt_lag_features": 0.33}
CONFORM_MODEL = "sub_04_leafwise_5fold"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def _template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_template").select("customer_ID").dropDuplicates(["customer_ID"])


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with one header line and no index column; overwrites ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def submission_file_count(lines: DataFrame) -> int:
    """Number of distinct submission files (one small aggregate)."""
    return submissions(lines).select("model").distinct().count()


# --------------------------------------------------------------------------- scans


def prediction_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_predictions(_lines(spark, data_dir)).select("model", "kind", "customer_ID", "prediction")


def check_submissions(lines: DataFrame, template: DataFrame) -> DataFrame:
    """One row per prediction file: how its customers and scores agree with the template, and whether it is accepted.

    Lines merge by file and customer first, so repeated lines cost nothing
    later.  Only missing, unknown or unscored customers reject a file.
    """
    wanted = template.count()
    stray = F.col("unnamed_index").isNotNull()
    score = F.max(F.col("prediction").cast("double"))
    merged = lines.groupBy("src_file", "customer_ID").agg(F.count(F.lit(1)).alias("_n"), score.alias("_p"), F.max(stray).alias("_stray"))
    known, p = F.col("_known").isNotNull(), F.col("_p")
    found = merged.join(template.select("customer_ID", F.lit(True).alias("_known")), "customer_ID", "left").groupBy("src_file").agg(
        F.sum("_n").alias("lines"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(~known).alias("unknown"),
        (F.lit(wanted) - F.count_if(known)).cast("long").alias("missing"),
        F.count_if(known & (p.isNull() | F.isnan(p))).alias("unscored"),
        F.count_if(known & ~F.isnan(p) & ((p < 0) | (p > 1))).alias("outside"),
        F.max("_stray").alias("stray_index"),
    )
    return found.withColumn("accepted", (F.col("missing") == 0) & (F.col("unknown") == 0) & (F.col("unscored") == 0))


def prediction_file_check_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check every submission file before it may vote or be blended.

    Below ``out``: the ``report``, the ``accepted`` predictions with one line
    per customer between 0 and 1, and the lines of ``rejected`` files unchanged.
    """
    out = out or scratch_path(spark, "prediction-check")
    lines = _lines(spark, data_dir).where(F.col("src_file").startswith(SUBMISSION_PREFIX))
    check_submissions(lines, _template(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    good = lines.join(report.where("accepted"), "src_file", "left_semi").dropDuplicates(["src_file", "customer_ID"])
    good.select("src_file", "customer_ID", clip(F.col("prediction")).alias("prediction")).write.mode("overwrite").parquet(f"{out}/accepted")
    lines.join(report.where("not accepted"), "src_file", "left_semi").select(lines.columns).write.mode("overwrite").parquet(f"{out}/rejected")
    return report


def strip_prediction_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite files that carry a stray index column without it, one folder per file under ``out``."""
    lines = _lines(spark, data_dir)
    flagged = lines.groupBy("src_file").agg(F.count("unnamed_index").alias("_n")).filter(F.col("_n") > 0)
    rows = lines.join(flagged.select("src_file"), "src_file", "left_semi")
    out = out or scratch_path(spark, "stripped_predictions")
    cleaned = rows.select(
        F.regexp_replace(F.col("src_file"), "[^A-Za-z0-9_.-]", "_").alias("file"), "customer_ID", "prediction"
    )
    cleaned.write.mode("overwrite").partitionBy("file").option("header", True).csv(out)
    return rows.select("src_file", "customer_ID", F.col("prediction").cast("double"), F.col("unnamed_index").cast("long").alias("line"))


# --------------------------------------------------------------------------- consensus and blends


def consensus_vote_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    lines = _lines(spark, data_dir)
    votes = ens.consensus_vote(submissions(lines), _template(spark, data_dir), submission_file_count(lines))
    path = write_csv(votes, out or scratch_path(spark, "consensus"))
    return read_csv(spark, path, "customer_ID string, default_count bigint, no_default_count bigint, default_pct double")


def consensus_label_table(spark: SparkSession, data_dir: str, out: str | None = None, threshold: float = 0.9) -> DataFrame:
    lines = _lines(spark, data_dir)
    votes = ens.consensus_vote(submissions(lines), _template(spark, data_dir), submission_file_count(lines))
    labels = ens.consensus_labels(votes, threshold)
    path = write_csv(labels, out or scratch_path(spark, "pseudo_labels"))
    return read_csv(spark, path, "customer_ID string, target int, no_default_count bigint")


def mean_blend(spark: SparkSession, data_dir: str, models=None, clip_scores: bool = False) -> DataFrame:
    return ens.mean_ensemble(submissions(_lines(spark, data_dir)), _template(spark, data_dir), models, clip_scores)


def rank_blend(spark: SparkSession, data_dir: str, models=None, clip_scores: bool = False) -> DataFrame:
    return ens.rank_ensemble(submissions(_lines(spark, data_dir)), _template(spark, data_dir), models, clip_scores)


def weighted_blend(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    return ens.weighted_ensemble(
        submissions(_lines(spark, data_dir)), _template(spark, data_dir), weights or BLEND_WEIGHTS
    )


def blend_predictions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clip every submission score to [0, 1], then write mean, rank and weighted blends as CSV."""
    subs, template = submissions(_lines(spark, data_dir)), _template(spark, data_dir)
    out = out or scratch_path(spark, "blends")
    blends = {
        "mean_pred": ens.mean_ensemble(subs, template, clip_scores=True).select("customer_ID", "prediction"),
        "rank_pred": ens.rank_ensemble(subs, template, clip_scores=True).select("customer_ID", "prediction"),
        "weighted_pred": ens.weighted_ensemble(subs, template, BLEND_WEIGHTS, clip_scores=True),
    }
    result = template
    for name, df in blends.items():
        path = write_csv(df.orderBy("customer_ID"), f"{out}/{name}")
        back = read_csv(spark, path, "customer_ID string, prediction double")
        result = result.join(back.withColumnRenamed("prediction", name), "customer_ID", "left")
    return result.select("customer_ID", "mean_pred", "rank_pred", "weighted_pred")


def conform_file_to_template(spark: SparkSession, data_dir: str, model: str = CONFORM_MODEL, out: str | None = None) -> DataFrame:
    """One prediction per template customer from one file, written as CSV sorted by customer."""
    preds = scan_predictions(_lines(spark, data_dir)).filter(F.col("model") == model)
    conformed = ens.conform_to_template(_template(spark, data_dir), preds, ["prediction"])
    path = write_csv(conformed.orderBy("customer_ID"), out or scratch_path(spark, "conformed"))
    return read_csv(spark, path, "customer_ID string, prediction double")


def global_pct_rank(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Average rank / count of every line's score within its file; NULL scores get NULL."""
    from riskpanel.functions.ordering import average_rank

    preds = scan_predictions(_lines(spark, data_dir)).select("model", "customer_ID", "prediction")
    r = average_rank(preds, ["model"], "prediction", buckets=buckets)
    return r.select("model", "customer_ID", (F.col("avg_rank") / F.col("n_values")).alias("pct_rank"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = scan_predictions(_lines(spark, data_dir)).select("model", "prediction")
    return mx.score_histogram(preds)


# --------------------------------------------------------------------------- out-of-fold evaluation


def labelled_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores joined to their labels; NULL scores and unlabelled customers dropped."""
    labels = clean_labels(read_table(spark, data_dir, "default_labels"))
    return (
        oof_scores(_lines(spark, data_dir))
        .filter(F.col("prediction").isNotNull())
        .join(labels, "customer_ID")
    )


def risk_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.risk_metric(labelled_oof(spark, data_dir))


def cumulative_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.cumulative_gains(labelled_oof(spark, data_dir))


def regression_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.regression_metrics(labelled_oof(spark, data_dir))


def classification_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.classification_metrics(labelled_oof(spark, data_dir))


def oof_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct panel customers joined to out-of-fold scores, with the label where one exists."""
    keys = panel(spark, data_dir).select("customer_ID").distinct()
    labels = clean_labels(read_table(spark, data_dir, "default_labels"))
    oof = oof_scores(_lines(spark, data_dir)).join(keys, "customer_ID", "left_semi")
    return oof.join(labels, "customer_ID", "left").select(
        "model", "customer_ID", F.col("target").cast("int"), F.col("prediction").alias("oof_pred")
    )


def extend_training_set(
    spark: SparkSession, data_dir: str, out: str | None = None, threshold: float = 0.9, features: tuple[DataFrame, list[tuple[str, str]]] | None = None
) -> DataFrame:
    """Labelled customers' baseline features plus confidently pseudo-labelled template customers.

    Pseudo rows carry the pseudo-label as their target row; abstained customers
    and customers that already have a real label are left out.  The table is
    written sorted by customer and read back to confirm its row count.
    ``features`` are the baseline arrays and their (feature, stat) pairs, if already built.
    """
    from riskpanel.operators import features as fx
    from riskpanel.operators import models as ml
    from riskpanel.plans.statements import panel_spec

    labels = read_table(spark, data_dir, "default_labels")
    real = labels.select("customer_ID").distinct()
    lines = _lines(spark, data_dir)
    votes = ens.consensus_vote(submissions(lines), _template(spark, data_dir), submission_file_count(lines))
    pseudo = ens.drop_abstained(ens.consensus_labels(votes, threshold)).join(real, "customer_ID", "left_anti")
    if features is None:
        p = panel(spark, data_dir)
        arrays, pairs = fx.baseline_arrays(p, panel_spec(p))
        features = stored(arrays, "baseline-arrays"), pairs
    train = real.join(ml.usable_labels(labels), "customer_ID", "left").withColumn("source", F.lit("train"))
    chosen = train.unionByName(ml.usable_labels(pseudo).withColumn("source", F.lit("pseudo")))
    extended = fx.labelled_rows(*features, chosen, ("source",), "inner")
    path = out or scratch_path(spark, "extended_train")
    extended.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    expected, got = extended.count(), back.count()
    if expected != got:
        raise RuntimeError(f"extended training table has {got} rows, expected {expected}")
    return back


# --------------------------------------------------------------------------- blend weights and calibration

BLENDED_MODELS = {"w_01": "oof_01_gbdt_depth4", "w_04": "oof_04_leafwise", "w_05": "oof_05_attention_net"}


def blend_weight_search(spark: SparkSession, data_dir: str, step: int = 5, out: str | None = None) -> DataFrame:
    """Risk metric of every blend of three models whose weights are multiples of ``step`` percent; the best is saved as JSON.

    All blends are ordered and measured together.  Only customers with a label
    and a score by all three models count.
    """
    names = list(BLENDED_MODELS)
    triples = [(a, b, 100 - a - b) for a in range(0, 101, step) for b in range(0, 101 - a, step)]
    grid = spark.createDataFrame([(f"{w[0]}-{w[1]}", *w) for w in triples], "model string, " + ", ".join(f"{n} int" for n in names))
    scores = labelled_oof(spark, data_dir).where(~F.isnan("prediction") & F.col("model").isin(*BLENDED_MODELS.values()))
    one = [F.max(F.when(F.col("model") == model, F.col("prediction"))).alias(f"p_{name}") for name, model in BLENDED_MODELS.items()]
    blends = scores.groupBy("customer_ID", "target").agg(*one).dropna()
    blends = blends.withColumn(names[0], F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))))
    blends = blends.withColumn(names[1], F.explode(F.sequence(F.lit(0), 100 - F.col(names[0]), F.lit(step))))
    blends = blends.withColumn(names[2], 100 - F.col(names[0]) - F.col(names[1]))
    blended = sum((F.col(n) * F.col(f"p_{n}") for n in names), F.lit(0.0)) / 100
    metric = mx.risk_metric(blends.select("customer_ID", "target", F.concat_ws("-", *names[:2]).alias("model"), F.round(blended, 9).alias("prediction")))
    rows = grid.join(metric, "model", "left").select(*names, F.round("metric", 9).alias("metric")).collect()  # one for each triple
    best = max((r for r in rows if r["metric"] is not None), key=lambda r: (r["metric"], r[0], r[1]), default=None)
    if best is not None:
        weights = json.dumps({BLENDED_MODELS[n]: best[n] / 100 for n in names})
        spark.createDataFrame([(weights,)], "weights string").coalesce(1).write.mode("overwrite").text(out or scratch_path(spark, "blend-weights"))
    schema = ", ".join(f"{n} int" for n in names) + ", metric double, is_best boolean"
    return spark.createDataFrame([(*r, r is best) for r in rows], schema)


def score_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed default rates by score decile of each model.

    Non-defaulters were drawn one in twenty, so each stands for twenty in all rates.
    """
    scores = labelled_oof(spark, data_dir).where(~F.isnan("prediction")).withColumn("prediction", clip(F.col("prediction")))
    return mx.calibration(scores)
