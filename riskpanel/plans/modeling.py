"""Model training, scoring, tuning and the end-to-end modelling jobs over a data folder.

Model input is the baseline feature table pivoted to one row per customer
with every missing feature set to -127, the same way for training and
scoring customers.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import boosting as bt
from riskpanel.operators import features as fx
from riskpanel.operators import models as ml
from riskpanel.operators import split as sp
from riskpanel.operators import transform as tf
from riskpanel.operators.metrics import risk_metric
from riskpanel.plans.predictions import _lines, _template
from riskpanel.plans.statements import panel, panel_spec
from riskpanel.session import scratch_path, stored
from riskpanel.sources.predictions import oof_scores, submissions
from riskpanel.sources.tables import read_table
from riskpanel.spec import CATEGORICAL, DATE, MISSING_SENTINEL, STATEMENT_ID, PanelSpec

KEY = "customer_ID"

# Fixed logistic scoring model for the template (bias and weights per wide feature).
FIXED_LOGISTIC_BIAS = -1.0
FIXED_LOGISTIC_WEIGHTS = {"P_2_last": -0.01, "D_39_last": 0.01, "B_1_mean": 0.005}


# --------------------------------------------------------------------------- matrices


def baseline_long(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return fx.baseline_features(p, panel_spec(p), labels=read_table(spark, data_dir, "default_labels"))


def baseline_arrays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    p = panel(spark, data_dir)
    return fx.baseline_arrays(p, panel_spec(p))


def training_matrix(arrays: DataFrame, pairs: list[tuple[str, str]], labels: DataFrame, k: int = 5, seed: int = 42):
    """Labelled customers' model matrix with folds, the full matrix, and the feature columns."""
    matrix = stored(ml.model_matrix(arrays, labels), "model-matrix")
    labelled = matrix.filter(F.col("label").isNotNull())
    folds = sp.kfold(labelled.select(KEY), k, seed)
    return labelled.join(folds, KEY), matrix, ["_".join(p) for p in pairs]


def template_matrix(spark: SparkSession, data_dir: str, matrix: DataFrame) -> DataFrame:
    return _template(spark, data_dir).join(matrix, KEY, "left")


def fit_gbt_folds(spark: SparkSession, data_dir: str, settings: bt.Settings = bt.Settings()):
    """Five-fold boosted trees on the baseline features, each stopped by its held-out fold."""
    data, matrix, cols = training_matrix(*baseline_arrays(spark, data_dir), read_table(spark, data_dir, "default_labels"))
    oof, models = bt.out_of_fold(data, settings)
    return oof, models, matrix, cols


# --------------------------------------------------------------------------- cross-validated trees


def keep_cross_validation(oof: DataFrame, models, path: str) -> DataFrame:
    """Write out-of-fold scores, fitted models and the risk metric per fold and pooled below ``path``; return the scores."""
    spark = oof.sparkSession
    oof.write.mode("overwrite").parquet(f"{path}/oof")
    for i, model in enumerate(models):
        model.save(spark, f"{path}/models/{i}")
    oof = spark.read.parquet(f"{path}/oof")
    ml.fold_metrics(oof).write.mode("overwrite").parquet(f"{path}/metrics")
    return oof


def gbt_classifier_cv_oof(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Five-fold boosted-tree classifier: out-of-fold probability per labelled customer, kept with models and metrics."""
    oof, models, _, _ = fit_gbt_folds(spark, data_dir)
    return keep_cross_validation(oof, models, out or scratch_path(spark, "classifier-folds"))


def gbt_regressor_cv_oof(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Five-fold boosted-tree regressor: out-of-fold score per labelled customer, kept with models and metrics."""
    oof, models, _, _ = fit_gbt_folds(spark, data_dir, bt.Settings(loss=bt.SQUARED))
    return keep_cross_validation(oof, models, out or scratch_path(spark, "regressor-folds"))


def fold_average_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    _, models, matrix, _ = fit_gbt_folds(spark, data_dir)
    tmpl = template_matrix(spark, data_dir, matrix)
    scored = bt.scored(tmpl, models)
    return _template(spark, data_dir).join(scored, KEY, "left")


def importance_tables(models, cols) -> tuple[list[tuple], list[tuple]]:
    """Per-fold split counts and the top-20 table (mean over folds that used a feature)."""
    per_fold = []
    totals: dict[str, list[int]] = {}
    for f, m in enumerate(models):
        for feat, n in m.split_counts(cols).items():
            per_fold.append((f, feat, n))
            totals.setdefault(feat, []).append(n)
    ranked = sorted(((sum(v) / len(v), feat, len(v)) for feat, v in totals.items()), key=lambda t: (-t[0], t[1]))
    top = [(i + 1, feat, imp, used) for i, (imp, feat, used) in enumerate(ranked[:20])]
    return per_fold, top


def split_importance_top_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    _, models, _, cols = fit_gbt_folds(spark, data_dir)
    per_fold, top = importance_tables(models, cols)
    path = out or scratch_path(spark, "split_counts")
    spark.createDataFrame(per_fold, "fold int, feature string, splits long").write.mode("overwrite").parquet(path)
    return spark.createDataFrame(top, "rank int, feature string, importance double, folds_used int")


def batch_score_template(spark: SparkSession, data_dir: str, bias: float = FIXED_LOGISTIC_BIAS, weights=None) -> DataFrame:
    """Score the template's customers; only their statements and the features with a weight are aggregated."""
    weights = weights or FIXED_LOGISTIC_WEIGHTS
    p = panel(spark, data_dir).join(_template(spark, data_dir), KEY, "left_semi")
    weighted = {name.rsplit("_", 1)[0] for name in weights}
    features = tuple(c for c in panel_spec(p).features if c in weighted)
    spec = PanelSpec(features=features, categorical=tuple(c for c in CATEGORICAL if c in features))
    long = fx.baseline_features(p.select(KEY, DATE, STATEMENT_ID, *features), spec)
    wide = fx.pivot_features(long, list(weights))
    scored = wide.select(KEY, ml.logistic_score(wide, bias, weights).alias("prediction"))
    return _template(spark, data_dir).join(scored, KEY, "left")


# --------------------------------------------------------------------------- scaled matrix models


def scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    p = stored(panel(spark, data_dir), "panel")  # read for the vocabulary, the shared values and the features
    merged, _ = tf.merged_arrays(p, panel_spec(p), read_table(spark, data_dir, "default_labels"))
    # One row per customer, kept so that every fit and transform plans from a short lineage.
    return stored(tf.scaled_vectors(merged), "scaled-vectors")


def whitened_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.whitened_pca(scaled_vectors(spark, data_dir))


def kmeans_cluster_feature(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return tf.kmeans_clusters(scaled_vectors(spark, data_dir), k)


def _holdout_frames(spark, data_dir, vectors: DataFrame):
    labels = read_table(spark, data_dir, "default_labels").select(KEY, F.col("target").cast("double").alias("label")).dropDuplicates([KEY])
    lab = vectors.filter(F.col("split") == "train").join(labels, KEY)
    hs = sp.holdout_split(lab.select(KEY), (0.8,), 42).select(KEY, "is_train")
    lab = lab.join(hs, KEY)
    test = vectors.filter(F.col("split") == "test").join(_template(spark, data_dir), KEY, "left_semi")
    return lab.filter("is_train"), lab.filter(~F.col("is_train")), test


def _score_holdout_and_test(model, holdout: DataFrame, test: DataFrame) -> DataFrame:
    h = model.transform(holdout).select(KEY, F.lit("holdout").alias("split"), ml.positive_probability().alias("prediction"))
    t = model.transform(test).select(KEY, F.lit("test").alias("split"), ml.positive_probability().alias("prediction"))
    return h.unionByName(t)


def linear_model_fit(spark: SparkSession, data_dir: str, l1: float = 0.0, l2: float = 0.01) -> DataFrame:
    train, holdout, test = _holdout_frames(spark, data_dir, scaled_vectors(spark, data_dir))
    reg = l1 + l2
    model = ml.logistic({"regParam": reg, "elasticNetParam": (l1 / reg) if reg > 0 else 0.0}).fit(train)
    return _score_holdout_and_test(model, holdout, test)


def neural_model_fit(
    spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (32, 16), epochs=(25, 50, 100), out: str | None = None, vectors: DataFrame | None = None
) -> DataFrame:
    """Feed-forward classifier on the standardised matrix; the best epoch budget by held-out metric is checkpointed.

    ``vectors`` is that matrix, if already built.  The budgets train side by side: a step is short, so one alone leaves executors idle.
    """
    vectors = scaled_vectors(spark, data_dir) if vectors is None else vectors
    train, holdout, test = _holdout_frames(spark, data_dir, vectors)
    d = len(train.select("features").first()["features"])

    def trained(n: int):
        network = MultilayerPerceptronClassifier(layers=[d, *hidden, 2], blockSize=1024, maxIter=n, seed=42, featuresCol="features", labelCol="label")
        model = network.fit(train)
        return model, ml.holdout_metric(model, holdout)

    with ThreadPoolExecutor(len(epochs)) as pool:
        found = list(pool.map(trained, epochs))
    best, best_value = None, None
    for model, value in found:
        if best is None or (value is not None and (best_value is None or value > best_value)):
            best, best_value = model, value
    path = out or scratch_path(spark, "neural_best")
    best.write().overwrite().save(path)
    return _score_holdout_and_test(best, holdout, test)


# --------------------------------------------------------------------------- stacking, persistence, tuning, selection


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model over paired out-of-fold scores, applied to the matching submission scores."""
    lines = _lines(spark, data_dir)
    num = F.regexp_extract(F.col("model"), r"_(\d\d)_", 1)
    oof = oof_scores(lines).withColumn("pair", num)
    subs = submissions(lines).withColumn("pair", num)
    pairs = sorted(set(r["pair"] for r in oof.select("pair").distinct().collect()) & set(r["pair"] for r in subs.select("pair").distinct().collect()))
    cols = [f"s{p}" for p in pairs]

    def wide(df):
        w = df.filter(F.col("prediction").isNotNull()).groupBy(KEY).pivot("pair", pairs).agg(F.first("prediction"))
        w = w.toDF(KEY, *cols).na.drop(subset=cols)
        return VectorAssembler(inputCols=cols, outputCol="features").transform(w)

    labels = read_table(spark, data_dir, "default_labels").select(KEY, F.col("target").cast("double").alias("label")).dropDuplicates([KEY])
    train = wide(oof).join(labels, KEY)
    model = ml.logistic({"regParam": 0.0}).fit(train)
    test = wide(subs).join(_template(spark, data_dir), KEY, "left_semi")
    return model.transform(test).select(KEY, ml.positive_probability().alias("prediction"))


def model_persist_reload(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save the fold models with parameters as JSON, reload them in a new session, score both ways."""
    settings = bt.Settings()
    _, models, matrix, _ = fit_gbt_folds(spark, data_dir, settings)
    path = out or scratch_path(spark, "fold_models")
    for i, m in enumerate(models):
        m.save(spark, f"{path}/fold={i}")
    spark.createDataFrame([(json.dumps(asdict(settings)),)], "params string").write.mode("overwrite").text(f"{path}/params")
    fresh = spark.newSession()
    loaded = [bt.BoostedTrees.load(fresh, f"{path}/fold={i}") for i in range(len(models))]
    if bt.Settings(**json.loads(fresh.read.text(f"{path}/params").first()[0])) != settings:
        raise RuntimeError("reloaded parameters differ from the saved ones")
    tmpl = template_matrix(spark, data_dir, matrix)
    saved = bt.scored(tmpl, models).withColumnRenamed("prediction", "prediction_saved")
    return saved.join(bt.scored(tmpl, loaded).withColumnRenamed("prediction", "prediction_reloaded"), KEY)


def ready_matrix(table: DataFrame) -> DataFrame:
    """``customer_ID``, ``features`` and, where there is a target, ``label`` of ready-made features; missing values become -127."""
    names = [c for c in table.columns if c not in (KEY, "target")]
    values = F.array(*(F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)), F.lit(float(MISSING_SENTINEL))) for c in names))
    label = [F.col("target").cast("double").alias("label")] if "target" in table.columns else []
    return table.select(KEY, array_to_vector(values).alias("features"), *label)


def gbt_early_stopping_patience(
    spark: SparkSession, data_dir: str, patience: int = 100, max_rounds: int = 9_999, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Boost trees on four fifths of the customers until the others' loss stands still, and report every round's losses.

    The model, cut back to its best round, and the held-out customers'
    predictions are written below ``out``.
    """
    data = ready_matrix(read_table(spark, data_dir, "train_features"))
    parts = sp.holdout_split(data.select(KEY), (0.8,), seed)
    data = data.join(parts.select(KEY, F.col("is_train").cast("int").alias("fold")), KEY)
    (found,) = bt.boost(data, [0], bt.Settings(patience=patience, max_rounds=max_rounds, seed=seed))
    path = out or scratch_path(spark, "early-stopping")
    found.model.save(spark, f"{path}/model")
    bt.scored(data.where("fold = 0"), [found.model]).write.mode("overwrite").parquet(f"{path}/heldout")
    rows = [(*losses, losses[0] == found.best_round) for losses in found.losses]
    return spark.createDataFrame(rows, "round int, train_loss double, heldout_loss double, is_best boolean")


# Search space of the boosted-tree tuning: integer, log-scale, uniform, categorical and conditional parameters.
GBT_SPACE = {
    "depth": ("int", 2, 6),
    "max_rounds": ("int", 10, 60),
    "rate": ("log", 0.01, 0.3),
    "row_share": ("uniform", 0.5, 1.0),
    "feature_share": ("choice", [0.6, 0.8, 1.0]),
    "_regularise": ("choice", [True, False]),
    "_when_regularised": ("cond", "_regularise", {True: {"least_rows": ("int", 2, 20), "least_gain": ("log", 1e-4, 1e-1)}}),
}


def _fixed_rounds(params: dict, seed: int) -> bt.Settings:
    """Settings of trees that grow for all their rounds, so that held-out customers only measure them."""
    given = {k: v for k, v in params.items() if not k.startswith("_")}
    return bt.Settings(**given, patience=given["max_rounds"], seed=seed, cut_back=False)


def _labelled_holdout(spark, data_dir) -> DataFrame:
    """Labelled customers' model matrix; fold 0 is held out, fold 1 trains."""
    arrays, _ = baseline_arrays(spark, data_dir)
    lab = stored(ml.model_matrix(arrays, read_table(spark, data_dir, "default_labels")), "model-matrix").filter(F.col("label").isNotNull())
    hs = sp.holdout_split(lab.select(KEY), (0.8,), 42).select(KEY, F.col("is_train").cast("int").alias("fold"))
    return lab.join(hs, KEY)


def holdout_metrics(valid: DataFrame, models: dict[str, bt.BoostedTrees]) -> dict[str, float | None]:
    """Risk metric of each model over the held-out customers, all measured together."""
    scores = [bt.scored(valid, [m]).withColumn("model", F.lit(name)) for name, m in models.items()]
    target = valid.select(KEY, F.col("label").cast("int").alias("target"))
    return {r["model"]: r["metric"] for r in risk_metric(reduce(DataFrame.unionByName, scores).join(target, KEY)).collect()}


def hyperparameter_tuning(spark: SparkSession, data_dir: str, n_trials: int = 20, timeout_s: float = 3600.0, out: str | None = None) -> DataFrame:
    data = _labelled_holdout(spark, data_dir)
    rows = bt.binned_rows(data)
    found = ml.tune(
        lambda params, seed: bt.grow(rows, [0], _fixed_rounds(params, seed))[0].model,
        GBT_SPACE, n_trials, timeout_s, parallelism=max(2, spark.sparkContext.defaultParallelism),
    )
    values = holdout_metrics(stored(data.where("fold = 0"), "held-out"), {str(i): model for i, _, model in found})
    trials = [{"trial": i, "params": json.dumps(params, sort_keys=True), "value": values.get(str(i))} for i, params, _ in found]
    best = max(trials, key=lambda t: (t["value"] is not None, t["value"] if t["value"] is not None else 0, -t["trial"]))
    path = out or scratch_path(spark, "best_params")
    spark.createDataFrame([(best["params"],)], "params string").write.mode("overwrite").text(path)
    rows = [(t["trial"], t["params"], t["value"], t["trial"] == best["trial"]) for t in sorted(trials, key=lambda t: t["trial"])]
    return spark.createDataFrame(rows, "trial int, params string, value double, is_best boolean")


def automl_model_selection(spark: SparkSession, data_dir: str, time_budget_s: float = 3600.0) -> DataFrame:
    """Boosted trees, random forest and regularised logistic regression, each scored on one holdout."""
    import time

    data = stored(_labelled_holdout(spark, data_dir), "labelled-matrix")
    train, valid = data.where("fold = 1"), data.where("fold = 0")

    def boosted(params: dict) -> float | None:
        (found,) = bt.boost(data, [0], _fixed_rounds(params, 42))
        return holdout_metrics(valid, {"gbt": found.model}).get("gbt")

    def forest(params: dict) -> float | None:
        return ml.holdout_metric(RandomForestClassifier(featuresCol="features", labelCol="label", seed=42, **params).fit(train), valid)

    candidates = [
        ("gbt", {"depth": 4, "max_rounds": 50, "rate": 0.05, "row_share": 1.0, "feature_share": 1.0}, boosted),
        ("random_forest", {"numTrees": 50, "maxDepth": 6}, forest),
        ("logistic", {"regParam": 0.01, "elasticNetParam": 0.5}, lambda p: ml.holdout_metric(ml.logistic(p).fit(train), valid)),
    ]
    start, rows = time.monotonic(), []
    for family, params, measure in candidates:
        if time.monotonic() - start > time_budget_s:
            break
        rows.append((family, json.dumps(params, sort_keys=True), measure(params)))
    best = max(rows, key=lambda r: (r[2] is not None, r[2] or 0.0))
    out = [(f, p, v, (f, p, v) == best) for f, p, v in rows]
    return spark.createDataFrame(out, "family string, params string, value double, is_best boolean")


def correlation_feature_reduction(spark: SparkSession, data_dir: str, max_corr: float = 0.7) -> DataFrame:
    long = baseline_long(spark, data_dir)
    labelled = long.filter(F.col("feature") == "target").select(KEY)
    feats = long.join(labelled, KEY, "left_semi")
    pairs = sorted(
        (r["feature"], r["stat"]) for r in feats.filter(F.col("feature") != "target").select("feature", "stat").distinct().collect()
    )
    names = [f"{f}_{s}" for f, s in pairs]
    with_target = feats.withColumn(
        "feature", F.when(F.col("feature") == "target", F.lit("~target")).otherwise(F.col("feature"))
    )
    arrays = fx.long_to_array(with_target, names + ["~target_label"])
    corr = tf.pairwise_correlations(arrays, len(names) + 1)
    d = len(names)
    label_corr = corr[:d, d]
    keep = tf.correlation_keep(names, corr[:d, :d], label_corr, max_corr)
    rows = [(f, s, float(label_corr[i]), bool(keep[i])) for i, (f, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, stat string, label_corr double, kept boolean")


def tfidf_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word TF-IDF of the statements' text columns: identifier, text codes and delivery path."""
    raw = read_table(spark, data_dir, "card_statements").dropDuplicates(["statement_id"])
    return tf.tfidf(raw, "statement_id", ["customer_ID", "D_63", "D_64", "src_file"])
