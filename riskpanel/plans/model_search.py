"""Search over model families on one holdout, and scoring of new customers with the saved winner."""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import boosting as bt
from riskpanel.operators import models as ml
from riskpanel.operators import split as sp
from riskpanel.operators.metrics import risk_metric
from riskpanel.plans.modeling import ready_matrix
from riskpanel.plans.predictions import write_csv
from riskpanel.session import scratch_path, stored
from riskpanel.spec import KEY
from riskpanel.sources.tables import table_path

RESULT = "part string, customer_ID string, family string, target int, prediction double"


@dataclass(frozen=True)
class Family:
    """A kind of model: its parameters, and how to fit, score, save and load it.

    ``fit`` gets customers with ``features``, ``label`` and ``fold``, which is
    0 for those held out.
    """

    space: dict
    fit: Callable[[DataFrame, dict, int], Any]
    score: Callable[[Any, DataFrame], DataFrame]
    save: Callable[[Any, SparkSession, str], None]
    load: Callable[[SparkSession, str], Any]


def _given(params: dict) -> dict:
    """Parameters of the model itself; names that begin with _ only decide which others apply."""
    return {k: v for k, v in params.items() if not k.startswith("_")}


def _mllib_family(space: dict, make: Callable[..., Any], model: Any, seeded: bool) -> Family:
    def fit(data: DataFrame, params: dict, seed: int) -> Any:
        estimator = make(featuresCol="features", labelCol="label", **_given(params))
        return (estimator.setSeed(seed) if seeded else estimator).fit(data.where("fold != 0"))

    return Family(
        space, fit,
        score=lambda fitted, data: fitted.transform(data).select(KEY, ml.positive_probability().alias("prediction")),
        save=lambda fitted, spark, path: fitted.write().overwrite().save(path),
        load=lambda spark, path: model.read().session(spark).load(path),
    )


FAMILIES = {
    "boosted_trees": Family(
        {
            "depth": ("int", 2, 5), "rate": ("log", 0.03, 0.2), "patience": ("choice", [30]), "_drawn": ("choice", [True, False]),
            "_when_drawn": ("cond", "_drawn", {
                True: {"row_share": ("uniform", 0.5, 0.95), "feature_share": ("uniform", 0.3, 0.9)}, False: {"row_share": ("choice", [1.0])},
            }),
        },
        fit=lambda data, params, seed: bt.boost(data, [0], bt.Settings(**_given(params), seed=seed))[0].model,
        score=lambda model, data: bt.scored(data, [model]),
        save=lambda model, spark, path: model.save(spark, path),
        load=bt.BoostedTrees.load,
    ),
    "random_forest": _mllib_family(
        {
            "numTrees": ("int", 20, 60), "maxDepth": ("int", 4, 8), "bootstrap": ("choice", [True, False]),
            "_when_whole": ("cond", "bootstrap", {False: {"subsamplingRate": ("uniform", 0.5, 0.9)}}),
        },
        RandomForestClassifier, RandomForestClassificationModel, seeded=True,
    ),
    "logistic": _mllib_family(
        {
            "regParam": ("log", 1e-4, 1e-1), "_mixed": ("choice", [True, False]),
            "_when_mixed": ("cond", "_mixed", {True: {"elasticNetParam": ("uniform", 0.05, 1.0)}}),
        },
        LogisticRegression, LogisticRegressionModel, seeded=False,
    ),
}


def search_models(data: DataFrame, trials: int, timeout_s: float, seed: int = 42) -> tuple[list[dict], Any]:
    """Fit ``trials`` models of each family and return all trials, best first, with the best model.

    Families take turns, so that a timeout leaves none out; trials that would
    start after it are skipped, but for the first.  Ties go to the earlier trial.
    """
    rng, began, found, best = random.Random(seed), time.monotonic(), [], None
    target = data.where("fold = 0").select(KEY, F.col("label").cast("int").alias("target"))
    for number in range(trials * len(FAMILIES)):
        name = list(FAMILIES)[number % len(FAMILIES)]
        params = ml.sample_params(FAMILIES[name].space, rng)
        if found and time.monotonic() - began > timeout_s:
            break
        model = FAMILIES[name].fit(data, params, seed + number)
        scores = FAMILIES[name].score(model, data.where("fold = 0")).join(target, KEY).withColumn("model", F.lit(name))
        metric = next((r["metric"] for r in risk_metric(scores).collect()), None)
        trial = {"trial": number, "family": name, "params": json.dumps(_given(params), sort_keys=True), "metric": metric}
        if best is None or (metric is not None and (best[0]["metric"] is None or metric > best[0]["metric"])):
            best = trial, model
        found.append(trial)
    found.sort(key=lambda t: t is not best[0])
    return found, best[1]


def search_and_score(
    spark: SparkSession, train_path: str, score_path: str, out: str, trials: int = 1_000, timeout_s: float = 3_600.0, seed: int = 42
) -> str:
    """Tune all families on one holdout, save the winner, load it in a new session and score everyone with it.

    Below ``out``: ``trials``, ``model`` and ``params`` of the winner,
    ``scores`` as CSV, and ``result`` with the held-out and the scored customers.
    """
    data = ready_matrix(spark.read.parquet(train_path))
    parts = sp.holdout_split(data.select(KEY), (0.8,), seed).select(KEY, F.col("is_train").cast("int").alias("fold"))
    data = stored(data.join(parts, KEY), "search-rows")
    found, model = search_models(data, trials, timeout_s, seed)
    family = found[0]["family"]
    spark.createDataFrame([tuple(t.values()) for t in found], "trial int, family string, params string, metric double").write.mode("overwrite").parquet(f"{out}/trials")
    spark.createDataFrame([(json.dumps({"family": family, **json.loads(found[0]["params"])}),)], "params string").coalesce(1).write.mode("overwrite").text(f"{out}/params")
    FAMILIES[family].save(model, spark, f"{out}/model")

    fresh = spark.newSession()
    loaded = FAMILIES[json.loads(fresh.read.text(f"{out}/params").first()[0])["family"]].load(fresh, f"{out}/model")
    waiting = FAMILIES[family].score(loaded, ready_matrix(fresh.read.parquet(score_path)))
    write_csv(waiting, f"{out}/scores")
    data.where("fold = 0").select(KEY, "features", "label").write.mode("overwrite").parquet(f"{out}/holdout")
    holdout = fresh.read.parquet(f"{out}/holdout")
    held = FAMILIES[family].score(loaded, holdout).join(holdout.select(KEY, F.col("label").cast("int").alias("target")), KEY)
    waiting = fresh.read.schema(f"{KEY} string, prediction double").option("header", True).csv(f"{out}/scores").withColumn("target", F.lit(None).cast("int"))
    both = held.withColumn("part", F.lit("holdout")).unionByName(waiting.withColumn("part", F.lit("score")))
    both.select("part", KEY, F.lit(family).alias("family"), "target", "prediction").write.mode("overwrite").parquet(f"{out}/result")
    return f"{out}/result"


def model_search_scoring_job(spark: SparkSession, data_dir: str, trials: int = 3, timeout_s: float = 3_600.0, out: str | None = None) -> DataFrame:
    """Search on the labelled ready-made features and score the customers who wait for a score."""
    out = out or scratch_path(spark, "model-search")
    path = search_and_score(spark, table_path(data_dir, "train_features"), table_path(data_dir, "score_features"), out, trials, timeout_s)
    return spark.read.schema(RESULT).parquet(path)
