"""Model matrices, cross-validated MLlib models, scoring, importances and tuning.

Training is distributed MLlib work on an assembled, persisted matrix; only
bounded state reaches the driver (fitted models, per-fold metrics, split
counts, parameter sets).  Folds come from the seeded hash of the customer,
so every customer is held out exactly once whatever the partitioning.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.metrics import risk_metric
from riskpanel.spec import MISSING_SENTINEL

KEY = "customer_ID"


def usable_labels(labels: DataFrame) -> DataFrame:
    """One known ``target`` per customer."""
    return labels.select(KEY, F.col("target").cast("double").alias("target")).where("target is not null").dropDuplicates([KEY])


def model_matrix(arrays: DataFrame, labels: DataFrame, fill: float = MISSING_SENTINEL) -> DataFrame:
    """One row per customer: ``features`` vector of its array (missing set to ``fill``) and ``label`` if known."""
    filled = F.transform("values", lambda x: F.coalesce(x, F.lit(float(fill))))
    vectors = arrays.select(KEY, array_to_vector(filled).alias("features"))
    return vectors.join(usable_labels(labels).withColumnRenamed("target", "label"), KEY, "left")


def positive_probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def cross_validate_oof(
    data: DataFrame, make: Callable[[], Estimator], k: int = 5, score: Callable[[DataFrame], F.Column] | None = None
):
    """Fit one model per fold on the other folds.

    ``data`` has customer_ID, features, label and fold.  Returns the out-of-fold
    scores (customer_ID, fold, target, oof_pred) and the fitted models.
    """
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["fold"]: r["n"] for r in data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        raise ValueError("cross-validation needs labelled customers in at least two folds")
    models, parts = [], []
    for f in (f for f in range(k) if f in sizes):  # a fold without customers has nobody to score
        model = make().fit(data.filter(F.col("fold") != f))
        models.append(model)
        held = model.transform(data.filter(F.col("fold") == f))
        s = score(held) if score else (positive_probability() if "probability" in held.columns else F.col("prediction"))
        parts.append(held.select(KEY, F.col("fold").cast("int"), F.col("label").cast("int").alias("target"), s.alias("oof_pred")))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    return oof, models


def fold_metrics(oof: DataFrame) -> DataFrame:
    """Risk metric per fold and pooled ('all')."""
    scored = oof.select(KEY, F.col("fold").cast("string").alias("model"), "target", F.col("oof_pred").alias("prediction"))
    pooled = oof.select(KEY, F.lit("all").alias("model"), "target", F.col("oof_pred").alias("prediction"))
    return risk_metric(scored.unionByName(pooled))


def logistic_score(wide: DataFrame, bias: float, weights: dict[str, float], fill: float = MISSING_SENTINEL) -> F.Column:
    """1 / (1 + exp(-(b + sum w * x))) with missing inputs set to ``fill``."""
    z = F.lit(float(bias))
    for c, w in weights.items():
        z = z + F.lit(float(w)) * F.coalesce(F.col(f"`{c}`"), F.lit(float(fill)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def holdout_metric(model, valid: DataFrame) -> float | None:
    scored = model.transform(valid)
    s = positive_probability() if "probability" in scored.columns else F.col("prediction")
    m = risk_metric(scored.select(KEY, F.lit("m").alias("model"), F.col("label").cast("int").alias("target"), s.alias("prediction")))
    row = m.collect()
    return row[0]["metric"] if row else None


def sample_params(space: dict, rng: random.Random) -> dict:
    """Draw one parameter set: ("int", lo, hi), ("log", lo, hi), ("choice", [..]) or ("cond", key, {value: subspace})."""
    out = {}
    for name, spec in space.items():
        kind = spec[0]
        if kind == "int":
            out[name] = rng.randint(spec[1], spec[2])
        elif kind == "log":
            import math

            out[name] = float(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2]))))
        elif kind == "uniform":
            out[name] = rng.uniform(spec[1], spec[2])
        elif kind == "choice":
            out[name] = rng.choice(spec[1])
    for name, spec in space.items():
        if spec[0] == "cond":
            sub = spec[2].get(out.get(spec[1]), {})
            out.update(sample_params(sub, rng))
    return out


def tune(
    fit: Callable[[dict, int], object], space: dict, n_trials: int = 20, timeout_s: float = 3600.0, seed: int = 42, parallelism: int = 4
) -> list[tuple[int, dict, object]]:
    """Seeded random search: the number, parameters and model of each trial, in order.

    ``fit`` takes parameters and a seed.  Trials run several at a time from
    driver threads, each submitting its own Spark jobs; trials not started
    before the timeout are skipped.
    """
    rng = random.Random(seed)
    drawn = [sample_params(space, rng) for _ in range(n_trials)]
    start = time.monotonic()

    def run(i: int) -> tuple[int, dict, object] | None:
        return None if time.monotonic() - start > timeout_s else (i, drawn[i], fit(drawn[i], seed + i))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return [r for r in pool.map(run, range(n_trials)) if r is not None]


def logistic(params: dict | None = None) -> LogisticRegression:
    p = {"regParam": 0.01, "elasticNetParam": 0.0, "maxIter": 100, **(params or {})}
    return LogisticRegression(featuresCol="features", labelCol="label", **p)
