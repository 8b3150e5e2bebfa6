"""Risk metric, blends and consensus labels on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from riskpanel.operators import ensemble as ens


def _scored(spark, labels):
    n = len(labels)
    rows = [("m", f"c{i:02d}", t, float(n - i)) for i, t in enumerate(labels)]
    return spark.createDataFrame(rows, "model string, customer_ID string, target int, prediction double")


def _preds(spark):
    rows = [("m1", "a", 0.1), ("m1", "b", 0.5), ("m1", "c", 0.5), ("m1", "d", 0.9),
            ("m2", "a", 0.2), ("m2", "b", 0.8), ("m2", "c", 0.4), ("m2", "d", 0.6)]
    return spark.createDataFrame(rows, "model string, customer_ID string, prediction double")


def test_blends_worked_by_hand(spark):
    preds = _preds(spark)
    template = spark.createDataFrame([(k,) for k in "abcde"], "customer_ID string")
    mean = {r[0]: r[1] for r in ens.mean_ensemble(preds, template).select("customer_ID", "prediction").collect()}
    rank = {r[0]: r[1] for r in ens.rank_ensemble(preds, template, buckets=2).select("customer_ID", "prediction").collect()}
    wt = {r[0]: r[1] for r in ens.weighted_ensemble(preds, template, {"m1": 0.67, "m2": 0.33}).collect()}
    assert [mean[k] for k in "abcd"] == pytest.approx([0.15, 0.65, 0.45, 0.75]) and mean["e"] is None
    assert [rank[k] for k in "abcd"] == pytest.approx([0.25, 0.8125, 0.5625, 0.875])
    assert [wt[k] for k in "abcd"] == pytest.approx([0.133, 0.599, 0.467, 0.801]) and wt["e"] is None


def test_consensus_labels_ten_files(spark):
    rows = [(m, k, 0.9 if i < votes else 0.1) for k, votes in (("zero", 0), ("one", 1), ("nine", 9), ("ten", 10)) for i, m in enumerate(f"m{j}" for j in range(10))]
    preds = spark.createDataFrame(rows, "model string, customer_ID string, prediction double")
    template = spark.createDataFrame([(k,) for k in ("zero", "one", "nine", "ten", "none")], "customer_ID string")
    labels = {r[0]: r[1] for r in ens.consensus_labels(ens.consensus_vote(preds, template, 10)).collect()}
    assert labels == {"zero": 0, "one": -127, "nine": -127, "ten": 1, "none": 0}
