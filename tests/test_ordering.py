"""Distributed ordering primitives against single-window brute force, at several partition counts."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskpanel.functions.ordering import average_rank, ordered_scan


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    return [(rng.choice("ab"), f"k{i:04d}", rng.choice([None, 0.0, 0.5, 1.0, rng.random()]), rng.randint(0, 1)) for i in range(n)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ordered_scan_equals_window(spark, parts):
    df = spark.createDataFrame(_rows(), "g string, k string, v double, t int").repartition(parts)
    df = df.fillna({"v": -1.0})
    got = ordered_scan(df, ["g"], [F.col("v").desc(), F.col("k").asc()], ["t"])
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    want = df.select("g", "k", F.row_number().over(w).alias("position"), F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_t"))
    assert sorted(got.select("g", "k", "position", "cum_t").collect()) == sorted(want.collect())


@pytest.mark.parametrize("buckets", [1, 4])
def test_average_rank_matches_pandas(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k string, v double, t int")
    got = {r["k"]: (r["avg_rank"], r["n_values"]) for r in average_rank(df, ["g"], "v", buckets=buckets).collect()}
    import pandas as pd

    pdf = pd.DataFrame(rows, columns=["g", "k", "v", "t"])
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    for k, r in zip(pdf["k"], pdf["r"]):
        if pd.isna(r):
            assert got[k][0] is None
        else:
            assert got[k][0] == pytest.approx(r)
