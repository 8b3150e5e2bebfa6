"""Scalar semantics: quantising, denoising, clipping, votes and hashes."""

import pytest
from pyspark.sql import functions as F

from riskpanel.functions.scalar import clip, denoise_value, floor_divide, seeded_hash, threshold_flag


def _col(spark, values, fn, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_floor_divide_matches_float64_floor_division(spark):
    xs = [0.0, 0.5, 1.0, -1.0, 2.5, 29.0]
    assert _col(spark, xs, floor_divide) == [x // 0.01 for x in xs] == [0, 49, 99, -100, 249, 2899]


def test_floor_divide_many_values(spark):
    xs = [i / 1000 for i in range(-2500, 2501)]
    assert _col(spark, xs, floor_divide) == [x // 0.01 for x in xs]


def test_denoise_floor_times_hundred_nan_is_null(spark):
    assert _col(spark, [0.29, 0.999, -0.001, None, float("nan")], denoise_value) == [28, 99, -1, None, None]


def test_clip_keeps_null(spark):
    assert _col(spark, [-0.5, 0.3, 1.7, None], clip) == [0.0, 0.3, 1.0, None]


def test_threshold_is_strict_and_null_votes_no(spark):
    assert _col(spark, [0.5, 0.51, None, float("nan")], threshold_flag) == [False, True, False, False]


def test_seeded_hash_value(spark):
    df = spark.createDataFrame([("1",)], "k string")
    assert df.select(seeded_hash(F.col("k"), 42)).first()[0] == 401063473960680634
