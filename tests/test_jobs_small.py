"""Whole jobs on small made-up tables: model search, refreshed features, delivery folders, blends and calibration."""

import json
import random

import pytest
from pyspark.sql import functions as F

from riskpanel.operators import features as fx
from riskpanel.operators.clean import denoised_panel
from riskpanel.plans import predictions, refresh, statements


def test_best_blend_is_the_best_of_all(spark, tmp_path):
    rng = random.Random(3)
    labels = [(f"c{i}", int(i % 4 == 0)) for i in range(80)]
    lines = [(f"shared/oof/{m}.csv", c, 0.5 * t * good + rng.random()) for m, good in zip(predictions.BLENDED_MODELS.values(), (1, 1, 0)) for c, t in labels]
    spark.createDataFrame([*lines, lines[0]], "src_file string, customer_ID string, prediction double").write.parquet(f"{tmp_path}/model_predictions.parquet")
    spark.createDataFrame([*labels, labels[0]], "customer_ID string, target int").write.parquet(f"{tmp_path}/default_labels.parquet")
    rows = predictions.blend_weight_search(spark, str(tmp_path), out=f"{tmp_path}/best").collect()
    assert len(rows) == 231 and all(r["w_01"] + r["w_04"] + r["w_05"] == 100 for r in rows)
    (best,) = [r for r in rows if r["is_best"]]
    assert (best["metric"], best["w_01"], best["w_04"]) == max((r["metric"], r["w_01"], r["w_04"]) for r in rows)
    weights = json.loads(spark.read.text(f"{tmp_path}/best").first()[0])
    assert list(weights.values()) == [best["w_01"] / 100, best["w_04"] / 100, best["w_05"] / 100]
    single = {r["model"]: r["metric"] for r in predictions.risk_metric_table(spark, str(tmp_path)).collect()}
    alone = next(r["metric"] for r in rows if r["w_01"] == 100)
    assert alone == pytest.approx(single["oof_01_gbdt_depth4"], abs=1e-8)


def test_delivery_folders_lose_nothing(spark, tmp_path):
    rows = [(1, "a", "x/1.csv", "2020-01-01"), (1, "a", "x/1.csv", "2020-01-01"), (2, "b", "x/2.csv", "2020-01-03"), (3, "b", "3.csv", "2020-01-02")]
    table = spark.createDataFrame(rows, "statement_id long, customer_ID string, src_file string, day string")
    table = table.select("statement_id", "customer_ID", "src_file", F.to_timestamp("day").alias("loaded_at"))
    table.where("src_file like 'x%'").write.parquet(f"{tmp_path}/one")
    table.where("src_file not like 'x%'").write.parquet(f"{tmp_path}/two")
    found = statements.load_delivery_folders(spark, [f"{tmp_path}/two", f"{tmp_path}/one"], table.schema, f"{tmp_path}/all")
    counts = {r["folder"]: (r["files"], r["rows"], r["statements"], r["customers"]) for r in found.collect()}
    assert counts == {"x": (2, 3, 2, 2), "": (1, 1, 1, 1)}
    assert spark.read.parquet(f"{tmp_path}/all").count() == 4


def test_refreshed_features_equal_a_full_rebuild(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    found = refresh.incremental_feature_refresh_job(spark, data_dir, out=f"{tmp_path}/job")
    panel = statements.panel(spark, data_dir)
    full = fx.baseline_features(panel, statements.panel_spec(panel))
    values = found.drop("refreshed")
    assert values.exceptAll(full).count() == 0 and full.exceptAll(values).count() == 0
    late = denoised_panel(statements.raw_statements(spark, data_dir).where("loaded_at >= timestamp'2019-01-01'"))
    touched = {r[0] for r in late.select("customer_ID").distinct().collect()}
    assert {r[0] for r in found.where("refreshed").select("customer_ID").distinct().collect()} == touched
    again, _ = refresh.refresh_features(found, spark.read.parquet(f"{tmp_path}/job/after/panel"), late, f"{tmp_path}/again")
    assert again.exceptAll(found).count() == 0 and again.count() == found.count()
