"""Physical-plan properties the feature jobs rely on at scale."""

import pytest

from riskpanel.operators import features as fx
from riskpanel.operators.clean import denoised_panel
from riskpanel.plans import modeling, predictions
from riskpanel.spec import PanelSpec


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_aggregate_adds_no_exchange_after_clustering(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        raw = spark.read.parquet(f"{data_root}/sf0.001/card_statements.parquet")
        panel = denoised_panel(raw)
        spec = PanelSpec.from_schema(panel.schema)
        plan = _plan(fx.numeric_stats(panel.repartition("customer_ID"), spec, "", fx.SIX))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.split("\n") if "Exchange " in line]
    assert len(exchanges) == 2, exchanges  # de-duplication by statement_id, clustering by customer
    assert "Python" not in plan and "Expand" not in plan
    assert "*(" in plan  # whole-stage code generation


def test_categorical_distinct_count_plans_no_expand(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/card_statements.parquet")
    panel = denoised_panel(raw)
    spec = PanelSpec.from_schema(panel.schema)
    plan = _plan(fx.categorical_stats(panel.repartition("customer_ID"), spec, fx.fit_vocabulary(panel, spec.categorical)))
    assert "Expand" not in plan and "Python" not in plan


def test_panel_shuffles_denoised_statements_and_sorts_them_once(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(denoised_panel(spark.read.parquet(f"{data_root}/sf0.001/card_statements.parquet")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Aggregate" not in plan and plan.count("Sort [") == 1, plan
    raw = [line for line in plan[: plan.index("Exchange ")].split("\n") if "src_file" in line]
    assert not raw, raw  # no raw column is left above the exchange


def test_merged_matrix_reads_a_stored_panel(spark, data_root, monkeypatch):
    seen = []

    def merged(panel, spec, labels):
        seen.append(_plan(panel))
        raise InterruptedError

    monkeypatch.setattr(modeling.tf, "merged_arrays", merged)
    with pytest.raises(InterruptedError):
        modeling.scaled_vectors(spark, f"{data_root}/sf0.001")
    assert "Exchange" not in seen[0], seen  # the statements are not cleaned again for each pass


def test_extended_training_set_uses_the_features_given(spark, data_root, monkeypatch):
    features = modeling.baseline_arrays(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(predictions, "panel", lambda *_: pytest.fail("the features were given"))
    extended = predictions.extend_training_set(spark, f"{data_root}/sf0.001", features=features)
    assert extended.where("source = 'train'").count() > 0
