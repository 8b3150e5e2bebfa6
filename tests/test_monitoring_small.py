"""Exact ranks, drift, gap filling, file checks and risk monitoring against plain versions on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskpanel.operators import fill
from riskpanel.operators.drift import feature_drift
from riskpanel.operators.exact_ranks import exact_month_rank_features, quantised_statistics
from riskpanel.plans import modeling, monitor, predictions, statements
from riskpanel.sources.statements import schema_from_dictionary
from riskpanel.spec import PanelSpec
from riskpanel.streaming.scores import current_scores, start_score_refresh

STEP = Fraction(0.01)


def _root_steps(square: Fraction) -> int:
    return math.isqrt(math.floor(square / STEP**2))


def test_exact_month_ranks_equal_fractions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("aabcd"), dt.date(2020, rng.randint(1, 3), rng.randint(1, 28)), i, rng.choice([None, 0.0, 1.0, 2.0, 5.0]), rng.choice([None, 3.0]))
        for i in range(90)
    ] + [("alone", dt.date(2020, 5, 1), 100, None, None)]
    panel = spark.createDataFrame(rows, "customer_ID string, S_2 date, statement_id long, x float, P_9 float")
    spec = PanelSpec(features=("x", "P_9"), categorical=())
    found = {(r[0], r[1], r[2]): r[3] for r in exact_month_rank_features(panel, spec).collect()}
    moved = exact_month_rank_features(panel.orderBy(F.rand(1)).repartition(5), spec, buckets=3)
    assert {(r[0], r[1], r[2]): r[3] for r in moved.collect()} == found
    assert len(found) == 5 * 2 * 6
    for at, name in ((3, "x"), (4, "P_9")):
        value = {r[2]: 0.0 if r[at] is None and name == "P_9" else r[at] for r in rows}
        months = defaultdict(list)
        for r in rows:
            if value[r[2]] is not None:
                months[r[1].month].append(value[r[2]])
        ranks = defaultdict(list)
        for r in sorted(rows, key=lambda r: r[1:3]):
            v, others = value[r[2]], months[r[1].month]
            if v is not None:
                ranks[r[0]].append(Fraction(2 * sum(o < v for o in others) + others.count(v) + 1, 2 * len(others)))
        for customer in {r[0] for r in rows}:
            x = ranks[customer]
            mean = sum(x) / len(x) if x else None
            want = {"sum": math.floor(sum(x) / STEP)}
            want |= {s: math.floor(v / STEP) if x else None for s, v in (("mean", mean), ("min", min(x, default=0)), ("max", max(x, default=0)), ("last", x[-1] if x else 0))} if x else dict.fromkeys(("mean", "min", "max", "last"))
            want["std"] = _root_steps(sum((v - mean) ** 2 for v in x) / (len(x) - 1)) if len(x) > 1 else None
            assert {s: found[(customer, f"ym_rank_{name}", s)] for s in want} == want


def test_values_on_a_step_are_rounded_down_exactly():
    def one(numerator, denominator):
        return quantised_statistics([{"of": denominator, "n": 1, "total": numerator, "squares": numerator**2, "low": numerator, "high": numerator}], numerator, denominator)[0]

    assert [one(1, 1), one(1, 2), one(501, 1000), one(0, 7)] == [99, 49, 50, 0]


def test_drift_equals_plain_deciles(spark):
    rng = random.Random(6)
    rows = [(i % 3 > 0, rng.choice([None, *map(float, range(25))]) if i % 3 else rng.choice([None, 3.0, 40.0]), rng.choice([None, 1.0, 2.0]), None) for i in range(200)]
    spec = PanelSpec(features=("x", "B_30", "void"), categorical=("B_30",))
    table = spark.createDataFrame(rows, "is_train boolean, x double, B_30 double, void double")
    found = {r["feature"]: r for r in feature_drift(table, spec).collect()}
    for at, name in ((1, "x"), (2, "B_30"), (3, "void")):
        train, score = ([r[at] for r in rows if r[0] is side] for side in (True, False))
        known = sorted(v for v in train if v is not None)
        edges = [known[math.ceil(j * len(known) / 10) - 1] for j in range(1, 10)] if known else []
        shares = [Counter(v if v is None or name == "B_30" else sum(e < v for e in edges) for v in side) for side in (train, score)]
        psi = 0.0
        for b in {*shares[0], *shares[1]}:
            p, q = (max(s[b] / s.total(), 0.0001) for s in shares)
            psi += (q - p) * math.log(q / p)
        assert [found[name][c] for c in ("missing_train", "missing_score", "psi")] == pytest.approx([train.count(None) / len(train), score.count(None) / len(score), psi])
    one_period = {r["feature"]: r for r in feature_drift(table.where("is_train"), spec).collect()}
    assert one_period["x"]["missing_train"] == found["x"]["missing_train"] and one_period["x"]["missing_score"] is None and one_period["x"]["psi"] is None
    assert [tuple(r)[1:] for r in feature_drift(table.limit(0), spec).collect()] == [(None, None, None)] * 3


def test_gaps_take_the_learned_value(spark):
    nan = float("nan")
    train = spark.createDataFrame(
        [("a", 1.0, 4.0, 2.0, None, 1), ("b", None, 1.0, 2.0, nan, 0), ("c", 3.0, nan, -1.0, None, 0), ("d", nan, 3.0, -1.0, None, 0), ("e", 5.0, 9.0, 7.0, None, 0)],
        "customer_ID string, m double, d double, o double, none double, target int",
    )
    values = fill.fit_fill_values(train, {"m": "mean", "d": "median", "o": "mode", "none": "mean"})
    fills = fill.fill_map(values)
    assert fills == {"m": 3.0, "d": 3.5, "o": -1.0, "none": None}
    score = spark.createDataFrame([("s", None, nan, 0.0, 8.0)], "customer_ID string, m double, d double, o double, none double")
    assert [tuple(r) for r in fill.fill_features(score, fills).collect()] == [("s", 3.0, 3.5, 0.0, 8.0)]
    assert fill.fill_features(train, fills).columns == train.columns
    cells = {r["feature"]: (r["value"], r["imputed"]) for r in fill.filled_cells(score, fills, "customer_ID").collect()}
    assert cells == {"m": (3.0, True), "d": (3.5, True), "o": (0.0, False), "none": (8.0, False)}
    with pytest.raises(ValueError, match="unknown strategies"):
        fill.fit_fill_values(train, {"m": "middle"})


def test_incomplete_prediction_files_are_set_aside(spark, tmp_path):
    sub = "shared/submissions/"
    lines = [
        (f"{sub}good.csv", "a", 1.5, 0), (f"{sub}good.csv", "a", 1.5, 0), (f"{sub}good.csv", "b", 0.2, 1),
        (f"{sub}short.csv", "a", 0.5, None), (f"{sub}strange.csv", "a", 0.5, None), (f"{sub}strange.csv", "b", float("nan"), None), (f"{sub}strange.csv", "B", -1.0, None),
        ("shared/oof/other.csv", "a", 0.5, None),
    ]
    spark.createDataFrame(lines, "src_file string, customer_ID string, prediction double, unnamed_index long").write.parquet(f"{tmp_path}/model_predictions.parquet")
    spark.createDataFrame([("a", 0.0), ("b", 0.0)], "customer_ID string, prediction double").write.parquet(f"{tmp_path}/score_template.parquet")
    found = {r[0].removeprefix(sub): tuple(r)[1:] for r in predictions.prediction_file_check_job(spark, str(tmp_path), out=f"{tmp_path}/out").collect()}
    assert found == {
        "good.csv": (3, 1, 0, 0, 0, 1, True, True), "short.csv": (1, 0, 0, 1, 0, 0, False, False), "strange.csv": (3, 0, 1, 0, 1, 0, False, False),
    }
    assert sorted(tuple(r)[1:] for r in spark.read.parquet(f"{tmp_path}/out/accepted").collect()) == [("a", 1.0), ("b", 0.2)]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 4


def test_monthly_risk_equals_a_replay(spark):
    rng = random.Random(8)
    pick = [None, -40.0, 0.0, 30.0, 60.0, 100.0, 200.0]
    rows = [
        (rng.choice("abcde"), dt.date(2020, rng.randint(1, 9), rng.randint(1, 28)), i, dt.date(2020, rng.choice([1, 2, 5, 9, 10]), 1), *(rng.choice(pick) for _ in range(3)))
        for i in range(45)
    ]
    table = spark.createDataFrame(rows, "customer_ID string, S_2 date, statement_id long, month date, P_2 float, D_39 float, B_1 float")
    found = {(r["month"], r["customer_ID"]): tuple(r)[2:] for r in monitor.monthly_risk(table).collect()}
    want, before = {}, {}
    for month in range(min(r[3] for r in rows).month, 11):
        for customer in "abcde":
            known = sorted((r for r in rows if r[0] == customer and r[3].month <= month), key=lambda r: r[1:3])
            if not known:
                continue
            p, d = ([r[i] for r in known if r[i] is not None][-1:] or [-127] for i in (4, 5))
            b = [Fraction(r[6]) for r in known if r[6] is not None]
            parts = {"P_2": -2 * Fraction(p[0]), "D_39": 2 * Fraction(d[0]), "B_1": sum(b) / len(b) if b else Fraction(-127)}
            risk = sum(parts.values())
            high, was = risk > 200, before.get(customer, False)
            before[customer] = high
            alert = "raised" if high and not was else "cleared" if was and not high else None
            want[(f"2020-{month:02d}", customer)] = (pytest.approx(1 / (1 + math.exp(1 - risk / 200))), high, alert, max(parts, key=parts.get) if high else None)
    assert found == want and {w[2] for w in want.values()} == {"raised", "cleared", None}


def test_streamed_scores_do_not_depend_on_arrival(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    schema = schema_from_dictionary(spark.read.parquet(f"{data_dir}/feature_dictionary.parquet"))
    raw = spark.read.parquet(f"{data_dir}/card_statements.parquet")
    bias, weights = modeling.FIXED_LOGISTIC_BIAS, modeling.FIXED_LOGISTIC_WEIGHTS
    for wave in (raw.where("statement_id % 3 = 0"), raw.where("statement_id % 2 = 0"), raw):  # later waves deliver earlier statements again
        wave.coalesce(2).write.mode("append").parquet(f"{tmp_path}/landing")
        start_score_refresh(spark, f"{tmp_path}/landing", schema, f"{tmp_path}/scores", f"{tmp_path}/state", bias, weights, 1).awaitTermination()
    found = {r["customer_ID"]: tuple(r)[1:] for r in current_scores(spark, f"{tmp_path}/scores").collect()}
    rows = statements.panel(spark, data_dir).select("customer_ID", "S_2", "statement_id", "P_2", "D_39", "B_1").toPandas().sort_values(["S_2", "statement_id"])
    assert set(found) == set(rows["customer_ID"])
    for customer, mine in rows.groupby("customer_ID"):
        p, d = (([*mine[c].dropna()] or [-127])[-1] for c in ("P_2", "D_39"))
        b = mine["B_1"].astype("float64").mean() if mine["B_1"].notna().any() else -127
        z = -1 - 0.01 * p + 0.01 * d + 0.005 * b
        assert found[customer] == (len(mine), mine["S_2"].max(), pytest.approx(1 / (1 + math.exp(-z))))
