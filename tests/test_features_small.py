"""Feature builders on small panels built here, with hand-worked expected values."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from riskpanel.functions.ordering import with_previous
from riskpanel.operators import features as fx
from riskpanel.operators.exact_ranks import exact_month_rank_features
from riskpanel.spec import PanelSpec

SCHEMA = "customer_ID string, S_2 date, statement_id long, x float, B_30 float"


def _panel(spark):
    def d(n):
        return dt.date(2018, 1, n)

    rows = [
        ("a", d(1), 1, 1.0, 0.0), ("a", d(2), 2, 3.0, 100.0), ("a", d(3), 3, 3.0, None), ("a", d(4), 4, None, 100.0),
        ("b", d(1), 5, None, None),
        ("c", d(1), 6, 5.0, 200.0),
        ("d", d(1), 7, 0.0, 0.0), ("d", d(2), 8, None, 0.0), ("d", d(3), 9, 2.0, 0.0), ("d", d(4), 10, 7.0, 100.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


SPEC = PanelSpec(features=("x", "B_30"), categorical=("B_30",))


def _stats(df):
    return {(r["customer_ID"], r["feature"], r["stat"]): r["value"] for r in df.collect()}


def test_baseline_and_lag_statistics(spark):
    s = _stats(fx.baseline_features(_panel(spark), SPEC, lag=True))
    assert s[("a", "x", "mean")] == pytest.approx(7 / 3)
    assert s[("a", "x", "std")] == pytest.approx(1.154701, abs=1e-6)
    assert (s[("a", "x", "last")], s[("a", "x", "first")]) == (3.0, 1.0)
    assert s[("b", "x", "mean")] is None and s[("b", "x", "last")] is None
    assert s[("c", "x", "std")] is None and s[("c", "x", "last")] == 5.0
    assert s[("d", "x", "std")] == pytest.approx(3.605551, abs=1e-6)
    assert s[("d", "x", "lag_sub")] == 7.0 and s[("d", "x", "lag_div")] is None
    assert s[("a", "B_30", "count")] == 3 and s[("a", "B_30", "nunique")] == 2
    assert s[("b", "B_30", "count")] == 0 and s[("b", "B_30", "nunique")] == 0


def test_numeric_set_sums_and_quantises(spark):
    s = _stats(fx.numeric_feature_set(_panel(spark), SPEC))
    assert s[("a", "x", "sum")] == 7 // 0.01 and s[("b", "x", "sum")] == 0
    assert s[("d", "x", "max")] == 7 // 0.01


def test_diffs_do_not_skip_nulls(spark):
    p = _panel(spark).filter(F.col("customer_ID") == "a")
    got = [r["diff_x"] for r in fx.with_diffs(p, SPEC).orderBy("statement_id").collect()]
    assert got == [None, 2.0, 0.0, None]


def test_entity_pct_rank_average_ties(spark):
    r = fx.entity_pct_rank(_panel(spark), PanelSpec(features=("x",), categorical=()))
    got = {r["statement_id"]: r["pct_rank"] for r in r.collect()}
    assert [got[i] for i in (1, 2, 3)] == pytest.approx([1 / 3, 5 / 6, 5 / 6])
    assert got[4] is None
    assert got[6] == 1.0
    assert [got[i] for i in (7, 9, 10)] == pytest.approx([1 / 3, 2 / 3, 1.0])


def test_last_k_keeps_tied_dates_together(spark):
    days = [1, 2, 2, 3, 4]
    rows = [("a", dt.date(2018, 1, d), i, 1.0, 0.0) for i, d in enumerate(days)]
    p = spark.createDataFrame(rows, SCHEMA)
    for hot in (False, True):
        kept = fx.last_k(p.repartition("customer_ID") if not hot else p, 3, hot)
        assert sorted(r["statement_id"] for r in kept.collect()) == [3, 4]


def test_hot_customer_branch_matches_clustered_branch(spark):
    """Customers routed to the hot branch (split by day, no whole-key task) give identical features."""
    rows = []
    for i in range(60):  # one customer with many statements, several per day, ties and NULLs included
        rows.append(("hot", dt.date(2018, 1, 1 + i // 7), 1000 + (i * 37) % 60, float(i % 5) if i % 9 else None, float((i % 3) * 100)))
    rows += [("cold", dt.date(2018, 1, 1 + i), 2000 + i, float(i), 0.0) for i in range(4)]
    p = spark.createDataFrame(rows, SCHEMA)
    plain = sorted(fx.diff_feature_set(p, SPEC, min_rows=10**9).collect())
    split = sorted(fx.diff_feature_set(p, SPEC, min_rows=10).collect())
    assert plain == split
    a = sorted(fx.baseline_features(p, SPEC, min_rows=10**9).collect())
    b = sorted(fx.baseline_features(p, SPEC, min_rows=10).collect())
    assert a == b


def test_previous_row_split_by_day_matches_window(spark):
    rows = [("k", dt.date(2018, 1, 1 + i // 3), i * 7 % 13, float(i) if i % 4 else None, 0.0) for i in range(13)]
    p = spark.createDataFrame(rows, SCHEMA)
    a = sorted(with_previous(p, "customer_ID", "S_2", "statement_id", ["x"]).collect())
    b = sorted(with_previous(p, "customer_ID", "S_2", "statement_id", ["x"], split_by_day=True).collect())
    assert a == b


def test_wide_arrays_take_no_longer_for_each_cell(spark):
    width = 60_000
    cells = spark.range(8 * width).select(
        F.concat(F.lit("c"), (F.col("id") % 8).cast("string")).alias("customer_ID"), F.floor(F.col("id") / 8).cast("string").alias("feature"),
        F.lit("x").alias("stat"), F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("value"),
    ).where("feature <> '7'")
    begun = time.monotonic()
    found = {r["customer_ID"]: r["values"] for r in fx.long_to_array(cells, [f"{i}_x" for i in range(width)]).collect()}
    assert time.monotonic() - begun < 30
    expected = [None if i == 7 or (8 * i + 2) % 3 == 0 else 8.0 * i + 2 for i in range(width)]
    assert len(found) == 8 and found["c2"] == expected
    filled = fx.long_to_array(cells.where("feature in ('7', '8')"), ["7_x", "8_x"], fill=-1.0).collect()
    assert sorted(r["values"] for r in filled)[0] == [-1.0, -1.0]
    with pytest.raises(Exception, match="several values"):
        fx.long_to_array(cells.union(cells), ["8_x"]).collect()


def test_ranks_within_a_history_shuffle_statements_not_values(spark):
    panel = _panel(spark)
    clustered, split = (fx.entity_pct_rank(panel, SPEC, n) for n in (None, 1))
    plan = clustered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(map(str, clustered.collect())) == sorted(map(str, split.collect()))


def test_month_ranks_are_looked_up_where_the_statements_are(spark):
    for build in (fx.month_rank_feature_set, exact_month_rank_features):
        found = build(_panel(spark), SPEC)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hash") == 1
        stats = _stats(found)
        assert stats[("a", "ym_rank_x", "min")] == 28.0 and stats[("d", "ym_rank_x", "max")] == 99.0 and stats[("b", "ym_rank_x", "last")] is None
