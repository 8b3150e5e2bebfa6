"""Statistics taken from whole histories equal those aggregated value by value."""

import datetime as dt
import math
import tracemalloc

import numpy as np
import pyarrow as pa

from riskpanel.operators import features as fx
from riskpanel.operators import histories
from riskpanel.operators.histories import Block, Histories
from riskpanel.spec import PanelSpec

SPEC = PanelSpec(features=("S_3", "B_1", "B_30"), categorical=("B_30",))
SCHEMA = "customer_ID string, S_2 date, statement_id long, S_3 float, B_1 float, B_30 float"


def _panel(spark):
    rows = []
    for c in range(9):
        for i in range(1 + 2 * c):
            day = dt.date(2018, 1, 1 + i // (1 + c % 3))
            rows.append((f"c{c}" if c else None, day, 100 * c + i * 7 % 19, float(i * c % 5 - 1) if i % 4 else None, float(i % 3) if c != 5 else None, float(i % 2) if i % 5 else None))
    return spark.createDataFrame(rows, SCHEMA)


def test_every_feature_set_equals_the_one_aggregated_by_value(spark):
    panel = _panel(spark).where("customer_ID is not null")
    for build in (fx.categorical_feature_set, fx.last3_feature_sets, fx.last6_feature_set, fx.rank_feature_set, fx.diff_feature_set):
        kinds = {"vocab": fx.fit_vocabulary(panel, ["B_30"])} if build in (fx.categorical_feature_set, fx.last3_feature_sets) else {}
        whole, by_value = (sorted(map(str, build(panel, SPEC, min_rows=n, **kinds).collect())) for n in (None, 1))
        assert whole == by_value and whole


def test_deviation_of_large_whole_numbers_is_exact():
    values = np.array([[3e9, 3e9 + 1, 3e9 + 2, 5.0, np.nan]])
    found = Histories(values, np.array([0, 3]), np.ones(5, bool)).std()
    assert found[0, 0] == 1.0 and math.isnan(found[0, 1])


def _batches(keys, columns, rows):
    rng = np.random.default_rng(3)
    table = pa.table({"key": keys} | {f"x{i}": rng.integers(0, 9, len(keys)).astype(float) for i in range(columns)})
    return table.to_batches(max_chunksize=rows)


def test_histories_are_complete_whatever_the_batches():
    keys = [None] * 3 + ["a"] * 8 + ["b"] + ["c"] * 4
    for rows in (1, 2, 3, 5, 16):
        found = [(t["key"].to_pylist(), s.tolist()) for t, s in histories.complete_histories(iter(_batches(keys, 0, rows)))]
        assert sum((k for k, _ in found), []) == keys
        assert [k[i] for k, s in found for i in s] == [None, "a", "b", "c"]


def test_a_long_history_takes_little_more_memory_than_its_statements(monkeypatch):
    names = tuple(f"x{i}" for i in range(60))
    block = Block(names, names, ("mean", "std", "last", "nunique"), quantised=True)
    ((table, starts),) = histories.complete_histories(iter(_batches(["a"] * 50_000, 60, 10_000)))
    args = block, table, starts, np.arange(50_000), np.ones(50_000, bool)
    whole = histories._values(*args)[0]
    monkeypatch.setattr(histories, "CELLS", 100_000)
    tracemalloc.start()
    found, _ = histories.block_values(*args)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < table.nbytes / 2 and (found == whole).all()
