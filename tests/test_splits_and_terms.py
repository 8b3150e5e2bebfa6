"""Worked values for splits by position, interaction terms and fitted text terms."""

import pytest

from riskpanel.operators import split
from riskpanel.plans import transforms


@pytest.mark.parametrize(("n", "train"), [(90, 63), (10, 7), (1, 0), (0, 0)])
def test_ordered_split_takes_the_exact_share(spark, n, train):
    customers = spark.createDataFrame([(f"{i:03d}",) for i in range(n)], "customer_ID string")
    rows = split.ordered_split(customers, 0.7).collect()
    assert len(rows) == n
    assert {r["customer_ID"] for r in rows if r["is_train"]} == {f"{i:03d}" for i in range(train)}


def test_subsample_takes_the_exact_share(spark):
    customers = spark.createDataFrame([(str(i),) for i in range(100)], "customer_ID string")
    assert split.exact_subsample(customers, 0.29).count() == 29


def test_interactions_of_categoricals(spark, data_root):
    rows = transforms.interaction_features(spark, f"{data_root}/sf0.001", ("B_30_count", "P_2_last")).where("term = 'B_30_count*B_30_count'")
    assert rows.where("value is null").count() < rows.count()


def test_interactions_of_categoricals_alone(spark, data_root):
    rows = transforms.interaction_features(spark, f"{data_root}/sf0.001", ("B_30_count", "B_38_count"))
    assert {r["term"] for r in rows.select("term").distinct().collect()} >= {"B_30_count*B_38_count"}
