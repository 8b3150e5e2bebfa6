"""Month-rank statistics from exact fractions.

A percentile rank is a fraction: twice the average rank over twice the number
of values in the month.  Sums, means and deviations of such fractions often
fall exactly on a quantisation step, where rounded arithmetic may land on
either side.  Here Spark only adds up whole numbers: numerators and their
squares per customer, measure and month, where all fractions share one
denominator.  The few months of a customer are then put over a common
denominator and compared with the steps in whole numbers of any length, so
neither row order nor partitioning can change a value.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskpanel.functions.ordering import last_non_null, order_key
from riskpanel.functions.scalar import QUANTUM
from riskpanel.operators.features import SIX, fill_zero_families, month_measures, month_ranks, per_entity
from riskpanel.spec import DATE, KEY, STATEMENT_ID, PanelSpec

STEP, STEP_PARTS = QUANTUM.as_integer_ratio()


def steps(numerator: int, denominator: int) -> float:
    """Whole quantisation steps in a fraction, rounded down."""
    return float(numerator * STEP_PARTS // (denominator * STEP))


def root_steps(numerator: int, denominator: int) -> float:
    """Whole quantisation steps in the square root of a fraction, rounded down."""
    return float(math.isqrt(numerator * STEP_PARTS**2 // (denominator * STEP**2)))


def quantised_statistics(months: list[dict], last: int | None, last_of: int | None) -> list[float | None]:
    """The statistics named in ``SIX`` of one customer's fractions, in quantisation steps.

    Each month gives its denominator ``of``, the count ``n``, the sum and the
    sum of squares of its numerators, and the lowest and highest of them.
    """
    if not months:
        return [None, None, None, None, 0.0, None]
    whole = math.lcm(*(m["of"] for m in months))
    scale = [whole // m["of"] for m in months]
    n = sum(m["n"] for m in months)
    total = sum(int(m["total"]) * s for m, s in zip(months, scale))
    squares = sum(int(m["squares"]) * s * s for m, s in zip(months, scale))
    spread = n * squares - total * total
    return [
        steps(total, n * whole),
        root_steps(spread, n * (n - 1) * whole * whole) if n > 1 else None,
        steps(min(m["low"] * s for m, s in zip(months, scale)), whole),
        steps(max(m["high"] * s for m, s in zip(months, scale)), whole),
        steps(total, whole),
        steps(last, last_of),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(months: pd.Series, last: pd.Series, last_of: pd.Series) -> pd.Series:
    ends = ((None, None) if pd.isna(a) else (int(a), int(b)) for a, b in zip(last, last_of))
    return pd.Series([quantised_statistics(list(m), *end) for m, end in zip(months, ends)], dtype=object)


def exact_month_rank_features(panel: DataFrame, spec: PanelSpec, buckets: int = 1) -> DataFrame:
    """Exact quantised statistics of each statement's within-month percentile rank ('ym_rank_<m>').

    Statements are clustered by customer.  Those of a customer with very many of
    them are merged by month before the shuffle instead; what remains for each
    customer and measure is one row a month.  ``buckets`` splits the
    ranking of a month into that many value ranges.
    """
    filled = fill_zero_families(panel, spec)
    ranks = month_ranks(filled, spec, buckets)
    return per_entity(filled, lambda p, hot: _customer_statistics(month_measures(p, spec).join(ranks, ["feature", "month", "value"], "left")))


def _customer_statistics(ranked: DataFrame) -> DataFrame:
    """Quantised statistics of every customer's ranked values."""
    rank = (F.col("avg_rank") * 2).cast("long")
    rows = ranked.select(KEY, "feature", "month", rank.alias("_a"), (F.col("n_values") * 2).alias("_of"), order_key(DATE, STATEMENT_ID).alias("_ord"))
    a, wide = F.col("_a"), F.col("_a").cast("decimal(19,0)")
    months = rows.groupBy(KEY, "feature", "month").agg(
        F.max("_of").alias("of"), F.count(a).alias("n"), F.sum(wide).alias("total"), F.sum(wide * wide).alias("squares"),
        F.min(a).alias("low"), F.max(a).alias("high"),
        last_non_null(a, F.col("_ord")).alias("_last"), F.max(F.when(a.isNotNull(), F.col("_ord"))).alias("_at"),
    )
    parts = F.struct("of", "n", "total", "squares", "low", "high")
    customers = months.groupBy(KEY, "feature").agg(
        F.collect_list(F.when(F.col("n") > 0, parts)).alias("_months"),
        F.max_by("_last", "_at").alias("_last"), F.max_by("of", "_at").alias("_last_of"),
    )
    found = customers.select(KEY, "feature", _statistics("_months", "_last", "_last_of").alias("_v"))
    named = F.arrays_zip(F.array(*[F.lit(s) for s in SIX]).alias("stat"), F.col("_v").alias("value"))
    return found.select(F.col(KEY).alias("customer_ID"), F.concat(F.lit("ym_rank_"), "feature").alias("feature"), F.inline(named).alias("stat", "value"))
