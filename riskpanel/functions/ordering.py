"""Ordering primitives that stay distributed.

* :func:`order_key` packs (date, statement_id) into one DECIMAL so ``max_by`` /
  ``min_by`` stay in a hash aggregate with map-side partial aggregation
  (a struct key would force a sort aggregate).
* :func:`average_rank` computes pandas-style average ranks from counts per
  distinct value, so a hot value collapses in the partial aggregate and large
  groups can be split into value buckets.
* :func:`with_previous` gives each row the previous row's values within its
  entity; entities large enough to overload one task are split by day.
* :func:`ordered_scan` gives exact positions and running sums in a total order
  per group without a single-partition window: a range-partitioned sort is
  checkpointed, partition totals are turned into offsets, and each partition
  is scanned independently.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.session import materialize, stored

_DATE_SHIFT = "100000000000000000000"  # 10^20: room for any long statement id after offsetting
_ID_OFFSET = "9223372036854775808"  # 2^63: makes every long non-negative

HOT_KEY_ROWS_CONF = "riskpanel.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
BROADCAST_RANKS = 1_000_000


def order_key(date_col: str, id_col: str) -> Column:
    """Sortable DECIMAL(38,0) equal in order to the pair (date, id)."""
    return F.expr(
        f"CAST(unix_date(`{date_col}`) AS DECIMAL(38,0)) * CAST('{_DATE_SHIFT}' AS DECIMAL(38,0))"
        f" + (CAST(`{id_col}` AS DECIMAL(20,0)) + CAST('{_ID_OFFSET}' AS DECIMAL(20,0)))"
    )


def last_non_null(c: Column, ordk: Column) -> Column:
    return F.max_by(c, F.when(c.isNotNull(), ordk))


def first_non_null(c: Column, ordk: Column) -> Column:
    return F.min_by(c, F.when(c.isNotNull(), ordk))


def at_last_row(c: Column, ordk: Column) -> Column:
    """The value on the last row in order, even when it is NULL."""
    return F.max_by(c, ordk)


# --------------------------------------------------------------------------- ranks


def value_ranges(rows: int, rows_in_each: int = 2_000_000) -> int:
    """Number of value ranges (``buckets``) that keeps each range of a ranking near ``rows_in_each`` rows."""
    return 1 + rows // rows_in_each


def cumulative_counts(df: DataFrame, group_cols: list[str], value_col: str, buckets: int = 1) -> DataFrame:
    """Per group and distinct non-null value: ``_cnt`` (rows with it), ``_below`` (rows with smaller values), ``_n``.

    Built from a count per distinct value, so hot values collapse in the partial
    aggregate.  With ``buckets > 1`` each group's distinct values are split into
    approximate-quantile buckets whose totals become exact offsets, so no task
    orders a whole group; the buckets only affect balance, not the answer.
    """
    v = F.col(value_col)
    counts = df.filter(v.isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    part = [F.col(g) for g in group_cols]
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = counts.groupBy(*group_cols).agg(F.percentile_approx(v, probs, 10000).alias("_bounds"))
        counts = counts.join(bounds, group_cols).withColumn(
            "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < v))
        ).drop("_bounds")
        totals = counts.groupBy(*group_cols, "_bucket").agg(F.sum("_cnt").alias("_btot"))
        wo = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *group_cols,
            "_bucket",
            F.coalesce(F.sum("_btot").over(wo), F.lit(0)).alias("_boff"),
            F.sum("_btot").over(Window.partitionBy(*part)).alias("_n"),
        )
        counts = counts.join(offsets, group_cols + ["_bucket"])
        inner = part + [F.col("_bucket")]
    else:
        counts = counts.withColumn("_boff", F.lit(0)).withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*part)))
        inner = part
    wc = Window.partitionBy(*inner).orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *group_cols,
        value_col,
        "_cnt",
        (F.col("_boff") + F.coalesce(F.sum("_cnt").over(wc), F.lit(0))).alias("_below"),
        "_n",
    )


def average_rank(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    rank_col: str = "avg_rank",
    count_col: str = "n_values",
    buckets: int = 1,
) -> DataFrame:
    """Attach the average ascending rank of ``value_col`` within each group and the group's non-null count.

    Ties share the mean of their positions (pandas ``rank(method='average')``);
    NULL values get NULL and are not counted.
    """
    return df.join(value_ranks(df, group_cols, value_col, rank_col, count_col, buckets), group_cols + [value_col], "left")


def value_ranks(
    df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "avg_rank", count_col: str = "n_values", buckets: int = 1
) -> DataFrame:
    """The average rank of every distinct non-null value within its group, and the group's non-null count."""
    cc = cumulative_counts(df, group_cols, value_col, buckets)
    return cc.select(
        *group_cols,
        value_col,
        (F.col("_below") + (F.col("_cnt") + 1) / 2.0).alias(rank_col),
        F.col("_n").alias(count_col),
    )


def stored_ranks(df: DataFrame, group_cols: list[str], value_col: str, buckets: int = 1) -> DataFrame:
    """:func:`value_ranks`, written once and ready to be joined.

    Measures with few different values have few ranks: these are broadcast, so
    the rows that look them up need not be shuffled.
    """
    ranks = stored(value_ranks(df, group_cols, value_col, buckets=buckets), "value-ranks")
    return F.broadcast(ranks) if ranks.count() <= BROADCAST_RANKS else ranks


def order_statistics(
    df: DataFrame, group_cols: list[str], value_col: str, positions: dict[str, Column], buckets: int = 1
) -> DataFrame:
    """Exact order statistics per group: for each name, the value at 1-based position ``positions[name]``.

    Positions are column expressions of ``_n`` (the group's non-null count), e.g.
    ``ceil(j * n / 10)`` written in integer arithmetic.  One row per group.
    """
    cc = cumulative_counts(df, group_cols, value_col, buckets)
    reach = F.col("_below") + F.col("_cnt")
    aggs = [F.min(F.when(reach >= pos, F.col(value_col))).alias(name) for name, pos in positions.items()]
    return cc.groupBy(*group_cols).agg(F.first("_n").alias("n_values"), *aggs)


# --------------------------------------------------------------------------- previous row


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None) -> list:
    """Keys with at least ``min_rows`` rows (a bounded list: at most rows / min_rows keys)."""
    spark = df.sparkSession
    if min_rows is None:
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    rows = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
        .select(key).limit(MAX_HOT_KEYS + 1).collect()
    )
    if len(rows) > MAX_HOT_KEYS:
        raise ValueError(f"more than {MAX_HOT_KEYS} keys hold {min_rows}+ rows; raise {HOT_KEY_ROWS_CONF}")
    return [r[0] for r in rows]


def with_previous(
    df: DataFrame, key: str, time: str, tiebreak: str, cols: list[str], prefix: str = "prev_",
    split_by_day: bool = False,
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key in (time, tiebreak) order.

    NULL on a key's first row; no skipping back over NULLs.  By default one window
    per key.  With ``split_by_day`` (for keys too large for one task) the window is
    per (key, day) and each day's first row takes the last row of the key's
    previous day from a small per-day table, so no task holds a whole key.
    """
    if not split_by_day:
        w = Window.partitionBy(key).orderBy(time, tiebreak)
        return df.select("*", *[F.lag(F.col(c)).over(w).alias(prefix + c) for c in cols])
    wd = Window.partitionBy(key, time).orderBy(tiebreak)
    day_last = df.groupBy(key, time).agg(*[F.max_by(F.col(c), F.col(tiebreak)).alias("_d_" + c) for c in cols])
    wk = Window.partitionBy(key).orderBy(time)
    prev_day = day_last.select(key, time, *[F.lag("_d_" + c).over(wk).alias("_p_" + c) for c in cols])
    inday = df.select(
        "*", F.row_number().over(wd).alias("_rn"), *[F.lag(F.col(c)).over(wd).alias("_l_" + c) for c in cols]
    )
    joined = inday.join(prev_day, [key, time], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_p_" + c)).otherwise(F.col("_l_" + c)).alias(prefix + c) for c in cols],
    )


# --------------------------------------------------------------------------- global scans


def ordered_scan(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    sum_cols: list[str] = (),
    position_col: str = "position",
    prefix: str = "cum_",
) -> DataFrame:
    """Exact 1-based ``position`` and running sums of integer ``sum_cols`` per group, in a total order.

    ``order_cols`` must make the order total within a group (end with a unique key).
    The data is range-partitioned and sorted once, checkpointed so partition
    contents are fixed, per-partition totals become offsets (a table bounded by
    partitions x groups spanned), and every partition is scanned on its own.
    """
    sum_cols = list(sum_cols)
    sorted_df = df.orderBy(*[F.col(g) for g in group_cols], *order_cols)
    stable = materialize(sorted_df)
    pid = F.spark_partition_id().alias("_pid")
    tot_rows = (
        stable.groupBy(pid, *group_cols)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(s).cast("long")).alias("_s_" + s) for s in sum_cols])
        .collect()
    )
    ordered = sorted(
        tot_rows, key=lambda r: (tuple((r[g] is not None, r[g]) for g in group_cols), r["_pid"])
    )
    running: dict[tuple, list[int]] = defaultdict(lambda: [0] * (1 + len(sum_cols)))
    offsets: dict[tuple, list[int]] = {}
    for r in ordered:
        g = tuple(r[c] for c in group_cols)
        acc = running[g]
        offsets[(r["_pid"],) + g] = list(acc)
        acc[0] += r["_n"]
        for i, s in enumerate(sum_cols):
            acc[i + 1] += r["_s_" + s] or 0
    out_schema = T.StructType(
        list(stable.schema.fields)
        + [T.StructField(position_col, T.LongType(), False)]
        + [T.StructField(prefix + s, T.LongType(), True) for s in sum_cols]
    )
    gcols = list(group_cols)

    def scan(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        p = TaskContext.get().partitionId()
        width = 1 + len(sum_cols)
        carry: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            if gcols:
                grp = pdf.groupby(gcols, sort=False, dropna=False)
                codes = grp.ngroup().to_numpy()
                firsts = pdf[gcols].drop_duplicates()
                uniq = [tuple(x) for x in firsts.itertuples(index=False, name=None)]
            else:
                grp = pdf.groupby(np.zeros(len(pdf), dtype="int64"), sort=False)
                codes = np.zeros(len(pdf), dtype="int64")
                uniq = [()]
            base = np.zeros((len(uniq), width), dtype="int64")
            for k, g in enumerate(uniq):
                if g not in carry:
                    carry[g] = np.array(offsets.get((p,) + g, [0] * width), dtype="int64")
                base[k] = carry[g]
            out = pdf.copy()
            pos = base[codes, 0] + grp.cumcount().to_numpy() + 1
            out[position_col] = pos
            last_idx = pd.Series(np.arange(len(pdf))).groupby(codes).max().to_dict()
            cols_now = [pos]
            for j, s in enumerate(sum_cols):
                v = pdf[s].fillna(0).astype("int64")
                cs = base[codes, j + 1] + v.groupby(codes).cumsum().to_numpy()
                out[prefix + s] = cs
                cols_now.append(cs)
            for k, g in enumerate(uniq):
                i = last_idx[k]
                carry[g] = np.array([c[i] for c in cols_now], dtype="int64")
            yield out

    return stable.mapInPandas(scan, out_schema)
