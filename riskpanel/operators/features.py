"""Per-customer feature tables from the denoised statement panel.

Plan shape.  Whole statement rows are clustered by customer with one hash
exchange, and statistics are taken from complete histories, described as
blocks (see :mod:`riskpanel.operators.histories`).  Customers with very many
statements are not clustered into one task: they take a branch without the
exchange of whole rows.  There each table is an unpivot (a Generate) into
``(customer, feature, value)`` rows and a grouped aggregate of a handful of
statistics per (customer, feature); map-side partial aggregation merges their
rows before the shuffle and their cells spread over those groups.

"Last" and "first" follow statement order (S_2, then statement_id) through a
packed DECIMAL order key and ``max_by``/``min_by``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.ordering import (
    at_last_row,
    average_rank,
    first_non_null,
    hot_keys,
    last_non_null,
    order_key,
    stored_ranks,
    with_previous,
)
from riskpanel.functions.scalar import floor_divide, year_month
from riskpanel.operators.histories import Block, feature_pairs, feature_rows, history_arrays, history_ranks, name_at
from riskpanel.spec import DATE, KEY, STATEMENT_ID, PanelSpec

ORD = "_ord"
SIX = ("mean", "std", "min", "max", "sum", "last")
FIVE = ("mean", "std", "min", "max", "sum")
LONG_COLUMNS = ["customer_ID", "feature", "stat", "value"]


# --------------------------------------------------------------------------- clustering


@dataclass
class EntityClusters:
    """A panel split into ordinary customers clustered by key and hot customers left unclustered.

    Ordinary customers take one hash exchange of whole rows on the key, so every
    later window and aggregate keyed by the customer runs without another
    shuffle.  Hot customers (a bounded list of keys with very many rows) skip
    that exchange: builds for them rely on partial aggregation and finer keys.
    """

    normal: DataFrame
    hot: DataFrame | None = None

    def apply(self, build: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
        out = build(self.normal, False)
        if self.hot is not None:
            out = out.unionByName(build(self.hot, True))
        return out

    def features(self, blocks: Sequence[Block], build: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
        """Feature rows: ordinary customers' come from whole histories, those of hot customers from ``build``."""
        pairs = feature_pairs(blocks)
        out = feature_rows(history_arrays(self.normal, blocks, pairs), pairs)
        return out if self.hot is None else out.unionByName(build(self.hot, True))

    def arrays(
        self, blocks: Sequence[Block], build: Callable[[DataFrame, bool], DataFrame], pairs: Sequence[tuple[str, str]], fill: float | None
    ) -> DataFrame:
        """The numbers of :meth:`features` as one array per customer in the order of ``pairs``; ``fill`` stands for missing values."""
        out = history_arrays(self.normal, blocks, pairs, fill)
        if self.hot is None:
            return out
        return out.unionByName(long_to_array(build(self.hot, True), [f"{f}_{s}" for f, s in pairs], fill))

    def persist(self) -> "EntityClusters":
        self.normal = self.normal.persist(StorageLevel.MEMORY_AND_DISK)
        if self.hot is not None:
            self.hot = self.hot.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.normal.unpersist()
        if self.hot is not None:
            self.hot.unpersist()

    def rows(self) -> DataFrame:
        return self.normal if self.hot is None else self.normal.unionByName(self.hot)


def cluster_by_entity(panel: DataFrame, min_rows: int | None = None) -> EntityClusters:
    hot = hot_keys(panel, KEY, min_rows)
    if not hot:
        return EntityClusters(panel.repartition(KEY))
    is_hot = F.col(KEY).isin(hot)
    return EntityClusters(panel.filter(~is_hot).repartition(KEY), panel.filter(is_hot))


def per_entity(
    panel: DataFrame, build: Callable[[DataFrame, bool], DataFrame], min_rows: int | None = None
) -> DataFrame:
    """Run ``build(rows, hot_branch)`` over the panel clustered by customer (see :class:`EntityClusters`)."""
    return cluster_by_entity(panel, min_rows).apply(build)


# --------------------------------------------------------------------------- building blocks


def with_order(panel: DataFrame) -> DataFrame:
    return panel.withColumn(ORD, order_key(DATE, STATEMENT_ID))


def stat_expr(c: Column, stat: str, ordk: Column) -> Column:
    """One statistic of a column over a customer's rows (NULLs skipped)."""
    if stat == "mean":
        return F.avg(c)
    if stat == "std":
        return F.stddev_samp(c)
    if stat == "std_int":
        return integer_std(c)
    if stat == "min":
        return F.min(c)
    if stat == "max":
        return F.max(c)
    if stat == "sum":
        return F.coalesce(F.sum(c), F.lit(0.0))
    if stat == "last":
        return last_non_null(c, ordk)
    if stat == "first":
        return first_non_null(c, ordk)
    if stat == "count":
        return F.count(c).cast("double")
    if stat == "last_row":
        return at_last_row(c, ordk)
    if stat == "nunique":
        return F.count_distinct(c).cast("double")
    if stat == "rows":
        return F.count(F.lit(1)).cast("double")
    raise ValueError(f"unknown statistic {stat!r}")


def integer_std(c: Column) -> Column:
    """Sample standard deviation of integer-valued doubles, from exact DECIMAL sums.

    ``(n * sum(x^2) - sum(x)^2) / (n * (n - 1))`` is exact before the final
    division and square root, so the result does not depend on row order or on
    how partial aggregates are merged -- streaming variance can land a hair
    above an exact step such as 1.0, which quantising turns into a whole step.
    """
    d = c.cast("decimal(38,0)")
    n = F.count(c)
    num = n.cast("decimal(20,0)") * F.sum(d * d) - F.sum(d) * F.sum(d)
    return F.when(n >= 2, F.sqrt(num.cast("double") / (n * (n - 1)).cast("double")))


def unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Columns to (feature, value DOUBLE) rows, keeping ``keep``; ``names`` renames the features."""
    if not cols:
        nothing = df.select(*[F.col(f"`{k}`") for k in keep], F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value"))
        return nothing.where(F.lit(False))
    names = list(names or cols)
    parts = ", ".join(f"'{n}', CAST(`{c}` AS DOUBLE)" for n, c in zip(names, cols))
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {parts}) AS (feature, value)")


def long_stats(long: DataFrame, stats: Sequence[str], out_stats: Sequence[str] | None = None) -> DataFrame:
    """Statistics per (customer, feature) of a long table with columns customer_ID, feature, value, _ord.

    ``out_stats`` renames statistics in the output (e.g. 'last_row' reported as 'last').
    """
    out_stats = list(out_stats or stats)
    v, o = F.col("value"), F.col(ORD)
    g = long.groupBy(KEY, "feature").agg(*[stat_expr(v, s, o).alias(f"_s{i}") for i, s in enumerate(stats)])
    parts = ", ".join(f"'{n}', CAST(`_s{i}` AS DOUBLE)" for i, n in enumerate(out_stats))
    return g.selectExpr(f"`{KEY}` AS customer_ID", "feature", f"stack({len(stats)}, {parts}) AS (stat, value)")


def fill_zero_families(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Missing spend and payment measures mean no activity: set them to 0 (the date is untouched)."""
    cols = list(spec.zero_filled)
    return panel.na.fill(0.0, subset=cols) if cols else panel


def integer_stats(stats: Sequence[str]) -> list[str]:
    """Use the exact integer standard deviation for tables over integer-valued inputs."""
    return ["std_int" if s == "std" else s for s in stats]


def quantise(df: DataFrame, step: float = 0.01) -> DataFrame:
    return df.withColumn("value", floor_divide(F.col("value"), step))


def fit_vocabulary(panel: DataFrame, cats: Iterable[str], max_values: int = 1000) -> dict[str, list[float]]:
    """Distinct non-null values per categorical, fitted once over the given rows.

    The result is bounded: fitting stops with an error when a column has more than
    ``max_values`` values, rather than one-hot encoding an unbounded domain.
    """
    cats = list(cats)
    if not cats:
        return {}
    rows = (
        unpivot(panel, cats, [])
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .distinct()
        .limit(max_values * len(cats) + 1)
        .collect()
    )
    vocab: dict[str, list[float]] = {c: [] for c in cats}
    for r in rows:
        vocab[r["feature"]].append(r["value"])
    for c, vals in vocab.items():
        if len(vals) > max_values:
            raise ValueError(f"categorical {c} has more than {max_values} values")
        vals.sort()
    return vocab


def value_label(v: float) -> str:
    """Integer text of a category value, as used in one-hot feature names."""
    return str(int(v))


def onehot_name(c: str, v: float, prefix: str = "") -> str:
    return f"{prefix}oneHot_{c}_{value_label(v)}"


def onehot_long(panel: DataFrame, vocab: dict[str, list[float]], keep: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per statement and vocabulary value: feature 'oneHot_<c>_<v>', value 1.0 or 0.0 (NULL c gives 0)."""
    pairs = [(c, v) for c, vals in vocab.items() for v in vals]
    if not pairs:
        return panel.select(*keep, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value")).limit(0)
    arr = F.array(
        *[
            F.struct(
                F.lit(onehot_name(c, v, prefix)).alias("feature"),
                F.when(F.col(c).cast("double") == F.lit(float(v)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
            )
            for c, v in pairs
        ]
    )
    return panel.select(*keep, F.inline(arr))


def label_rows(features_long: DataFrame, labels: DataFrame | None, keys: DataFrame | None = None) -> DataFrame:
    """Append a (target, label) row for every labelled customer that has features.

    ``keys`` (the customers with features, e.g. the panel's customers) avoids
    deriving them from the feature table, which would compute it twice.
    """
    if labels is None:
        return features_long
    keys = features_long.select("customer_ID").distinct() if keys is None else keys.select(F.col(KEY).alias("customer_ID")).distinct()
    lab = (
        labels.select(F.col(KEY).alias("customer_ID"), F.col("target").cast("double").alias("value"))
        .filter(F.col("value").isNotNull())
        .dropDuplicates(["customer_ID"])
        .join(keys, "customer_ID", "left_semi")
        .select("customer_ID", F.lit("target").alias("feature"), F.lit("label").alias("stat"), "value")
    )
    return features_long.unionByName(lab)


# --------------------------------------------------------------------------- baseline and lag


def _baseline_build(spec: PanelSpec, lag: bool) -> Callable[[DataFrame], DataFrame]:
    mstats = ["mean", "std", "min", "max", "last"] + (["first"] if lag else [])
    cstats = ["count", "last", "nunique"] + (["first"] if lag else [])

    def build(p: DataFrame, hot_branch: bool = False) -> DataFrame:
        po = with_order(p)
        keep = [KEY, ORD]
        out = long_stats(unpivot(po, spec.measures, keep), integer_stats(mstats), mstats)
        if spec.categorical:
            out = out.unionByName(long_stats(unpivot(po, spec.categorical, keep), cstats))
        if lag:
            v, o = F.col("value"), F.col(ORD)
            g = unpivot(po, spec.measures, keep).groupBy(KEY, "feature").agg(
                last_non_null(v, o).alias("_l"), first_non_null(v, o).alias("_f")
            )
            lags = g.selectExpr(
                f"`{KEY}` AS customer_ID",
                "feature",
                "stack(2, 'lag_sub', _l - _f, 'lag_div', CASE WHEN _f <> 0 THEN _l / _f END) AS (stat, value)",
            )
            out = out.unionByName(lags)
        return out

    return build


def baseline_blocks(spec: PanelSpec, lag: bool = False) -> list[Block]:
    first = ("first",) if lag else ()
    blocks = [Block(spec.measures, spec.measures, ("mean", "std", "min", "max", "last", *first))]
    if spec.categorical:
        blocks.append(Block(spec.categorical, spec.categorical, ("count", "last", "nunique", *first)))
    return blocks + ([Block(spec.measures, spec.measures, ("lag_sub", "lag_div"))] if lag else [])


def baseline_arrays(panel: DataFrame, spec: PanelSpec, min_rows: int | None = None) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The baseline features as one array per customer, and the (feature, stat) of each place in the order of wide names."""
    blocks = baseline_blocks(spec)
    pairs = sorted(feature_pairs(blocks), key="_".join)
    return cluster_by_entity(panel, min_rows).arrays(blocks, _baseline_build(spec, False), pairs, None), pairs


def labelled_rows(arrays: DataFrame, pairs: Sequence[tuple[str, str]], labels: DataFrame, keep: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Feature rows sorted by customer, with a (target, label) row for each label; ``keep`` are further columns of ``labels``.

    Customers are sorted before their arrays become rows, so the rows need no sorting.
    """
    label = F.coalesce(F.col("target").cast("double"), F.lit(float("nan")))
    joined = arrays.join(labels, KEY, how).select(*keep, KEY, F.concat("values", F.array(label)).alias("values"))
    return feature_rows(joined.orderBy(KEY), [*pairs, ("target", "label")], (*keep, KEY))


def baseline_features(
    panel: DataFrame, spec: PanelSpec, labels: DataFrame | None = None, lag: bool = False, min_rows: int | None = None
) -> DataFrame:
    """Numeric mean/std/min/max/last and categorical count/last/nunique per customer, plus label rows.

    With ``lag=True`` also first values, last-minus-first and last-over-first.
    """
    rows = cluster_by_entity(panel, min_rows).features(baseline_blocks(spec, lag), _baseline_build(spec, lag))
    return label_rows(rows, labels, panel.select(KEY))


# --------------------------------------------------------------------------- hand-built sets


def numeric_stats(p: DataFrame, spec: PanelSpec, prefix: str, stats: Sequence[str]) -> DataFrame:
    """Quantised statistics of every measure over the rows given (already clustered)."""
    names = [prefix + m for m in spec.measures]
    long = unpivot(with_order(p), spec.measures, [KEY, ORD], names)
    return quantise(long_stats(long, integer_stats(stats), stats))


def categorical_stats(
    p: DataFrame,
    spec: PanelSpec,
    vocab: dict[str, list[float]],
    prefix: str = "",
    onehot_stats: Sequence[str] = ("mean", "std", "sum", "last"),
    cat_stats: Sequence[str] = ("last", "nunique"),
) -> DataFrame:
    """One-hot indicator statistics, last value and distinct count per categorical, and the row count."""
    po = with_order(p)
    keep = [KEY, ORD]
    oh_internal = integer_stats(["last_row" if s == "last" else s for s in onehot_stats])
    oh = long_stats(onehot_long(po, vocab, keep, prefix), oh_internal, onehot_stats)
    names = [prefix + c for c in spec.categorical]
    cat = long_stats(unpivot(po, spec.categorical, keep, names), cat_stats)
    rows = po.groupBy(KEY).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.col(KEY).alias("customer_ID"), F.lit(prefix + DATE).alias("feature"), F.lit("count").alias("stat"), "value"
    )
    return oh.unionByName(cat).unionByName(rows)


def with_diffs(panel: DataFrame, spec: PanelSpec, split_by_day: bool = False) -> DataFrame:
    """Add ``diff_<m>`` = value minus the previous statement's value of the same customer."""
    cols = list(spec.measures)
    prev = with_previous(panel, KEY, DATE, STATEMENT_ID, cols, prefix="_prev_", split_by_day=split_by_day)
    return prev.select(
        *panel.columns,
        *[(F.col(m).cast("double") - F.col("_prev_" + m).cast("double")).alias("diff_" + m) for m in cols],
    )


def diff_stats(p: DataFrame, spec: PanelSpec, prefix: str, stats: Sequence[str], hot_branch: bool = False) -> DataFrame:
    d = with_order(with_diffs(p, spec, hot_branch))
    dcols = ["diff_" + m for m in spec.measures]
    long = unpivot(d, dcols, [KEY, ORD], [prefix + c for c in dcols])
    return quantise(long_stats(long, integer_stats(stats), stats))


def measure_block(spec: PanelSpec, prefix: str, stats: Sequence[str], changes: bool = False, recent: int | None = None) -> Block:
    """Quantised statistics of every measure, or of its changes; missing spend and payments count as 0."""
    names = tuple(prefix + ("diff_" if changes else "") + m for m in spec.measures)
    return Block(names, spec.measures, tuple(stats), frozenset(spec.zero_filled), recent, changes, quantised=True)


def category_blocks(
    spec: PanelSpec,
    vocab: dict[str, list[float]],
    prefix: str = "",
    onehot_stats: Sequence[str] = ("mean", "std", "sum", "last"),
    cat_stats: Sequence[str] = ("last", "nunique"),
    recent: int | None = None,
) -> list[Block]:
    """Blocks with the features of :func:`categorical_stats`."""
    values = [(onehot_name(c, v, prefix), c, float(v)) for c, found in vocab.items() for v in found]
    blocks = [Block((prefix + DATE,), spec.features[:1], ("rows",), recent=recent)]
    if spec.categorical:
        blocks.append(Block(tuple(prefix + c for c in spec.categorical), spec.categorical, tuple(cat_stats), recent=recent))
    if values:
        names, columns, codes = zip(*values, strict=True)
        blocks.append(Block(names, columns, tuple("last_row" if s == "last" else s for s in onehot_stats), recent=recent, codes=codes))
    return blocks


def numeric_feature_set(panel: DataFrame, spec: PanelSpec, min_rows: int | None = None) -> DataFrame:
    """Quantised mean/std/min/max/sum/last of every measure, spend and payment zero-filled."""
    return cluster_by_entity(panel, min_rows).features(
        [measure_block(spec, "", SIX)], lambda p, h: numeric_stats(fill_zero_families(p, spec), spec, "", SIX)
    )


def categorical_feature_set(
    panel: DataFrame, spec: PanelSpec, vocab: dict[str, list[float]] | None = None, min_rows: int | None = None
) -> DataFrame:
    vocab = fit_vocabulary(panel, spec.categorical) if vocab is None else vocab
    return cluster_by_entity(panel, min_rows).features(category_blocks(spec, vocab), lambda p, h: categorical_stats(p, spec, vocab))


def diff_feature_set(panel: DataFrame, spec: PanelSpec, min_rows: int | None = None) -> DataFrame:
    return cluster_by_entity(panel, min_rows).features(
        [measure_block(spec, "", SIX, changes=True)], lambda p, h: diff_stats(fill_zero_families(p, spec), spec, "", SIX, h)
    )


# --------------------------------------------------------------------------- windows


def last_k(panel: DataFrame, k: int, hot_branch: bool = True) -> DataFrame:
    """Rows whose descending average date rank within the customer is at most k.

    Rows on one date stay or go together: the average rank of date d is
    (rows dated after d) + (rows on d + 1) / 2.  On rows clustered by customer
    (``hot_branch=False``) two windows compute it in place; otherwise ranks come
    from a per-(customer, date) count table joined back, so a customer with
    many statements a day is spread over its days.
    """
    if not hot_branch:
        w_ge = Window.partitionBy(KEY).orderBy(F.col(DATE).desc())
        w_eq = Window.partitionBy(KEY, DATE)
        c_ge, c_eq = F.count(F.lit(1)).over(w_ge), F.count(F.lit(1)).over(w_eq)
        return panel.withColumn("_date_rank", c_ge - (c_eq - 1) / 2.0).filter(F.col("_date_rank") <= k).drop("_date_rank")
    days = panel.groupBy(KEY, DATE).agg(F.count(F.lit(1)).alias("_day_n"))
    w = Window.partitionBy(KEY).orderBy(F.col(DATE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = days.select(
        KEY, DATE, (F.coalesce(F.sum("_day_n").over(w), F.lit(0)) + (F.col("_day_n") + 1) / 2.0).alias("_date_rank")
    ).filter(F.col("_date_rank") <= k)
    return panel.join(ranked.select(KEY, DATE), [KEY, DATE], "left_semi")


def measures_long(panel: DataFrame, spec: PanelSpec, extra: Sequence[str] = ()) -> DataFrame:
    """One row per statement and measure: statement_id, customer_ID, S_2, feature, value (double)."""
    return unpivot(panel, spec.measures, [STATEMENT_ID, KEY, DATE, *extra])


def entity_pct_rank(panel: DataFrame, spec: PanelSpec, min_rows: int | None = None) -> DataFrame:
    """Percentile rank of every measure value within the customer's own history (long form).

    Whole statements are clustered by customer, and windows rank their values in
    place; one row per value is never shuffled.  A customer with very many
    statements is split across its measures, and ties collapse in the per-value counts.
    """

    measures = spec.measures
    clusters = cluster_by_entity(panel, min_rows)
    cells = F.explode(F.arrays_zip(F.sequence(F.lit(0), F.lit(len(measures) - 1)).alias("i"), "values", "ranks")).alias("_c")
    ranked = history_ranks(clusters.normal, measures).select(STATEMENT_ID, KEY, DATE, cells).select("*", F.col("_c.i").alias("_i"))
    out = ranked.select(STATEMENT_ID, KEY, DATE, name_at(measures)("_i").alias("feature"), F.col("_c.values").alias("value"), F.col("_c.ranks").alias("pct_rank"))
    if clusters.hot is None:
        return out
    r = average_rank(measures_long(clusters.hot, spec), [KEY, "feature"], "value")
    return out.unionByName(r.select(STATEMENT_ID, KEY, DATE, "feature", "value", (F.col("avg_rank") / F.col("n_values")).alias("pct_rank")))


def month_measures(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """:func:`measures_long` with the calendar month."""
    return measures_long(panel.withColumn("month", year_month(F.col(DATE))), spec, extra=["month"])


def month_ranks(panel: DataFrame, spec: PanelSpec, buckets: int = 1) -> DataFrame:
    """Average rank of every measure's different values in each calendar month, stored."""
    return stored_ranks(month_measures(panel, spec), ["feature", "month"], "value", buckets)


def month_pct_rank(panel: DataFrame, spec: PanelSpec, buckets: int = 1, ranks: DataFrame | None = None) -> DataFrame:
    """Percentile rank of every measure value among all statements of the same calendar month.

    ``ranks`` are those of a whole panel of which ``panel`` is a part.
    """
    ranks = month_ranks(panel, spec, buckets) if ranks is None else ranks
    r = month_measures(panel, spec).join(ranks, ["feature", "month", "value"], "left")
    return r.select(
        STATEMENT_ID, KEY, DATE, "month", "feature", (F.col("avg_rank") / F.col("n_values")).alias("pct_rank")
    )


def _ranked_stats(r: DataFrame, prefix: str, stats: Sequence[str]) -> DataFrame:
    long = r.select(
        KEY, F.concat(F.lit(prefix), F.col("feature")).alias("feature"), F.col("pct_rank").alias("value"),
        order_key(DATE, STATEMENT_ID).alias(ORD),
    )
    return long_stats(long, stats)


def rank_block(spec: PanelSpec) -> Block:
    return Block(tuple("rank_" + m for m in spec.measures), spec.measures, ("last_rank",), frozenset(spec.zero_filled))


def rank_build(spec: PanelSpec) -> Callable[[DataFrame, bool], DataFrame]:
    def build(p: DataFrame, hot: bool) -> DataFrame:
        r = average_rank(measures_long(fill_zero_families(p, spec), spec), [KEY, "feature"], "value")
        return _ranked_stats(r.withColumn("pct_rank", F.col("avg_rank") / F.col("n_values")), "rank_", ("last",))

    return build


def rank_feature_set(panel: DataFrame, spec: PanelSpec, min_rows: int | None = None) -> DataFrame:
    """Last within-history percentile rank of every measure ('rank_<m>', 'last'); not quantised."""
    return cluster_by_entity(panel, min_rows).features([rank_block(spec)], rank_build(spec))


def month_rank_feature_set(panel: DataFrame, spec: PanelSpec, buckets: int = 1) -> DataFrame:
    """Quantised statistics of each statement's within-month percentile rank ('ym_rank_<m>')."""
    filled = fill_zero_families(panel, spec)
    ranks = month_ranks(filled, spec, buckets)
    return quantise(per_entity(filled, lambda p, h: _ranked_stats(month_pct_rank(p, spec, ranks=ranks), "ym_rank_", SIX)))


def last3_builds(spec: PanelSpec, vocab: dict[str, list[float]]) -> dict[str, Callable[[DataFrame, bool], DataFrame]]:
    """Builds of the numeric, categorical and diff tables over each customer's last three statements."""

    def kept(p: DataFrame, h: bool) -> DataFrame:
        return last_k(fill_zero_families(p, spec), 3, h)

    return {
        "last3_num": lambda p, h: numeric_stats(kept(p, h), spec, "last3_", FIVE),
        "last3_cat": lambda p, h: categorical_stats(
            kept(p, h), spec, vocab, "last3_", ("mean", "std", "sum"), ("nunique",)
        ),
        "last3_diff": lambda p, h: diff_stats(kept(p, h), spec, "last3_", FIVE, h),
    }


def last3_blocks(spec: PanelSpec, vocab: dict[str, list[float]]) -> dict[str, list[Block]]:
    """Blocks with the features of :func:`last3_builds`."""
    return {
        "last3_num": [measure_block(spec, "last3_", FIVE, recent=3)],
        "last3_cat": category_blocks(spec, vocab, "last3_", ("mean", "std", "sum"), ("nunique",), 3),
        "last3_diff": [measure_block(spec, "last3_", FIVE, changes=True, recent=3)],
    }


def last6_build(spec: PanelSpec) -> Callable[[DataFrame, bool], DataFrame]:
    return lambda p, h: numeric_stats(last_k(fill_zero_families(p, spec), 6, h), spec, "last6_", FIVE)


def last3_feature_sets(
    panel: DataFrame, spec: PanelSpec, vocab: dict[str, list[float]] | None = None, min_rows: int | None = None
) -> DataFrame:
    """Union of the three last-three-statement tables."""
    vocab = fit_vocabulary(panel, spec.categorical) if vocab is None else vocab
    clusters = cluster_by_entity(panel, min_rows)
    builds = last3_builds(spec, vocab)
    blocks = [b for some in last3_blocks(spec, vocab).values() for b in some]
    return clusters.features(blocks, lambda p, h: builds["last3_num"](p, h).unionByName(builds["last3_cat"](p, h)).unionByName(builds["last3_diff"](p, h)))


def last6_feature_set(panel: DataFrame, spec: PanelSpec, min_rows: int | None = None) -> DataFrame:
    return cluster_by_entity(panel, min_rows).features([measure_block(spec, "last6_", FIVE, recent=6)], last6_build(spec))


# --------------------------------------------------------------------------- wide form for models


def pivot_features(long: DataFrame, columns: Sequence[str], fill: float | None = None) -> DataFrame:
    """Long (customer, feature, stat, value) to one row per customer with '<feature>_<stat>' columns.

    ``columns`` is the fitted, ordered list of wide names, so the output schema is
    known before execution.
    """
    keyed = long.withColumn("_name", F.concat_ws("_", "feature", "stat"))
    wide = keyed.groupBy("customer_ID").pivot("_name", list(columns)).agg(F.first("value"))
    if fill is not None:
        wide = wide.na.fill(fill, subset=list(columns))
    return wide.select("customer_ID", *[F.col(f"`{c}`") for c in columns])


def long_to_array(long: DataFrame, names: Sequence[str], fill: float | None = None, key: str = "customer_ID") -> DataFrame:
    """Long (customer, feature, stat, value) to one ``values`` array per customer in ``names`` order.

    Each customer's cells are put in their places of a fixed-length array, so
    neither the plan nor the time for a cell grows with the number of features.
    The name -> position table is bounded by the feature list and broadcast.
    Missing cells get ``fill`` (NULL if None); a cell given twice is an error.
    """
    spark = long.sparkSession
    index = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "_i int, _name string")
    keyed = long.withColumn("_name", F.concat_ws("_", "feature", "stat")).join(F.broadcast(index), "_name")
    cells = keyed.groupBy(key).agg(F.collect_list(F.struct("_i", "value")).alias("_cells"))
    return cells.select(key, placed_cells(len(names), fill)("_cells").alias("values"))


def placed_cells(width: int, fill: float | None) -> Callable[[str], Column]:
    """Column function from a list of (position, value) cells to an array of ``width`` values."""

    @F.arrow_udf("array<double>")
    def place(cells: pa.Array) -> pa.Array:
        found = cells.flatten()
        at, value = found.field(0).to_numpy(), found.field(1)
        at = at + width * np.repeat(np.arange(len(cells)), pc.list_value_length(cells).to_numpy())
        known = value.is_valid().to_numpy(zero_copy_only=False)
        if len(at) and np.bincount(at).max() > 1:
            raise ValueError("a customer has several values of one feature")
        values, missing = np.full(len(cells) * width, np.nan if fill is None else float(fill)), np.ones(len(cells) * width, bool)
        values[at[known]], missing[at[known]] = value.drop_null().to_numpy(), False
        flat = pa.array(values, mask=missing if fill is None else None)
        return pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * width, flat)

    return place
