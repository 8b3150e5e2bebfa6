"""Encoders and simple transformers fitted on training rows and applied unchanged to all rows.

Fitted state is small and bounded (vocabularies, code maps, medians, bin
edges); it is collected once and inlined into the plan as literal maps, so
applying it is a projection with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.ordering import order_statistics
from riskpanel.operators.features import onehot_name, unpivot
from riskpanel.spec import KEY, STATEMENT_ID

MAX_VALUES = 1000


def literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def value_counts(rows: DataFrame, cols: Sequence[str]) -> dict[str, list[tuple[float, int]]]:
    """Non-null value counts per column over the given rows (bounded by ``MAX_VALUES`` per column)."""
    long = unpivot(rows, list(cols), []).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    got = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).limit(MAX_VALUES * len(cols) + 1).collect()
    out: dict[str, list[tuple[float, int]]] = {c: [] for c in cols}
    for r in got:
        out[r["feature"]].append((r["value"], r["n"]))
    for c, vals in out.items():
        if len(vals) > MAX_VALUES:
            raise ValueError(f"categorical {c} has more than {MAX_VALUES} values")
    return out


def onehot_rows(panel: DataFrame, vocab: dict[str, list[float]]) -> DataFrame:
    """One row per statement and vocabulary value: statement_id, feature 'oneHot_<c>_<v>', indicator 0/1."""
    pairs = [(c, v) for c, vals in vocab.items() for v in vals]
    arr = F.array(
        *[
            F.struct(
                F.lit(onehot_name(c, v)).alias("feature"),
                F.when(F.col(c).cast("double") == F.lit(float(v)), F.lit(1)).otherwise(F.lit(0)).alias("indicator"),
            )
            for c, v in pairs
        ]
    )
    return panel.select(STATEMENT_ID, F.inline(arr))


def frequent_values(train_rows: DataFrame, cols: Sequence[str], min_count: int) -> dict[str, list[float]]:
    """Values with at least ``min_count`` training rows, per column, in value order."""
    counts = value_counts(train_rows, cols)
    return {c: sorted(v for v, n in vals if n >= min_count) for c, vals in counts.items()}


def ordinal_codes(
    train_rows: DataFrame, cols: Sequence[str], min_count: int = 10, max_categories: int = 100
) -> dict[str, dict[float, int]]:
    """Codes 0, 1, ... for frequent training values by count descending, ties by value ascending."""
    counts = value_counts(train_rows, cols)
    codes = {}
    for c, vals in counts.items():
        kept = sorted(((v, n) for v, n in vals if n >= min_count), key=lambda x: (-x[1], x[0]))[:max_categories]
        codes[c] = {v: i for i, (v, _) in enumerate(kept)}
    return codes


def ordinal_encode(panel: DataFrame, codes: dict[str, dict[float, int]]) -> DataFrame:
    """One row per statement and categorical; rare, unseen and missing values share code = number kept."""
    structs = []
    for c, m in codes.items():
        other = len(m)
        code = F.coalesce(literal_map([(float(v), i) for v, i in m.items()])[F.col(c).cast("double")], F.lit(other)) if m else F.lit(other)
        structs.append(F.struct(F.lit(c).alias("feature"), code.cast("int").alias("code")))
    return panel.select(STATEMENT_ID, F.inline(F.array(*structs)))


def train_medians(train_rows: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null training values (mean of the middle two for an even count)."""
    long = unpivot(train_rows, list(cols), []).filter(F.col("value").isNotNull())
    stats = order_statistics(
        long, ["feature"], "value",
        {"_lo": F.floor((F.col("_n") + 1) / 2), "_hi": F.floor(F.col("_n") / 2) + 1},
    ).collect()
    med = {c: None for c in cols}
    for r in stats:
        med[r["feature"]] = (r["_lo"] + r["_hi"]) / 2.0
    return med


def impute_rows(panel: DataFrame, cols: Sequence[str], fill: dict[str, float | None]) -> DataFrame:
    """One row per statement and column: value, or the fitted fill where it is NULL; ``imputed`` tells which."""
    long = unpivot(panel, list(cols), [STATEMENT_ID])
    fmap = literal_map([(c, v) for c, v in fill.items() if v is not None])
    return long.select(
        STATEMENT_ID, "feature",
        F.coalesce(F.col("value"), fmap[F.col("feature")]).alias("value"),
        F.col("value").isNull().alias("imputed"),
    )


def present_count(cols: Sequence[str]) -> Column:
    return sum((F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))


def decile_edges(train_long: DataFrame, group_cols: list[str], buckets: int = 1) -> DataFrame:
    """Exact decile edges e_j = v(ceil(j * n / 10)), j = 1..9, per group (integer position arithmetic)."""
    n = F.col("_n")
    positions = {f"e{j}": F.floor((F.lit(j) * n + F.lit(9)) / F.lit(10)) for j in range(1, 10)}
    return order_statistics(train_long, group_cols, "value", positions, buckets)


def approx_decile_edges(train_long: DataFrame, group_cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate decile edges (rank error at most n / accuracy), non-decreasing by construction."""
    edges = train_long.filter(F.col("value").isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx("value", [j / 10 for j in range(1, 10)], accuracy).alias("_e")
    )
    return edges.select(*group_cols, *[F.col("_e")[j - 1].alias(f"e{j}") for j in range(1, 10)])


def apply_bins(rows: DataFrame, edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """bin = number of edges strictly below the value; NULL value or no edges gives NULL.

    The edge table has one row per (feature, stat), a size fixed by the feature
    list rather than the data, so the join may broadcast it.
    """
    j = rows.join(edges, group_cols, "left")
    count = sum((F.when(F.col(f"e{k}") < F.col("value"), F.lit(1)).otherwise(F.lit(0)) for k in range(1, 10)), F.lit(0))
    return j.select(
        *[c for c in rows.columns if c != "value"],
        F.when(F.col("value").isNull() | F.col("e1").isNull(), F.lit(None)).otherwise(count).cast("int").alias("bin"),
    )


def interactions(wide: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """Squares and pairwise products of the ordered columns: term '<a>*<b>' for positions i <= j."""
    terms = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    arr = F.array(*[F.struct(F.lit(f"{a}*{b}").alias("term"), (F.col(f"`{a}`") * F.col(f"`{b}`")).alias("value")) for a, b in terms])
    return wide.select(key, F.inline(arr))
