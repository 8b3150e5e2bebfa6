"""Reproducible splits and weights of labelled customers.

Membership depends only on the customer identifier and a seed, through a
60-bit MD5-derived hash, never on row order or partitioning.  Splits that
need exact counts (stratified folds, exact subsamples, ordered splits) take
positions from :func:`riskpanel.functions.ordering.ordered_scan`, which keeps
the global order distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.ordering import ordered_scan
from riskpanel.functions.scalar import seeded_hash

KEY = "customer_ID"
HASH_SPACE = float(1 << 60)


def labelled_customers(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers with a label and at least one panel row, each once, with their target."""
    keys = panel.select(KEY).distinct()
    lab = labels.select(KEY, F.col("target").cast("int").alias("target")).dropDuplicates([KEY])
    return lab.join(keys, KEY, "left_semi")


def kfold(customers: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold in 0..k-1 from the seeded hash of the identifier."""
    return customers.select(KEY, F.pmod(seeded_hash(F.col(KEY), seed), F.lit(k)).cast("int").alias("fold"))


def stratified_kfold(customers: DataFrame, k: int = 2, seed: int = 6474) -> DataFrame:
    """Folds whose counts per target value differ by at most one.

    Within each class, customers are ordered by their seeded hash (ties by id)
    and dealt round-robin into folds.
    """
    base = customers.select(KEY, "target", seeded_hash(F.col(KEY), seed).alias("_h"))
    scan = ordered_scan(base, ["target"], [F.col("_h").asc(), F.col(KEY).asc()])
    return scan.select(KEY, F.col("target").cast("int"), F.pmod(F.col("position") - 1, F.lit(k)).cast("int").alias("fold"))


def holdout_split(customers: DataFrame, fractions: Sequence[float] = (0.8, 0.5), seed: int = 42) -> DataFrame:
    """One row per customer and fraction; ``is_train`` when the hash falls below the fraction."""
    u = seeded_hash(F.col(KEY), seed) / F.lit(HASH_SPACE)
    rows = customers.select(KEY, u.alias("_u"))
    arr = F.array(*[F.lit(float(f)) for f in fractions])
    return rows.select(F.explode(arr).alias("fraction"), KEY, "_u").select(
        "fraction", KEY, (F.col("_u") < F.col("fraction")).alias("is_train")
    )


def share_of(fraction: float, n: int) -> int:
    """floor(fraction * n) of the fraction as written, free of binary rounding (0.7 of 90 is 63)."""
    return int(Decimal(str(fraction)) * n)


def ordered_split(customers: DataFrame, fraction: float = 0.7) -> DataFrame:
    """First floor(fraction * n) customers in identifier (byte) order train, the rest test."""
    scan = ordered_scan(customers.select(KEY), [], [F.col(KEY).asc()])
    n = customers.count()
    cut = share_of(fraction, n)
    return scan.select(KEY, F.col("position").cast("long"), (F.col("position") <= F.lit(cut)).alias("is_train"))


def exact_subsample(customers: DataFrame, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly floor(fraction * n) distinct customers, the first ones in seeded-hash order."""
    n = customers.count()
    take = share_of(fraction, n)
    base = customers.select(KEY, seeded_hash(F.col(KEY), seed).alias("_h"))
    scan = ordered_scan(base, [], [F.col("_h").asc(), F.col(KEY).asc()])
    return scan.filter(F.col("position") <= F.lit(take)).select(KEY)


def class_weights(customers: DataFrame) -> DataFrame:
    """Weight 1 for the larger class and larger/smaller count for the smaller one."""
    counts = {r["target"]: r["n"] for r in customers.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return customers.select(KEY, F.col("target").cast("int"), F.lit(1.0).alias("weight"))
    larger = max(counts.values())
    wmap = F.create_map(*[x for t, n in counts.items() for x in (F.lit(t), F.lit(larger / n))])
    return customers.select(KEY, F.col("target").cast("int"), wmap[F.col("target")].cast("double").alias("weight"))
