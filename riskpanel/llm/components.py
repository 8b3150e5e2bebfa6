"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of ids of one type; direction, repeats and links
    of a node to itself do not matter, and links with a null end are ignored.
    Nodes hang themselves under ever smaller neighbours, first the larger and
    then the smaller ones, until only stars remain.  Each round is checkpointed
    in the shared folder, so a lost executor never repeats earlier rounds.
    """
    left, right = links.columns
    edges = materialize(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("low")))
        .distinct()
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = materialize(smaller.union(least).distinct())
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
