"""Shared steps of the vector searches: clean vectors, and scoring blocks of queries against blocks of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that one task holds at a time.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 8_192
STRIP = 256

FOUND = "query_id long, vec_id long, score double"


def clean_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the usable rows.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, are left out.  Shorter vectors are filled up with zeros.
    """
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        zeros = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", zeros))
    return rows


def single_queries(queries: DataFrame) -> DataFrame:
    """Each ``vec_id`` once; of rows that differ, the one with the smallest vector."""
    others = F.struct("vector", *(c for c in queries.columns if c not in ("vec_id", "vector")))
    return queries.groupBy("vec_id").agg(F.min(others).alias("_row")).select("vec_id", "_row.*")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def best_pairs(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, least: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` largest inner products, ties to smaller ids: query numbers, row numbers, scores.

    A row is no partner of the query with its own id.  Scores below ``least``
    are left out.  The matrix product only selects; the scores returned are
    summed pair by pair, so equal vectors always have equal scores.
    """
    products = queries @ rows.T
    products[query_ids[:, None] == ids] = -np.inf
    size = np.sqrt((queries**2).sum(axis=1)) * np.sqrt((rows**2).sum(axis=1).max(initial=0))
    floor = np.full(len(queries), -np.inf) if least is None else least - 1e-9 * (size + 1)
    if len(ids) > k:
        kth = -np.partition(-products, k - 1, axis=1)[:, k - 1]
        floor = np.maximum(floor, kth - 1e-9 * (size + 1))
    a, b = np.nonzero((products >= floor[:, None]) & (products > -np.inf))
    scores = np.einsum("ij,ij->i", queries[a], rows[b])
    order = np.lexsort((ids[b], -scores, a))
    a, b, scores = a[order], b[order], scores[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    return a[place < k], b[place < k], scores[place < k]


def search_blocks(queries: DataFrame, rows: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Run ``search`` on each block of queries with the block of rows that has the same keys."""

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return search(some, others)

    queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # both sides may come from one table
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, FOUND)


def found_table(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    """Search results as a table."""
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
