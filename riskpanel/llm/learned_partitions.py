"""Approximate search for the largest inner products with learned partitions.

On a bounded sample the neighbour graph is cut into balanced parts, and a small
softmax classifier learns to tell from a vector alone in which parts its
neighbours lie.  All vectors are filed under their most probable part.  A query
is compared exactly with the vectors of its several most probable parts; how
many it takes is measured on the sample.

* Unusable vectors (see ``clean_vectors``) and zero vectors take no part.
* Ties go to the smaller id.  A query looks into further parts until they hold
  at least as many vectors as it wants.
* Large parts are dealt to several tasks, so many equal vectors do no harm.
* A query whose row is repeated is searched once; repeated rows all count as candidates.
* An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.vectors import (
    BLOCK_QUERIES, BLOCK_ROWS, best_pairs, clean_vectors, found_table, matrix, ranked, search_blocks, single_queries,
)
from riskpanel.session import stored

SAMPLE = 8_000
PARTS = 16
NEIGHBOURS = 20
SAMPLE_RECALL = 0.97


def neighbour_graph(rows: np.ndarray, count: int) -> np.ndarray:
    """Numbers of each row's ``count`` largest inner products with other rows."""
    found = []
    for first in range(0, len(rows), 512):
        products = rows[first : first + 512] @ rows.T
        products[np.arange(len(products)), np.arange(first, first + len(products))] = -np.inf
        found.append(np.argpartition(-products, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(rows: np.ndarray, graph: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Part of each node so that most edges stay within parts of nearly equal size.

    Parts start from well-spread seeds; then nodes move to the part that most of
    their neighbours are in, the clearest gains first, while there is room.
    """
    seeds = [0]
    nearest = rows @ rows[0]
    while len(seeds) < count:
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[seeds[-1]])
    wishes = rows @ rows[seeds].T
    room = -(-11 * len(rows) // (10 * count))
    part = np.full(len(rows), -1)
    for step in range(rounds):
        if step:
            wishes = np.zeros((len(rows), count))
            np.add.at(wishes, (np.repeat(np.arange(len(rows)), graph.shape[1]), part[graph].ravel()), 1.0)
            np.add.at(wishes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1.0)
            wishes[np.arange(len(rows)), part] += 0.5
        sizes = np.zeros(count, int)
        ordered = np.sort(wishes, axis=1)
        choices = np.argsort(-wishes, axis=1)
        for node in np.argsort(ordered[:, -2] - ordered[:, -1] if count > 1 else -ordered[:, -1]).tolist():
            for choice in choices[node]:
                if sizes[choice] < room:
                    part[node] = choice
                    sizes[choice] += 1
                    break
    return part


@dataclass
class Router:
    """Softmax classifier from vectors to parts, and the number of parts a query looks into."""

    weights: np.ndarray
    scale: float
    probes: int = 1

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows * self.scale, np.ones(len(rows))]) @ self.weights


def fit_router(rows: np.ndarray, parts: int) -> Router:
    """Cut the sample's neighbour graph and learn where neighbours lie."""
    parts = max(1, min(parts, len(rows) // (2 * NEIGHBOURS)))
    scale = 1 / max(float(np.sqrt((rows**2).sum(axis=1).mean())), 1e-30)
    if parts == 1:
        return Router(np.zeros((rows.shape[1] + 1, 1)), scale)
    graph = neighbour_graph(rows, NEIGHBOURS)
    part = balanced_parts(rows * scale, graph, parts)
    target = np.zeros((len(rows), parts))
    np.add.at(target, (np.repeat(np.arange(len(rows)), NEIGHBOURS), part[graph].ravel()), 1 / NEIGHBOURS)
    router = Router(np.zeros((rows.shape[1] + 1, parts)), scale)
    inputs = np.column_stack([rows * scale, np.ones(len(rows))])
    speed = np.zeros_like(router.weights)
    for _ in range(300):
        guess = np.exp(inputs @ router.weights - (inputs @ router.weights).max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (target - guess) / len(rows)
        router.weights += 4 * speed
    order = np.argsort(-router.scores(rows), axis=1)
    filed = order[:, 0]
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(parts)[None].repeat(len(rows), 0), axis=1)
    needed = np.take_along_axis(place, filed[graph], axis=1)
    while router.probes < parts and (needed < router.probes).mean() < SAMPLE_RECALL:
        router.probes += 1
    return router


def approximate_inner_products(vectors: DataFrame, is_query: Column, k: int, sample: int = SAMPLE, parts: int = PARTS) -> DataFrame:
    """Each query's ``k`` best partners found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``.  The router is fitted on about
    ``sample`` vectors, evenly drawn by hash of the id; every vector is indexed.
    """
    vectors = stored(vectors.where(F.exists("vector", lambda x: x != 0)), "vectors")
    count = vectors.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000
    drawn = vectors.where(place <= sample / count).orderBy("vec_id").limit(2 * sample)
    drawn = matrix(drawn.select("vector").toArrow()["vector"])
    width = vectors.select(F.size("vector")).first()[0]
    router = fit_router(drawn if len(drawn) else np.zeros((1, width)), parts)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.scores(matrix(batch.column(1))).argmax(axis=1)
                yield batch.append_column("part", pa.array(part, pa.int32()))

    filed = stored(vectors.mapInArrow(file, "vec_id long, vector array<double>, part int"), "filed-vectors")
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for row in filed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    cuts = np.maximum(1, -(-sizes // BLOCK_ROWS))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each query for every cut of the parts it looks into."""
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-router.scores(matrix(batch.column(1))), axis=1)
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                query, at = np.nonzero((np.arange(order.shape[1]) < router.probes) | (before <= k))
                part = order[query, at]
                query, part = np.repeat(query, cuts[part]), np.repeat(part, cuts[part])
                new = np.ones(len(part), bool)
                new[1:] = (part[1:] != part[:-1]) | (query[1:] != query[:-1])
                first = np.maximum.accumulate(np.where(new, np.arange(len(part)), 0))
                copied = batch.take(pa.array(query)).set_column(2, "part", pa.array(part, pa.int32()))
                yield copied.append_column("cut", pa.array(np.arange(len(part)) - first, pa.int32()))

    queries = single_queries(filed.where(is_query))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    routed = queries.mapInArrow(route, "vec_id long, vector array<double>, part int, cut int").withColumn("block", block)
    cut = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(cuts.tolist()), F.col("part") + 1)).cast("int")
    rows = filed.withColumn("cut", cut).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def rerank(some: pa.Table, others: pa.Table) -> pa.Table:
        query_ids, points = some["vec_id"].to_numpy(), matrix(some["vector"])
        ids, candidates = others["vec_id"].to_numpy(), matrix(others["vector"])
        parts = []
        for first in range(0, len(points), 512):
            a, b, scores = best_pairs(query_ids[first : first + 512], points[first : first + 512], ids, candidates, k)
            parts.append(found_table(query_ids[a + first], ids[b], scores))
        return pa.concat_tables(parts)

    return ranked(search_blocks(routed, rows, ["part", "cut", "block"], rerank), k)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 largest inner products of every twentieth embedding with all others."""
    vectors = clean_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return approximate_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)
