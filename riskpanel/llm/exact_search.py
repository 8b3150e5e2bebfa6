"""Exact search for the largest inner products with a pivot-distance index.

Vectors get one more component that brings them all to the same length; then
the largest inner product is the smallest distance.  Every vector is keyed by
its nearest pivot and its distance from it, and each pivot's vectors are cut
into annuli of bounded size.  A query first searches the annulus it lies in
itself.  The score it reaches there and the triangle inequality tell which other
annuli can still hold a better vector, and within them which strips of vectors.

* Unusable vectors (see ``clean_vectors``) take no part.
* Ties go to the smaller id; a query with fewer candidates gets all of them.
* Many equal vectors share one distance; their annulus is cut by id.
* A query whose row is repeated is searched once; repeated rows all count as candidates.
* An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.vectors import (
    BLOCK_QUERIES, BLOCK_ROWS, STRIP, best_pairs, clean_vectors, found_table, matrix, ranked, search_blocks, single_queries,
)
from riskpanel.session import stored

PIVOTS = 16
PIVOT_SAMPLE = 4_000
RINGS = 4_096
MARGIN = 1e-6


def choose_pivots(vectors: DataFrame, count: int, longest: float) -> np.ndarray:
    """Vectors of a small sample that lie far from each other, lengthened to ``longest``."""
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(place <= PIVOT_SAMPLE / max(1, vectors.count())).orderBy("vec_id").limit(2 * PIVOT_SAMPLE)
    rows = matrix(sample.select("vector").toArrow()["vector"])
    if not len(rows):
        rows = matrix(vectors.limit(1).select("vector").toArrow()["vector"])
    rows = lengthen(rows, longest)
    chosen = [0]
    nearest = np.linalg.norm(rows - rows[0], axis=1)
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
    return rows[chosen]


def lengthen(rows: np.ndarray, longest: float) -> np.ndarray:
    """Add the component that brings each row to the length ``longest``."""
    return np.column_stack([rows, np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))])


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row from each pivot."""
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each query's ``k`` best partners: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` says of each row
    whether it is a query.  No query is its own partner.
    """
    vectors = stored(vectors, "vectors")
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = float(np.sqrt(longest))
    pivots = choose_pivots(vectors, PIVOTS, longest)
    width = max(2 * longest / RINGS, 1e-9)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = distances(lengthen(matrix(batch.column(1)), longest), pivots)
                pivot, nearest = away.argmin(axis=1), away.min(axis=1)
                ring = (nearest / width).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(pivot, pa.int32()), pa.array(nearest), pa.array(ring)], [*batch.schema.names, "pivot", "away", "ring"]
                )

    keyed = vectors.mapInArrow(key, "vec_id long, vector array<double>, pivot int, away double, ring long")
    keyed = stored(keyed, "pivot-distances")
    counts = keyed.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("away").alias("near"), F.max("away").alias("far"))
    places, annuli = cut_annuli(counts.toPandas().sort_values(["pivot", "ring"]).to_dict("records"), block_rows)
    places = F.broadcast(vectors.sparkSession.createDataFrame(places, "pivot int, ring long, annulus int, cuts int"))
    rows = keyed.join(places, ["pivot", "ring"])
    rows = rows.select("vec_id", "vector", "away", (F.col("annulus") + F.pmod(F.xxhash64("vec_id"), F.col("cuts"))).cast("int").alias("annulus"))
    queries = single_queries(rows.where(is_query))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    search = search_annulus(annuli, pivots, longest, k)
    home = queries.select("vec_id", "vector", "annulus", block.alias("block"), F.lit(float("-inf")).alias("least"))
    first = stored(search_blocks(home, rows, ["annulus", "block"], search), "own-annulus")
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    reached = reached.where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "score")
    onward = home.join(reached, "vec_id", "left").select("vec_id", "vector", "annulus", "block", F.coalesce("score", "least").alias("least"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each query for every other annulus that may hold a better vector."""
        for batch in batches:
            if batch.num_rows:
                queries, least = matrix(batch.column(1)), batch.column(4).to_numpy()
                away = distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)[:, annuli["pivot"]]
                bound = best_possible(queries, np.maximum(away - annuli["far"], annuli["near"] - away), longest)
                open_ = bound >= least[:, None]
                open_[np.arange(len(queries)), batch.column(2).to_numpy()] = False
                query, annulus = np.nonzero(open_)
                copied = batch.take(pa.array(query))
                yield copied.set_column(2, "annulus", pa.array(annulus, pa.int32()))

    onward = onward.mapInArrow(spread, onward.schema)
    second = search_blocks(onward, rows, ["annulus", "block"], search)
    return ranked(first.union(second), k)


def cut_annuli(counts: list[dict], block_rows: int) -> tuple[list[tuple], dict[str, np.ndarray]]:
    """Join neighbouring rings to annuli of at most ``block_rows`` rows; cut rings that hold more.

    Returns where each ring's rows go, and each annulus's pivot and distances.
    """
    places, annuli = [], []
    size = 0
    for ring in counts:
        cuts = -(-ring["n"] // block_rows)
        if not annuli or annuli[-1][0] != ring["pivot"] or size + ring["n"] > block_rows:
            annuli += [[ring["pivot"], ring["near"], ring["far"]] for _ in range(cuts)]
            size = 0 if cuts == 1 else block_rows
        size += ring["n"]
        annuli[-1][2] = ring["far"]
        places.append((int(ring["pivot"]), int(ring["ring"]), len(annuli) - cuts, int(cuts)))
    pivot, near, far = np.array(annuli).T
    return places, {"pivot": pivot.astype(int), "near": near, "far": far}


def best_possible(queries: np.ndarray, least_distance: np.ndarray, longest: float) -> np.ndarray:
    """Largest inner product that a vector at the given distance or farther can have with each query."""
    squares = (queries**2).sum(axis=1)[:, None] + longest**2
    return (squares - np.maximum(least_distance, 0) ** 2) / 2 + MARGIN * (squares + 1)


def search_annulus(annuli: dict[str, np.ndarray], pivots: np.ndarray, longest: float, k: int):
    """Search of one annulus, from the distance of the queries outwards, until no strip can improve a result."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        pivot = pivots[annuli["pivot"][queries["annulus"][0].as_py()]]
        rows = rows.take(pa.array(np.argsort(rows["away"].to_numpy(), kind="stable")))
        ids, vectors, away = rows["vec_id"].to_numpy(), matrix(rows["vector"]), rows["away"].to_numpy()
        query_ids, points, least = queries["vec_id"].to_numpy(), matrix(queries["vector"]), queries["least"].to_numpy().copy()
        own = distances(np.column_stack([points, np.zeros(len(points))]), pivot[None])[:, 0]
        strips = [slice(i, i + STRIP * 8) for i in range(0, len(ids), STRIP * 8)]
        parts = []
        for first in range(0, len(points), STRIP):
            some = np.arange(first, min(first + STRIP, len(points)))
            middle = np.median(own[some])
            held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            for strip in sorted(strips, key=lambda s: max(away[s][0] - middle, middle - away[s][-1], 0)):
                gap = np.maximum(own[some] - away[strip][-1], away[strip][0] - own[some])
                live = some[best_possible(points[some], gap[:, None], longest)[:, 0] >= least[some]]
                if not len(live):
                    continue
                a, b, scores = best_pairs(query_ids[live], points[live], ids[strip], vectors[strip], k, least[live])
                held = tuple(np.concatenate(x) for x in zip(held, (live[a], b + strip.start, scores), strict=True))
                order = np.lexsort((ids[held[1]], -held[2], held[0]))
                held = tuple(x[order] for x in held)
                place = np.arange(len(order)) - np.searchsorted(held[0], held[0])
                full = place == k - 1
                least[held[0][full]] = np.maximum(least[held[0][full]], held[2][full])
                held = tuple(x[place < k] for x in held)
            parts.append(held)
        a, b, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
        return found_table(query_ids[a], ids[b], scores)

    return run


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all others.

    Components count in whole sixty-fourths, rounded down.
    """
    vectors = clean_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    vectors = vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    found = largest_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)
    return found.withColumn("score", F.col("score").cast("long"))
