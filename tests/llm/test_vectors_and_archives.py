"""Vector searches against brute force, and archives as an exact round trip."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.llm import exact_search, learned_partitions, warc
from riskpanel.llm.vectors import clean_vectors


def expected(rows, queries, k):
    found = set()
    for q in queries:
        scored = sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        found |= {(q, rank, i) for rank, (_, i) in enumerate(scored, 1)}
    return found


@pytest.fixture(scope="module")
def vectors():
    """Clustered integer vectors, a third of them equal, so that ties are common."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [centres[i % 6] + rng.integers(-5, 6, 8) for i in range(900)]
    return {i: [float(x) for x in (centres[0] if i % 3 == 0 else row)] for i, row in enumerate(rows)}


def test_exact_search_matches_brute_force(spark, vectors):
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = exact_search.largest_inner_products(clean_vectors(table), F.col("vec_id") % 20 == 0, 5, block_rows=100)
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()} == expected(vectors, range(0, 900, 20), 5)


def test_exact_search_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0]), (2, [0.0])], "vec_id long, embedding array<double>")
    found = exact_search.largest_inner_products(clean_vectors(table), F.col("vec_id") == 0, 5)
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(1, 1, 2.0), (2, 2, 0.0)]
    assert exact_search.largest_inner_products(clean_vectors(table.limit(0)), F.lit(True), 5).count() == 0


def test_learned_partitions_recall(spark, vectors):
    table = spark.createDataFrame([*vectors.items(), (-1, [0.0] * 8)], "vec_id long, embedding array<double>")
    found = learned_partitions.approximate_inner_products(clean_vectors(table), F.col("vec_id") % 20 == 0, 5, sample=500, parts=4)
    found = {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()}
    wanted = expected(vectors, range(0, 900, 20), 5)
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


@pytest.mark.parametrize("search", [exact_search.largest_inner_products, learned_partitions.approximate_inner_products])
def test_repeated_queries_are_searched_once(spark, search):
    rows = [(i, [float(i + 1), 1.0]) for i in range(12)]
    table = spark.createDataFrame([*rows, rows[0], rows[0], rows[11]], "vec_id long, embedding array<double>")
    found = search(clean_vectors(table), F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 11), (0, 11), (0, 10), (0, 9), (0, 8)]


def test_balanced_parts_have_room_limits():
    rows = np.random.default_rng(4).normal(size=(400, 6))
    part = learned_partitions.balanced_parts(rows, learned_partitions.neighbour_graph(rows, 10), 8)
    assert np.bincount(part).max() <= 55


def test_archives_come_back(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "u", "long " * 300), (4, "v", "long " * 300), (5, "w", "long " * 300), (None, "n", "long " * 300)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages = warc.with_revisits(pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")))
    named = pages.select(F.col("page_id").cast("string").alias("name"), "url", "payload", F.col("refers_to").cast("string").alias("refers_to"))
    found = {r["name"]: r for r in warc.read_archives(warc.write_archives(named, f"file://{tmp_path}/archives", 100)).collect()}
    assert {n: (r["record_type"], r["refers_to"], r["payload_bytes"]) for n, r in found.items()} == {
        "1": ("response", None, 9), "2": ("response", None, 0), "3": ("revisit", "5", 1500),
        "4": ("revisit", "5", 1500), "5": ("response", None, 1500), None: ("response", None, 1500),
    }
    assert found["3"]["payload_digest"] == found["5"]["payload_digest"]


def test_damaged_archives_are_refused():
    """The damage is made for the test."""
    data = warc.record_bytes("1", "u", b"some payload" * 50) + warc.record_bytes("2", "u", b"more")
    assert [r.payload for r in warc.read_records(io.BytesIO(data))] == [b"some payload" * 50, b"more"]
    for broken in (data[:-9], data[:60] + b"\x00\x01\x02" + data[63:]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken)))
