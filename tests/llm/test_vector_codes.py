"""Vector codes against the same steps in plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from riskpanel.llm import vector_codes


def expected(rows, parts=8, entries=16, rounds=6, scale=4096):
    """Codes and errors by id, and the codebooks, of (id, vector) rows with different ids."""
    whole = {i: [math.floor(x * scale) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assigned(p):
        return {i: min(range(len(books[p])), key=lambda e: distance(v[p], books[p][e])) for i, v in cut.items()}

    for _ in range(rounds):
        for p in range(parts):
            near = assigned(p)
            for e in range(len(books[p])):
                mine = [cut[i][p] for i in near if near[i] == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    codes = [assigned(p) for p in range(parts)]
    return {i: ("".join(f"{c[i]:02x}" for c in codes), sum(distance(cut[i][p], books[p][codes[p][i]]) for p in range(parts))) for i in cut}, books


@pytest.mark.parametrize("count", [300, 5])
def test_codes_match_plain_integers(spark, tmp_path, count):
    rng = random.Random(6)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25]) + rng.random() / 8 for _ in range(16)], rng.choice([1, 2, None])) for i in range(3, count + 3)]
    vectors[4] = (*vectors[4][:1], vectors[3][1], vectors[4][2])  # equal vectors
    odd = [(1, None, 1), (2, [None] * 16, 1), (0, [float("nan")] + [0.0] * 15, 2), (-1, [float("inf")] * 16, None)]
    spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r["vec_id"]: r for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    codes, books = expected([v[:2] for v in vectors])
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == codes
    totals = {label: sum(codes[i][1] for i, _, x in vectors if x == label) for label in (1, 2, None)}
    assert all(found[i]["label_error"] == totals[label] for i, _, label in vectors)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in found.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_repeated_ids_odd_lengths_and_clashing_names(spark):
    rows = [(1, [0.5, 0.5, 0.25], "a"), (1, [0.5, 0.5, 0.25], "a"), (2, [0.1], "b"), (None, [0.3, 0.2, 0.1], "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    coded, books = vector_codes.compress_vectors(table, parts=2)
    assert coded.columns == ["vec_id", "code", "error"] and coded.count() == 4
    assert books.shape == (2, 2, 2)
    coded, books = vector_codes.compress_vectors(table.where("false"))
    assert coded.count() == 0 and books.size == 0


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(7)
    a, b = rng.integers(-(1 << 28), 1 << 28, (50, 8)), rng.integers(-(1 << 28), 1 << 28, (16, 8))
    assert (vector_codes.exact_products(a, b) == a @ b.T).all()
    assert vector_codes.exact_products(a[:0], b).shape == (0, 16)


def test_components_too_large_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1e30] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress_vectors(table)
