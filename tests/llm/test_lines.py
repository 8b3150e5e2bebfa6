"""Repeated lines against a plain count of documents for every line."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskpanel.llm import lines

SHARED = "This line stands in many documents, word for word."
WIDE = "é" * 39


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def expected(rows, min_docs=5):
    """(id, lines before, lines dropped, text that stays) of each row."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(-1 if i is None else i)
    found = []
    for i, text in rows:
        before = (text or "").split("\n")
        kept = [x for x in before if len(k := key_of(x)) < 40 or len(holders[k]) < min_docs or max(holders[k]) == (-1 if i is None else i)]
        found.append((-1 if i is None else i, len(before), len(before) - len(kept), "\n".join(kept)))
    return sorted(found)


def made_up_rows():
    rng = random.Random(4)
    common = [SHARED, f"  {SHARED.upper()}\t", *(f"common line number {k} that is long enough to count" for k in range(12)), WIDE, WIDE + "e", "short"]
    rows = [(i, "\n".join(rng.choice([*common, "", f"own line {i} {rng.random()} which nobody else has"]) for _ in range(rng.randint(1, 9)))) for i in range(200)]
    rows += [(i, SHARED) for i in range(200, 400)]
    rows += [(None, SHARED), (None, None), (500, None), (501, ""), (502, "\n" * 3), (7, f"another text\n{SHARED}"), rows[3], rows[3], (503, f"{SHARED}\n" * 2000)]
    return rows


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_repeated_lines_match_a_plain_count(spark, tasks):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, keep string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = lines.without_lines(docs, lines.repeated_line_bitmaps(docs))
        assert found.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]
        found = found.select(F.coalesce("doc_id", F.lit(-1)), "n_lines", "n_dropped", "text").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == expected(rows)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_lines_of_one_task_are_settled_in_any_batches(size):
    rng = np.random.default_rng(5)
    rows = sorted({(int(h), 0, -int(d), 0, int(p)) for h, d, p in zip(rng.integers(0, 30, 400), rng.integers(0, 12, 400), rng.integers(0, 3, 400), strict=True)})
    table = pa.Table.from_arrays([pa.array([r[k] * (-1 if k == 2 else 1) for r in rows], pa.int32() if k == 4 else pa.int64()) for k in range(5)], ["high", "low", "doc", "text_hash", "line"])
    found = [r for b in lines.settle(iter(table.to_batches(max_chunksize=size)), 5) for r in b.to_pylist()]
    inner = {(r["doc"], r["line"]) for r in found if r["high"] is None}
    docs = defaultdict(set)
    for h, _, d, _, _ in rows:
        docs[h].add(-d)
    wanted = {h: [(-d, p) for g, _, d, _, p in rows if g == h and len(docs[h]) >= 5 and -d != max(docs[h])] for h in range(1, 29)}
    assert inner >= {x for v in wanted.values() for x in v}
    assert sum(r["high"] is None for r in found) - sum(map(len, wanted.values())) in range(0, 40)  # the last hash may be settled here as well
    assert {r["high"] for r in found if r["line"] is None} == {0, 29}


def test_documents_are_reported_by_digest(spark, tmp_path):
    rows = [(i, f"{SHARED}\nown {i}") for i in range(6)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = lines.documents_without_repeated_lines(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    wanted = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in expected(rows)]
    assert sorted(map(tuple, found.collect())) == wanted and sum(w[2] for w in wanted) == 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.without_lines(docs, lines.repeated_line_bitmaps(docs)).count() == 0
