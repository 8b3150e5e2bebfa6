"""Rearranged texts against string slicing, and back."""

import hashlib

from pyspark.sql import functions as F

from riskpanel.llm import infill

ODD = [None, "", " \n ", "a", "é ß 漢字 \U0001f600", "x" * 50_000 + "ü", "has <S> inside", "<M>", "ends with <", "P> begins", "<P", "S>", "<<P", "S>>"]


def expected(doc_id, text):
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, low, high - low
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, low, high - low


def test_rearranged_texts_match_slices_and_come_back(spark):
    rows = [(i, ODD[i % len(ODD)], "kept") for i in range(300)]
    rows += [(None, "no id", "kept"), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infill.restore_texts(infill.infill_texts(docs)).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r["infilled"], r["form"], r["n"], r["prefix_chars"], r["middle_chars"]) == expected(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")


def test_documents_are_reported_by_digest(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} é") for i in range(40)] + [(40, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = infill.infilled_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in found.collect():
        out, *rest = expected(r["doc_id"], texts[r["doc_id"]])
        assert (r["form"], r["n"], r["prefix_chars"], r["middle_chars"]) == tuple(rest)
        assert r["output_sha256"] == hashlib.sha256(out.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infill.restore_texts(infill.infill_texts(docs)).where(F.lit(True)).count() == 0
