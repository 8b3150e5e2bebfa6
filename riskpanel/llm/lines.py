"""Lines repeated across documents: found by their hashes, reported as one small bitmap a document, and left out.

Every long line becomes a hash with its document and place.  The hashes are
dealt to tasks by range, in order of hash, document (largest id first) and
place, so a line that very many documents share is spread over tasks too.
Each task streams its part: the first document of a hash keeps the line, all
later ones lose it where enough documents hold it.  Only the first and last
hash of a task may go on in its neighbours; a table of at most two hashes a
task settles those.

* Null and empty texts have one empty line, which is too short to be dropped.
* Rows that share an id count as one document and keep a line together; each loses its own lines.
* Rows without an id count as one document with the smallest id.
* Texts of any length are handled whole; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.columns import limit_batches, unused_name, with_text_columns
from riskpanel.session import stored

BLANKS = b" \t\n\v\f\r"
LINES = "high long, low long, doc long, text_hash long, line int"
NO_ID = -(1 << 63)


def document_keys(docs: DataFrame, text: str, doc_id: str) -> list[Column]:
    """Id and text hash, which together tell rows with different texts apart."""
    return [F.coalesce(docs[doc_id].cast("long"), F.lit(NO_ID)), F.xxhash64(docs[text].cast("string"))]


def long_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 40) -> DataFrame:
    """Hash and place of every line of at least ``min_chars`` characters, A-Z lower-cased and without blanks at its ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places = [], [], []
            for row, value in enumerate(batch.column(0).to_pylist()):
                for place, line in enumerate((value or b"").split(b"\n")):
                    key = line.strip(BLANKS).lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        hashes.append(hashlib.blake2b(key, digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
            pair = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), batch.column(1).take(rows), batch.column(2).take(rows), pa.array(places, pa.int32())],
                ["high", "low", "doc", "text_hash", "line"],
            )

    limit_batches(docs.sparkSession)
    doc, text_hash = document_keys(docs, text, doc_id)
    return docs.select(docs[text].cast("string").cast("binary").alias("text"), doc.alias("doc"), text_hash.alias("text_hash")).mapInArrow(run, LINES)


class Run:
    """The lines of one hash, as far as a task has read them."""

    def __init__(self, key: tuple[int, int], opens: bool):
        self.key, self.opens = key, opens  # the first hash of a task may have begun in the task before
        self.docs: list[int] = []
        self.held: list[np.ndarray] = []


def batch_of(rows: np.ndarray, settled: bool) -> pa.RecordBatch:
    """Lines as a batch; those that are settled need no hash any more."""
    columns = [pa.array(rows[:, i]) for i in range(4)]
    if settled:
        columns[:2] = [pa.nulls(len(rows), pa.int64())] * 2
    return pa.RecordBatch.from_arrays([*columns, pa.array(rows[:, 4].astype(np.int32), mask=rows[:, 4] < 0)], ["high", "low", "doc", "text_hash", "line"])


def settle(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from a task's sorted lines.

    Lines that hang on other tasks keep their hash; with them come up to
    ``min_docs`` documents that hold it here, as rows without a place.
    """
    run: Run | None = None

    def read(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(run.docs) < min_docs:
            known = run.docs[-1:]
            run.docs += [d for d in rows[np.diff(rows[:, 2], prepend=rows[0, 2] + 1) != 0, 2].tolist() if [d] != known][: min_docs - len(run.docs)]
        if run.opens:
            yield batch_of(rows, settled=False)
        elif len(run.docs) < min_docs:
            run.held.append(rows)  # lines of fewer than min_docs documents
        else:
            rows = np.concatenate([*run.held, rows])
            run.held = []
            yield batch_of(rows[rows[:, 2] != run.docs[0]], settled=True)

    def close(last: bool) -> Iterator[pa.RecordBatch]:
        if run is not None and (run.opens or last):
            yield batch_of(np.array([[*run.key, d, 0, -1] for d in run.docs]), settled=False)
            yield from (batch_of(rows, settled=False) for rows in run.held)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        fresh = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
        starts = np.flatnonzero(fresh)
        for k in sorted({0, len(starts) - 1}):  # the first and the last hash of the batch may go on
            if k:  # all hashes between them are whole
                some = rows[starts[1] : starts[k]]
                if len(some):
                    begin = starts[1:k] - starts[1]
                    other = fresh[starts[1] : starts[k]] | np.append(True, some[1:, 2] != some[:-1, 2])
                    sizes = np.diff(np.append(begin, len(some)))
                    shared = np.repeat(np.add.reduceat(other.astype(np.int64), begin) >= min_docs, sizes)
                    yield batch_of(some[shared & (some[:, 2] != np.repeat(some[begin, 2], sizes))], settled=True)
            part = rows[starts[k] : starts[k + 1] if k + 1 < len(starts) else len(rows)]
            key = tuple(part[0, :2].tolist())
            if run is None or run.key != key:
                yield from close(last=False)
                run = Run(key, opens=run is None)
            yield from read(part)
    yield from close(last=True)


def repeated_line_bitmaps(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc``, ``text_hash`` and ``keep`` of the documents that lose lines.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    stays only in the one with the largest id.  ``keep`` is a compressed bitmap
    with a bit for each line; lines after its end stay.
    """
    lines = stored(long_lines(docs, text, doc_id, min_chars), "long-lines")  # ranges are found by reading it once more
    order = ["high", "low", F.desc("doc"), "line"]
    marks = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: settle(b, min_docs), LINES), "repeated-lines")
    open_hashes = marks.where("line is null").groupBy("high", "low").agg(F.max("doc").alias("keeper"), F.count_distinct("doc").alias("docs"))
    open_hashes = F.broadcast(open_hashes.where(F.col("docs") >= min_docs))  # at most two for each task
    late = marks.where("line is not null and high is not null").join(open_hashes, ["high", "low"]).where("doc != keeper")
    dropped = marks.where("high is null").select("doc", "text_hash", "line").unionByName(late.select("doc", "text_hash", "line"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for places in batch.column(2).to_pylist():
                bits = np.ones(max(places) // 8 * 8 + 8, bool)  # whole bytes
                bits[places] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keep, pa.binary())], ["doc", "text_hash", "keep"])

    places = dropped.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines"))
    return places.mapInArrow(compress, "doc long, text_hash long, keep binary")


def without_lines(docs: DataFrame, bitmaps: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the lines left out that ``bitmaps`` doesn't keep; ``n_lines`` counts the lines before, ``n_dropped`` those left out."""
    names = {c: unused_name(c, [*docs.columns, "n_lines", "n_dropped"]) for c in ("doc", "text_hash", "keep")}
    doc, text_hash = document_keys(docs, text, doc_id)
    keyed = docs.withColumns({names["doc"]: doc, names["text_hash"]: text_hash})
    joined = keyed.join(bitmaps.select(*(F.col(c).alias(n) for c, n in names.items())), [names["doc"], names["text_hash"]], "left")

    def compute(texts: pa.Array, keeps: pa.Array) -> list[pa.Array]:
        kept, counts, dropped = [], [], []
        for value, keep in zip(texts.to_pylist(), keeps.to_pylist(), strict=True):
            value = value or ""
            counts.append(value.count("\n") + 1)
            dropped.append(0)
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                bits = np.append(bits, np.ones(max(0, counts[-1] - len(bits)), np.uint8))[: counts[-1]]
                dropped[-1] = int(counts[-1] - bits.sum())
                value = "\n".join(line for line, bit in zip(value.split("\n"), bits.tolist(), strict=True) if bit)
            kept.append(value)
        return [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]

    added = f"`{text}` string, n_lines long, n_dropped long"
    found = with_text_columns(joined.drop(names["doc"], names["text_hash"]), text, compute, added, inputs=[F.col(names["keep"])])
    return found.select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave repeated lines out of every document: line counts, and the digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = without_lines(docs, repeated_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
