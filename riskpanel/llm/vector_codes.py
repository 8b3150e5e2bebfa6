"""Vector compression: each part of a vector becomes the number of the nearest entry in that part's codebook.

All arithmetic is exact.  Components become fixed-point integers, and nearest
entries come from matrix products of limbs: pieces of the integers so short
that float64 products stay below 2**53.  Codebooks are refined in rounds; each
task sums the parts that fall to an entry, so only sums leave it.

* Rows whose vector is null or holds null or non-finite components are left out.
* Shorter vectors are filled up with zeros, as are vectors that don't divide into equal parts.
* Equal vectors get equal codes; ties go to the entry with the lower number.
* Of rows that share an id, the smallest vector starts the codebooks; rows without an id start none.
* With fewer vectors than entries the codebooks are smaller; an empty table gives empty codebooks and no codes.
* A component beyond ±65,536 at the usual scale can't be coded exactly and stops the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from riskpanel.llm.columns import unused_name
from riskpanel.llm.vectors import matrix
from riskpanel.session import stored

LARGEST = 1 << 28  # squared distances of vectors with up to 8 such components a part fit in 64 bits
SALTS = 32


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pieces of ``bits`` bits, lowest first, as doubles; the last one carries the sign."""
    pieces = []
    while values.size and max(int(values.max()), -int(values.min())) >= 1 << bits:
        pieces.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*pieces, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integers, exact as long as it fits in 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    others = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(others):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry and its squared distance; ``books`` has axes part, entry and component."""
    parts, _, width = books.shape
    codes, errors = np.empty((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
    for part, book in enumerate(books):
        some = rows[:, part * width : (part + 1) * width]
        distances = (some * some).sum(axis=1)[:, None] - 2 * exact_products(some, book) + (book * book).sum(axis=1)
        codes[:, part] = distances.argmin(axis=1)
        errors += distances.min(axis=1)
    return codes, errors


def fixed_point(table: DataFrame, vector: str, name: str, scale: int, parts: int) -> DataFrame:
    """Usable rows with their vector as integers in ``name``, in place of ``vector``."""
    values = F.col(vector).cast("array<double>")
    rows = table.where(values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(-(-longest // parts) * parts) - F.size(vector))
    too_large = F.raise_error(F.lit("a vector component is too large to be coded exactly")).cast("long")
    whole = F.transform(F.concat(values, zeros), lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("long")).otherwise(too_large))
    return rows.withColumn(name, whole).drop(vector)


def first_books(rows: DataFrame, vec_id: str, vector: str, parts: int, entries: int) -> np.ndarray:
    """Codebooks of the vectors with the smallest ids."""
    ids = [r[0] for r in rows.where(F.col(vec_id).isNotNull()).select(vec_id).distinct().orderBy(vec_id).limit(entries).collect()]
    starts = rows.where(F.col(vec_id).isin(ids)).groupBy(vec_id).agg(F.min(vector).alias("start")).orderBy(vec_id).collect()
    books = np.array([r["start"] for r in starts], np.int64).reshape(len(starts), parts, -1 if starts else 0)
    return books.transpose(1, 0, 2)


def refined_books(rows: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the floor of the mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)  # the last component counts
        for batch in batches:
            some = matrix(batch.column(0))
            codes, _ = nearest(some, books) if len(some) else (np.empty((0, parts), np.uint8), None)
            for part in range(parts):
                np.add.at(totals[part, :, :width], codes[:, part], some[:, part * width : (part + 1) * width])
                totals[part, :, width] += np.bincount(codes[:, part], minlength=entries)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(totals.ravel()[slots])], ["slot", "total"])

    found = rows.select(vector).mapInArrow(sums, "slot int, total long")
    totals = dict.fromkeys(range(books.size + parts * entries), 0)
    totals |= {r[0]: int(r[1]) for r in found.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    moved = books.copy()
    for part, entry in np.ndindex(parts, entries):
        first = (part * entries + entry) * (width + 1)
        if count := totals[first + width]:
            moved[part, entry] = [totals[first + i] // count for i in range(width)]
    return moved


def compress_vectors(
    table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """The table with ``code`` (a byte for each part) and ``error`` (squared distance) in place of its vectors, and the codebooks.

    Codebooks have axes part, entry and component, in units of 1 / ``scale``; at most 256 entries fit in a byte.
    """
    whole = unused_name("whole", table.columns)
    rows = stored(fixed_point(table.drop(*(c for c in ("code", "error") if c != vector)), vector, whole, scale, parts), "fixed-point-vectors")
    books = first_books(rows, vec_id, whole, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = refined_books(rows, whole, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest(matrix(batch.column(0)), books)
            offsets = pa.py_buffer(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            code = pa.Array.from_buffers(pa.binary(), len(codes), [None, offsets, pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], code, pa.array(errors)], [*batch.schema.names[1:], "code", "error"])

    others = rows.drop(whole)
    schema = StructType([*others.schema, StructField("code", BinaryType()), StructField("error", LongType())])
    if not books.size:  # no vector has an id, or none is left
        return others.where(F.lit(False)).withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}), books
    return rows.select(whole, *others.columns).mapInArrow(encode, schema), books


def with_group_total(table: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over the rows with the same ``group``, nulls together; very large groups are spread over tasks."""
    salt = unused_name("salt", [*table.columns, total])
    sums = table.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias("_total"))
    sums = sums.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = table.withColumn(salt, F.pmod(F.xxhash64(*table.columns), F.lit(SALTS)).cast("int"))
    joined = salted.join(sums, salted[group].eqNullSafe(sums["_group"]) & (salted[salt] == sums["_salt"]))
    return joined.select(*(salted[c] for c in table.columns), F.col("_total").alias(total))


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook components as comma-joined decimals, by part, entry and component."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to eight codes; with its error, the error of all vectors of its label, and the codebooks' digest."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(table)
    coded = with_group_total(stored(coded, "vector-codes"), "label", "error", "label_error")
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
