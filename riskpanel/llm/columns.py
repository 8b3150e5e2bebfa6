"""Small helpers for adding computed columns to tables of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id as text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def release_memory() -> None:
    """Give freed memory back to the system; a worker that waits for its next task would keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)


def unused_name(name: str, taken: Sequence[str]) -> str:
    """``name``, or ``name`` behind underscores where a column already has it."""
    lowered = {t.lower() for t in taken}
    while name.lower() in lowered:
        name = f"_{name}"
    return name


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers some megabytes at a time, unless the session has a limit of its own.

    Spark's own default counts rows alone, and ten thousand long texts can fill a worker's memory.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def with_text_columns(
    docs: DataFrame, text: str, compute: Callable[..., list[pa.Array]], added: str, keep_text: bool = True, inputs: Sequence[Column] = ()
) -> DataFrame:
    """Add the columns that ``compute`` makes of each batch of texts, in place of columns of the same names.

    ``added`` declares them in SQL.  ``compute`` gets the texts and then the
    ``inputs``.  The text column itself is left out unless ``keep_text`` is
    set, which spares sending it back from the workers.
    """
    new = StructType.fromDDL(added)
    carried = [f for f in docs.schema if f.name not in new.names and (keep_text or f.name != text)]
    names = [f.name for f in carried]
    given = 1 + len(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i + given) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, *compute(*batch.columns[:given])], [*names, *new.names])
            batch = columns = None
            release_memory()

    limit_batches(docs.sparkSession)
    chosen = docs.select(
        F.col(text).cast("string").alias("_text"), *(c.alias(f"_input{i}") for i, c in enumerate(inputs)), *(F.col(f"`{n}`") for n in names)
    )
    return chosen.mapInArrow(run, StructType([*carried, *new.fields]))
