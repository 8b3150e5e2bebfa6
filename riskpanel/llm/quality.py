"""Text quality scores: a kernel classifier over document statistics.

Each text becomes a row of statistics (word lengths, letter case, symbols,
repetition, line shape).  Random Fourier features approximate a Gaussian kernel
on them; ridge regression is solved from normal equations whose parts are
summed over partitions; isotonic regression turns its output into the
probability of good quality.

* Null and empty texts have statistics of zero and are scored like any other.
* Labels other than 0 and 1, and rows without a label, teach nothing.  With no
  labels at all every score is 0.5; with one class, that class's value.
* Repeated rows are kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.columns import in_fold, with_text_columns
from riskpanel.llm.words import WHITESPACE, WordBlock, separators, word_blocks
from riskpanel.session import stored

FEATURES = 256
BANDWIDTH = 0.15
RIDGE = 1e-3
FIT_ROWS = 60_000
FIT_PARTS = 16

CLASSES = [
    separators((0x41, 0x5A)),  # capitals
    separators((0x61, 0x7A)),
    separators((0x30, 0x39)),
    separators((0x0A, 0x0A)),
    separators((0x2C, 0x2C), (0x2E, 0x2E), (0x3B, 0x3B), (0x3A, 0x3A), (0x3F, 0x3F)),
    separators((0x21, 0x21)),
    separators((0x22, 0x2B), (0x2F, 0x2F), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),  # symbols
]


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two bounds."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(hashes: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row, and how often its most frequent one occurs."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    owner = (keys[first] >> np.uint64(42)).astype(np.int64)
    most = np.zeros(count)
    np.maximum.at(most, owner, np.diff(np.append(first, len(keys))))
    return np.bincount(owner, minlength=count).astype(float), most


def text_statistics(block: WordBlock) -> np.ndarray:
    """One row of statistics for each text of a block."""
    bounds, words = block.bounds, block.word_bounds
    size, count = np.maximum(np.diff(bounds), 1), np.maximum(block.counts, 1)
    shares = [_per_row(table[block.raw], bounds) / size for table in CLASSES]
    lengths = (block.ends - block.starts).astype(float)
    mean = _per_row(lengths, words) / count
    spread = np.sqrt(np.maximum(_per_row(lengths**2, words) / count - mean**2, 0))
    hashes, rows = block.hashes(), block.rows
    distinct, most = _repeats(hashes, rows, len(block.counts))
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(3)
    distinct_pairs, most_pairs = _repeats(pairs, rows, len(block.counts))
    expected = np.log1p(block.counts)
    last = block.raw[np.maximum(block.ends - 1, 0)] if len(block.ends) else np.empty(0, np.uint8)
    ended = _per_row(CLASSES[4][last], words) / count
    marked = _per_row((CLASSES[5] | CLASSES[6])[last], words) / count
    columns = [
        *(np.sqrt(x) for x in shares), expected / 10, mean / 10, spread / 10, distinct / count, most / count,
        _per_row(same, words) / count, distinct_pairs / count, most_pairs / count, np.sqrt(ended), np.sqrt(marked),
    ]
    return np.column_stack(columns)


def with_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the column ``statistics``, an array of doubles."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [text_statistics(block) for block in word_blocks(texts, WHITESPACE)]
        values = np.concatenate(rows) if rows else np.empty((0, 1))
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return [pa.ListArray.from_arrays(offsets, values.ravel())]

    return with_text_columns(docs, text, compute, "statistics array<double>", keep_text)


@dataclass
class QualityModel:
    """A fitted scorer of statistics."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # raw scores in order
    probability: np.ndarray  # their calibrated values

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        rng = np.random.default_rng(7)
        width = statistics.shape[1]
        directions = rng.normal(size=(width, FEATURES)) * BANDWIDTH
        waves = np.cos((statistics - self.centre) / self.scale @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(waves))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.probability)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, part) -> np.ndarray:
    """Sum over partitions of an array that ``part(statistics, labels)`` makes of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "x"])

    sums = rows.select("statistics", "label").mapInArrow(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x"))
    return sums.toPandas().sort_values("i")["x"].to_numpy()


def fit_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | float:
    """Fit on ``statistics`` and a 0/1 ``label``; a plain number if there is nothing to tell apart.

    At most about ``fit_rows`` rows, drawn evenly by hash, are used: four fifths
    for the regression and the rest for its calibration.
    """
    rows = labelled.where("label in (0, 1)").select("statistics", F.col("label").cast("double").alias("label"))
    count, good = rows.agg(F.count("*"), F.avg("label")).first()
    if not count or good in (0, 1):
        return 0.5 if good is None else float(good)
    place = F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) / 1_000_000
    kept = rows.withColumn("place", place).where(F.col("place") <= fit_rows / count).repartition(FIT_PARTS)
    kept = stored(kept, "quality-sample")
    fitted = kept.where(F.expr("floor(place * 1000000) % 5 != 0"))

    sums = _summed(kept, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)]))
    centre, square = np.split(sums[1:] / sums[0], 2)
    scale = np.sqrt(np.maximum(square - centre**2, 0)) + 1e-3
    model = QualityModel(centre, scale, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        x = model.features(x)
        return np.concatenate([(x.T @ x).ravel(), x.T @ y, [len(x)]])

    sums = _summed(fitted, normal_equations)
    if not len(sums):
        return float(good)
    width = FEATURES + 1
    square, cross = sums[: width**2].reshape(width, width), sums[width**2 : -1]
    weights = np.linalg.solve(square + RIDGE * sums[-1] / FEATURES * np.eye(width), cross)
    model.weights = weights

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.features(_matrix(batch.column(0))) @ weights if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(scores), batch.column(1)], ["raw", "label"])

    held_back = kept.where(F.expr("floor(place * 1000000) % 5 = 0")).select("statistics", "label")
    held_back = stored(held_back.mapInArrow(raw, "raw double, label double"), "quality-calibration")
    if not held_back.head(1):
        return float(good)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held_back)
    model.raw, model.probability = curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
    return model


def score_quality(docs: DataFrame, model: QualityModel | float) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to rows that have ``statistics``, and leave those out."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("statistics")
            scores = np.full(batch.num_rows, model) if isinstance(model, float) else model.score(_matrix(batch.column(at)))
            kept = batch.drop_columns(["statistics"])
            yield kept.append_column("quality_score", pa.array(scores))

    kept = docs.drop("quality_score")
    schema = kept.drop("statistics").schema.add("quality_score", "double")
    return kept.mapInArrow(score, schema)


def score_texts(docs: DataFrame, model: QualityModel | float, text: str = "text") -> DataFrame:
    """Add ``quality_score`` to texts in one pass."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        blocks = [text_statistics(block) for block in word_blocks(texts, WHITESPACE)]
        scores = [np.full(len(x), model) if isinstance(model, float) else model.score(x) for x in blocks]
        return [pa.array(np.concatenate(scores) if scores else [], pa.float64())]

    return with_text_columns(docs, text, compute, "quality_score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality after learning from four fifths of the labelled ones.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1
    from a score of 0.3 on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    described = stored(with_statistics(docs, keep_text=False), "statistics")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_quality(described.where(~held_out).join(labels, "doc_id"))
    scored = score_quality(described, model).withColumnRenamed("quality_score", "score")
    predicted = F.when(F.col("score") >= 0.3, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
