"""Language identification by rank-order n-gram profiles.

Each language is described by the order of its most frequent letter n-grams
(one to three letters, word edges included).  A text gets the language whose
profile its own order of n-grams is least out of place with.

* Null texts and texts without a letter get ``und`` and score 0.
* Equal distances go to the language that sorts first.
* Rows without a language are classified but teach nothing; without any
  labelled row every text gets ``und``.
* Repeated rows are kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.llm.columns import in_fold, limit_batches, release_memory, with_text_columns

PROFILE_SIZE = 400
MERGE_AT = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.int32)


def ngrams(text: str | None) -> np.ndarray:
    """Codes of a text's letter n-grams of length one to three, in no set order.

    Runs of other characters count as one space, which also opens and closes
    the text.  Empty if the text has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.full(len(points) + 2, 32, np.int32)
    codes[1:-1] = _letters()[points]
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])].astype(np.int64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    pairs = (codes[:-1] << 21) | codes[1:]
    return np.concatenate([codes[codes != 32], pairs, (pairs[:-1] << 21) | codes[2:]])


def _count(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return np.unique(codes, return_counts=True)
    unique, inverse = np.unique(codes, return_inverse=True)
    return unique, np.bincount(inverse, weights, len(unique)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of one task for each language."""
    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def merge(lang: str) -> None:
        codes, counts = _count(np.concatenate(waiting.pop(lang)))
        sizes[lang] = 0
        if lang in totals:
            codes, counts = _count(
                np.concatenate([totals[lang][0], codes]), np.concatenate([totals[lang][1], counts])
            )
        totals[lang] = codes, counts

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            found = ngrams(text.as_py())
            waiting.setdefault(lang, []).append(found)
            sizes[lang] = sizes.get(lang, 0) + len(found)
            if sizes[lang] > MERGE_AT:
                merge(lang)
    for lang in list(waiting):
        merge(lang)
    for lang, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), codes, counts], ["lang", "gram", "n"])
    totals.clear()
    release_memory()


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> pd.DataFrame:
    """Each language's most frequent n-grams in order: ``lang``, ``gram``, ``place``.

    Counts cover every labelled row.  The result has at most ``PROFILE_SIZE``
    rows a language, so it is small enough for every task to hold.
    """
    limit_batches(labelled.sparkSession)
    counts = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE)
    return ranked.select("lang", "gram", "place").toPandas()


class LanguageModel:
    """Language profiles in the form that scoring needs."""

    def __init__(self, profiles: pd.DataFrame):
        self.languages = sorted(profiles["lang"].unique())
        self.grams = np.unique(profiles["gram"].to_numpy(np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        columns = profiles["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy(np.int64)
        self.places[np.searchsorted(self.grams, profiles["gram"]), columns] = profiles["place"]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near it is from 0 (nothing shared) to 1 (the same order)."""
        codes, counts = _count(ngrams(text))
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        codes = codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.searchsorted(self.grams, codes)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == codes
        places = self.places[np.where(known, at, len(self.grams))]
        away = np.abs(places - np.arange(1, len(codes) + 1)[:, None])
        distance = np.where(places < 0, PROFILE_SIZE, away).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(codes))


def identify_language(docs: DataFrame, profiles: pd.DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row, in place of columns of those names.

    Without ``keep_text`` the texts are not sent back from the Python workers.
    """
    model = LanguageModel(profiles)

    def predict(column: pa.Array) -> list[pa.Array]:
        found = [model.predict(x.as_py()) for x in column]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return with_text_columns(docs, text, predict, "lang_pred string, lang_score double", keep_text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from profiles of three quarters of them.

    Returns ``doc_id``, ``held_out`` (not used for the profiles), ``lang_pred``
    and ``score``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    profiles = language_profiles(docs.where(~in_fold("doc_id", 4, 2)))
    found = identify_language(docs.select("doc_id", "text"), profiles, keep_text=False)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
