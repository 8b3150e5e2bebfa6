"""Licence scan with a positional index of rare words.

Every template is a short licence text with mandatory key phrases.  Templates
are found by their rarest mandatory word: each of its places in a file proposes
where the template would start, the other words' places are intersected with
the template's by relative position, and the key phrases must stand there
word for word.  How rare a word is comes from all documents.

* Null texts count as empty; files without words or matches have no labels.
* Overlapping and repeated matches are all reported.
* Repeated rows are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.columns import with_text_columns
from riskpanel.llm.words import NOT_ALPHANUMERIC, WordBlock, word_blocks

#: Phrases that name a licence family.
FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Licence notices; brackets mark the key phrases that must be there.
NOTICES = {
    "agpl-3.0": "under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation",
    "apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "bsd": "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that",
    "cc-by-4.0": "This work is licensed under a [Creative Commons Attribution 4.0] International License",
    "cc-by-sa-4.0": "licensed under a [Creative Commons Attribution-ShareAlike 4.0] International License",
    "cc0-1.0": "has waived all copyright and [related or neighboring rights] to this work",
    "gpl-2.0": "licensed under the [GNU General Public License, version 2]",
    "gpl-3.0": "licensed under the [GNU General Public License, version 3]",
    "isc": "[Permission to use, copy, modify, and/or distribute this software] for any purpose with or without fee",
    "lgpl": "under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation",
    "mit-notice": "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    "unlicense": "This is [free and unencumbered software] released into the public domain",
}
#: Licences that their key phrase names by itself; the others need much of the notice around it too.
NAMED = {"agpl-3.0", "apache-2.0", "cc-by-4.0", "cc-by-sa-4.0", "gpl-2.0", "gpl-3.0", "lgpl", "mpl-2.0"}
LEAST_SHARE = 0.5

WORD = re.compile(r"[a-z0-9]+")


@dataclass
class Template:
    """A licence text as numbers of the index's words."""

    label: str
    words: np.ndarray
    mandatory: np.ndarray  # which words belong to a key phrase
    family: bool


class LicenceIndex:
    """Templates, their vocabulary, and how rare each word is among the documents."""

    def __init__(self, families: dict[str, str] = FAMILIES, notices: dict[str, str] = NOTICES):
        texts = [(label, f"[{phrase}]", True) for phrase, label in families.items()]
        texts += [(label, notice, False) for label, notice in notices.items()]
        vocabulary = sorted({w for _, text, _ in texts for w in WORD.findall(text.lower())})
        hashes = next(word_blocks(pa.array([" ".join(vocabulary)]), NOT_ALPHANUMERIC)).hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        number = {vocabulary[j]: i for i, j in enumerate(order)}
        self.rarity = np.ones(len(vocabulary))
        self.templates = []
        for label, text, family in texts:
            words, mandatory = [], []
            for i, part in enumerate(re.split(r"[\[\]]", text.lower())):
                found = WORD.findall(part)
                words += [number[w] for w in found]
                mandatory += [i % 2 == 1] * len(found)
            self.templates.append(Template(label, np.array(words), np.array(mandatory), family))

    def numbers(self, block: WordBlock) -> np.ndarray:
        """Each word's number in the vocabulary, or -1."""
        hashes = block.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def learn_rarity(self, docs: DataFrame, text: str = "text") -> None:
        """Set each word's inverse document frequency from all documents."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = len(self.hashes)
            seen, rows = np.zeros(size, np.int64), 0
            for batch in batches:
                rows += batch.num_rows
                for block in word_blocks(batch.column(0), NOT_ALPHANUMERIC):
                    numbers = self.numbers(block)
                    hits = np.flatnonzero(numbers >= 0)
                    pairs = np.unique(block.rows[hits] * size + numbers[hits])
                    seen += np.bincount(pairs % size, minlength=size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array([rows, *seen])], ["word", "n"])

        counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, n long")
        found = {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
        frequency = np.array([found.get(i, 0) for i in range(len(self.hashes))])
        self.rarity = np.log((found.get(-1, 0) + 1) / (frequency + 0.5)) + 1e-3

    def matches(self, block: WordBlock) -> Iterator[tuple[Template, np.ndarray, np.ndarray, np.ndarray]]:
        """For each template the rows where it stands, its first words there, and the share found, by rarity."""
        numbers = self.numbers(block)
        hits = np.flatnonzero(numbers >= 0)
        hit_numbers = numbers[hits]
        ends = block.word_bounds[1:]
        for template in self.templates:
            required = np.flatnonzero(template.mandatory)
            anchor = required[self.rarity[template.words[required]].argmax()]
            starts = hits[hit_numbers == template.words[anchor]] - anchor
            if not len(starts):
                continue
            places = starts[:, None] + np.arange(len(template.words))
            rows = np.searchsorted(ends, starts + anchor, "right")
            inside = (places >= (ends - block.counts)[rows][:, None]) & (places < ends[rows][:, None])
            same = inside & (numbers[np.clip(places, 0, len(numbers) - 1)] == template.words)
            weights = self.rarity[template.words]
            share = same @ weights / weights.sum()
            good = same[:, template.mandatory].all(axis=1)
            if template.label not in NAMED:
                good &= share >= LEAST_SHARE
            if good.any():
                rows = rows[good]
                first = np.maximum(starts[good] + same[good].argmax(axis=1), 0)
                yield template, rows, first - (ends - block.counts)[rows], share[good]


MATCH = "array<struct<label: string, family: boolean, word: bigint, share: double>>"


def scan_licences(docs: DataFrame, index: LicenceIndex, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words`` and ``licences``: label, first word and found share of every match."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        words, found = [], []
        for block in word_blocks(texts, NOT_ALPHANUMERIC):
            words.append(block.counts)
            own: list[list[dict]] = [[] for _ in block.counts]
            for template, rows, first, share in index.matches(block):
                for row, word, part in zip(rows.tolist(), first.tolist(), share.tolist(), strict=True):
                    own[row].append({"label": template.label, "family": template.family, "word": word, "share": part})
            found += own
        kind = pa.list_(pa.struct({"label": pa.string(), "family": pa.bool_(), "word": pa.int64(), "share": pa.float64()}))
        return [pa.array(np.concatenate(words) if words else [], pa.int64()), pa.array(found, kind)]

    return with_text_columns(docs, text, compute, f"n_words long, licences {MATCH}", keep_text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences named or quoted in every document.

    Returns ``doc_id``, ``n_words``, the number of places that name a licence
    family (``n_base``), the first and last of them, their labels, all labels,
    and as ``score`` the largest share of a template that was found.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    index = LicenceIndex()
    index.learn_rarity(docs)
    found = scan_licences(docs, index, keep_text=False)
    found = found.withColumn("base", F.filter("licences", lambda x: x["family"]))

    def labels(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        labels("base").alias("base_labels"), labels("licences").alias("labels"),
        F.coalesce(F.array_max("licences.share"), F.lit(0.0)).alias("score"),
    )
