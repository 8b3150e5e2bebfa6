"""Text operators on small made-up rows, odd ones included."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from riskpanel.llm import jaccard, language, licences, mixing, quality, sentencepiece, toxicity
from riskpanel.llm.components import connected_components
from riskpanel.llm.words import WHITESPACE, word_blocks

ODD = [None, "", " \n ", "!!! 123", "word", "a b c d", "x" * 50_000, "é ß 漢字 \U0001f600", "same text twice"]
SCHEMA = "doc_id long, text string, lang string, score string"


def documents(spark, texts, lang=None):
    """Rows with made-up texts, a repeated row and a clashing column name."""
    rows = [(i, t, lang[i] if lang else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]] if rows else [], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_match_a_regular_expression():
    texts = [*ODD, "Tabs\tand  double\r\nspaces ", "\x00 odd \x1f"]
    found = [[b.text(i) for i in range(*b.word_bounds[r : r + 2])] for b in word_blocks(pa.array(texts), WHITESPACE, 64) for r in range(len(b.counts))]
    assert found == [words_of(t) for t in texts]


def expected_groups(texts, percent=80):
    """Components by comparing every two documents."""
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(i, len(sets[i]), group[i]) for i in range(len(texts))]


@pytest.mark.parametrize("region_shingles", [4_000_000, 2_000])
def test_near_duplicates_match_all_pairs(spark, region_shingles):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [*ODD, "A B c d", "one two three four five", "ONE two three four five"]
    for _ in range(6):
        base = rng.choices(vocabulary, k=rng.randint(30, 90))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = jaccard.near_duplicate_groups(docs, region_shingles=region_shingles)
    assert sorted(map(tuple, found.collect())) == expected_groups(texts)


def test_region_links_split_into_cells():
    rng = np.random.default_rng(1)
    groups = [rng.integers(0, 1 << 40, 100) for _ in range(12)]
    sets = [np.unique(np.concatenate([g[rng.permutation(100)[:96]], rng.integers(0, 1 << 40, 2)])) for g in groups for _ in range(20)]
    links = jaccard.link_region(sets, 80)
    assert len(links) == len(sets) - 12
    assert all(a // 20 == b // 20 for a, b in links)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 50), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_language_of_held_out_and_odd_texts(spark):
    english, german = "the cat and the dog are in the house with them", "der hund und die katze sind nicht in dem haus"
    docs = documents(spark, [english, german, *ODD], ["en", "de", *[None] * len(ODD)])
    found = language.identify_language(docs, language.language_profiles(docs))
    assert found.columns == ["doc_id", "text", "lang", "score", "lang_pred", "lang_score"]
    predicted = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in found.collect()}
    assert predicted[0][0] == "en" and predicted[1][0] == "de"
    assert all(predicted[i] == ("und", 0.0) for i in (2, 3, 4, 5))
    assert all(0 <= score <= 1 for _, score in predicted.values())
    nothing = language.identify_language(docs, language.language_profiles(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_quality_learns_and_scores_odd_texts(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["river", "stone", "walks", "under", "light", "green"], k=40)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(["buy", "now", "free"], k=40)) for _ in range(150)]
    texts = [*good, *bad, *ODD]
    described = quality.with_statistics(documents(spark, texts), keep_text=False)
    label = F.when(F.col("doc_id") < 150, 1).when(F.col("doc_id") < 300, 0)
    model = quality.fit_quality(described.where("doc_id % 3 != 0").withColumn("label", label))
    rows = quality.score_quality(described, model).collect()
    assert len(rows) == len(texts) + 1 and all(0 <= r["quality_score"] <= 1 for r in rows)
    assert all((r["quality_score"] > 0.5) == (r["doc_id"] < 150) for r in rows if r["doc_id"] < 300 and r["doc_id"] % 3 == 0)
    assert quality.fit_quality(described.withColumn("label", F.lit(None).cast("int"))) == 0.5


def test_toxic_clauses_depend_on_their_surroundings():
    lexicon = toxicity.built_in_lexicon()

    def total(text):
        return sum(toxicity.clause_scores(text, lexicon))

    assert total("You idiot") > total("An idiot") > total("Not an idiot") > 0
    assert total("An idiot") > total("He wrote: ok") == 0
    assert total("They said an idiot") > 0
    assert total("We kill you") == pytest.approx(total("We kill time"))
    assert toxicity.evidence(None, lexicon) == toxicity.evidence("", lexicon) == [0, 0, 0, 0]


def test_toxicity_learns_word_beginnings(spark):
    """The insulting words here are made up for the test."""
    rng = random.Random(8)
    words = ["river", "stone", "walks", "under", "light", "green", "table", "seven"]
    texts, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=30) + [f"n{i}"]
        if i % 4 == 0:
            text[5], text[20] = "zorka" + rng.choice("abcdefgh"), "zorka" + rng.choice("abcdefgh")
        texts.append(" ".join(text))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, [*texts, *ODD])
    model = toxicity.fit_toxicity(toxicity.toxicity_sample(docs, spark.createDataFrame(labels[:300], "doc_id long, label int")))
    scores = {r["doc_id"]: r["toxicity_score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, toxic in labels[300:])
    assert all(scores[i] < 0.5 for i in range(400, 400 + len(ODD)))


def test_licences_at_all_places(spark):
    texts = ["Apache License, apache-license x APACHE", "The MIT License. Licensed under the GNU General Public License, version 3.", "cc by", "cc\nby by", *ODD]
    found = licences.scan_licences(documents(spark, texts), licences.LicenceIndex())
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (label, k) for phrase, label in licences.FAMILIES.items() for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert rows[i]["n_words"] == len(words)
        assert sorted((x["label"], x["word"]) for x in rows[i]["licences"] if x["family"]) == sorted(places)
    assert "gpl-3.0" in {x["label"] for x in rows[1]["licences"]}


def test_named_licences_need_no_notice(spark):
    texts = ["See the GNU Lesser General Public License.", "GNU Affero General Public License", "free and unencumbered software"]
    found = licences.scan_licences(documents(spark, texts), licences.LicenceIndex())
    rows = {r["doc_id"]: [x["label"] for x in r["licences"]] for r in found.collect()}
    assert rows[0] == ["lgpl"] and rows[1] == ["agpl-3.0"]


def test_pieces_agree_and_come_back(spark):
    path = sentencepiece.default_model_path()
    texts = [*ODD, " leading", "trailing ", "two  spaces   three", "new\n\nlines\t", "a ▁ marker"]
    encoded = sentencepiece.encode_pieces(documents(spark, texts), path)
    rows = {r["doc_id"]: r for r in sentencepiece.decode_pieces(encoded, path).collect()}
    original = sentencepiece.codec(open(path, "rb").read()).original
    for i, text in enumerate(texts[:-1]):
        assert rows[i]["token_ids"] == (None if text is None else original.encode(text)), text
        assert rows[i]["parity"] and rows[i]["round_trip"] and rows[i]["decoded"] == text


def test_mixing_reaches_its_targets(spark):
    texts = ["the cat and the dog " * 20] * 60 + ["der hund und die katze " * 20] * 20 + ODD
    langs = ["en"] * 60 + ["de"] * 20 + [None] * len(ODD)
    docs = documents(spark, texts, langs)
    model = mixing.learn_domains(docs)
    described = mixing.with_posteriors(docs, model)
    mixture = mixing.fit_mixture(described, model, {"de": 0.5, "en": 0.5})
    rated = described.withColumn("rate", mixture.rate(F.col("posteriors")))
    sums = rated.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.get("posteriors", F.lit(i))) for i in range(2))).first()
    assert sums[0] == pytest.approx(sums[1], rel=0.01)
    assert rated.where("rate < 0 or rate is null").count() == 0
    lifted = mixing.fit_mixture(described, model)
    assert described.where(lifted.rate(F.col("posteriors")) < 1).count() == 0


def described_domains(spark, rows):
    """Made-up documents of 100 tokens with the given posteriors, each repeated."""
    data = [(100, list(map(float, p))) for p, n in rows for _ in range(n)]
    model = mixing.DomainModel([f"d{i}" for i in range(len(rows[0][0]))], [], [])
    return spark.createDataFrame(data, "tokens int, posteriors array<double>").coalesce(2), model


def test_mixing_separates_overlapping_domains(spark):
    described, model = described_domains(spark, [((0.6, 0.4), 50), ((0.4, 0.6), 50)])
    mixture = mixing.fit_mixture(described, model, {"d0": 0.45, "d1": 0.55})
    rate = mixture.rate(F.col("posteriors"))
    got = described.agg(*(F.sum(rate * F.col("tokens") * F.get("posteriors", F.lit(i))) for i in range(2))).first()
    assert list(got) == pytest.approx([4500, 5500], rel=0.002)
    assert all(abs(gap) < 0.001 for gap in mixture.gaps.values())
    missed = mixing.fit_mixture(described, model, {"d0": 0.2, "d1": 0.8})
    assert missed.gaps["d0"] > 0.1 and missed.gaps["d1"] < -0.05


def test_mixing_keeps_every_document_of_overlapping_domains(spark):
    described, model = described_domains(spark, [((1, 0), 90), ((0.1, 0.9), 10)])
    mixture = mixing.fit_mixture(described, model)
    rates = [r[0] for r in described.select(mixture.rate(F.col("posteriors"))).collect()]
    assert min(rates) >= 1 and max(rates) > 1.5
    assert all(abs(gap) < 0.001 for gap in mixture.gaps.values())


def test_mixing_counts_words_between_any_blanks(spark):
    docs = documents(spark, ["one two three", "one\ntwo\nthree", " one\ttwo \r\n three\n"], ["en"] * 3)
    described = mixing.with_posteriors(docs, mixing.learn_domains(docs))
    assert {r["tokens"] for r in described.collect()} == {3}


def test_words_stay_known_in_a_large_vocabulary():
    with open(sentencepiece.default_model_path(), "rb") as file:
        pieces = sentencepiece.PieceCodec(file.read())
    texts = [" ".join(f"w{i}" for i in range(first, first + 1000)) for first in range(0, 80_000, 1000)]  # made-up words
    for text in texts:
        pieces.encode([text])
    assert all(len(ids) and set(pieces.segments(text)) <= pieces.known.keys() for text in texts for ids, _ in pieces.encode([text]))
    assert len(pieces.known) >= 80_000
