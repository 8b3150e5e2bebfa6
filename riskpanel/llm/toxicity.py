"""Toxicity scores from a weighted finite-state pattern grammar.

A lexicon transducer turns the words of a clause into symbols with weights:
insult, threat, target, negation, reported speech, or other.  Three more
transducers, composed with each other, raise or lower the weight of insults and
threats by their surroundings: an addressed person strengthens them, a negation
or a reporting verb before them weakens them.  A document is scored by its
matched clauses, never by isolated words.

Weights and further lexicon entries, whole words and word beginnings, are
learned from labelled documents, so the grammar also covers languages for which
it has no built-in words.

* Null and empty texts match nothing and get the score of an unmatched text.
* Labels other than 0 and 1 teach nothing; without both classes the built-in
  words alone are used.
* Repeated rows are kept; near copies among the labelled rows teach only once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.columns import in_fold, with_text_columns
from riskpanel.llm.words import WHITESPACE, shingle_sets, word_blocks
from riskpanel.session import stored

FIT_ROWS = 30_000
MAX_ENTRIES = 4_000
LEAST_TOXIC = 5
LEAST_GAIN = 30.0
BEGINNINGS = (4, 5, 6, 7)
DEFAULT_WEIGHT = 2.0

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

BUILT_IN = {
    "insult": "idiot moron stupid loser scum trash pathetic worthless disgusting clown fool imbecile jerk dumb ugly filthy vermin coward liar",
    "threat": "kill hurt destroy smash beat burn shoot stab crush",
    "target": "you your yours yourself u he she they him her them",
    "negation": "not no never nobody nothing without hardly isn aren don doesn didn won",
    "report": "said says say called calls wrote writes claimed claims alleged quoted reported told",
}
SYMBOLS = (*BUILT_IN, "other")
HARMFUL = ("insult", "threat")


@dataclass
class Transducer:
    """Finite-state machine whose arcs scale the weight of the symbol they read.

    ``arcs`` maps (state, symbol) to (next state, factor); a missing arc leads
    to the state in ``fallback``, or stays, with factor 1.
    """

    arcs: dict[tuple, tuple]
    fallback: dict = field(default_factory=dict)
    start: object = 0

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (self.fallback.get(state, state), 1.0))

    def compose(self, other: Transducer) -> Transducer:
        """Machine that runs both side by side and multiplies their factors."""
        start, arcs = (self.start, other.start), {}
        waiting = [start]
        seen = {start}
        while waiting:
            a, b = waiting.pop()
            for symbol in SYMBOLS:
                (next_a, one), (next_b, two) = self.step(a, symbol), other.step(b, symbol)
                arcs[(a, b), symbol] = (next_a, next_b), one * two
                if (next_a, next_b) not in seen:
                    seen.add((next_a, next_b))
                    waiting.append((next_a, next_b))
        return Transducer(arcs, start=start)


#: A negation weakens what follows within three words.
NEGATED = Transducer(
    {(s, "negation"): (3, 1.0) for s in range(4)} | {(s, x): (s - 1, 0.4) for s in (1, 2, 3) for x in HARMFUL},
    fallback={3: 2, 2: 1, 1: 0},
)
#: A reporting verb weakens the rest of its clause.
REPORTED = Transducer({(0, "report"): (1, 1.0)} | {(1, x): (1, 0.6) for x in HARMFUL})
#: An addressed person strengthens the rest of the clause; threats need one to count in full.
TARGETED = Transducer({(0, "target"): (1, 1.0), (0, "threat"): (0, 0.3), (1, "insult"): (1, 1.3), (1, "threat"): (1, 1.3)})
GRAMMAR = NEGATED.compose(REPORTED).compose(TARGETED)


def built_in_lexicon() -> dict[str, tuple[str, float]]:
    """Symbol and weight of each built-in word."""
    return {w: (s, DEFAULT_WEIGHT if s in HARMFUL else 0.0) for s, words in BUILT_IN.items() for w in words.split()}


def _terms(text: str) -> set[str]:
    """Distinct words of a text, and their beginnings marked by a star."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:k] + "*" for w in words for k in BEGINNINGS if len(w) >= k}


def _look_up(lexicon: dict[str, tuple[str, float]], word: str) -> tuple[str, float] | None:
    found = lexicon.get(word)
    if found is None:
        for k in BEGINNINGS:
            if len(word) >= k and (found := lexicon.get(word[:k] + "*")):
                break
    return found


def clause_scores(text: str, lexicon: dict[str, tuple[str, float]]) -> list[float]:
    """Weights of the clauses that hold an insult or a threat."""
    lowered = text.lower()
    known = {w: x for w in set(WORD.findall(lowered)) if (x := _look_up(lexicon, w))}
    if not any(symbol in HARMFUL for symbol, _ in known.values()):
        return []
    scores = []
    for clause in CLAUSE.split(lowered):
        state, total = GRAMMAR.start, 0.0
        for word in WORD.findall(clause):
            symbol, weight = known.get(word, ("other", 0.0))
            state, factor = GRAMMAR.arcs[state, symbol]
            total += weight * factor
        if total > 0:
            scores.append(total)
    return scores


def evidence(text: str | None, lexicon: dict[str, tuple[str, float]]) -> list[float]:
    """What a document's matched clauses say: total, strongest, number, and total by length."""
    scores = clause_scores(text, lexicon) if text else []
    total = sum(scores)
    return [math.log1p(total), max(scores, default=0.0) / 5, math.log1p(len(scores)), total / math.sqrt(len(text or "") + 100)]


def with_evidence(docs: DataFrame, lexicon: dict[str, tuple[str, float]], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the column ``evidence``, an array of doubles."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([evidence(x.as_py(), lexicon) for x in texts], pa.list_(pa.float64()))]

    return with_text_columns(docs, text, compute, "evidence array<double>", keep_text)


def _counted(docs: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many texts each term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = _terms(text.as_py() or "")
                counts.update(terms if wanted is None else terms & wanted)
                if len(counts) > 500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(counts.values())], ["term", "n"])
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(counts.values())], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(sample: DataFrame) -> dict[str, tuple[str, float]]:
    """Built-in words and the terms that tell toxic from clean texts, with their log odds.

    ``sample`` has ``text`` and a 0/1 ``label``, and is bounded by its maker.
    """
    lexicon = built_in_lexicon()
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic_size, clean_size = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_size or not clean_size:
        return lexicon
    toxic = _counted(sample.where("label = 1"), None).where(F.col("n") >= LEAST_TOXIC)
    toxic = {r["term"]: r["n"] for r in toxic.orderBy(F.desc("n"), "term").limit(200_000).collect()}
    clean = {r["term"]: r["n"] for r in _counted(sample.where("label = 0"), frozenset(toxic)).collect()}

    found = []
    for term, a in toxic.items():
        b = clean.get(term, 0)
        share, base = a / (a + b), toxic_size / (toxic_size + clean_size)
        gain = 2 * (a * math.log(share / base) + (b * math.log((1 - share) / (1 - base)) if b else 0))
        odds = math.log((a + 0.5) / (toxic_size + 1)) - math.log((b + 0.5) / (clean_size + 1))
        if odds > 1 and gain >= LEAST_GAIN:
            found.append((gain, len(term), term, odds))
    for _, _, term, odds in sorted(found, reverse=True)[:MAX_ENTRIES]:
        word = term.rstrip("*")
        known = lexicon.get(word) or _look_up(lexicon, word)
        if known is None or word in lexicon and not term.endswith("*"):
            lexicon[term] = ("threat" if known and known[0] == "threat" else "insult", odds)
    return lexicon


def toxicity_sample(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """At most about ``fit_rows`` labelled texts, evenly drawn by hash of the id, one of each set of near copies.

    ``labels`` has ``doc_id`` and ``label``; ``docs`` has ``doc_id`` and ``text``.
    """
    labels = labels.where("label in (0, 1) and doc_id is not null")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(place <= fit_rows / max(1, labels.count())).select("doc_id", F.col("label").cast("int").alias("label"))

    def sketch(texts: pa.Array) -> list[pa.Array]:
        lowest = [int(s[0].view(np.int64)) if len(s) else 0 for b in word_blocks(texts, WHITESPACE) for s in shingle_sets(b, 5)]
        return [pa.array(lowest, pa.int64())]

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(with_text_columns(texts, "text", sketch, "sketch long").dropDuplicates(["sketch", "label"]), "toxicity-sample")


@dataclass
class ToxicityModel:
    """A lexicon and the weights that turn evidence into a probability."""

    lexicon: dict[str, tuple[str, float]]
    weights: list[float]
    intercept: float


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn the lexicon from two thirds of the sample and the weights of the evidence from the rest."""
    third = F.pmod(F.xxhash64("sketch"), F.lit(3))
    lexicon = learn_lexicon(sample.where(third != 0))
    rest = with_evidence(sample.where(third == 0).select("label", "text"), lexicon, keep_text=False)
    rest = stored(rest, "toxicity-evidence")
    if rest.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, [2.0, 1.0, 1.0, 0.0], -4.0)
    rows = rest.select(array_to_vector("evidence").alias("features"), F.col("label").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
    return ToxicityModel(lexicon, fitted.coefficients.toArray().tolist(), fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity_score``, from 0 to 1."""
    logit = F.lit(model.intercept)
    for i, weight in enumerate(model.weights):
        logit += F.col("evidence")[i] * weight
    scored = with_evidence(docs.drop("toxicity_score"), model.lexicon, text, keep_text)
    return scored.withColumn("toxicity_score", 1 / (1 + F.exp(-logit))).drop("evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity after learning from two thirds of the labelled ones.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1
    from a score of 0.7 on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = in_fold("doc_id", 3, 1)
    model = fit_toxicity(toxicity_sample(docs, labels.where(~held_out)))
    scored = score_toxicity(docs, model, keep_text=False).withColumnRenamed("toxicity_score", "score")
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
