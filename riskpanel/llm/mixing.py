"""Mixing domains to target weights with soft membership.

A document may belong to several domains in part.  A naive Bayes classifier,
learned from the labelled rows, gives every document's domain posteriors from
its words.  Projected gradient steps, scaled by the curvature, then find the
document rates nearest to 1 whose expected tokens by domain match the targets.
The rate says how often a document is read in an epoch.

All work on documents is DataFrame expressions; the driver solves one small
system with a row for each domain.  A document's posteriors and rate depend on
its text alone.

* Null and empty texts have no tokens; their posteriors are the priors.
* Rows without a domain are mixed like any other but teach nothing.
* Without any labelled row every rate is 1.
* Repeated rows are mixed separately; an empty table gives an empty result.
* Where texts do not tell the domains apart, targets may be out of reach; the
  rates then come as near as they can, and ``Mixture.gaps`` says how near.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.session import stored

BUCKETS = 4_096
SMOOTHING = 0.7
TOLERANCE = 1e-3
MAX_PASSES = 100
STEADINESS = 1e-7


def words(text: Column) -> Column:
    """One row for each word of a text, at least one for each text."""
    return F.explode_outer(F.split(F.lower(text), r"\s+"))


def word_bucket(word: Column) -> Column:
    """Hash bucket of a word, from 1; null if there is none."""
    return F.when(word != "", F.pmod(F.hash(word), F.lit(BUCKETS)) + 1)


@dataclass
class DomainModel:
    """What tells the domains apart: priors and log likelihoods by word bucket."""

    domains: list[str]
    priors: list[float]
    likelihoods: list[list[float]]


def _looked_up(bucket: Column, values: list[float]) -> Column:
    """The value at the given place."""
    table = F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
    return F.get(table, bucket - 1)


def learn_domains(labelled: DataFrame, text: str = "text", domain: str = "lang") -> DomainModel:
    """Count the word buckets of each domain over all labelled rows."""
    rows = labelled.where(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("domain"), F.col(text).alias("text"))
    found_words = rows.select("domain", words(F.col("text")).alias("word")).select("domain", word_bucket(F.col("word")).alias("bucket"))
    counts = found_words.where("bucket is not null").groupBy("domain", "bucket").count()
    found: dict[str, list[float]] = {}
    for row in counts.collect():
        found.setdefault(row["domain"], [0.5] * BUCKETS)[row["bucket"] - 1] += row["count"]
    domains = sorted(found)
    sizes = [sum(found[d]) for d in domains]
    overall = [sum(found[d][b] / s for d, s in zip(domains, sizes, strict=True)) / len(domains) for b in range(BUCKETS if domains else 0)]
    likelihoods = [[math.log(found[d][b] / s / overall[b]) for b in range(BUCKETS)] for d, s in zip(domains, sizes, strict=True)]
    return DomainModel(domains, [s / sum(sizes) for s in sizes], likelihoods)


def smoothed_targets(tokens: Mapping[str, float], power: float = SMOOTHING) -> dict[str, float]:
    """Token targets that lift small domains, with no domain below what it has."""
    wanted = {d: n**power for d, n in tokens.items() if n > 0}
    total = max((tokens[d] / w for d, w in wanted.items()), default=0.0) * (1 + 2 * TOLERANCE)
    return {d: total * w for d, w in wanted.items()}


@dataclass
class Mixture:
    """Fitted rates as a function of domain posteriors.

    ``gaps`` has for each domain the tokens it gets beyond its target, as a
    share of all tokens aimed at; below 0 if it gets too few.
    """

    model: DomainModel
    pulls: list[float] = field(default_factory=list)
    least: float = 0.0
    gaps: dict[str, float] = field(default_factory=dict)

    def rate(self, posteriors: Column) -> Column:
        """1 and the pull of each domain by its posterior, held at the least rate."""
        return F.greatest(F.lit(self.least), 1 + _pull(posteriors, self.pulls))


def _pull(posteriors: Column, pulls: list[float]) -> Column:
    """Sum of the pulls by posterior; as one array, new pulls need no newly compiled code."""
    parts = F.zip_with(posteriors, F.array(*(F.lit(float(x)) for x in pulls)).cast("array<double>"), lambda part, pull: part * pull)
    return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)


def _measured(described: DataFrame, pulls: np.ndarray, least: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Cost of these pulls, tokens by domain, and how the tokens follow each pull."""
    low, pull = least - 1, F.col("_pull")
    cost = F.when(pull > low, pull * pull / 2).otherwise(low * pull - low * low / 2)
    rows = described.select("tokens", "posteriors", _pull(F.col("posteriors"), list(pulls)).alias("_pull"))
    rows = rows.select("posteriors", "_pull", cost.alias("_cost"), "tokens", F.posexplode("posteriors").alias("_domain", "_part"))
    part = F.col("tokens") * F.col("_part")
    free = F.when(pull > low, part).otherwise(0.0)
    sums = [F.sum(free * F.get("posteriors", F.lit(i))).alias(f"d{i}") for i in range(len(pulls))]
    total, tokens, slopes = 0.0, np.zeros(len(pulls)), np.zeros((len(pulls), len(pulls)))
    for domain, paid, got, *slope in rows.groupBy("_domain").agg(F.sum(part * F.col("_cost")), F.sum(part * (1 + F.greatest(F.lit(low), pull))), *sums).collect():
        total += paid
        tokens[domain], slopes[domain] = got, slope
    return total, tokens, slopes


def fit_mixture(described: DataFrame, model: DomainModel, weights: Mapping[str, float] | None = None) -> Mixture:
    """Fit rates to ``tokens`` and ``posteriors``.

    ``weights`` are the wanted shares of tokens by domain, of the tokens there
    are; a domain that is not named gets none.  By default small domains are
    lifted and every document is read at least once; where documents of several
    domains would then exceed a target, all targets rise together.
    """
    lifts = weights is None
    mixture = Mixture(model, least=1.0 if lifts else 0.0)
    pulls = np.zeros(len(model.domains))
    cost, tokens, slopes = _measured(described, pulls, mixture.least)
    there = tokens
    if not there.sum():
        return mixture
    if weights is None:
        wanted = smoothed_targets(dict(zip(model.domains, there.tolist(), strict=True)))
    else:
        wanted = {d: w * there.sum() / sum(weights.values()) for d, w in weights.items()}
    targets = np.array([wanted.get(d, 0.0) for d in model.domains])
    scale = there + there.sum() * 1e-9

    def loss(cost: float, pulls: np.ndarray) -> float:
        return cost + (there - targets) @ pulls + STEADINESS * (scale * pulls) @ pulls / 2

    def aims() -> np.ndarray:
        """The targets, raised together as far as the pulls allow."""
        if not lifts or targets @ pulls > 1e-9 * targets @ abs(pulls):
            return targets
        return targets * max(1.0, tokens @ (targets / scale) / (targets @ (targets / scale)))

    passes, gains = 0, True
    while gains and passes < MAX_PASSES and (abs(tokens - aims()) > TOLERANCE * np.maximum(aims(), aims().sum() / 1000)).any():
        uphill = targets - tokens - STEADINESS * scale * pulls
        system = slopes + np.diag(STEADINESS * scale)
        step = np.linalg.solve(system, uphill)
        if lifts and targets @ (pulls + step) < 0:
            aside = np.linalg.solve(system, targets)
            step -= aside * (targets @ (pulls + step)) / (targets @ aside)
        before, size = loss(cost, pulls), 1.0
        while True:
            cost, tokens, slopes = _measured(described, pulls + size * step, mixture.least)
            passes += 1
            after = loss(cost, pulls + size * step)
            if after <= before - 1e-4 * size * (uphill @ step) + 1e-12 * abs(before) or passes >= MAX_PASSES:
                break
            size /= 4
        pulls = pulls + size * step
        gains = before - after > 1e-10 * abs(before)
    mixture.pulls = pulls.tolist()
    mixture.gaps = dict(zip(model.domains, ((tokens - aims()) / aims().sum()).tolist(), strict=True))
    return mixture


def with_posteriors(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Put ``tokens`` (the number of words) and ``posteriors`` in place of the text.

    Words of one text are not independent, so their evidence counts as that of
    the square root of their number; mixed texts keep mixed posteriors.
    """
    others = [c for c in docs.columns if c not in (text, "tokens", "posteriors")]
    found = docs.select(*others, F.monotonically_increasing_id().alias("_text_row"), F.col(text).alias("_text"))
    found = found.select(*others, "_text_row", words(F.col("_text")).alias("_word"))
    found = found.select(*others, "_text_row", word_bucket(F.col("_word")).alias("_bucket"))
    sums = [F.sum(_looked_up(F.col("_bucket"), values)).alias(f"_sum{i}") for i, values in enumerate(model.likelihoods)]
    found = found.groupBy("_text_row", *others).agg(F.count("_bucket").cast("int").alias("tokens"), *sums)
    weight = F.sqrt(F.greatest("tokens", F.lit(1)))
    logits = [F.coalesce(f"_sum{i}", F.lit(0.0)) / weight + math.log(prior) for i, prior in enumerate(model.priors)]
    found = found.select(*others, "tokens", F.array(*logits).cast("array<double>").alias("_logits"))
    found = found.withColumn("_highest", F.array_max("_logits"))
    found = found.withColumn("_raised", F.transform("_logits", lambda x: F.exp(x - F.col("_highest"))))
    found = found.withColumn("_total", F.aggregate("_raised", F.lit(0.0), lambda total, x: total + x))
    return found.select(*others, "tokens", F.transform("_raised", lambda x: x / F.col("_total")).alias("posteriors"))


def copies(rate: Column, *key: str) -> Column:
    """How often a document is taken: its rate, rounded up or down by a hash of its key."""
    return F.floor(rate + F.pmod(F.xxhash64(*key), F.lit(1_000_000)) / 1_000_000).cast("int")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that small sources get more weight.

    Returns ``doc_id``, ``tokens``, ``posteriors`` by source in alphabetical
    order, the fitted ``rate``, and ``copies``, the whole number of readings.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_domains(docs, domain="source")
    described = stored(with_posteriors(docs.select("doc_id", "text"), model), "posteriors")
    rate = fit_mixture(described, model).rate(F.col("posteriors"))
    return described.withColumn("rate", rate).withColumn("copies", copies(F.col("rate"), "doc_id"))
