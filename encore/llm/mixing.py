"""Mixing documents to target weights of domains, with soft membership.

A text rarely belongs to one domain alone.  A naive Bayes classifier, trained on a labelled table,
gives every document a probability for each domain, so its tokens count for several.  Each document
gets a rate, the expected number of times that it is used.  Rates are the least-squares solution, with
none below zero, for which the expected tokens of every domain meet their targets, and which otherwise
stays near one use of each document.  Misses count by the size of the domain, so scarce ones are met as well
as large ones.  In that solution a rate depends on one number per domain only.  Newton's method finds these numbers
in a few passes over one small row per document, each of which returns sums by domain and pair of domains.

Totals are chosen so that the domain with the most tokens for its target is used once: scarce domains are
repeated and no text is lost.  A rate is turned into a whole number of copies by its fraction and a
hash of the text, so copies have the expected totals and are the same in every run.

Null and empty texts have no tokens, rate 1 and one copy.  Without labelled rows, or with one domain only,
every rate is 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.hashing import U, batches, word_hashes
from encore.llm.tables import read_table
from encore.sources.checkpoints import cut_lineage

#: Labelled documents that training takes at most, chosen by a hash of their ids.
SAMPLE = 8_000
BUCKETS = 1 << 16
#: Weights are the domains' shares of all tokens to this power if none are given: scarce ones gain.
TEMPERING = 0.7
#: How much a use more or less of a document counts beside a miss of the targets.
STAY = 0.001
#: Steps end when every domain is so near to the solution, as a share of its own target.
TOLERANCE = 0.001


@dataclass
class DomainMixer:
    """Log-probabilities of hashed words by domain, and what a document's rate gains by belonging to each."""

    domains: list[str]
    words: np.ndarray
    prior: np.ndarray
    gains: np.ndarray | None = None

    def posteriors(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word counts, and the probability of each domain.

        Words of a text depend on each other, so the evidence counts as if it were that of their square root.
        """
        tokens, memberships = [np.zeros(0, np.int64)], [np.zeros((0, len(self.domains)))]
        for group in batches(texts, 1_000_000):
            hashes, offsets = word_hashes(group)
            n = np.diff(offsets)
            evidence = np.zeros((len(group), len(self.domains)))
            if len(hashes):
                logs = self.words[(hashes >> U(48)).astype(np.int64)]
                evidence[n > 0] = np.add.reduceat(logs, offsets[:-1][n > 0], axis=0)
            logit = evidence / np.sqrt(np.maximum(n, 1))[:, None] + self.prior
            weight = np.exp(logit - logit.max(axis=1, keepdims=True, initial=-np.inf))
            tokens.append(n)
            memberships.append(weight / weight.sum(axis=1, keepdims=True))
        return np.concatenate(tokens), np.concatenate(memberships)

    def rates(self, memberships: np.ndarray) -> np.ndarray:
        """One use of each document, and what its domains add or take, but never below zero."""
        return np.ones(len(memberships)) if self.gains is None else np.maximum(0, 1 + memberships @ self.gains)


def _counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for domain, part in frame.groupby("domain"):
            total = np.zeros(BUCKETS, np.int64)
            for group in batches(part["text"]):
                total += np.bincount((word_hashes(group)[0] >> U(48)).astype(np.int64), minlength=BUCKETS)
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"domain": domain, "bucket": seen, "times": total[seen]})


def labelled_texts(docs: DataFrame, labels: DataFrame, domain: str, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``domain`` of at most ``sample`` of the documents that ``labels`` lists."""
    ids = labels.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.join(F.broadcast(ids), "doc_id").select("text", F.col(domain).cast("string").alias("domain"))


def learn_domains(labelled: DataFrame) -> DomainMixer:
    """A classifier from a table with ``text`` and ``domain``; rows where either is null teach nothing."""
    known = labelled.where("text IS NOT NULL AND domain IS NOT NULL").select("text", "domain")
    sums = (known.mapInPandas(_counts, "domain string, bucket int, times bigint")
            .groupBy("domain", "bucket").agg(F.sum("times").alias("times")).toPandas())
    domains = sorted(sums["domain"].unique())
    times = np.full((BUCKETS, len(domains)), 0.1)
    np.add.at(times, (sums["bucket"].to_numpy(np.int64), np.searchsorted(domains, sums["domain"])), sums["times"])
    share = times.sum(axis=0) / times.sum()
    return DomainMixer(domains, np.log(times / times.sum(axis=0)).astype(np.float32), np.log(share))


def fit_rates(docs: DataFrame, mixer: DomainMixer, weights: Mapping[str, float] | None = None) -> DomainMixer:
    """``mixer`` with the gains for which expected domain tokens are in proportion to ``weights``."""
    k = len(mixer.domains)
    if k < 2:
        return mixer

    def members(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens, share = mixer.posteriors(frame["text"])
            yield pd.DataFrame({"tokens": tokens, "share": list(share)})[tokens > 0]

    rows = cut_lineage(docs.select("text").mapInPandas(members, "tokens bigint, share array<double>"))

    def totals(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected tokens of each domain, how those of one domain go with another's in used documents, and tokens by squared rate."""
        of = DomainMixer(mixer.domains, mixer.words[:0], mixer.prior, gains)

        def sums(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    share, tokens = np.stack(frame["share"].to_numpy()), frame["tokens"].to_numpy(np.float64)
                    rate = of.rates(share)
                    both = np.concatenate([(tokens * rate) @ share, ((share.T * (tokens * (rate > 0))) @ share).ravel(), [tokens @ rate ** 2]])
                    yield pd.DataFrame({"place": np.arange(len(both)), "value": both})

        found = (rows.mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
                 .orderBy("place").toPandas()["value"].to_numpy())
        found = found if len(found) else np.zeros(k + k * k + 1)
        return found[:k], found[k:-1].reshape(k, k), found[-1]

    gains = np.zeros(k)
    have, together, squares = totals(gains)
    if not have.all():
        return mixer
    wanted = np.array([weights.get(d, 0.0) for d in mixer.domains]) if weights else (have / have.sum()) ** TEMPERING
    wanted = wanted / wanted.sum()
    target = wanted * (have[wanted > 0] / wanted[wanted > 0]).max()
    near, root = TOLERANCE * np.where(target > 0, target, have), np.sqrt(have)

    # The solution's gains are where this convex function is lowest.
    def height(gains: np.ndarray, squares: float) -> float:
        return squares / 2 - target @ gains + STAY / 2 * have @ gains ** 2

    slope, low = have - target, height(gains, squares)
    while (np.abs(slope) > near).any():
        bend = together / np.outer(root, root) + STAY * np.eye(k)
        step = -np.linalg.solve(bend, slope / root) / root
        size = 1.0
        while True:
            ahead, together, squares = totals(gains + size * step)
            next_slope = ahead - target + STAY * have * (gains + size * step)
            next_low = height(gains + size * step, squares)
            if next_low <= low + 1e-4 * size * slope @ step or (np.abs(next_slope) <= near).all():
                break
            size /= 2
            if size < 1e-6:  # as low as numbers can tell
                return replace(mixer, gains=gains)
        gains, slope, low = gains + size * step, next_slope, next_low
    return replace(mixer, gains=gains)


def with_rates(docs: DataFrame, mixer: DomainMixer) -> DataFrame:
    """``docs`` with ``tokens``, ``memberships`` (by domain), ``rate`` and ``copies``; columns so named are replaced."""
    @F.pandas_udf("tokens bigint, memberships map<string,double>, rate double")
    def rated(texts: pd.Series) -> pd.DataFrame:
        tokens, share = mixer.posteriors(texts)
        rate = np.where(tokens > 0, mixer.rates(share).round(2), 1.0)
        named = [dict(zip(mixer.domains, row, strict=True)) for row in share.tolist()]
        return pd.DataFrame({"tokens": tokens, "memberships": named, "rate": rate})

    found = docs.select(*[c for c in docs.columns if c not in ("tokens", "memberships", "rate", "copies")], rated("text").alias("rated"))
    chance = F.pmod(F.xxhash64(F.col("text"), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return found.select("*", "rated.*").drop("rated").withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix_sources(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``docs`` with the number of copies of each that brings the domains of ``labelled`` to ``weights``."""
    return with_rates(docs, fit_rates(docs, learn_domains(labelled), weights))


def mixing_report(spark: SparkSession, path: str) -> DataFrame:
    """Memberships, rate and copies of every document, for languages as domains, learned from labelled documents."""
    docs, labels = read_table(spark, path, "documents"), read_table(spark, path, "labels")
    return mix_sources(docs.select("doc_id", "text"), labelled_texts(docs, labels, "lang")).drop("text")
