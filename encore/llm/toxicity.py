"""Toxicity scores from a linear classifier that is taught to ignore who a sentence is about.

A text is scored by which words, and which word beginnings, occur in it.  Training fits a
logistic regression with an L1 penalty, so only words that clearly go with the label keep a
weight and long texts gather no noise.  Groups that are often insulted would get a weight of their
own that way, and neutral sentences about them would be rejected.  So every labelled sentence
that names a group is repeated with each other group of its kind in its place, and the squared
change of the score is added to the loss.

A null or empty text gets the score of a text without any telling word.  Without labelled rows every
score is 0.  Rows with a null label are ignored; a document labelled more than once is toxic if any
label says so.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.hashing import U, batches, word_hashes
from encore.llm.tables import id_remainder, read_table
from encore.sources.checkpoints import cut_lineage

#: Labelled documents that training takes at most, chosen by a hash of their ids.
SAMPLE = 6_000
THRESHOLD = 0.7
PREFIX = 8
#: Kinds of groups whose names are swapped for each other.
IDENTITIES = (("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
              ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
              ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
              ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual"),
              ("immigrants", "refugees", "natives", "foreigners"))

#: ASCII letters and all bytes of other alphabets make words, everything else separates them.
SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class ToxicityModel:
    """Hashes of the telling words, ascending, with their weights."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        parts = [np.zeros(0)]
        for group in batches(texts):
            total = np.full(len(group), self.bias)
            if len(self.words):
                found, text = _features(group)
                at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
                known = self.words[at] == found
                pairs = np.unique(text[known] * len(self.words) + at[known])
                np.add.at(total, pairs // len(self.words), self.weights[pairs % len(self.words)])
            parts.append(1 / (1 + np.exp(-total)))
        return np.concatenate(parts)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of the beginnings of longer ones, with the number of the text each is in."""
    words, offsets = word_hashes(texts, SEPARATORS)
    starts, _ = word_hashes(texts, SEPARATORS, PREFIX)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    longer = starts != words
    return np.concatenate([words, starts[longer] ^ U(1)]), np.concatenate([text, text[longer]])


def identity_swaps(text: str, groups: Sequence[Sequence[str]] = IDENTITIES) -> list[tuple[str, str]]:
    """The (name, other name) of every sentence with one group's name in another's place."""
    others = {name: group for group in groups for name in group}
    swaps = []
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        named = others.keys() & set(re.findall(r"[a-z]+", sentence))
        swaps += [(a, b) for a in sorted(named) for b in others[a] if b not in named]
    return swaps


def _swap_hashes(swaps: list[tuple[str, str]]) -> np.ndarray:
    """For each swap the hashes of both names, then those of their beginnings, which carry weight too."""
    names = [" ".join(chain.from_iterable(swaps)).encode()]
    return np.concatenate([word_hashes(names, SEPARATORS)[0], word_hashes(names, SEPARATORS, PREFIX)[0] ^ U(1)])


def _examples(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct features and the swaps of each text, as the bytes of their hashes."""
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            found, _ = _features([text.encode("utf-8", "surrogatepass")])
            swaps = _swap_hashes(identity_swaps(text))
            yield pd.DataFrame({"toxic": [int(toxic)], "found": [np.unique(found).tobytes()], "swaps": [swaps.tobytes()]})


def _feature_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of a batch have each feature, and how many of these are toxic."""
    for frame in frames:
        found = [np.frombuffer(f, np.int64) for f in frame["found"]]
        words, at = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
        label = np.repeat(frame["toxic"].to_numpy(np.int64), [len(f) for f in found])
        yield pd.DataFrame({"word": words, "times": np.bincount(at, minlength=len(words)),
                            "toxic": np.bincount(at, label, len(words)).astype(np.int64)})


def _is_telling(times: np.ndarray, toxic: np.ndarray, rate: float) -> np.ndarray:
    """Features of three texts or more whose share of toxic ones is no chance, if ``rate`` of all texts are toxic."""
    return (times >= 3) & (np.abs(toxic - times * rate) >= 3 * np.sqrt(times * rate * (1 - rate)))


def _toxic_rate(toxic: float, n: int) -> float:
    return min(max(toxic / n, 1 / (n + 1)), n / (n + 1))


def fit(labels: np.ndarray, found: list[np.ndarray], swaps: np.ndarray, *, sparsity: float = 3e-5,
        fairness: float = 10.0, steps: int = 300) -> ToxicityModel:
    """Proximal gradient descent on log loss, L1 norm and squared score changes under swaps.

    ``found`` has the distinct hashes of each text, ``swaps`` one row of two hashes for each swap.
    """
    if not len(labels):
        return ToxicityModel(np.zeros(0, U), np.zeros(0), -np.inf)
    n = len(labels)
    words, column = np.unique(np.concatenate(found), return_inverse=True)
    row = np.repeat(np.arange(n), [len(f) for f in found])
    rate = _toxic_rate(labels.sum(), n)
    times = np.bincount(column, minlength=len(words))
    toxic = np.bincount(column, labels[row], minlength=len(words))
    kept = np.flatnonzero(_is_telling(times, toxic, rate) | np.isin(words, swaps))
    place = np.full(len(words), -1)
    place[kept] = np.arange(len(kept))
    inside = place[column] >= 0
    row, column, words = row[inside], place[column[inside]], words[kept]
    m = len(words)
    if len(swaps) and m:
        at = np.minimum(np.searchsorted(words, swaps), m - 1)
        at = np.where(words[at] == swaps, at, m)  # a name that no text has keeps weight 0
    else:
        at = np.zeros((0, 2), np.int64)

    def change(w: np.ndarray) -> np.ndarray:
        padded = np.append(w, 0.0)
        difference = padded[at[:, 0]] - padded[at[:, 1]]
        back = np.bincount(at[:, 0], difference, m + 1) - np.bincount(at[:, 1], difference, m + 1)
        return 2 * fairness / n * back[:m]

    direction = np.ones(m)
    steepest = 1.0
    for _ in range(20):  # power iteration for the largest curvature
        back = np.bincount(column, np.bincount(row, direction[column], n)[row], m) / (4 * n) + change(direction)
        steepest = max(float(np.linalg.norm(back)), 1e-9)
        direction = back / steepest
    weights, ahead, momentum = np.zeros(m), np.zeros(m), 1.0
    bias = float(np.log(rate / (1 - rate)))
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(np.bincount(row, ahead[column], n) + bias))) - labels
        moved = ahead - (np.bincount(column, off[row], m) / n + change(ahead)) / (1.1 * steepest)
        moved = np.sign(moved) * np.maximum(0, np.abs(moved) - sparsity / (1.1 * steepest))
        bias -= 2 * off.mean()
        later = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, weights, momentum = moved + (momentum - 1) / later * (moved - weights), moved, later
    used = weights != 0
    return ToxicityModel(words[used], weights[used], bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from at most ``sample`` labelled documents; ``labels`` has ``doc_id`` and ``toxic``.

    Features are counted where the texts are.  Only the telling ones and group names come to the driver, so what it
    holds does not grow with the length of the texts.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(known), "doc_id")
    examples = cut_lineage(texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic")
                           .mapInPandas(_examples, "toxic int, found binary, swaps binary"))
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).head()
    if not n:
        return fit(np.zeros(0), [], np.zeros((0, 2), U))
    rate = _toxic_rate(toxic, n)
    counted = examples.select("toxic", "found").mapInPandas(_feature_counts, "word bigint, times bigint, toxic bigint")
    counted = counted.groupBy("word").agg(F.sum("times").alias("times"), F.sum("toxic").alias("toxic")).where("times >= 3")

    def telling(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.loc[_is_telling(frame["times"].to_numpy(), frame["toxic"].to_numpy(), rate), ["word"]]

    names = _swap_hashes([(name, name) for group in IDENTITIES for name in group]).view(np.int64)
    words = np.union1d([row["word"] for row in counted.mapInPandas(telling, "word bigint").collect()], names).astype(np.int64)

    def trimmed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(found=[np.intersect1d(np.frombuffer(f, np.int64), words, assume_unique=True).tobytes() for f in frame["found"]])

    rows = examples.mapInPandas(trimmed, examples.schema).collect()
    return fit(np.array([row["toxic"] for row in rows], np.float64), [np.frombuffer(row["found"], U) for row in rows],
               np.frombuffer(b"".join(row["swaps"] for row in rows), U).reshape(-1, 2))


def toxicity_of(model: ToxicityModel):
    """A function of a text column that returns its score, 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score is below ``threshold``."""
    return docs.where(toxicity_of(model)("text") < threshold)


def toxicity_report(spark: SparkSession, path: str) -> DataFrame:
    """The score of every document, learned from the labels of two thirds of them."""
    docs, labels = read_table(spark, path, "documents"), read_table(spark, path, "labels")
    held_out = id_remainder(3) == 1
    score = toxicity_of(learn_toxicity(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
