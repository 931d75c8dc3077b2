"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is bound into one vector by multiplying
its letters' vectors, each permuted by its place; a text bundles (adds) the vectors of its
trigrams, a language those of its texts.  A text gets the language with the nearest profile by
cosine.  Letters outside a-z share a few symbols by a hash of their code point, and everything
that is not a letter counts as a word border.

A text that is null or has no letter is ``und`` with score 0, and so is every text if no
language was learned.  On equal cosines the first language in alphabetical order is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import id_remainder, read_table

SYMBOLS = 40
DIMENSIONS = 512
#: Profiles of all languages are gathered in one table of so many rows for each.
MAX_LANGUAGES = 2_000


@cache
def _symbols() -> np.ndarray:
    """The symbol of each code point below 65536: 0 for none, a-z 1 to 26, others above."""
    table = np.zeros(65536, np.uint8)
    for code in range(65536):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@cache
def _trigram_vectors() -> np.ndarray:
    letters = np.random.default_rng(1).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, DIMENSIONS)


def _trigrams(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[np.minimum(codes, 65535)]
    for i in np.flatnonzero(codes > 65535):
        symbols[i] = 27 + codes[i] % (SYMBOLS - 27) if chr(codes[i]).isalpha() else 0
    if not symbols.any():
        return np.zeros(0, np.int64)
    padded = np.zeros(len(symbols) + 2, np.int64)
    padded[1:-1] = symbols
    inside = padded[1:-1] > 0
    return (padded[:-2] * SYMBOLS * SYMBOLS + padded[1:-1] * SYMBOLS + padded[2:])[inside]


def _profiles(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bundled trigram vectors of a part's texts, by language."""
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"], strict=True):
            total = counts.setdefault(lang, np.zeros(SYMBOLS ** 3, np.float32))
            found, times = np.unique(_trigrams(text), return_counts=True)
            total[found] += times
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        vector = np.zeros(DIMENSIONS)
        for part in np.array_split(seen, 1 + len(seen) // 4096):
            vector += total[part] @ _trigram_vectors()[part].astype(np.float32)
        yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector.astype(np.float64)})


def learn_languages(texts: DataFrame) -> dict[str, np.ndarray]:
    """A unit profile for each value of ``lang``; rows without text or language teach nothing."""
    known = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    parts = known.mapInPandas(_profiles, "lang string, place int, value double")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = sums.limit(MAX_LANGUAGES * DIMENSIONS + 1).toPandas()
    if len(rows) > MAX_LANGUAGES * DIMENSIONS:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    profiles = {}
    for lang, part in rows.sort_values(["lang", "place"]).groupby("lang"):
        vector = part["value"].to_numpy()
        if vector.any():
            profiles[lang] = vector / np.linalg.norm(vector)
    return profiles


def language_of(profiles: dict[str, np.ndarray]):
    """A function of a text column that returns (``lang``, ``score``), the score being the cosine, 0 at least."""
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32)

    def judge(text: str | None) -> tuple[str, float]:
        found = _trigrams(text) if isinstance(text, str) else ()
        if not len(found) or not names:
            return "und", 0.0
        kinds, times = np.unique(found, return_counts=True)
        vector = times.astype(np.float32) @ _trigram_vectors()[kinds].astype(np.float32)
        near = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(near.argmax())
        return names[best], float(min(1.0, max(0.0, near[best])))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=["lang", "score"])

    return predict


def identify_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from the four fifths of documents that are not held out."""
    docs = read_table(spark, path, "documents")
    held_out = id_remainder(5) == 0
    predict = language_of(learn_languages(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
