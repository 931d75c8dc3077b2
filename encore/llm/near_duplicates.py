"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its distinct five-word shingles.  SuperMinHash gives every shingle a random
permutation of the signature's places and lets it bid for place p[j] with j plus a random
fraction; each place keeps its lowest bid.  As one shingle's bids differ in their whole part, places are
less alike than in independent hash functions and estimates vary less.  A document is done as soon as
no later bid can win, usually after a few steps.

Documents with equal sets form a class, which is compared as one.  Signatures are cut into
bands of ``ROWS`` values: classes that agree on a band share a bucket.  There are so many bands that two sets which are
just similar enough miss each other in all of them with a chance below one in a million.  Pairs from a bucket are linked if their
full sets are similar enough:

1. Every class is compared with the smallest id of each of its buckets.  That joins large groups of
   copies into one component with one comparison each.
2. Classes that still share a bucket with another component may be linked with any of its members.  Many
   cannot be: shingles that no other such class has are in no intersection, and a set with too many of
   them is not similar enough to anything.  Edited versions of one text that drifted apart are ruled out by
   that, each by itself, whatever their number.  The rest is compared, but for pairs that the counts of
   shared shingles exclude and for members of one component.

A document without words (null text included) is linked with nothing.  Rows that share a ``doc_id``
are judged by their own texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.hashing import U, batches, keys, mix, shingle_hashes, word_hashes
from encore.llm.tables import read_table
from encore.sources.checkpoints import cut_lineage

WORDS = 5
BANDS, ROWS = 25, 5
#: Least similarity of linked documents, in percent of the shingles that either has.
PERCENT = 85

_SIGNED = "id string, n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>"


def _bands(percent: int) -> int:
    return BANDS if percent >= PERCENT else math.ceil(math.log(1e-6) / math.log1p(-(percent / 100) ** ROWS))


def signatures(sets: list[np.ndarray], places: int = BANDS * ROWS) -> np.ndarray:
    """The SuperMinHash signature of every set of hashes; all ones for an empty set."""
    best = np.full(len(sets) * places, ~U(0))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    element = np.concatenate([np.zeros(0, U), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    step = keys(places, 19)
    order = np.tile(np.arange(places, dtype=np.min_scalar_type(places)), (len(element), 1))
    for j in range(places):
        if not len(element):
            break
        drawn = mix(element + step[j])
        other = j + ((drawn >> U(32)) % U(places - j)).astype(np.int64)
        row = np.arange(len(element))
        place = order[row, other]
        order[row, other] = order[:, j]
        np.minimum.at(best, owner * places + place, (U(j) << U(32)) | (drawn & U(0xFFFFFFFF)))
        waiting = best.reshape(-1, places).max(axis=1) >= U(j + 1) << U(32)
        if not waiting[owner].all():
            kept = waiting[owner]
            element, owner, order = element[kept], owner[kept], order[kept]
    return best.reshape(-1, places)


def _sets(texts: Iterable[str | None], most: int) -> Iterator[list[np.ndarray]]:
    for group in batches(texts, most):
        yield list(shingle_hashes(*word_hashes(group), WORDS))


def _signed(frames: Iterable[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    """Size, a key of 128 bits and ``count`` band hashes of each text's set, a few texts at a time."""
    factor = keys(ROWS, 17)
    for frame in frames:
        ids = iter(frame["id"])
        for sets in _sets(frame["text"], 400_000):
            signature = signatures(sets, count * ROWS).reshape(-1, count, ROWS)
            bands = mix((signature * factor).sum(axis=2) + np.arange(count, dtype=U)).view(np.int64)
            yield pd.DataFrame({
                "id": [next(ids) for _ in sets], "n_shingles": [len(s) for s in sets],
                "key_a": np.array([mix(s).sum() for s in sets], U).view(np.int64),
                "key_b": np.array([mix(s ^ U(0x5555)).sum() for s in sets], U).view(np.int64),
                "bands": [b if len(s) else b[:0] for b, s in zip(bands, sets, strict=True)]})


def _full_sets(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        ids = iter(frame["id"])
        for sets in _sets(frame["text"], 400_000):
            yield pd.DataFrame({"id": [next(ids) for _ in sets], "shingles": [s.view(np.int64) for s in sets]})


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids``, none of which is null."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.mapInPandas(_full_sets, "id bigint, shingles array<bigint>")


def _linked(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = _sets_of(docs, ids)
    left, right = sets.toDF("a", "sa"), sets.toDF("b", "sb")
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(right, "b").join(left, "a")
            .where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its group, of every document."""
    docs = docs.select("doc_id", "text")
    # As text, ids stay exact beside null ones.
    count = _bands(percent)
    signed = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(lambda frames: _signed(frames, count), _SIGNED)
    signed = cut_lineage(signed.withColumn("id", F.col("id").cast("bigint")).withColumnRenamed("id", "doc_id"))
    key = ["key_a", "key_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(
        F.min("doc_id").alias("class"), F.first("bands").alias("bands"))
    buckets = classes.select("class", "n_shingles", F.explode("bands").alias("bucket"))
    firsts = buckets.groupBy("bucket").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last")
    shared = cut_lineage(buckets.join(firsts.select("bucket", "first"), "bucket"))

    # A set cannot be similar enough to one that is much larger.
    sizes = f"least(n, m) * 100 >= greatest(n, m) * {percent}"
    first_sizes = shared.where("class = first").select("bucket", F.col("n_shingles").alias("m"))
    pairs = (shared.where("class > first").join(first_sizes, "bucket").withColumnRenamed("n_shingles", "n").where(sizes)
             .select(F.col("first").alias("a"), F.col("class").alias("b")).distinct())
    pairs = cut_lineage(pairs)
    links = cut_lineage(_linked(pairs, docs, percent))
    found = components(links)

    grouped = (shared.join(found.withColumnRenamed("id", "class"), "class", "left")
               .select("bucket", "class", "n_shingles", F.coalesce("component", "class").alias("component")))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = cut_lineage(grouped.join(mixed.select("bucket", "low"), "bucket"))
    shingles = _sets_of(docs, open_.select(F.col("class").alias("id")).distinct()).select("id", F.explode("shingles").alias("s"))
    alone = (shingles.groupBy("s").agg(F.count("*").alias("sets"), F.min("id").alias("class")).where("sets = 1")
             .groupBy("class").agg(F.count("*").alias("alone")))
    able = (open_.join(alone, "class", "left").withColumn("common", F.col("n_shingles") - F.coalesce("alone", F.lit(0)))
            .where(F.col("common") * 100 >= F.col("n_shingles") * percent))
    shares = able.groupBy("class").agg(F.collect_set("bucket").alias("buckets"))  # as many as bands at most
    able = cut_lineage(able.join(shares, "class").select("bucket", "class", "component", "low", "n_shingles", "common", "buckets"))
    left = able.where("component <> low").drop("low").toDF("bucket", "x", "cx", "n", "p", "bx")
    right = able.drop("low").toDF("bucket", "y", "cy", "m", "q", "by")
    alike = f"cx <> cy AND least(p, q) * 100 >= (n + m - least(p, q)) * {percent}"
    once = "bucket = array_min(array_intersect(bx, by))"  # each pair from one of its buckets only
    rest = (left.join(right, "bucket").where(f"{alike} AND {once}")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    rest = cut_lineage(rest.join(pairs, ["a", "b"], "left_anti"))
    if rest.head(1):
        found = components(links.union(_linked(rest, docs, percent)))

    members = classes.select(*key, "class").join(found.withColumnRenamed("id", "class"), "class", "left")
    members = members.select(*key, F.coalesce("component", "class").alias("component_id"))
    return (signed.drop("bands").join(members, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def duplicate_report(spark: SparkSession, path: str) -> DataFrame:
    """The group of every document, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, path, "documents"))
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are one document and stay or go together; rows with a null id all stay.
    """
    groups = near_duplicates(docs, percent)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
