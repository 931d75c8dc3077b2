"""Document fingerprints: bottom-k sketches of shingle hashes, with built-in column functions only.

A sketch keeps the ``SIZE`` smallest distinct hashes of a text's three-word shingles, in order.
The smallest hashes of a union are among the smallest of its parts, so sketches of parts merge
into the sketch of the whole, and from sketches alone one can estimate how many distinct
shingles a text has, how much two texts resemble each other and how much of one is in the other.

A text with fewer than three words has one shingle, the whole; without words the sketch is empty.
A null text counts as empty.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import bound, read_table

SIZE = 64
WORDS = 3
#: Hashes are cut to so many bits, written as 12 hex digits each.
BITS = 48


def sketch(text: Column, size: int = SIZE) -> Column:
    """The bottom-``size`` sketch of ``text``, an ascending array of hashes."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0)))
        shingles = F.transform(at, lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)]), 64 - BITS))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.slice(F.sort_array(F.array_distinct(shingles)), 1, size))

    return bound(words, hashed)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    return bound(merge(a, b, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        F.lit((size - 1) * float(2 ** BITS)) / F.element_at(a, -1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 0 where ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 0.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def written(a: Column) -> Column:
    """A sketch as text: 12 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), BITS // 4, "0")), "")


def _bucket(key: Column, edges: list[float], slices: int) -> Column:
    """A number that never falls as ``key`` grows: quantile segment, then an equal part of it."""
    segment = F.size(F.filter(F.array(*[F.lit(int(e)) for e in edges]), lambda e: e <= key))
    low = F.array(*[F.lit(int(e)) for e in [edges[0], *edges]])
    return bound(segment, lambda s: s * slices + F.when((s == 0) | (s == len(edges)), 0).otherwise(F.least(
        F.lit(slices - 1), F.floor((key - F.get(low, s)) * slices / (F.get(low, s + 1) - F.get(low, s)))))).cast("long")


def with_next(docs: DataFrame, columns: list[str], rows_per_bucket: int = 5_000) -> DataFrame:
    """``docs`` with ``next_<column>`` of the next document in descending ``doc_id``, the first after the last.

    Ids are cut into ordered buckets, which are sorted apart; the first document of each bucket is
    also sent to the bucket above it, whose last document it follows.  A null id comes last; rows
    that share an id follow each other in the order of ``columns``.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-2 ** 62))
    n = docs.count()
    edges = docs.select(key.alias("k")).approxQuantile("k", [i / 32 for i in range(33)], 0.005) if n else []
    edges = sorted({int(e) for e in edges}) or [0]
    slices = max(1, n // (32 * rows_per_bucket))
    keyed = docs.withColumn("_key", key).withColumn("_bucket", _bucket(key, edges, slices))
    heads = keyed.groupBy("_bucket").agg(F.max("_key").alias("_head"))
    around = Window.orderBy("_bucket")
    above = F.coalesce(F.lead("_bucket").over(around), F.min("_bucket").over(Window.partitionBy()))
    heads = heads.select("_bucket", "_head", above.alias("_above"))
    # One row per bucket: as many as the input has rows, divided by rows_per_bucket.
    placed = keyed.join(F.broadcast(heads), "_bucket")
    here = F.struct(F.lit(False).alias("copy"), F.col("_bucket").alias("bucket"))
    there = F.struct(F.lit(True).alias("copy"), F.col("_above").alias("bucket"))
    placed = placed.withColumn("_place", F.explode(F.when(F.col("_key") == F.col("_head"), F.array(here, there))
                                                   .otherwise(F.array(here))))
    order = Window.partitionBy("_place.bucket").orderBy("_place.copy", F.desc("_key"), *columns)
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_place.copy")).drop("_key", "_bucket", "_head", "_above", "_place"))


def fingerprint_report(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, with their likeness.

    The edited text swaps the last half of a document for the start of the next one.
    """
    docs = read_table(spark, path, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    pairs = pairs.select("*", sketch(F.col("edited")).alias("edited_sketch"))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        written(F.col("sketch")).alias("fingerprint"),
                        written(F.col("edited_sketch")).alias("edited_fingerprint"),
                        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
