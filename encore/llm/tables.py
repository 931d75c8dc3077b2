"""Reading the corpus tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``<path>/<name>.parquet``."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def scanned(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], found: str, block: int = 128) -> Column:
    """What ``step`` finds along an array, one item after another, as one array of type ``array<found>``.

    ``step`` takes the state so far, ``start`` at first, and an item, and returns the next state and an array of findings.
    Appending to an array copies it, so findings are gathered in blocks and joined at the end: time grows with the
    number of items, not with its square.
    """
    def add(so_far: Column, item: Column) -> Column:
        state, new = step(so_far["state"], item)
        return F.struct(state.alias("state"), F.concat(so_far["out"], new).alias("out"))

    def walk(every: Column) -> Column:
        def one_block(so_far: Column, i: Column) -> Column:
            first = F.struct(so_far["state"].alias("state"), F.array().cast(f"array<{found}>").alias("out"))
            return bound(F.aggregate(F.slice(every, i * block + 1, F.lit(block)), first, add), lambda done: F.struct(
                done["state"].alias("state"), F.array_append(so_far["out"], done["out"]).alias("out")))

        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{found}>>").alias("out"))
        blocks = F.sequence(F.lit(0), F.call_function("div", F.size(every) - 1, F.lit(block)).cast("int"))
        return F.when(F.size(every) == 0, F.array().cast(f"array<{found}>")).otherwise(
            F.aggregate(blocks, begin, one_block, lambda done: F.flatten(done["out"])))

    return bound(items, walk)


def id_remainder(divisor: int) -> Column:
    """A document's fold: crc32 of its id, as text, modulo ``divisor``; 0 where the id is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))
