"""SQL ranks computed without moving a whole group into one task.

``RANK() OVER (ORDER BY v DESC)`` with no partition sends every row to a single
task, and a partitioned window sends a whole group (say, the largest country)
to one task.  Here a rank is computed from its definition instead:

    rank(v) = 1 + number of rows of the group with a value strictly above v

1. Collapse rows to a histogram of distinct (group, value) with counts.  This
   is a partial-then-final aggregation, so a value shared by a third of all
   rows becomes one histogram row before anything is shuffled.
2. Cut the value axis into buckets at approximate quantiles of the histogram
   (a fixed list of boundaries, taken once and used as literals so every
   branch of the plan sees the same ones).  Equal values always share a
   bucket, so the result stays exact; only the task sizes depend on the
   quantiles.
3. Per (group, bucket): the rows in all higher buckets, by a window over the
   small bucket-size table; per histogram row: the rows above it inside its
   own bucket, by a window over one bucket of one group.
4. Join the ranks back on (group, value) with a salted join, so a hot value is
   spread over many tasks.

The quantiles are a separate job, so by default the input is first written as
a reliable checkpoint: the (usually expensive) plan that produced it runs
once, not once for the quantiles and again for the ranks.

NULL values rank after every non-NULL value of their group and tie together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join
from encore.sources.checkpoints import cut_lineage

DEFAULT_BUCKETS = 64


def quantile_bounds(df: DataFrame, column: str, buckets: int, rel_error: float = 0.001) -> list[float]:
    """Sorted distinct approximate quantile boundaries of a numeric column."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    values = (df.where(F.col(column).isNotNull())
              .select(F.col(column).cast("double").alias("_q"))
              .approxQuantile("_q", probs, rel_error))
    return sorted(set(values))


def bucket_of(column: str | Column, bounds: Sequence[float]) -> Column:
    """Index of the bucket holding the value: the number of bounds not above it.

    A balanced tree of comparisons (depth log2 of the bound count) that stays
    inside generated code.  NULL goes to bucket -1.
    """
    v = (F.col(column) if isinstance(column, str) else column).cast("double")

    def tree(lo: int, hi: int) -> Column:
        # bucket index in [lo, hi]; bounds[lo..hi-1] separate them
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(v < F.lit(bounds[mid - 1]), tree(lo, mid - 1)).otherwise(tree(mid, hi))

    return F.when(v.isNull(), F.lit(-1)).otherwise(tree(0, len(bounds)))


def rank_desc(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank",
              buckets: int = DEFAULT_BUCKETS, spread: Sequence[str] | None = None,
              materialize: bool = True) -> DataFrame:
    """``df`` plus ``out``: RANK() OVER (PARTITION BY by ORDER BY value DESC NULLS LAST), as bigint."""
    by = list(by)
    if materialize:
        df = cut_lineage(df)
    keys = [*by, value]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bounds = quantile_bounds(hist, value, buckets)
    hist = hist.withColumn("_b", bucket_of(value, bounds))

    sizes = hist.groupBy(*by, "_b").agg(F.sum("_n").alias("_nb"))
    higher = Window.partitionBy(*by).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*by, "_b", F.coalesce(F.sum("_nb").over(higher), F.lit(0)).alias("_above"))

    before = (Window.partitionBy(*by, "_b").orderBy(F.col(value).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.withColumn("_within", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    ranked = lookup_join(hist, sizes, [*by, "_b"], null_safe=True, max_rows=None, salts=1)
    ranks = ranked.select(*keys, (F.lit(1) + F.col("_above") + F.col("_within")).cast("long").alias(out))
    return lookup_join(df, ranks, keys, null_safe=True, max_rows=None, spread=spread)
