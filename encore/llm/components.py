"""Connected components of links between ids, kept distributed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.checkpoints import cut_lineage


def _forest(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over batches of links: each id is linked with the smallest one it can reach."""
    for frame in frames:
        parent: dict[int, int] = {}

        def root(x: int, parent: dict[int, int] = parent) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(frame["a"].tolist(), frame["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        ids = np.fromiter(parent, np.int64, len(parent))
        roots = np.fromiter(map(root, ids.tolist()), np.int64, len(ids))
        yield pd.DataFrame({"a": ids, "b": roots})[ids != roots]


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Union-find within each part leaves stars.  Then every round links an id's larger neighbours, and
    after that its smaller ones, with the smallest of them, until each id has one link, to its
    component's smallest id.  Rounds grow with the logarithm of the longest chain.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    stars = cut_lineage(links.mapInPandas(_forest, "a bigint, b bigint").distinct())
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after = cut_lineage(small.where("a <> b").distinct())
        same = after.count() == stars.count() and not after.exceptAll(stars).head(1)
        stars = after
        if same:
            break
    found = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.union(found.select("component", "component").distinct())
