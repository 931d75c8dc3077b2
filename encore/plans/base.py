"""Calling convention shared by all reports."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.sources.store import Store, load_store


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report take either a Store or ``(spark, path)`` as its source."""

    @functools.wraps(fn)
    def run(source: Store | SparkSession, path: str | None = None, **params) -> DataFrame:
        if isinstance(source, Store):
            if path is not None:
                raise TypeError("pass either a Store or (spark, path)")
            store = source
        else:
            if path is None:
                raise TypeError("a SparkSession source needs the folder of the store's tables")
            store = load_store(source, path)
        return fn(store, **params)

    return run
