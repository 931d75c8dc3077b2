"""Making the store's tables reachable from SQL by their bare names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.plans.base import report
from encore.sources.schemas import TABLES
from encore.sources.store import Store


def register_views(store: Store) -> list[str]:
    """Register every table as a session temporary view under its own name."""
    for name in TABLES:
        store.table(name).createOrReplaceTempView(name)
    return list(TABLES)


@report
def store_sql_views(store: Store) -> DataFrame:
    """Register the eight tables and count each one's stored rows through SQL."""
    register_views(store)
    spark = store.spark
    counts = [spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}") for name in TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.col("row_count").cast("long"))


STORE_SQL_VIEWS_SQL = "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLES)
