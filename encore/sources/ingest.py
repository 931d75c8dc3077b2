"""Ingestion: raw tables in, a clean store out.

Each table is read with its declared schema (a missing column or a wrong type
fails the job), repeated deliveries are dropped, order lines whose invoice or
track does not exist are set aside with the reason, and the clean tables are
written as Parquet and registered for SQL.  Output folders are replaced on
every run, so running twice on the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join
from encore.sources.checkpoints import cut_lineage, new_folder
from encore.sources.schemas import TABLES
from encore.sources.store import Store, load_store, read_table


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def quarantine_reason(store: Store, lines: DataFrame) -> DataFrame:
    """``lines`` plus ``reason``: NULL for a good line, else which reference dangles."""
    invoices = (store.invoice.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
                .withColumn("_has_inv", F.lit(True)))
    tracks = store.track.where(F.col("track_id").isNotNull()).select("track_id").withColumn("_has_trk", F.lit(True))
    # Lines spread evenly over invoices, but one track can sit on a large share of them.
    flagged = lookup_join(lines.join(invoices, "invoice_id", "left"), tracks, "track_id", how="left")
    no_inv, no_trk = F.col("_has_inv").isNull(), F.col("_has_trk").isNull()
    reason = (F.when(no_inv & no_trk, "unknown invoice and track")
              .when(no_inv, "unknown invoice").when(no_trk, "unknown track"))
    return flagged.select(*lines.columns, reason.alias("reason"))


def ingest_store(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean the store at ``source`` into ``target``/clean/<table>.parquet and ``target``/quarantine/invoice_line.

    Returns one row per table: table_name, rows_read, rows_distinct,
    rows_quarantined, rows_written.  The clean tables are registered as
    temporary views under their bare names.
    """
    raw = {name: read_table(spark, source, name, validate=True) for name in TABLES}
    store = Store(spark, frames=raw)
    stats = []
    for name in TABLES:
        clean_path = f"{target}/clean/{name}.parquet"
        distinct = raw[name].distinct()
        quarantined = 0
        if name == "invoice_line":
            flagged = cut_lineage(quarantine_reason(store, distinct))  # read for the good and for the bad lines
            q_path = f"{target}/quarantine/{name}"
            flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(q_path)
            flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
            quarantined = _count(spark, q_path)
        else:
            distinct.write.mode("overwrite").parquet(clean_path)
        written = _count(spark, clean_path)
        stats.append((name, raw[name].count(), written + quarantined, quarantined, written))
    clean = load_store(spark, f"{target}/clean")
    for name in TABLES:
        clean.table(name).createOrReplaceTempView(name)
    schema = "table_name string, rows_read bigint, rows_distinct bigint, rows_quarantined bigint, rows_written bigint"
    return spark.createDataFrame(stats, schema)


def store_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the store at ``path`` into a fresh folder under the session's shared checkpoint folder."""
    return ingest_store(spark, path, new_folder(spark, "store-ingest"))


STORE_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n}) d) AS rows_distinct, "
    + ("(SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_line) d WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice) "
       "OR track_id NOT IN (SELECT track_id FROM track)) AS rows_quarantined, "
       "(SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_line) d WHERE invoice_id IN (SELECT invoice_id FROM invoice) "
       "AND track_id IN (SELECT track_id FROM track)) AS rows_written" if n == "invoice_line" else
       f"0 AS rows_quarantined, (SELECT count(*) FROM (SELECT DISTINCT * FROM {n}) d) AS rows_written")
    for n in TABLES)
