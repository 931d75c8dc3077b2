"""The reporting table: every order line with all that can be looked up for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import sqltext as Q
from encore.functions.measures import amount, full_name, money
from encore.operators.joins import lookup_join
from encore.plans.base import report
from encore.sources.checkpoints import kept_folder, replace_table
from encore.sources.store import Store, load_store

COLUMNS = ["invoice_line_id", "invoice_id", "invoice_date", "customer_id", "customer_country", "billing_country", "support_rep_id",
           "sales_rep", "track_id", "track", "album_id", "album", "artist_id", "artist", "genre", "media_type", "unit_price", "quantity", "revenue"]


@report
def wide_lines(store: Store) -> DataFrame:
    """One row per distinct order line, with its sale, buyer, support employee, track, album, artist, genre and media format.

    No line is dropped: what a NULL or dangling reference leads to is NULL, and the reference itself stays.  Names are
    attached to tracks first, so that lines are joined to few tables.  They meet their sales while they are narrow, and
    the long names of tracks and albums only then, so that those never travel with a line.
    """
    rep = store.employee.select(F.col("employee_id").alias("support_rep_id"), full_name().alias("sales_rep"))
    buyer = store.buyer.select("customer_id", F.col("country").alias("customer_country"), "support_rep_id")
    sales = lookup_join(store.invoices("invoice_date", "customer_id", "billing_country"), buyer, "customer_id", "left")

    tracks = store.track.select("track_id", F.col("name").alias("track"), "album_id", "genre_id", F.col("media_type_id").cast("bigint").alias("media_type_id"))
    for table, key, names in ((store.album, "album_id", {"title": "album"}), (store.artist, "artist_id", {"name": "artist"}),
                              (store.genre, "genre_id", {"name": "genre"}), (store.media_type, "media_type_id", {"name": "media_type"})):
        tracks = lookup_join(tracks, table.withColumnsRenamed(names), key, "left")

    lines = store.lines("invoice_id", "track_id", "unit_price", "quantity")
    # Many lines may share a track or name none that exists.  Lines without a reference are spread over all tasks.
    whole = lookup_join(lookup_join(lines, sales, "invoice_id", "left"), tracks, "track_id", "left")
    whole = lookup_join(whole, rep, "support_rep_id", "left")
    return whole.withColumn("revenue", money(amount())).select(*COLUMNS)


def sales_mart(spark: SparkSession, path: str) -> DataFrame:
    """Write the reporting table of the store at ``path`` in place of the earlier one, and read it."""
    return replace_table(wide_lines(load_store(spark, path)), kept_folder(spark, "sales-mart", path))


SALES_MART_SQL = f"""
WITH {Q.INVOICES}, {Q.LINES}
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, i.customer_id, b.country AS customer_country, i.billing_country, b.support_rep_id,
       e.first_name || ' ' || e.last_name AS sales_rep, l.track_id, t.name AS track, t.album_id, al.title AS album, al.artist_id,
       ar.name AS artist, g.name AS genre, m.name AS media_type, l.unit_price, l.quantity,
       CAST(l.unit_price * l.quantity AS DECIMAL(20,2)) AS revenue
FROM ln l LEFT JOIN inv i ON l.invoice_id = i.invoice_id LEFT JOIN buyer b ON i.customer_id = b.customer_id
LEFT JOIN employee e ON b.support_rep_id = e.employee_id LEFT JOIN track t ON l.track_id = t.track_id
LEFT JOIN album al ON t.album_id = al.album_id LEFT JOIN artist ar ON al.artist_id = ar.artist_id
LEFT JOIN genre g ON t.genre_id = g.genre_id LEFT JOIN media_type m ON t.media_type_id = m.media_type_id
"""
