"""Intermediate relations several reports share.

Each is aggregated as early as possible: per month, per buyer, per invoice or
per track.  Aggregating a fact table on its own key before joining a
dimension turns the join into one row per key, so a buyer or track holding a
large share of all sales cannot overload one task, and Spark's partial
(map-side) aggregation shrinks the data before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.measures import amount, full_name, money, month_label
from encore.operators.joins import lookup_join
from encore.sources.store import Store

def one():
    """The literal 1, for counting rows."""
    return F.lit(1)


def monthly_header(store: Store) -> DataFrame:
    """Header revenue per yyyy-MM month: date_month, invoices, revenue (NULL when all totals are)."""
    return store.shared("monthly_header", lambda: store.invoices("invoice_date", "total").groupBy(
        month_label("invoice_date").alias("date_month")).agg(F.count(one()).alias("invoices"), money(F.sum("total")).alias("revenue")))


def line_totals(store: Store) -> DataFrame:
    """Per invoice id named by a line: distinct lines and their revenue.

    ``revenue`` is NULL when no line has both price and quantity; ``revenue_or_zero``
    treats such lines as adding nothing.  The sums are combined map-side, so an
    invoice with a very large share of all lines reaches the shuffle as one
    partial row per task, and the join to :meth:`Store.invoices` sees one row per invoice.
    """
    lines = store.lines_by_invoice("unit_price", "quantity")
    return lines.groupBy("invoice_id").agg(
        F.count(one()).alias("nb_lines"),
        F.sum(amount()).alias("revenue"),
        F.sum(F.coalesce(amount(), F.lit(0))).alias("revenue_or_zero"))


def buyer_spend(store: Store, *buyer_columns: str) -> DataFrame:
    """One row per buyer id with at least one invoice.

    customer_id, nb_purchases (distinct invoices), spend (sum of totals, NULL if
    all are NULL), nb_totals (non-NULL totals), customer_name, plus
    ``buyer_columns`` from the buyer table.  Invoices with a NULL or unknown
    buyer drop out.
    """
    per = store.shared("customer_spend", lambda: store.invoices("customer_id", "total").where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.count(one()).alias("nb_purchases"), F.sum("total").alias("spend"), F.count("total").alias("nb_totals")))
    cols = ["customer_id", "first_name", "last_name", *[c for c in buyer_columns if c not in ("first_name", "last_name")]]
    buyers = store.buyer.select(*cols)
    joined = per.join(buyers, "customer_id")
    return joined.withColumn("customer_name", full_name()).withColumn("spend", money("spend"))


def track_sales(store: Store) -> DataFrame:
    """Per track id on at least one distinct line: lines, units and line revenue.

    Aggregated from the lines alone (the invoice need not exist), so the one
    track on a tenth of all lines is combined map-side before any shuffle.
    """
    return store.shared("track_sales", lambda: store.lines("track_id", "unit_price", "quantity").groupBy("track_id").agg(
        F.count(one()).alias("lines"), F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue")))


def tracks_with_artist(store: Store, *track_columns: str) -> DataFrame:
    """track_id, album_id, title, artist_id, artist and ``track_columns`` for tracks whose album and artist exist."""
    album = store.album.select("album_id", "title", "artist_id")
    artist = store.artist.select("artist_id", F.col("name").alias("artist"))
    tracks = store.track.select("track_id", "album_id", *track_columns)
    with_album = lookup_join(tracks, album, "album_id")
    return lookup_join(with_album, artist, "artist_id")


def tracks_with_genre(store: Store) -> DataFrame:
    """track_id, genre_id, genre (name) for tracks whose genre exists."""
    genre = store.genre.select("genre_id", F.col("name").alias("genre"))
    return lookup_join(store.track.select("track_id", "genre_id"), genre, "genre_id")
