"""Catalogue reports: best sellers, genre shares, dead stock and cross-sell pairs.

Sales are first reduced to one row per track (:func:`~encore.plans.common.track_sales`)
and only then joined to album, artist and genre.  The one track that sits on
a tenth of all lines is thus combined map-side and never skews a join.  Only
the basket reports need the genre of every line; they use a size-checked
broadcast of the track lookup, or a salted join when it is too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import sqltext as Q
from encore.functions.measures import amount, money, month_label, pct, rounded_ratio
from encore.operators.joins import lookup_join
from encore.operators.pairs import basket_sets, pair_counts, set_counts, top_pairs, weighted_pair_counts
from encore.operators.ranking import rank_desc
from encore.plans.base import report
from encore.plans.common import one, track_sales, tracks_with_artist, tracks_with_genre
from encore.sources.checkpoints import cut_lineage
from encore.sources.store import Store

NON_MUSIC = ("Video Episodes", "Audio Drama")

# SQL building blocks: line revenue per track joined to its album's artist / its genre.
_ARTIST_SALES = f"""{Q.LINES},
s AS (SELECT l.track_id, count(*) AS lines, sum(l.quantity) AS units, sum(l.unit_price * l.quantity) AS revenue
      FROM ln l GROUP BY l.track_id),
ta AS (SELECT t.track_id, t.genre_id, al.album_id, al.title, ar.artist_id, ar.name AS artist
       FROM track t JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id)"""
_GENRE_SALES = f"""{Q.LINES},
s AS (SELECT l.track_id, count(*) AS lines, sum(l.unit_price * l.quantity) AS revenue FROM ln l GROUP BY l.track_id),
tg AS (SELECT t.track_id, g.name AS genre FROM track t JOIN genre g ON t.genre_id = g.genre_id)"""


def _artist_revenue(store: Store, tracks: DataFrame | None = None) -> DataFrame:
    """Line revenue per artist name over tracks whose album and artist exist."""
    catalog = tracks_with_artist(store) if tracks is None else tracks
    sales = track_sales(store).join(catalog, "track_id")
    return sales.groupBy("artist").agg(money(F.sum("revenue")).alias("revenue"))


@report
def top_artists(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` artist names with the most line revenue."""
    return (_artist_revenue(store)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("artist")).limit(n))


TOP_ARTISTS_SQL = f"""
WITH {_ARTIST_SALES}
SELECT ta.artist, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue FROM s JOIN ta ON s.track_id = ta.track_id
GROUP BY ta.artist ORDER BY revenue DESC NULLS LAST, artist LIMIT 10
"""


def _genre_revenue(store: Store) -> DataFrame:
    sales = track_sales(store).join(tracks_with_genre(store), "track_id")
    return sales.groupBy("genre").agg(money(F.sum("revenue")).alias("revenue"))


@report
def genre_revenue_share(store: Store) -> DataFrame:
    """Line revenue per genre name and its share of all genre revenue, largest share first."""
    per_genre = _genre_revenue(store)
    # One row per genre name: the grand total is a window over a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_genre.withColumn("percentage", pct("revenue", total))
            .orderBy(F.desc_nulls_last("percentage"), F.asc_nulls_first("genre")))


GENRE_REVENUE_SHARE_SQL = f"""
WITH {_GENRE_SALES},
r AS (SELECT tg.genre, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue FROM s JOIN tg ON s.track_id = tg.track_id
      GROUP BY tg.genre)
SELECT genre, revenue, {Q.pct('revenue', 'sum(revenue) OVER ()')} AS percentage
FROM r ORDER BY percentage DESC NULLS LAST, genre
"""


@report
def artist_efficiency(store: Store, min_tracks: int = 5, n: int = 10) -> DataFrame:
    """Artists (by id) with the highest mean line revenue per sold track, among those with ``min_tracks`` sold."""
    sales = track_sales(store).join(tracks_with_artist(store), "track_id")
    per = sales.groupBy("artist_id", "artist").agg(
        F.count(one()).alias("tracks_in_catalog"), money(F.sum("revenue")).alias("total_revenue"))
    return (per.where(F.col("tracks_in_catalog") >= min_tracks)
            .withColumn("avg_revenue_per_track", rounded_ratio("total_revenue", "tracks_in_catalog"))
            .orderBy(F.desc_nulls_last("avg_revenue_per_track"), F.asc_nulls_first("artist"), "artist_id")
            .limit(n)
            .select(F.col("artist").alias("artist_name"), "tracks_in_catalog", "total_revenue", "avg_revenue_per_track"))


ARTIST_EFFICIENCY_SQL = f"""
WITH {_ARTIST_SALES},
a AS (SELECT ta.artist_id, ta.artist, count(*) AS tracks_in_catalog, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS total_revenue
      FROM s JOIN ta ON s.track_id = ta.track_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT artist AS artist_name, tracks_in_catalog, total_revenue,
       {Q.round_ratio('total_revenue', 'tracks_in_catalog')} AS avg_revenue_per_track
FROM a ORDER BY avg_revenue_per_track DESC NULLS LAST, artist_name NULLS FIRST, artist_id LIMIT 10
"""


def _album_titles(store: Store) -> DataFrame:
    tracks = store.track.select("track_id", "album_id")
    return lookup_join(tracks, store.album.select("album_id", "title"), "album_id")


@report
def top_album_by_unique_tracks(store: Store, n: int = 1) -> DataFrame:
    """The ``n`` album titles with the most different tracks sold (shared titles merge)."""
    sold = sold_track_ids(store).join(_album_titles(store), "track_id")
    return (sold.groupBy(F.col("title").alias("album")).agg(F.count(one()).alias("tracks_purchased"))
            .orderBy(F.desc("tracks_purchased"), F.asc_nulls_first("album")).limit(n))


TOP_ALBUM_BY_UNIQUE_TRACKS_SQL = f"""
WITH {_ARTIST_SALES}
SELECT al.title AS album, count(*) AS tracks_purchased
FROM s JOIN track t ON s.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
GROUP BY al.title ORDER BY tracks_purchased DESC, album NULLS FIRST LIMIT 1
"""


@report
def top_album_by_purchases(store: Store, n: int = 1) -> DataFrame:
    """The ``n`` album titles on the most order lines (quantity ignored)."""
    sold = track_sales(store).select("track_id", "lines").join(_album_titles(store), "track_id")
    return (sold.groupBy(F.col("title").alias("album")).agg(F.sum("lines").alias("total_purchases"))
            .orderBy(F.desc("total_purchases"), F.asc_nulls_first("album")).limit(n))


TOP_ALBUM_BY_PURCHASES_SQL = f"""
WITH {_ARTIST_SALES}
SELECT al.title AS album, sum(s.lines) AS total_purchases
FROM s JOIN track t ON s.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
GROUP BY al.title ORDER BY total_purchases DESC, album NULLS FIRST LIMIT 1
"""


def sold_track_ids(store: Store) -> DataFrame:
    """Distinct track ids named by any order line (the invoice need not exist)."""
    return store.invoice_line.select("track_id").distinct()


@report
def unsold_tracks(store: Store) -> DataFrame:
    """Names of catalogue tracks on no order line; repeated names give repeated rows."""
    return store.track.join(sold_track_ids(store), "track_id", "left_anti").select("name")


UNSOLD_TRACKS_SQL = """
SELECT name FROM track t WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id)
"""


def _with_sold_flag(tracks: DataFrame, store: Store) -> DataFrame:
    sold = sold_track_ids(store).withColumn("sold", F.lit(True))
    return tracks.join(sold, "track_id", "left").withColumn("sold", F.coalesce("sold", F.lit(False)))


@report
def unsold_track_share(store: Store) -> DataFrame:
    """One row: catalogue size, never-sold tracks and their percentage."""
    flagged = _with_sold_flag(store.track.select("track_id"), store)
    counts = flagged.agg(F.count(one()).alias("total_tracks"),
                         F.count(F.when(~F.col("sold"), one())).alias("never_purchased_tracks"))
    return counts.withColumn("pct_never_purchased", pct("never_purchased_tracks", "total_tracks"))


UNSOLD_TRACK_SHARE_SQL = f"""
WITH u AS (SELECT count(*) AS total_tracks,
                  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id))
                    AS never_purchased_tracks FROM track t)
SELECT total_tracks, never_purchased_tracks, {Q.pct('never_purchased_tracks', 'total_tracks')} AS pct_never_purchased FROM u
"""


def invoice_genres(store: Store) -> DataFrame:
    """Distinct (invoice_id, genre name) over lines whose invoice, track and genre exist."""
    lines = store.lines_by_invoice("track_id")
    on_invoice = lines.join(store.invoices(), "invoice_id").select("invoice_id", "track_id")
    with_genre = lookup_join(on_invoice, tracks_with_genre(store).select("track_id", "genre"), "track_id",
                             spread=["invoice_id", "track_id"])
    return with_genre.select("invoice_id", "genre")


@report
def genre_pairs(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` pairs of genre names most often bought on the same invoice."""
    sets = basket_sets(invoice_genres(store), "invoice_id", "genre")
    pairs = pair_counts(sets, "genre_1", "genre_2", "times_bought_together")
    return pairs.orderBy(F.desc("times_bought_together"), "genre_1", "genre_2").limit(n)


_INVOICE_GENRES = f"""{Q.INVOICES}, {Q.LINES},
ig AS (SELECT DISTINCT l.invoice_id, g.name AS genre FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id
       JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id)"""

GENRE_PAIRS_SQL = f"""
WITH {_INVOICE_GENRES}
SELECT a.genre AS genre_1, b.genre AS genre_2, count(*) AS times_bought_together
FROM ig a JOIN ig b ON a.invoice_id = b.invoice_id AND a.genre < b.genre
GROUP BY 1, 2 ORDER BY times_bought_together DESC, genre_1, genre_2 LIMIT 10
"""


@report
def genre_pair_affinity(store: Store) -> DataFrame:
    """Support, confidence and lift of every pair of genres bought on one invoice."""
    # Invoices are counted per distinct genre set first: a set holds at most one entry per genre.
    # Pairs, supports and the invoice total all read these counts, so they are written once.
    counted = cut_lineage(set_counts(basket_sets(invoice_genres(store), "invoice_id", "genre")))
    pairs = weighted_pair_counts(counted, "genre_1", "genre_2", "together")
    support = (counted.select(F.explode("items").alias("genre"), "baskets")
               .groupBy("genre").agg(F.sum("baskets").alias("support")))
    n_baskets = counted.select(F.sum("baskets")).scalar()
    s1 = support.select(F.col("genre").alias("genre_1"), F.col("support").alias("support_1"))
    s2 = support.select(F.col("genre").alias("genre_2"), F.col("support").alias("support_2"))
    joined = pairs.join(s1, "genre_1").join(s2, "genre_2")
    together = F.col("together").cast("double")
    return joined.select(
        "genre_1", "genre_2", "together", "support_1", "support_2",
        (together / F.col("support_1")).alias("confidence_1_2"),
        (together / F.col("support_2")).alias("confidence_2_1"),
        (together * n_baskets / (F.col("support_1").cast("double") * F.col("support_2"))).alias("lift"))


GENRE_PAIR_AFFINITY_SQL = f"""
WITH {_INVOICE_GENRES},
sup AS (SELECT genre, count(*) AS support FROM ig GROUP BY genre),
nb AS (SELECT count(DISTINCT invoice_id) AS n FROM ig),
p AS (SELECT a.genre AS genre_1, b.genre AS genre_2, count(*) AS together
      FROM ig a JOIN ig b ON a.invoice_id = b.invoice_id AND a.genre < b.genre GROUP BY 1, 2)
SELECT p.genre_1, p.genre_2, p.together, s1.support AS support_1, s2.support AS support_2,
       p.together / s1.support AS confidence_1_2, p.together / s2.support AS confidence_2_1,
       CAST(p.together AS DOUBLE) * nb.n / (CAST(s1.support AS DOUBLE) * s2.support) AS lift
FROM p JOIN sup s1 ON p.genre_1 = s1.genre JOIN sup s2 ON p.genre_2 = s2.genre, nb
"""


@report
def artist_lead(store: Store) -> DataFrame:
    """How far the top-earning artist name leads the runner-up, in percent."""
    top2 = top_artists(store, n=2)
    # Two rows at most: ordering them in one task is free.
    ranked = top2.withColumn("_i", F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("artist"))))
    first, second = F.col("_i") == 1, F.col("_i") == 2
    summary = ranked.agg(
        F.count(one()).alias("_n"),
        F.max(F.when(first, F.col("artist"))).alias("artist"), F.max(F.when(second, F.col("artist"))).alias("runner_up"),
        F.max(F.when(first, F.col("revenue"))).alias("_r1"), F.max(F.when(second, F.col("revenue"))).alias("_r2"))
    return summary.where(F.col("_n") == 2).select(
        "artist", "runner_up", pct(F.col("_r1") - F.col("_r2"), F.col("_r2")).alias("pct_lead"))


ARTIST_LEAD_SQL = f"""
WITH {_ARTIST_SALES},
r AS (SELECT ta.artist, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue FROM s JOIN ta ON s.track_id = ta.track_id
      GROUP BY ta.artist ORDER BY revenue DESC NULLS LAST, artist LIMIT 2),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, artist) AS i FROM r)
SELECT a.artist, b.artist AS runner_up, {Q.pct('a.revenue - b.revenue', 'b.revenue')} AS pct_lead
FROM k a JOIN k b ON a.i = 1 AND b.i = 2
"""


@report
def top_artists_excluding(store: Store, genres: Sequence[str] = NON_MUSIC, n: int = 10) -> DataFrame:
    """Top ``n`` artist names by line revenue, leaving out tracks of the named genres."""
    excluded = store.genre.where(F.col("name").isin(list(genres))).select("genre_id")
    tracks = store.track.select("track_id", "album_id", "genre_id").join(excluded, "genre_id", "left_anti")
    album = store.album.select("album_id", "artist_id")
    artist = store.artist.select("artist_id", F.col("name").alias("artist"))
    catalog = lookup_join(lookup_join(tracks.select("track_id", "album_id"), album, "album_id"), artist, "artist_id")
    return (_artist_revenue(store, catalog)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("artist")).limit(n))


TOP_ARTISTS_EXCLUDING_SQL = f"""
WITH {_ARTIST_SALES}
SELECT ta.artist, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue FROM s JOIN ta ON s.track_id = ta.track_id
WHERE ta.genre_id IS NULL OR ta.genre_id NOT IN (SELECT genre_id FROM genre WHERE name IN ('Video Episodes', 'Audio Drama'))
GROUP BY ta.artist ORDER BY revenue DESC NULLS LAST, artist LIMIT 10
"""


@report
def top_artists_by_genre(store: Store, n: int = 3) -> DataFrame:
    """Within each genre name, the artist names ranked ``n`` or better by line revenue, ties kept."""
    catalog = tracks_with_artist(store, "genre_id")
    genre = store.genre.select("genre_id", F.col("name").alias("genre"))
    catalog = lookup_join(catalog, genre, "genre_id")
    sales = track_sales(store).join(catalog, "track_id")
    per = sales.groupBy("genre", "artist").agg(money(F.sum("revenue")).alias("revenue"))
    ranked = rank_desc(per, "revenue", by=["genre"], out="rank")
    return ranked.where(F.col("rank") <= n).select("genre", "artist", "revenue", "rank").orderBy("genre", "rank", "artist")


TOP_ARTISTS_BY_GENRE_SQL = f"""
WITH {_ARTIST_SALES},
r AS (SELECT g.name AS genre, ta.artist, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue
      FROM s JOIN ta ON s.track_id = ta.track_id JOIN genre g ON ta.genre_id = g.genre_id GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (PARTITION BY genre ORDER BY revenue DESC NULLS LAST) AS rank FROM r)
SELECT genre, artist, revenue, rank FROM k WHERE rank <= 3
"""


@report
def top_tracks(store: Store, n: int = 20) -> DataFrame:
    """The ``n`` best-selling tracks by units, with lines and line revenue."""
    sales = track_sales(store).join(store.track.select("track_id", "name"), "track_id")
    return (sales.select("track_id", "name", F.col("units").cast("long").alias("units"), "lines",
                         money("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_last("units"), "track_id").limit(n))


TOP_TRACKS_SQL = f"""
WITH {_ARTIST_SALES}
SELECT s.track_id, t.name, CAST(s.units AS BIGINT) AS units, s.lines, CAST(s.revenue AS DECIMAL(20,2)) AS revenue
FROM s JOIN track t ON s.track_id = t.track_id ORDER BY units DESC NULLS LAST, track_id LIMIT 20
"""


@report
def top_albums_by_revenue(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` albums (by id) with the most line revenue, with title and artist name."""
    tracks = lookup_join(store.track.select("track_id", "album_id"), store.album, "album_id")
    artist = store.artist.select("artist_id", F.col("name").alias("artist"))
    tracks = lookup_join(tracks, artist, "artist_id", how="left")
    sales = track_sales(store).join(tracks, "track_id")
    per = sales.groupBy("album_id", "title", "artist").agg(money(F.sum("revenue")).alias("revenue"))
    return per.orderBy(F.desc_nulls_last("revenue"), "album_id").limit(n)


TOP_ALBUMS_BY_REVENUE_SQL = f"""
WITH {_ARTIST_SALES}
SELECT al.album_id, al.title, ar.name AS artist, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue
FROM s JOIN track t ON s.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
LEFT JOIN artist ar ON al.artist_id = ar.artist_id
GROUP BY 1, 2, 3 ORDER BY revenue DESC NULLS LAST, album_id LIMIT 10
"""


@report
def unsold_by_artist(store: Store) -> DataFrame:
    """Per artist id: catalogue tracks, never-sold tracks and the unsold share."""
    flagged = _with_sold_flag(tracks_with_artist(store).select("track_id", "artist_id", "artist"), store)
    per = flagged.groupBy("artist_id", "artist").agg(
        F.count(one()).alias("tracks"), F.count(F.when(~F.col("sold"), one())).alias("unsold_tracks"))
    return per.select("artist_id", F.col("artist").alias("artist_name"), "tracks", "unsold_tracks",
                      pct("unsold_tracks", "tracks").alias("pct_unsold"))


UNSOLD_BY_ARTIST_SQL = f"""
WITH {_ARTIST_SALES},
f AS (SELECT ta.*, EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = ta.track_id) AS sold FROM ta)
SELECT artist_id, artist AS artist_name, count(*) AS tracks, count(*) FILTER (WHERE NOT sold) AS unsold_tracks,
       {Q.pct('count(*) FILTER (WHERE NOT sold)', 'count(*)')} AS pct_unsold
FROM f GROUP BY 1, 2
"""


@report
def genre_catalog_coverage(store: Store) -> DataFrame:
    """Per genre name: catalogue tracks, tracks sold at least once and the sold share."""
    flagged = _with_sold_flag(tracks_with_genre(store).select("track_id", "genre"), store)
    per = flagged.groupBy("genre").agg(F.count(one()).alias("tracks"), F.count(F.when(F.col("sold"), one())).alias("sold_tracks"))
    return per.withColumn("pct_sold", pct("sold_tracks", "tracks"))


GENRE_CATALOG_COVERAGE_SQL = f"""
WITH {_GENRE_SALES},
f AS (SELECT tg.*, EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = tg.track_id) AS sold FROM tg)
SELECT genre, count(*) AS tracks, count(*) FILTER (WHERE sold) AS sold_tracks,
       {Q.pct('count(*) FILTER (WHERE sold)', 'count(*)')} AS pct_sold
FROM f GROUP BY genre
"""


@report
def track_pairs(store: Store, n: int = 100) -> DataFrame:
    """The ``n`` pairs of tracks most often bought on the same invoice."""
    # Copies of lines and invoices make no difference to what is in a basket.
    return top_pairs(store.basket_lines(), "invoice_id", "track_id", n, "track_1", "track_2", "together")


TRACK_PAIRS_SQL = f"""
WITH {Q.INVOICES}, {Q.LINES},
it AS (SELECT DISTINCT l.invoice_id, l.track_id FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id)
SELECT a.track_id AS track_1, b.track_id AS track_2, count(*) AS together
FROM it a JOIN it b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
GROUP BY 1, 2 ORDER BY together DESC, track_1, track_2 LIMIT 100
"""


@report
def genre_monthly_revenue(store: Store) -> DataFrame:
    """Line revenue and distinct lines per genre name and month of sale."""
    lines = store.lines_by_invoice("track_id", "unit_price", "quantity")
    dated = lines.join(store.invoices("invoice_date"), "invoice_id")
    # One row per (month, track) before the genre lookup: a best-selling track is combined map-side.
    per_track = dated.groupBy(month_label().alias("date_month"), "track_id").agg(
        F.count(one()).alias("lines"), F.sum(amount()).alias("revenue"))
    with_genre = per_track.join(tracks_with_genre(store).select("track_id", "genre"), "track_id")
    return (with_genre.groupBy("genre", "date_month")
            .agg(F.sum("lines").alias("lines"), money(F.sum("revenue")).alias("revenue"))
            .orderBy("genre", "date_month"))


GENRE_MONTHLY_REVENUE_SQL = f"""
WITH {Q.INVOICES}, {Q.LINES}
SELECT g.name AS genre, strftime(i.invoice_date, '%Y-%m') AS date_month, count(*) AS lines,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
GROUP BY 1, 2
"""


@report
def media_type_mix(store: Store) -> DataFrame:
    """Catalogue tracks, tracks sold, distinct lines, units and line revenue per media format, with its name where it has one."""
    sales = track_sales(store)
    tracks = store.track.select("track_id", "media_type_id").join(sales, "track_id", "left")
    mix = tracks.groupBy(F.col("media_type_id").cast("bigint").alias("media_type_id")).agg(
        F.count(one()).alias("tracks"), F.count("lines").alias("sold_tracks"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        money(F.sum("revenue")).alias("revenue"))
    names = store.media_type.withColumnRenamed("name", "media_type")
    return lookup_join(mix, names, "media_type_id", "left").select(
        "media_type_id", "media_type", "tracks", "sold_tracks", "lines", "units", "revenue").orderBy(F.asc_nulls_first("media_type_id"))


MEDIA_TYPE_MIX_SQL = f"""
WITH {_ARTIST_SALES}
SELECT CAST(t.media_type_id AS BIGINT) AS media_type_id, m.name AS media_type, count(*) AS tracks, count(s.lines) AS sold_tracks, coalesce(sum(s.lines), 0) AS lines,
       CAST(coalesce(sum(s.units), 0) AS BIGINT) AS units, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue
FROM track t LEFT JOIN s ON t.track_id = s.track_id LEFT JOIN media_type m ON t.media_type_id = m.media_type_id GROUP BY 1, 2 ORDER BY 1 NULLS FIRST
"""
