"""Customer reports: lifetime spend, segments, rankings, loyalty and churn signals.

Everything starts from :func:`~encore.plans.common.buyer_spend`, one row per
buyer with at least one invoice, so no report groups raw invoices by buyer
more than once, and a buyer with a huge share of all invoices is reduced to
one row by partial aggregation before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import sqltext as Q
from encore.functions.measures import full_name, money, pct
from encore.operators.joins import lookup_join
from encore.operators.ranking import rank_desc
from encore.operators.running import running_total
from encore.operators.series import max_consecutive_gap
from encore.plans.base import report
from encore.plans.common import one, buyer_spend
from encore.sources.checkpoints import cut_lineage
from encore.sources.store import Store

MICROS_PER_DAY = 86_400_000_000


@report
def spending_stats(store: Store) -> DataFrame:
    """One row: min, max and mean lifetime spend, and the mean minus and plus one population deviation."""
    spend = buyer_spend(store).where(F.col("spend").isNotNull())
    mean = F.sum("spend").cast("double") / F.count("spend")
    std = F.stddev_pop(F.col("spend").cast("double"))
    return spend.agg(
        F.min("spend").alias("min_spending"), F.max("spend").alias("max_spending"),
        mean.alias("avg_spending"),
        F.round(mean - std, 2).alias("one_std_below"), F.round(mean + std, 2).alias("one_std_above"))


SPENDING_STATS_SQL = f"""
WITH {Q.SPEND}
SELECT CAST(min(spend) AS DECIMAL(20,2)) AS min_spending, CAST(max(spend) AS DECIMAL(20,2)) AS max_spending,
       CAST(sum(spend) AS DOUBLE) / count(spend) AS avg_spending,
       round(CAST(sum(spend) AS DOUBLE) / count(spend) - stddev_pop(CAST(spend AS DOUBLE)), 2) AS one_std_below,
       round(CAST(sum(spend) AS DOUBLE) / count(spend) + stddev_pop(CAST(spend AS DOUBLE)), 2) AS one_std_above
FROM spend WHERE spend IS NOT NULL
"""


def segment_of(spend, medium, high):
    """High above ``high``, Medium from ``medium`` up, else Low (NULL spend is Low)."""
    return (F.when(spend > F.lit(high), "High")
            .when(spend >= F.lit(medium), "Medium")
            .otherwise("Low"))


@report
def customer_segments(store: Store, medium: float | str = "39.00", high: float | str = "45.00") -> DataFrame:
    """Each buying customer labelled High, Medium or Low by lifetime spend, highest first."""
    medium, high = _money_lit(medium), _money_lit(high)
    spend = buyer_spend(store)
    return (spend.select(F.col("customer_name"), F.col("spend").alias("total_spending"),
                         segment_of(F.col("spend"), medium, high).alias("segment"))
            .orderBy(F.desc_nulls_last("total_spending")))


def _money_lit(value):
    return F.lit(str(value)).cast("decimal(20,2)")


CUSTOMER_SEGMENTS_SQL = f"""
WITH {Q.SPEND}
SELECT first_name || ' ' || last_name AS customer_name, CAST(spend AS DECIMAL(20,2)) AS total_spending,
       CASE WHEN spend > 45.00 THEN 'High' WHEN spend >= 39.00 THEN 'Medium' ELSE 'Low' END AS segment
FROM spend ORDER BY total_spending DESC NULLS LAST
"""


@report
def customer_rank_by_country(store: Store) -> DataFrame:
    """Buying customers ranked by lifetime spend within their country, gaps after ties."""
    spend = buyer_spend(store, "country").select("customer_id", "customer_name", "country", "spend")
    ranked = rank_desc(spend, "spend", by=["country"], out="rank_by_country", spread=["customer_id"])
    return (ranked.select("customer_name", "country", F.col("spend").alias("total_spending"), "rank_by_country")
            .orderBy(F.asc_nulls_first("country"), "rank_by_country"))


CUSTOMER_RANK_BY_COUNTRY_SQL = f"""
WITH {Q.SPEND}
SELECT first_name || ' ' || last_name AS customer_name, country, CAST(spend AS DECIMAL(20,2)) AS total_spending,
       rank() OVER (PARTITION BY country ORDER BY spend DESC NULLS LAST) AS rank_by_country
FROM spend ORDER BY country NULLS FIRST, rank_by_country
"""


@report
def customer_loyalty(store: Store) -> DataFrame:
    """Buying customers ranked store-wide twice: by number of purchases and by lifetime spend."""
    spend = buyer_spend(store).select("customer_id", "customer_name", "nb_purchases", "spend")
    ranked = rank_desc(spend, "nb_purchases", out="nb_purchases_rank", spread=["customer_id"])
    ranked = rank_desc(ranked, "spend", out="total_spent_rank", spread=["customer_id"])
    return (ranked.select("customer_name", "nb_purchases", "nb_purchases_rank",
                          F.col("spend").alias("total_spent"), "total_spent_rank")
            .orderBy("nb_purchases_rank"))


CUSTOMER_LOYALTY_SQL = f"""
WITH {Q.SPEND}
SELECT first_name || ' ' || last_name AS customer_name, nb_purchases,
       rank() OVER (ORDER BY nb_purchases DESC) AS nb_purchases_rank,
       CAST(spend AS DECIMAL(20,2)) AS total_spent,
       rank() OVER (ORDER BY spend DESC NULLS LAST) AS total_spent_rank
FROM spend ORDER BY nb_purchases_rank
"""


@report
def single_purchase_customers(store: Store) -> DataFrame:
    """Churn risk: buyers with exactly one distinct invoice."""
    spend = buyer_spend(store)
    return spend.where(F.col("nb_purchases") == 1).select("customer_name", F.col("nb_purchases").alias("nb_orders"))


SINGLE_PURCHASE_CUSTOMERS_SQL = f"""
WITH {Q.SPEND}
SELECT first_name || ' ' || last_name AS customer_name, nb_purchases AS nb_orders FROM spend WHERE nb_purchases = 1
"""


def buyer_genres(store: Store) -> DataFrame:
    """Distinct (customer_id, genre_id) bought, over lines whose invoice, buyer and track exist."""
    lines = store.lines_by_invoice("track_id")
    invoices = store.invoices("customer_id").where(F.col("customer_id").isNotNull())
    sold = store.matched(lines, invoices, "invoice_id").select("customer_id", "track_id")
    tracks = store.track.select("track_id", "genre_id").where(F.col("genre_id").isNotNull())
    with_genre = lookup_join(sold, tracks, "track_id").select("customer_id", "genre_id")
    pairs = store.matched(with_genre, store.buyer.select("customer_id").distinct(), "customer_id").distinct()
    return store.matched(pairs, store.buyer.select("customer_id", "first_name", "last_name"), "customer_id")


@report
def customer_genre_diversity(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` customer names whose purchases span the most genres (namesakes add up)."""
    pairs = buyer_genres(store)
    return (pairs.groupBy(full_name().alias("name")).agg(F.count(one()).alias("nb_genres"))
            .orderBy(F.desc("nb_genres"), F.asc_nulls_first("name")).limit(n))


CUSTOMER_GENRE_DIVERSITY_SQL = f"""
WITH {Q.INVOICES}, {Q.LINES},
p AS (SELECT DISTINCT b.customer_id, b.first_name, b.last_name, t.genre_id
      FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id JOIN buyer b ON i.customer_id = b.customer_id
      JOIN track t ON l.track_id = t.track_id WHERE t.genre_id IS NOT NULL)
SELECT first_name || ' ' || last_name AS name, count(*) AS nb_genres FROM p
GROUP BY 1 ORDER BY nb_genres DESC, name ASC NULLS FIRST LIMIT 10
"""


@report
def high_spender_mix(store: Store, high: float | str = "45.00") -> DataFrame:
    """Per country: revenue from buyers spending above ``high`` and their share of the country's buyers."""
    high = _money_lit(high)
    spend = buyer_spend(store, "country")
    is_high = F.col("spend") > high
    return (spend.groupBy("country").agg(
        money(F.coalesce(F.sum(F.when(is_high, F.col("spend"))), F.lit(0))).alias("high_revenue"),
        F.count(F.when(is_high, one())).alias("_high"), F.count(one()).alias("_all"))
        .select("country", "high_revenue", pct("_high", "_all").alias("pct_high_customers"))
        .orderBy(F.desc("high_revenue"), F.asc_nulls_first("country")))


HIGH_SPENDER_MIX_SQL = f"""
WITH {Q.SPEND}
SELECT country, CAST(coalesce(sum(spend) FILTER (WHERE spend > 45.00), 0) AS DECIMAL(20,2)) AS high_revenue,
       {Q.pct('count(*) FILTER (WHERE spend > 45.00)', 'count(*)')} AS pct_high_customers
FROM spend GROUP BY country ORDER BY high_revenue DESC, country NULLS FIRST
"""


@report
def purchase_frequency(store: Store) -> DataFrame:
    """How many buyers made each number of purchases."""
    spend = buyer_spend(store)
    return spend.groupBy("nb_purchases").agg(F.count(one()).alias("customers")).orderBy("nb_purchases")


PURCHASE_FREQUENCY_SQL = f"""
WITH {Q.SPEND}
SELECT nb_purchases, count(*) AS customers FROM spend GROUP BY 1 ORDER BY 1
"""


def segment_counts(segments: DataFrame) -> DataFrame:
    """Exactly three rows, High, Medium, Low: customers per segment and their one-decimal share."""
    labels = ("High", "Medium", "Low")
    counts = segments.agg(*[F.count(F.when(F.col("segment") == s, one())).alias(s) for s in labels],
                          F.count(one()).alias("_all"))
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("segment"), F.col(s).alias("customers"))
                               for i, s in enumerate(labels)])).alias("r")
    return (counts.select(rows, "_all")
            .select("r.i", "r.segment", "r.customers", pct("r.customers", "_all", scale=1).alias("percentage"))
            .orderBy("i").drop("i"))


@report
def segment_distribution(store: Store, medium: float | str = "39.00", high: float | str = "45.00") -> DataFrame:
    """Count and one-decimal share of buying customers per segment: always High, Medium, Low."""
    return segment_counts(customer_segments(store, medium=medium, high=high))


SEGMENT_DISTRIBUTION_SQL = f"""
WITH {Q.SPEND},
s AS (SELECT CASE WHEN spend > 45.00 THEN 'High' WHEN spend >= 39.00 THEN 'Medium' ELSE 'Low' END AS segment FROM spend),
l AS (SELECT * FROM (VALUES (0, 'High'), (1, 'Medium'), (2, 'Low')) v(i, segment)),
c AS (SELECT l.i, l.segment, count(s.segment) AS customers FROM l LEFT JOIN s ON l.segment = s.segment GROUP BY 1, 2)
SELECT segment, customers, {Q.pct('customers', '(SELECT count(*) FROM s)', scale=1)} AS percentage FROM c ORDER BY i
"""


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def buyer_invoices(store: Store, *columns: str, before: F.Column | None = None) -> DataFrame:
    """Distinct invoices, dated earlier than ``before`` if given, whose customer_id names a buyer.

    Copies of an invoice share its date, so the date is checked in the scan, before copies are dropped.
    """
    inv = store.invoice if before is None else store.invoice.where(F.col("invoice_date") < before)
    inv = inv.select("invoice_id", "customer_id", *columns).dropDuplicates(["invoice_id"]).where(F.col("customer_id").isNotNull())
    return inv.join(store.buyer.select("customer_id"), "customer_id", "left_semi")


@report
def customer_rfm(store: Store, as_of: str | dt.datetime = "2026-01-01 00:00:00") -> DataFrame:
    """Recency (whole days), frequency and monetary value per buying customer as of ``as_of``."""
    cutoff = _ts(as_of)
    inv = buyer_invoices(store, "invoice_date", "total", before=cutoff)
    per = inv.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_invoice_date"), F.count(one()).alias("frequency"),
        money(F.sum("total")).alias("monetary"))
    recency = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_invoice_date"), cutoff) / MICROS_PER_DAY)
    return per.select("customer_id", "last_invoice_date", recency.cast("long").alias("recency_days"),
                      "frequency", "monetary")


CUSTOMER_RFM_SQL = f"""
WITH {Q.INVOICES}
SELECT i.customer_id, max(i.invoice_date) AS last_invoice_date,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(i.invoice_date))) / 86400000000) AS BIGINT)
         AS recency_days,
       count(*) AS frequency, CAST(sum(i.total) AS DECIMAL(20,2)) AS monetary
FROM inv i JOIN buyer b ON i.customer_id = b.customer_id
WHERE i.invoice_date < TIMESTAMP '2026-01-01 00:00:00' GROUP BY i.customer_id
"""


def _month_index(ts: str):
    return F.year(ts) * 12 + F.month(ts) - 1


@report
def cohort_retention(store: Store) -> DataFrame:
    """Monthly cohorts of first-time buyers and the share buying again in each later month."""
    inv = buyer_invoices(store, "invoice_date")
    active = inv.select("customer_id", _month_index("invoice_date").alias("m")).distinct()
    first = F.min("m").over(Window.partitionBy("customer_id"))
    active = active.withColumn("c", first)
    counts = (active.groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
              .agg(F.count(one()).alias("active_customers")))
    sizes = counts.where(F.col("months_since") == 0).select("c", F.col("active_customers").alias("cohort_size"))
    label = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return (counts.join(sizes, "c")
            .select(label.alias("cohort"), F.col("months_since").cast("int"), "cohort_size", "active_customers",
                    pct("active_customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort", "months_since"))


COHORT_RETENTION_SQL = f"""
WITH {Q.INVOICES},
a AS (SELECT DISTINCT i.customer_id, year(i.invoice_date) * 12 + month(i.invoice_date) - 1 AS m
      FROM inv i JOIN buyer b ON i.customer_id = b.customer_id),
f AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS c FROM a),
k AS (SELECT c, m - c AS months_since, count(*) AS active_customers FROM f GROUP BY 1, 2),
s AS (SELECT c, active_customers AS cohort_size FROM k WHERE months_since = 0)
SELECT printf('%04d-%02d', CAST(k.c // 12 AS INT), CAST(k.c % 12 + 1 AS INT)) AS cohort,
       CAST(k.months_since AS INT) AS months_since, s.cohort_size, k.active_customers,
       {Q.pct('k.active_customers', 's.cohort_size')} AS retention_pct
FROM k JOIN s ON k.c = s.c ORDER BY cohort, months_since
"""


@report
def lapsed_customers(store: Store, as_of: str = "2025-07-01 00:00:00",
                     quiet_from: str = "2025-01-01 00:00:00") -> DataFrame:
    """Buyers with purchases before ``as_of`` but none from ``quiet_from`` on."""
    inv = buyer_invoices(store, "invoice_date", "total", before=_ts(as_of))
    per = inv.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_invoice_date"), F.count(one()).alias("nb_purchases"),
        money(F.sum("total")).alias("total_spending"))
    lapsed = per.where(F.col("last_invoice_date") < _ts(quiet_from))
    names = store.buyer.select("customer_id", full_name().alias("customer_name"))
    return lapsed.join(names, "customer_id").select(
        "customer_id", "customer_name", "last_invoice_date", "nb_purchases", "total_spending")


LAPSED_CUSTOMERS_SQL = f"""
WITH {Q.INVOICES},
p AS (SELECT i.customer_id, max(i.invoice_date) AS last_invoice_date, count(*) AS nb_purchases,
             CAST(sum(i.total) AS DECIMAL(20,2)) AS total_spending
      FROM inv i JOIN buyer b ON i.customer_id = b.customer_id
      WHERE i.invoice_date < TIMESTAMP '2025-07-01 00:00:00' GROUP BY i.customer_id)
SELECT p.customer_id, b.first_name || ' ' || b.last_name AS customer_name, p.last_invoice_date, p.nb_purchases,
       p.total_spending
FROM p JOIN buyer b ON p.customer_id = b.customer_id WHERE p.last_invoice_date < TIMESTAMP '2025-01-01 00:00:00'
"""


@report
def purchase_interval_stats(store: Store) -> DataFrame:
    """Per repeat buyer: purchases, mean days between purchases and the longest gap in days."""
    inv = cut_lineage(buyer_invoices(store, "invoice_date"))  # read for the counts, the quantiles and the gaps
    per = inv.groupBy("customer_id").agg(
        F.count(one()).alias("nb_purchases"),
        F.timestamp_diff("MICROSECOND", F.min("invoice_date"), F.max("invoice_date")).alias("_span"))
    repeat = per.where(F.col("nb_purchases") >= 2)
    gaps = max_consecutive_gap(inv.join(repeat.select("customer_id"), "customer_id", "left_semi"),
                               "customer_id", "invoice_date", out="_gap")
    day = float(MICROS_PER_DAY)
    return repeat.join(gaps, "customer_id").select(
        "customer_id", "nb_purchases",
        (F.col("_span") / day / (F.col("nb_purchases") - 1)).alias("avg_days_between"),
        (F.col("_gap") / day).alias("max_gap_days"))


PURCHASE_INTERVAL_STATS_SQL = f"""
WITH {Q.INVOICES},
i AS (SELECT i.customer_id, i.invoice_date FROM inv i JOIN buyer b ON i.customer_id = b.customer_id),
g AS (SELECT customer_id, invoice_date,
             epoch_us(invoice_date) - epoch_us(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)) AS gap
      FROM i)
SELECT customer_id, count(*) AS nb_purchases,
       (epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 86400000000.0 / (count(*) - 1) AS avg_days_between,
       max(gap) / 86400000000.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


@report
def namesake_customers(store: Store) -> DataFrame:
    """Groups of two or more customer ids whose trimmed, lower-cased first and last names agree."""
    names = store.buyer.select(
        "customer_id", F.lower(F.trim("first_name")).alias("first_name"), F.lower(F.trim("last_name")).alias("last_name"))
    names = names.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    groups = names.groupBy("first_name", "last_name").agg(
        F.count(one()).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return groups.where(F.col("customers") >= 2)


NAMESAKE_CUSTOMERS_SQL = """
SELECT lower(trim(first_name)) AS first_name, lower(trim(last_name)) AS last_name, count(*) AS customers,
       list_sort(list(customer_id)) AS customer_ids
FROM buyer WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


@report
def top_customer_share(store: Store) -> DataFrame:
    """Share of header revenue from each tenth of buying customers, biggest spenders first."""
    spend = buyer_spend(store).select("customer_id", money(F.coalesce("spend", F.lit(0))).alias("spend"))
    placed = running_total(spend, "spend", [F.desc("spend"), F.asc("customer_id")], "_upto", "pos")
    n = placed.select(F.count(one())).scalar()
    decile = F.call_function("div", F.col("pos") * 10 + n - 1, n).cast("int")
    per = placed.groupBy(decile.alias("decile")).agg(F.count(one()).alias("customers"),
                                                     money(F.sum("spend")).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    running = F.sum("revenue").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    # At most ten rows: the windows above run over the ten deciles only.
    return per.select("decile", "customers", "revenue", pct(running, total).alias("cumulative_pct")).orderBy("decile")


TOP_CUSTOMER_SHARE_SQL = f"""
WITH {Q.SPEND},
p AS (SELECT customer_id, coalesce(spend, 0) AS spend,
             row_number() OVER (ORDER BY coalesce(spend, 0) DESC, customer_id) AS pos, count(*) OVER () AS n FROM spend),
d AS (SELECT CAST((10 * pos + n - 1) // n AS INT) AS decile, count(*) AS customers,
             CAST(sum(spend) AS DECIMAL(20,2)) AS revenue FROM p GROUP BY 1)
SELECT decile, customers, revenue,
       {Q.pct('sum(revenue) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sum(revenue) OVER ()')}
         AS cumulative_pct
FROM d ORDER BY decile
"""


@report
def repeat_rate_by_country(store: Store) -> DataFrame:
    """Per buyer country: buying customers, those who came back at least once, and the repeat share."""
    spend = buyer_spend(store, "country")
    per = spend.groupBy("country").agg(F.count(one()).alias("buyers"),
                                       F.count(F.when(F.col("nb_purchases") >= 2, one())).alias("repeat_buyers"))
    return (per.withColumn("pct_repeat", pct("repeat_buyers", "buyers"))
            .orderBy(F.desc("pct_repeat"), F.asc_nulls_first("country")))


REPEAT_RATE_BY_COUNTRY_SQL = f"""
WITH {Q.SPEND}
SELECT country, count(*) AS buyers, count(*) FILTER (WHERE nb_purchases >= 2) AS repeat_buyers,
       {Q.pct('count(*) FILTER (WHERE nb_purchases >= 2)', 'count(*)')} AS pct_repeat
FROM spend GROUP BY country ORDER BY pct_repeat DESC, country NULLS FIRST
"""
