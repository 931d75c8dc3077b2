"""Revenue reports: trends over time and the geography of sales.

*Header revenue* sums the invoice ``total`` (what was charged); *line revenue*
sums ``unit_price * quantity`` over order lines (what was sold).  The two
differ on some invoices, and each report states which one it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import sqltext as Q
from encore.functions.measures import (
    amount, mean_rounded, money, month_label, month_name, pct, rounded_ratio, year_label,
)
from encore.plans.base import report
from encore.plans.common import one, buyer_spend, line_totals, monthly_header
from encore.sources.store import Store


def _by_month():
    """Months are few (one row each), so a window over all of them is small."""
    return Window.orderBy("date_month")


@report
def monthly_revenue(store: Store) -> DataFrame:
    """Line revenue per calendar month, oldest first; months without lines are absent."""
    per_invoice = line_totals(store).select("invoice_id", "revenue")
    invoices = store.invoices("invoice_date")
    joined = store.matched(per_invoice, invoices, "invoice_id")
    return (joined.groupBy(month_label().alias("date_month"))
            .agg(money(F.sum("revenue")).alias("revenue"))
            .orderBy("date_month"))


MONTHLY_REVENUE_SQL = f"""
WITH {Q.INVOICES}, {Q.LINES}
SELECT strftime(i.invoice_date, '%Y-%m') AS date_month,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM ln l JOIN inv i ON l.invoice_id = i.invoice_id
GROUP BY 1 ORDER BY 1
"""


@report
def cumulative_revenue(store: Store) -> DataFrame:
    """Header revenue per month and its running total across all months, oldest first."""
    monthly = monthly_header(store)
    running = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select("date_month", "revenue",
                           money(F.sum("revenue").over(running)).alias("cumulative_revenue"))
            .orderBy("date_month"))


CUMULATIVE_REVENUE_SQL = f"""
WITH {Q.MONTHLY}
SELECT date_month, revenue,
       CAST(sum(revenue) OVER (ORDER BY date_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2))
         AS cumulative_revenue
FROM monthly ORDER BY date_month
"""


@report
def month_over_month(store: Store) -> DataFrame:
    """Change in header revenue from the previous month that had sales, absolute and in percent."""
    monthly = monthly_header(store).withColumn("prev_month_revenue", F.lag("revenue").over(_by_month()))
    diff = money(F.col("revenue") - F.col("prev_month_revenue"))
    return (monthly.select("date_month", "revenue", "prev_month_revenue", diff.alias("abs_change"))
            .withColumn("pct_change", pct("abs_change", "prev_month_revenue"))
            .orderBy("date_month"))


MONTH_OVER_MONTH_SQL = f"""
WITH {Q.MONTHLY},
lagged AS (SELECT date_month, revenue, lag(revenue) OVER (ORDER BY date_month) AS prev_month_revenue FROM monthly)
SELECT date_month, revenue, prev_month_revenue,
       CAST(revenue - prev_month_revenue AS DECIMAL(20,2)) AS abs_change,
       {Q.pct('revenue - prev_month_revenue', 'prev_month_revenue')} AS pct_change
FROM lagged ORDER BY date_month
"""


@report
def best_month_per_year(store: Store) -> DataFrame:
    """The month(s) with the highest header revenue in each year, ties kept."""
    inv = store.invoices("invoice_date", "total")
    monthly = inv.groupBy(month_label().alias("ym"), year_label().alias("date_year"),
                          month_name().alias("date_month")).agg(money(F.sum("total")).alias("revenue"))
    best = F.max("revenue").over(Window.partitionBy("date_year"))
    return (monthly.withColumn("best", best)
            .where((F.col("revenue") == F.col("best")) | F.col("best").isNull())
            .orderBy("ym")
            .select("date_year", "date_month", "revenue"))


BEST_MONTH_PER_YEAR_SQL = f"""
WITH {Q.INVOICES},
m AS (SELECT strftime(invoice_date, '%Y-%m') AS ym, strftime(invoice_date, '%Y') AS date_year,
             strftime(invoice_date, '%B') AS date_month, CAST(sum(total) AS DECIMAL(20,2)) AS revenue
      FROM inv GROUP BY 1, 2, 3),
b AS (SELECT *, max(revenue) OVER (PARTITION BY date_year) AS best FROM m)
SELECT date_year, date_month, revenue FROM b
WHERE revenue = best OR best IS NULL ORDER BY ym
"""


@report
def avg_order_by_country(store: Store) -> DataFrame:
    """Mean invoice total per buyer country, two places, highest first."""
    spend = buyer_spend(store, "country")
    return (spend.groupBy("country")
            .agg(F.sum("spend").alias("s"), F.sum("nb_totals").alias("n"))
            .select("country", rounded_ratio("s", "n").alias("avg_order"))
            .orderBy(F.desc_nulls_last("avg_order"), "country"))


AVG_ORDER_BY_COUNTRY_SQL = f"""
WITH {Q.INVOICES}
SELECT b.country, {Q.mean('i.total')} AS avg_order
FROM inv i JOIN buyer b ON i.customer_id = b.customer_id
GROUP BY b.country ORDER BY avg_order DESC NULLS LAST, b.country
"""


@report
def avg_customer_spend_by_country(store: Store) -> DataFrame:
    """Mean lifetime spend of each country's buying customers, two places, highest first."""
    spend = buyer_spend(store, "country")
    return (spend.groupBy("country").agg(mean_rounded("spend").alias("avg_per_customer"))
            .orderBy(F.desc_nulls_last("avg_per_customer"), "country"))


AVG_CUSTOMER_SPEND_BY_COUNTRY_SQL = f"""
WITH {Q.SPEND}
SELECT country, {Q.mean('spend')} AS avg_per_customer
FROM spend GROUP BY country ORDER BY avg_per_customer DESC NULLS LAST, country
"""


@report
def top_cities(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` (city, country) pairs with the most header revenue."""
    spend = buyer_spend(store, "city", "country")
    return (spend.groupBy("city", "country").agg(money(F.sum("spend")).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("city"), F.asc_nulls_first("country"))
            .limit(n))


TOP_CITIES_SQL = f"""
WITH {Q.SPEND}
SELECT city, country, CAST(sum(spend) AS DECIMAL(20,2)) AS revenue
FROM spend GROUP BY city, country
ORDER BY revenue DESC NULLS LAST, city ASC NULLS FIRST, country ASC NULLS FIRST LIMIT 10
"""


@report
def revenue_by_country(store: Store) -> DataFrame:
    """Total header revenue per buyer country, highest first."""
    spend = buyer_spend(store, "country")
    return (spend.groupBy("country").agg(money(F.sum("spend")).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "country"))


REVENUE_BY_COUNTRY_SQL = f"""
WITH {Q.SPEND}
SELECT country, CAST(sum(spend) AS DECIMAL(20,2)) AS revenue
FROM spend GROUP BY country ORDER BY revenue DESC NULLS LAST, country
"""


@report
def yearly_coverage(store: Store) -> DataFrame:
    """Per year: months with sales, header revenue, and the weakest and strongest month."""
    monthly = monthly_header(store).withColumn("date_year", F.substring("date_month", 1, 4))
    return (monthly.groupBy("date_year").agg(
        F.count(one()).alias("active_months"), money(F.sum("revenue")).alias("revenue"),
        F.min("revenue").alias("min_month_revenue"), F.max("revenue").alias("max_month_revenue"))
        .orderBy("date_year"))


YEARLY_COVERAGE_SQL = f"""
WITH {Q.MONTHLY}
SELECT substr(date_month, 1, 4) AS date_year, count(*) AS active_months,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, min(revenue) AS min_month_revenue,
       max(revenue) AS max_month_revenue
FROM monthly GROUP BY 1 ORDER BY 1
"""


@report
def country_monthly_revenue(store: Store) -> DataFrame:
    """Header revenue per buyer country and month, with the change from that country's previous month with sales."""
    inv = store.invoices("customer_id", "invoice_date", "total").where(F.col("customer_id").isNotNull())
    per = inv.groupBy("customer_id", month_label().alias("date_month")).agg(F.sum("total").alias("revenue"))
    joined = per.join(store.buyer.select("customer_id", "country"), "customer_id")
    monthly = joined.groupBy("country", "date_month").agg(money(F.sum("revenue")).alias("revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("country").orderBy("date_month"))
    return (monthly.withColumn("prev_revenue", prev)
            .withColumn("pct_change", pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")))
            .orderBy("country", "date_month"))


COUNTRY_MONTHLY_REVENUE_SQL = f"""
WITH {Q.INVOICES},
m AS (SELECT b.country, strftime(i.invoice_date, '%Y-%m') AS date_month, CAST(sum(i.total) AS DECIMAL(20,2)) AS revenue
      FROM inv i JOIN buyer b ON i.customer_id = b.customer_id GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY country ORDER BY date_month) AS prev_revenue FROM m)
SELECT country, date_month, revenue, prev_revenue, {Q.pct('revenue - prev_revenue', 'prev_revenue')} AS pct_change
FROM l ORDER BY country, date_month
"""


@report
def revenue_rollup(store: Store) -> DataFrame:
    """Header revenue and invoice counts per month, per year and in total."""
    monthly = monthly_header(store).withColumn("date_year", F.substring("date_month", 1, 4))
    months = monthly.select("date_year", "date_month", "invoices", "revenue")
    years = monthly.groupBy("date_year").agg(
        F.lit(None).cast("string").alias("date_month"), F.sum("invoices").alias("invoices"),
        money(F.sum("revenue")).alias("revenue"))
    total = monthly.agg(
        F.lit(None).cast("string").alias("date_year"), F.lit(None).cast("string").alias("date_month"),
        F.coalesce(F.sum("invoices"), F.lit(0)).cast("long").alias("invoices"),
        money(F.sum("revenue")).alias("revenue"))
    return (months.unionByName(years).unionByName(total)
            .orderBy(F.asc_nulls_last("date_year"), F.asc_nulls_last("date_month")))


REVENUE_ROLLUP_SQL = f"""
WITH {Q.MONTHLY}
SELECT substr(date_month, 1, 4) AS date_year, date_month, invoices, revenue FROM monthly
UNION ALL
SELECT substr(date_month, 1, 4), NULL, sum(invoices), CAST(sum(revenue) AS DECIMAL(20,2)) FROM monthly GROUP BY 1
UNION ALL
SELECT NULL, NULL, coalesce(sum(invoices), 0), CAST(sum(revenue) AS DECIMAL(20,2)) FROM monthly
"""


def _month_index(label: str = "date_month"):
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1


@report
def yoy_monthly_growth(store: Store) -> DataFrame:
    """Header revenue per month against the same month one year earlier."""
    monthly = monthly_header(store).select("date_month", "revenue", _month_index().alias("idx"))
    earlier = monthly.select((F.col("idx") + 12).alias("idx"), F.col("revenue").alias("last_year_revenue"))
    return (monthly.join(earlier, "idx", "left")
            .withColumn("yoy_pct", pct(F.col("revenue") - F.col("last_year_revenue"), F.col("last_year_revenue")))
            .select("date_month", "revenue", "last_year_revenue", "yoy_pct")
            .orderBy("date_month"))


YOY_MONTHLY_GROWTH_SQL = f"""
WITH {Q.MONTHLY},
k AS (SELECT *, CAST(substr(date_month, 1, 4) AS INT) * 12 + CAST(substr(date_month, 6, 2) AS INT) - 1 AS idx FROM monthly)
SELECT a.date_month, a.revenue, b.revenue AS last_year_revenue,
       {Q.pct('a.revenue - b.revenue', 'b.revenue')} AS yoy_pct
FROM k a LEFT JOIN k b ON b.idx + 12 = a.idx ORDER BY a.date_month
"""


def filled_months(store: Store) -> DataFrame:
    """Header revenue of every month from the first to the last with sales: date_month, revenue (0.00 where nothing was charged)."""
    monthly = monthly_header(store).select("date_month", "revenue")
    first_of = F.to_date(F.concat(F.col("date_month"), F.lit("-01")))
    span = monthly.agg(F.min(first_of).alias("lo"), F.max(first_of).alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM").alias("date_month"))
    return calendar.join(monthly, "date_month", "left").select(
        "date_month", money(F.coalesce("revenue", F.lit(0))).alias("revenue"))


@report
def rolling_3_month_revenue(store: Store) -> DataFrame:
    """Gap-filled monthly header revenue with a three-month moving total."""
    window = _by_month().rowsBetween(-2, Window.currentRow)
    return filled_months(store).withColumn("rolling_3", money(F.sum("revenue").over(window))).orderBy("date_month")


ROLLING_3_MONTH_REVENUE_SQL = f"""
WITH {Q.MONTHLY},
cal AS (SELECT strftime(d, '%Y-%m') AS date_month
        FROM (SELECT unnest(generate_series(min(strptime(date_month || '-01', '%Y-%m-%d')),
                                           max(strptime(date_month || '-01', '%Y-%m-%d')), INTERVAL 1 MONTH)) AS d
              FROM monthly) s),
f AS (SELECT c.date_month, CAST(coalesce(m.revenue, 0) AS DECIMAL(20,2)) AS revenue
      FROM cal c LEFT JOIN monthly m ON c.date_month = m.date_month)
SELECT date_month, revenue,
       CAST(sum(revenue) OVER (ORDER BY date_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS rolling_3
FROM f ORDER BY date_month
"""


@report
def revenue_seasonality(store: Store) -> DataFrame:
    """Monthly header revenue as trend times season times remainder.

    The trend is the mean of a year around the month, whose first and last months count half.  The season of a calendar
    month is its mean share of the trend, scaled so that the twelve seasons average 1.
    """
    def around(months: int):
        return _by_month().rowsBetween(-months, months)

    # The months before and after by half a year are in the wider sum only, so they count half.
    twice = F.sum("revenue").over(around(6)) + F.sum("revenue").over(around(5))
    trend = F.when(F.count(one()).over(around(6)) == 13, twice.cast("double") / 24)
    months = filled_months(store).withColumn("trend", trend).withColumn("month", F.substring("date_month", 6, 2))
    ratio = F.col("revenue").cast("double") / F.when(F.col("trend") != 0, F.col("trend"))
    seasons = months.groupBy("month").agg(F.avg(ratio).alias("mean"))
    whole = Window.partitionBy(F.lit(1))  # twelve rows
    overall = F.avg("mean").over(whole)
    seasons = seasons.select("month", F.when((F.count("mean").over(whole) == 12) & (overall != 0), F.col("mean") / overall).alias("season"))
    expected = F.col("trend") * F.col("season")
    remainder = F.col("revenue").cast("double") / F.when(expected != 0, expected)
    return months.join(seasons, "month").select("date_month", "revenue", "trend", "season", remainder.alias("remainder")).orderBy("date_month")


REVENUE_SEASONALITY_SQL = f"""
WITH {Q.MONTHLY},
cal AS (SELECT strftime(d, '%Y-%m') AS date_month, row_number() OVER (ORDER BY d) AS i
        FROM (SELECT unnest(generate_series(min(strptime(date_month || '-01', '%Y-%m-%d')),
                                           max(strptime(date_month || '-01', '%Y-%m-%d')), INTERVAL 1 MONTH)) AS d FROM monthly) s),
f AS (SELECT c.i, c.date_month, CAST(coalesce(m.revenue, 0) AS DECIMAL(20,2)) AS revenue FROM cal c LEFT JOIN monthly m ON c.date_month = m.date_month),
t AS (SELECT a.i, a.date_month, a.revenue, CASE WHEN count(*) = 13 THEN
             CAST(sum(CASE WHEN abs(a.i - b.i) = 6 THEN b.revenue ELSE 2 * b.revenue END) AS DOUBLE) / 24 END AS trend
      FROM f a JOIN f b ON b.i BETWEEN a.i - 6 AND a.i + 6 GROUP BY 1, 2, 3),
m AS (SELECT substr(date_month, 6, 2) AS month, avg(CASE WHEN trend <> 0 THEN revenue / trend END) AS mean FROM t GROUP BY 1),
s AS (SELECT month, CASE WHEN (SELECT count(mean) FROM m) = 12 AND (SELECT avg(mean) FROM m) <> 0 THEN mean / (SELECT avg(mean) FROM m) END AS season FROM m)
SELECT t.date_month, t.revenue, t.trend, s.season, CASE WHEN t.trend * s.season <> 0 THEN t.revenue / (t.trend * s.season) END AS remainder
FROM t JOIN s ON substr(t.date_month, 6, 2) = s.month ORDER BY 1
"""


@report
def new_vs_returning_revenue(store: Store) -> DataFrame:
    """Per month: first-time and returning buyers and the header revenue of each group."""
    inv = store.invoices("customer_id", "invoice_date", "total").where(F.col("customer_id").isNotNull())
    per = (inv.groupBy("customer_id", month_label().alias("date_month"))
           .agg(F.sum("total").alias("revenue"))
           .join(store.buyer.select("customer_id"), "customer_id", "left_semi"))
    # One row per (buyer, active month): a buyer's window holds at most one row per month.
    first = F.min("date_month").over(Window.partitionBy("customer_id"))
    flagged = per.withColumn("is_new", F.col("date_month") == first)
    zero = F.lit(0)
    return (flagged.groupBy("date_month").agg(
        F.count(F.when(F.col("is_new"), one())).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), one())).alias("returning_customers"),
        money(F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero)).alias("new_revenue"),
        money(F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero)).alias("returning_revenue"))
        .orderBy("date_month"))


NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH {Q.INVOICES},
p AS (SELECT i.customer_id, strftime(i.invoice_date, '%Y-%m') AS date_month, sum(i.total) AS revenue
      FROM inv i WHERE i.customer_id IN (SELECT customer_id FROM buyer) GROUP BY 1, 2),
f AS (SELECT *, date_month = min(date_month) OVER (PARTITION BY customer_id) AS is_new FROM p)
SELECT date_month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE is_new), 0) AS DECIMAL(20,2)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_new), 0) AS DECIMAL(20,2)) AS returning_revenue
FROM f GROUP BY date_month ORDER BY date_month
"""


@report
def basket_size_distribution(store: Store) -> DataFrame:
    """How many invoices hold each number of distinct lines, and their header revenue."""
    per_invoice = line_totals(store).select("invoice_id", "nb_lines")
    invoices = store.invoices("total")
    sized = store.matched(per_invoice, invoices, "invoice_id", "right").withColumn(
        "nb_lines", F.coalesce("nb_lines", F.lit(0)).cast("long"))
    return (sized.groupBy("nb_lines").agg(F.count(one()).alias("invoices"), money(F.sum("total")).alias("revenue"))
            .orderBy("nb_lines"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {Q.INVOICES}, {Q.LINES},
c AS (SELECT invoice_id, count(*) AS n FROM ln GROUP BY invoice_id)
SELECT coalesce(c.n, 0) AS nb_lines, count(*) AS invoices, CAST(sum(i.total) AS DECIMAL(20,2)) AS revenue
FROM inv i LEFT JOIN c ON i.invoice_id = c.invoice_id GROUP BY 1 ORDER BY 1
"""


@report
def price_point_mix(store: Store) -> DataFrame:
    """Lines, units and line revenue at each charged unit price, NULL price first."""
    lines = store.lines("unit_price", "quantity")
    return (lines.groupBy("unit_price").agg(
        F.count(one()).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money(F.sum(amount())).alias("revenue"))
        .orderBy(F.asc_nulls_first("unit_price")))


PRICE_POINT_MIX_SQL = f"""
WITH {Q.LINES}
SELECT unit_price, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       CAST(sum(unit_price * quantity) AS DECIMAL(20,2)) AS revenue
FROM ln GROUP BY unit_price ORDER BY unit_price ASC NULLS FIRST
"""


def _comparable(c: str):
    return F.lower(F.trim(F.col(c)))


@report
def billing_country_mismatch(store: Store) -> DataFrame:
    """Invoices billed to a country other than the buyer's, per (billing country, buyer country)."""
    inv = store.invoices("customer_id", "billing_country", "total").where(F.col("customer_id").isNotNull())
    per = inv.groupBy("customer_id", "billing_country").agg(
        F.count(one()).alias("invoices"), F.sum("total").alias("revenue"))
    joined = per.join(store.buyer.select("customer_id", "country"), "customer_id")
    mismatched = joined.where(F.col("billing_country").isNull()
                              | (_comparable("billing_country") != _comparable("country")))
    return mismatched.groupBy("billing_country", "country").agg(
        F.sum("invoices").alias("invoices"), money(F.sum("revenue")).alias("revenue"))


BILLING_COUNTRY_MISMATCH_SQL = f"""
WITH {Q.INVOICES}
SELECT i.billing_country, b.country, count(*) AS invoices, CAST(sum(i.total) AS DECIMAL(20,2)) AS revenue
FROM inv i JOIN buyer b ON i.customer_id = b.customer_id
WHERE i.billing_country IS NULL OR lower(trim(i.billing_country)) <> lower(trim(b.country))
GROUP BY 1, 2
"""


@report
def month_close_restatement(store: Store, grace_days: int = 2) -> DataFrame:
    """Per month of sale: revenue when its books closed, ``grace_days`` after its end, and what later arrivals added."""
    inv = store.invoices("invoice_date", "loaded_at", "total")
    close = F.timestamp_add("DAY", F.lit(grace_days), F.timestamp_add("MONTH", F.lit(1), F.date_trunc("month", "invoice_date").cast("timestamp_ntz")))
    late, total = F.col("loaded_at") >= close, F.coalesce("total", F.lit(0))
    monthly = inv.groupBy(month_label("invoice_date").alias("date_month")).agg(
        money(F.sum(F.when(late, 0).otherwise(total))).alias("closing_revenue"), F.count(F.when(late, one())).alias("late_invoices"),
        money(F.sum(F.when(late, total).otherwise(0))).alias("late_revenue"), F.max(F.when(late, F.col("loaded_at"))).alias("last_change"))
    return monthly.select("date_month", "closing_revenue", "late_invoices", "late_revenue",
                          money(F.col("closing_revenue") + F.col("late_revenue")).alias("final_revenue"),
                          pct("late_revenue", "closing_revenue").alias("pct_restated"), "last_change").orderBy("date_month")


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {Q.INVOICES},
l AS (SELECT *, loaded_at >= date_trunc('month', invoice_date) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS late FROM inv),
m AS (SELECT strftime(invoice_date, '%Y-%m') AS date_month, CAST(coalesce(sum(total) FILTER (WHERE NOT late), 0) AS DECIMAL(20,2)) AS closing_revenue,
             count(*) FILTER (WHERE late) AS late_invoices, CAST(coalesce(sum(total) FILTER (WHERE late), 0) AS DECIMAL(20,2)) AS late_revenue,
             max(loaded_at) FILTER (WHERE late) AS last_change FROM l GROUP BY 1)
SELECT date_month, closing_revenue, late_invoices, late_revenue, CAST(closing_revenue + late_revenue AS DECIMAL(20,2)) AS final_revenue,
       {Q.pct('late_revenue', 'closing_revenue')} AS pct_restated, last_change
FROM m ORDER BY date_month
"""
