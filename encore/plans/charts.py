"""Chart datasets: small re-shapes of reports for the store dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import sqltext as Q
from encore.plans import catalog, revenue
from encore.plans.base import report
from encore.sources.store import Store


def comparable_rows(mom: DataFrame) -> DataFrame:
    """Month-over-month rows whose percentage change is defined."""
    return mom.where(F.col("pct_change").isNotNull()).orderBy("date_month")


def growth_rows(comparable: DataFrame) -> DataFrame:
    """date_month, pct_change and whether the month declined (zero is not a decline)."""
    return comparable.select("date_month", "pct_change", (F.col("pct_change") < 0).alias("is_decline")).orderBy("date_month")


def dollar_labels(top: DataFrame) -> DataFrame:
    """Top artists ascending by revenue with a label such as $1234.50."""
    label = F.concat(F.lit("$"), F.col("revenue").cast("decimal(20,2)").cast("string"))
    return top.withColumn("label", label).orderBy(F.asc_nulls_first("revenue"), "artist")


def percent_labels(shares: DataFrame) -> DataFrame:
    """Genre shares ascending by revenue with a one-decimal label such as 12.0%."""
    label = F.concat(F.round(F.col("percentage"), 1).cast("decimal(20,1)").cast("string"), F.lit("%"))
    return shares.withColumn("label", label).orderBy(F.asc_nulls_first("revenue"), "genre")


@report
def comparable_months(store: Store) -> DataFrame:
    """Month-over-month rows that have a defined percentage change."""
    return comparable_rows(revenue.month_over_month(store))


COMPARABLE_MONTHS_SQL = f"SELECT * FROM ({revenue.MONTH_OVER_MONTH_SQL}) m WHERE pct_change IS NOT NULL ORDER BY date_month"


@report
def growth_direction(store: Store) -> DataFrame:
    """Each comparable month flagged as a decline or not."""
    return growth_rows(comparable_rows(revenue.month_over_month(store)))


GROWTH_DIRECTION_SQL = (f"SELECT date_month, pct_change, pct_change < 0 AS is_decline FROM ({revenue.MONTH_OVER_MONTH_SQL}) m "
                        "WHERE pct_change IS NOT NULL ORDER BY date_month")


@report
def artist_revenue_labels(store: Store) -> DataFrame:
    """The top artists re-sorted for a bar chart, each with a dollar label."""
    return dollar_labels(catalog.top_artists(store))


ARTIST_REVENUE_LABELS_SQL = (f"SELECT artist, revenue, '$' || CAST(revenue AS VARCHAR) AS label FROM ({catalog.TOP_ARTISTS_SQL}) t "
                             "ORDER BY revenue NULLS FIRST, artist")


@report
def genre_share_labels(store: Store) -> DataFrame:
    """Genre shares re-sorted by revenue, with a one-decimal percent label."""
    return percent_labels(catalog.genre_revenue_share(store))


GENRE_SHARE_LABELS_SQL = (
    f"SELECT genre, revenue, percentage, CAST(CAST({Q.round_ratio('percentage', '1', scale=1)} AS DECIMAL(20,1)) AS VARCHAR)"
    f" || '%' AS label FROM ({catalog.GENRE_REVENUE_SHARE_SQL}) g ORDER BY revenue NULLS FIRST, genre")
