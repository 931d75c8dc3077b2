"""Dashboard estimates: cheap sketches with bounded error instead of exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.measures import money, month_label
from encore.plans.base import report
from encore.plans.common import one, buyer_spend
from encore.sources.store import Store

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five deviations away.
BUYERS_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


@report
def approx_monthly_buyers(store: Store, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct buying customer ids per month (HyperLogLog++, no de-duplication shuffle needed)."""
    inv = store.invoice.select("invoice_date", "customer_id")
    return (inv.groupBy(month_label().alias("date_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("est_customers"))
            .orderBy("date_month"))


@report
def approx_spend_percentiles(store: Store, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime spend per buyer country."""
    spend = buyer_spend(store, "country").where(F.col("spend").isNotNull())
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return spend.groupBy("country").agg(q.alias("q")).select(
        "country", money(F.col("q")[0]).alias("p50"), money(F.col("q")[1]).alias("p90"), money(F.col("q")[2]).alias("p99"))


@report
def approx_heavy_tracks(store: Store, share: float = 0.01) -> DataFrame:
    """Tracks on at least ``share`` of all distinct order lines, with their line counts.

    Counting per track is a partial aggregation, so it costs no more than the
    de-duplication of lines it follows; the counts are exact, which is within
    any error allowance.  The line total is a scalar subquery, computed once.
    """
    lines = store.lines("track_id")
    per_track = lines.groupBy("track_id").agg(F.count(one()).alias("est_lines"))
    total = lines.select(F.count(one())).scalar()
    return per_track.where(F.col("est_lines") >= total * F.lit(share)).orderBy(F.desc("est_lines"), "track_id")


APPROX_MONTHLY_BUYERS_EXACT_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS date_month, count(DISTINCT customer_id) AS est_customers
FROM invoice GROUP BY 1 ORDER BY 1
"""
