"""Exporting the standard reports as CSV and rebuilding the dashboard's chart data from the files."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import catalog, charts, customers, revenue, team
from encore.sources.checkpoints import kept_folder, new_folder
from encore.sources.csv_io import read_report_csv, write_report_csv
from encore.sources.store import Store, load_store

_MONEY = "decimal(20,2)"

# The standard reports, their functions and declared output schemas, in the order they are exported.
STANDARD_REPORTS = {
    "monthly_revenue": (revenue.monthly_revenue, f"date_month string, revenue {_MONEY}"),
    "cumulative_revenue": (revenue.cumulative_revenue,
                           f"date_month string, revenue {_MONEY}, cumulative_revenue {_MONEY}"),
    "month_over_month": (revenue.month_over_month,
                         f"date_month string, revenue {_MONEY}, prev_month_revenue {_MONEY}, "
                         f"abs_change {_MONEY}, pct_change {_MONEY}"),
    "best_month_per_year": (revenue.best_month_per_year, f"date_year string, date_month string, revenue {_MONEY}"),
    "avg_order_by_country": (revenue.avg_order_by_country, f"country string, avg_order {_MONEY}"),
    "avg_customer_spend_by_country": (revenue.avg_customer_spend_by_country, f"country string, avg_per_customer {_MONEY}"),
    "top_cities": (revenue.top_cities, f"city string, country string, revenue {_MONEY}"),
    "spending_stats": (customers.spending_stats,
                       f"min_spending {_MONEY}, max_spending {_MONEY}, avg_spending double, "
                       "one_std_below double, one_std_above double"),
    "customer_segments": (customers.customer_segments, f"customer_name string, total_spending {_MONEY}, segment string"),
    "customer_rank_by_country": (customers.customer_rank_by_country,
                                 f"customer_name string, country string, total_spending {_MONEY}, rank_by_country bigint"),
    "customer_loyalty": (customers.customer_loyalty,
                         f"customer_name string, nb_purchases bigint, nb_purchases_rank bigint, "
                         f"total_spent {_MONEY}, total_spent_rank bigint"),
    "single_purchase_customers": (customers.single_purchase_customers, "customer_name string, nb_orders bigint"),
    "customer_genre_diversity": (customers.customer_genre_diversity, "name string, nb_genres bigint"),
    "top_artists": (catalog.top_artists, f"artist string, revenue {_MONEY}"),
    "genre_revenue_share": (catalog.genre_revenue_share, f"genre string, revenue {_MONEY}, percentage {_MONEY}"),
    "artist_efficiency": (catalog.artist_efficiency,
                          f"artist_name string, tracks_in_catalog bigint, total_revenue {_MONEY}, "
                          f"avg_revenue_per_track {_MONEY}"),
    "top_album_by_unique_tracks": (catalog.top_album_by_unique_tracks, "album string, tracks_purchased bigint"),
    "top_album_by_purchases": (catalog.top_album_by_purchases, "album string, total_purchases bigint"),
    "unsold_tracks": (catalog.unsold_tracks, "name string"),
    "unsold_track_share": (catalog.unsold_track_share,
                           f"total_tracks bigint, never_purchased_tracks bigint, pct_never_purchased {_MONEY}"),
    "genre_pairs": (catalog.genre_pairs, "genre_1 string, genre_2 string, times_bought_together bigint"),
    "sales_rep_revenue": (team.sales_rep_revenue, f"sales_rep string, revenue {_MONEY}"),
}

CHARTS = ("monthly_revenue", "cumulative_revenue", "growth_direction", "segment_distribution",
          "artist_revenue_labels", "genre_share_labels", "artist_efficiency")


# The reports that the charts are made from.
CHART_SOURCES = ("monthly_revenue", "cumulative_revenue", "month_over_month", "customer_segments", "top_artists",
                 "genre_revenue_share", "artist_efficiency")


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    """``df`` cast to the declared column types, failing if the names differ."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(ddl)
    if df.columns != schema.names:
        raise ValueError(f"report columns {df.columns} differ from declared {schema.names}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# Independent reports are submitted as concurrent Spark jobs; the scheduler interleaves their
# tasks, which keeps executors busy while small reports wait on their final single-task stages.
PARALLEL_JOBS = 4


def write_counted(df: DataFrame, write, read) -> int:
    """Run ``write(df)`` and return the number of rows in the written files, as ``read()`` sees them."""
    write(df)
    return read().count()


def _in_parallel(jobs, parallel: int) -> list:
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def export_reports(store: Store, folder: str, names: Sequence[str] = tuple(STANDARD_REPORTS), parallel: int = PARALLEL_JOBS) -> DataFrame:
    """Write the standard reports called ``names`` to ``folder``/<report> and return (report, rows) per report.

    Buyers' spend, track sales and monthly revenue, which most reports start from, are computed once for all.
    """
    store = store.sharing()

    def job(name, fn, ddl):
        path = f"{folder}/{name}"

        def run():
            count = write_counted(_conform(fn(store), ddl), lambda df: write_report_csv(df, path),
                                  lambda: read_report_csv(store.spark, path, ddl))
            return name, count

        return run

    counts = _in_parallel([job(name, *STANDARD_REPORTS[name]) for name in names], parallel)
    return store.spark.createDataFrame(counts, "report string, rows bigint")


def report_export(spark: SparkSession, path: str) -> DataFrame:
    """Export the standard reports of the store at ``path`` to a shared folder, in place of its earlier export."""
    return export_reports(load_store(spark, path), kept_folder(spark, "report-export", path))


def read_exported(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported report, read with its declared schema."""
    return read_report_csv(spark, f"{folder}/{name}", STANDARD_REPORTS[name][1])


def chart_datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven dashboard datasets, derived from the exported report files only."""
    mom = read_exported(spark, folder, "month_over_month")
    segments = read_exported(spark, folder, "customer_segments")
    return {
        "monthly_revenue": read_exported(spark, folder, "monthly_revenue").orderBy("date_month"),
        "cumulative_revenue": read_exported(spark, folder, "cumulative_revenue").orderBy("date_month"),
        "growth_direction": charts.growth_rows(charts.comparable_rows(mom)),
        "segment_distribution": customers.segment_counts(segments),
        "artist_revenue_labels": charts.dollar_labels(read_exported(spark, folder, "top_artists")),
        "genre_share_labels": charts.percent_labels(read_exported(spark, folder, "genre_revenue_share")),
        "artist_efficiency": read_exported(spark, folder, "artist_efficiency").orderBy(
            F.desc_nulls_last("avg_revenue_per_track"), F.asc_nulls_first("artist_name")),
    }


def refresh_charts(spark: SparkSession, export_folder: str, chart_folder: str,
                   parallel: int = PARALLEL_JOBS) -> DataFrame:
    """Write each chart dataset to ``chart_folder``/<chart> and return (chart, rows) per chart."""

    def job(name, df):
        path = f"{chart_folder}/{name}"

        def run():
            return name, write_counted(df, lambda d: d.write.mode("overwrite").parquet(path),
                                       lambda: spark.read.parquet(path))

        return run

    counts = _in_parallel([job(name, df) for name, df in chart_datasets(spark, export_folder).items()], parallel)
    return spark.createDataFrame(counts, "chart string, rows bigint")


def chart_data_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Export the store at ``path``, then rebuild the chart datasets from the exported files."""
    run = new_folder(spark, "charts")
    export_reports(load_store(spark, path), f"{run}/reports", CHART_SOURCES)
    return refresh_charts(spark, f"{run}/reports", f"{run}/charts")


def report_csv_roundtrip(spark: SparkSession, path: str) -> DataFrame:
    """Write month_over_month to CSV and read it back with its declared schema."""
    name = "month_over_month"
    fn, ddl = STANDARD_REPORTS[name]
    folder = new_folder(spark, "roundtrip")
    write_report_csv(_conform(fn(spark, path), ddl), f"{folder}/{name}")
    return read_exported(spark, folder, name).orderBy("date_month")
