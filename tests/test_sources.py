"""Report files, declared-schema reads and ingestion (all text values are made up for the tests)."""

from __future__ import annotations

import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.operators.pairs import basket_items
from encore.plans import customers, revenue
from encore.sources.checkpoints import new_folder
from encore.sources.csv_io import read_report_csv, write_report_csv
from encore.sources.ingest import ingest_store
from encore.sources.schemas import TABLE_SCHEMAS, TABLES
from encore.sources.store import SchemaMismatch, read_table
from tests.builders import buyer, invoice, line, store, track

SCHEMA = "name string, amount decimal(20,2), n bigint"
ROWS = [("Zoë, \"the\" Café", Decimal("1.50"), 1), (None, None, None), ("  spaced  ", Decimal("-0.05"), 3), ("", Decimal("0.00"), 0)]


def test_csv_round_trip_keeps_values_nulls_and_types(spark):
    folder = new_folder(spark, "test-csv")
    df = spark.createDataFrame(ROWS, SCHEMA).orderBy(F.asc_nulls_first("n"))
    write_report_csv(df, folder)
    parts = sorted(glob.glob(f"{folder.removeprefix('file:')}/part-*.csv"))
    texts = [open(p, encoding="utf-8").read() for p in parts]
    assert parts and all(t.startswith("name,amount,n\n") for t in texts if t)
    text = "".join(texts)
    assert "NULL,NULL,NULL" in text and "1.50" in text
    back = read_report_csv(spark, folder, SCHEMA)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_csv_rewrite_replaces_earlier_output(spark):
    folder = new_folder(spark, "test-csv-rerun")
    write_report_csv(spark.createDataFrame(ROWS, SCHEMA), folder)
    write_report_csv(spark.createDataFrame(ROWS[:1], SCHEMA), folder)
    assert read_report_csv(spark, folder, SCHEMA).count() == 1


def test_malformed_csv_row_fails(spark):
    folder = new_folder(spark, "test-csv-bad")
    write_report_csv(spark.createDataFrame([("x", "not a number")], "name string, amount string"), folder)
    with pytest.raises(Exception):
        read_report_csv(spark, folder, "name string, amount decimal(20,2)").collect()


def _write_store(spark, folder, broken=None):
    for name in TABLES:
        df = spark.createDataFrame([], TABLE_SCHEMAS[name])
        if name == broken:
            df = df.drop("total").withColumn("total", F.lit(1.0))
        df.write.parquet(f"{folder}/{name}.parquet")


def test_wrong_type_fails_the_read(spark):
    folder = new_folder(spark, "test-bad-store")
    _write_store(spark, folder, broken="invoice")
    with pytest.raises(SchemaMismatch, match="total is double"):
        read_table(spark, folder, "invoice")


def test_ingest_drops_repeats_and_quarantines_dangling_lines(spark):
    source = new_folder(spark, "test-ingest-src")
    _write_store(spark, source)
    from tests.builders import invoice, line, rows, track

    inv = spark.createDataFrame(rows("invoice", [invoice(1, total="1.00")] * 2), TABLE_SCHEMAS["invoice"])
    inv.write.mode("overwrite").parquet(f"{source}/invoice.parquet")
    lines = [line(1, 1, 5, "1.00"), line(1, 1, 5, "1.00"), line(2, 9, 5, "1.00"), line(3, 1, 6, "1.00")]
    spark.createDataFrame(rows("invoice_line", lines), TABLE_SCHEMAS["invoice_line"]).write.mode("overwrite").parquet(
        f"{source}/invoice_line.parquet")
    spark.createDataFrame(rows("track", [track(5)]), TABLE_SCHEMAS["track"]).write.mode("overwrite").parquet(
        f"{source}/track.parquet")
    target = new_folder(spark, "test-ingest-out")
    stats = {r[0]: tuple(r[1:]) for r in ingest_store(spark, source, target).collect()}
    assert stats["invoice"] == (2, 1, 0, 1)
    assert stats["invoice_line"] == (4, 3, 2, 1)
    reasons = sorted(r[0] for r in spark.read.parquet(f"{target}/quarantine/invoice_line").select("reason").collect())
    assert reasons == ["unknown invoice", "unknown track"]
    assert spark.sql("SELECT count(*) FROM invoice_line").first()[0] == 1
    again = {r[0]: tuple(r[1:]) for r in ingest_store(spark, source, target).collect()}
    assert again == stats


def test_lines_of_a_large_store_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr("encore.sources.store.TASK_LINES", 10)
    made = store(spark, invoice_line=[line(i % 40, i % 3, i % 40 % 7, "0.99") for i in range(80)])
    for lines in (made.lines("track_id"), made.lines_by_invoice("track_id")):
        assert lines.count() == 40 and lines.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("by_buyer", [customers.buyer_genres])
def test_lines_of_a_large_store_stay_dealt_where_they_are_grouped_by_buyer(spark, monkeypatch, by_buyer):
    monkeypatch.setattr("encore.sources.store.TASK_LINES", 5)
    made = store(spark, invoice=[invoice(i, i % 7) for i in range(20)], buyer=[buyer(i) for i in range(7)], track=[track(1, genre=1)],
                 genre=[{"genre_id": 1, "name": "Rock"}], invoice_line=[line(i, i % 20, 1, "0.99") for i in range(80)])
    found = by_buyer(made)
    assert found.count() == 7 and found.rdd.getNumPartitions() == 16


@pytest.mark.parametrize("report", [revenue.monthly_revenue, revenue.basket_size_distribution])
def test_a_large_store_joins_line_totals_to_invoices_without_sorting(spark, monkeypatch, report):
    made = store(spark, invoice=[invoice(i, total="1.00") for i in range(9)], invoice_line=[line(i, i % 8, 1, "0.99") for i in range(40)])
    expected = report(made).collect()
    monkeypatch.setattr("encore.sources.store.TASK_LINES", 5)
    large = report(made.between("2000-01-01", "2100-01-01"))  # a new store, which counts its lines anew
    assert large.collect() == expected
    plan = large._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ShuffledHashJoin [invoice_id" in plan and "hashpartitioning(invoice_id" in plan.split("ShuffledHashJoin [invoice_id")[1]


def test_copies_in_baskets_are_dropped_where_they_were_dealt(spark, monkeypatch):
    monkeypatch.setattr("encore.sources.store.TASK_LINES", 10)
    rows = [line(i, i % 4, i % 9, "0.99") for i in range(70)]
    made = store(spark, invoice=[invoice(i) for i in (0, 1, 2, 2)], invoice_line=rows)
    items = basket_items(made.basket_lines(), "invoice_id", "track_id")
    assert items.rdd.getNumPartitions() == 7
    assert sorted(map(tuple, items.collect())) == sorted({(i % 4, i % 9) for i in range(70) if i % 4 < 3})
