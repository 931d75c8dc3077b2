"""Related artists, value classes and the reporting table on made-up stores, with odd and skewed rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join
from encore.plans import catalog, mart
from encore.sources.checkpoints import new_folder, replace_table
from tests.builders import D, buyer, invoice, line, store, track


def similar_by_brute_force(owned, n):
    owners = defaultdict(set)
    for who, item in owned:
        if who is not None and item is not None:
            owners[item].add(who)
    found = []
    for item, mine in owners.items():
        scored = sorted((-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in owners.items() if other != item and mine & theirs)
        found += [(item, rank, other, shared, -down) for rank, (down, other, shared) in enumerate(scored[:n], 1)]
    return sorted(found)


def test_every_line_is_in_the_reporting_table_once(spark):
    """References that are NULL, dangle at every level or repeat."""
    made = store(
        spark, invoice_line=[line(1, 1, 1, "0.99", 2), line(1, 1, 1, "0.99", 2), line(2, None, None, "1.00"), line(3, 77, 88, None), line(4, 2, 2, "1.99", None)],
        invoice=[invoice(1, 1, total="1.98"), invoice(1, 1, total="1.98"), invoice(2, 55, billing_country=" peru")],
        buyer=[buyer(1, rep=9)], employee=[{"employee_id": 9, "first_name": "Jo", "last_name": "Ek"}],
        track=[track(1, "Song ", album=1, genre=1), track(2, "B", album=44, genre=5)], album=[{"album_id": 1, "title": "T", "artist_id": 66}],
        genre=[{"genre_id": 1, "name": "Jazz"}], media_type=[{"media_type_id": 1, "name": "File"}])
    rows = {r.invoice_line_id: r for r in mart.wide_lines(made).collect()}
    assert mart.wide_lines(made).count() == len(rows) == 4
    one, two, three, four = (rows[i] for i in (1, 2, 3, 4))
    assert (one.sales_rep, one.track, one.album, one.artist_id, one.artist, one.genre, one.media_type, one.revenue) == (
        "Jo Ek", "Song ", "T", 66, None, "Jazz", "File", D("1.98"))
    assert (two.invoice_id, two.track_id, two.customer_id, two.track, two.revenue) == (None, None, None, None, D("1.00"))
    assert (three.invoice_id, three.track_id, three.invoice_date, three.album_id, three.revenue) == (77, 88, None, None, None)
    assert (four.customer_id, four.customer_country, four.billing_country, four.album_id, four.album, four.genre, four.revenue) == (
        55, None, " peru", 44, None, None, None)


def test_rows_without_a_key_are_spread(spark):
    fact = spark.range(3000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("key"))
    dim = spark.range(0, 3000, 20).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    joined = lookup_join(fact, dim, "key", "left", max_rows=None)
    assert joined.count() == 3000 and joined.where("name = 'x'").count() == 150
    plan = lookup_join(fact, dim.hint("merge"), "key", "left", max_rows=None)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "_alone#" in next(text for text in plan.splitlines() if "Exchange hashpartitioning(key" in text)


def test_a_table_is_replaced_and_survives_a_failed_run(spark):
    folder = new_folder(spark, "test-replace")
    replace_table(spark.range(5), folder)
    with pytest.raises(Exception, match="no such row"):
        replace_table(spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("no such row")).cast("long")).otherwise(F.col("id"))), folder)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.id for r in replace_table(spark.range(7, 9), folder).collect()) == [7, 8]
    assert spark.read.parquet(folder).count() == 2


def test_track_pairs_do_not_sort_order_lines(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(catalog, "top_pairs", lambda items, *_: seen.append(items) or items)
    catalog.track_pairs(store(spark, invoice=[invoice(1)], invoice_line=[line(1, 1, 1, "0.99"), line(2, 1, 2, "0.99")]))
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Aggregate" not in plan


def test_names_of_tracks_do_not_travel_with_lines_to_their_sales(spark, monkeypatch):
    met = []

    def noted(fact, dim, keys, how="inner"):
        met.append((keys, set(fact.columns)))
        return lookup_join(fact, dim, keys, how)

    monkeypatch.setattr(mart, "lookup_join", noted)
    mart.wide_lines(store(spark))
    assert [columns for key, columns in met if key == "invoice_id"] == [{"invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"}]
