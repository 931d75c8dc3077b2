"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.plans import approx
from encore.plans.common import buyer_spend
from encore.sources.store import load_store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(spark, data_root, request):
    return load_store(spark, f"{data_root}/{request.param}")


def test_monthly_buyers_within_five_percent(store):
    est = {r[0]: r[1] for r in approx.approx_monthly_buyers(store).collect()}
    exact = {r[0]: r[1] for r in store.invoice.groupBy(F.date_format("invoice_date", "yyyy-MM"))
             .agg(F.count_distinct("customer_id")).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, month


def test_spend_percentiles_within_one_percent_of_rank(store):
    got = {r[0]: r[1:] for r in approx.approx_spend_percentiles(store).collect()}
    spends = {}
    for country, spend in buyer_spend(store, "country").where(F.col("spend").isNotNull()).select("country", "spend").collect():
        spends.setdefault(country, []).append(spend)
    assert set(got) == set(spends)
    for country, values in spends.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[country]):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (country, v)
            assert min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1), (country, q)


def test_heavy_tracks_found_with_counts(store):
    got = {r[0]: r[1] for r in approx.approx_heavy_tracks(store).collect()}
    lines = store.invoice_line.dropDuplicates(["invoice_line_id"])
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("track_id").count().collect()}
    for track, n in exact.items():
        if n >= 0.01 * total:
            assert track in got
        if n < 0.009 * total:
            assert track not in got
    for track, est in got.items():
        assert abs(est - exact[track]) <= 0.001 * total
