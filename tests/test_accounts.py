"""Buyer profiles, the revenue bridge, the spend forecast and restated months, worked out by hand on made-up stores."""

from __future__ import annotations

import random

import pytest

from encore.plans import revenue
from tests.builders import D, T, buyer, invoice, store, track


def test_months_are_restated_after_their_close(spark):
    """January closes on 3 February at 00:00: a microsecond earlier is in time."""
    made = store(spark, invoice=[
        invoice(1, 1, "2024-01-31 23:00:00", "10.00", loaded_at=T("2024-02-02 23:59:59.999999")),
        invoice(2, 1, "2024-01-05 00:00:00", "2.50", loaded_at=T("2024-02-03 00:00:00")), invoice(2, 1, "2024-01-05 00:00:00", "2.50", loaded_at=T("2024-02-03 00:00:00")),
        invoice(3, None, "2024-01-05 00:00:00", None, loaded_at=T("2024-04-01 00:00:00")),
        invoice(4, 1, "2024-02-29 00:00:00", "1.00", loaded_at=T("2024-03-03 00:00:00")), invoice(5, 1, "2024-03-01 00:00:00", None)])
    assert [tuple(r) for r in revenue.month_close_restatement(made).collect()] == [
        ("2024-01", D("10.00"), 2, D("2.50"), D("12.50"), D("25.00"), T("2024-04-01 00:00:00")),
        ("2024-02", D("0.00"), 1, D("1.00"), D("1.00"), None, T("2024-03-03 00:00:00")),
        ("2024-03", D("0.00"), 0, D("0.00"), D("0.00"), None, None)]


def test_seasons_are_told_from_the_trend(spark):
    """Four years at 100 a month, with 160 each June and 40 each December; the years around both have the same mean."""
    sales = [invoice(y * 12 + m, 1, f"{y}-{m:02}-10 00:00:00", {6: "160", 12: "40"}.get(m, "100")) for y in range(2020, 2024) for m in range(1, 13)]
    rows = {r.date_month: r for r in revenue.revenue_seasonality(store(spark, invoice=sales + sales[:5])).collect()}
    assert len(rows) == 48 and rows["2020-06"].trend is None and rows["2023-07"].trend is None and rows["2020-07"].trend is not None
    # Around June, both Decembers count half; around December, both Junes do.
    assert rows["2021-06"].trend == pytest.approx(100) and rows["2021-12"].trend == pytest.approx(100)
    assert rows["2020-06"].season == rows["2021-06"].season == pytest.approx(1.6) and rows["2021-12"].season == pytest.approx(0.4)
    assert rows["2021-06"].remainder == pytest.approx(1) and rows["2020-06"].remainder is None


def test_seasons_need_every_calendar_month(spark):
    """Twenty months leave eight with a trend; the months without sales have rows."""
    found = revenue.revenue_seasonality(store(spark, invoice=[invoice(1, 1, "2020-01-01 00:00:00", "5"), invoice(2, 1, "2021-08-01 00:00:00", None)])).collect()
    assert len(found) == 20 and {r.season for r in found} == {None} and sum(r.trend is not None for r in found) == 8
    assert found[6].trend == pytest.approx(2.5 / 12) and found[1].revenue == D("0.00")
    assert revenue.revenue_seasonality(store(spark)).count() == 0
