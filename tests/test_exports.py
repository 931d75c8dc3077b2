"""Exported reports read back unchanged, and chart data rebuilt from the files equals the direct reports."""

from __future__ import annotations

import pytest

from encore.plans import catalog, charts, customers, exports, revenue
from encore.sources.checkpoints import new_folder
from encore.sources.store import load_store
from tests.builders import buyer, invoice, line, store, track
from tests.oracle import normalise


@pytest.fixture(scope="module")
def exported(spark, data_root):
    store = load_store(spark, f"{data_root}/odd")
    folder = new_folder(spark, "test-export")
    counts = {r[0]: r[1] for r in exports.export_reports(store, folder).collect()}
    return store, folder, counts


def _rows(df):
    return sorted(normalise(tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", list(exports.STANDARD_REPORTS))
def test_export_round_trip(spark, exported, name):
    store, folder, counts = exported
    back = exports.read_exported(spark, folder, name)
    direct = exports.STANDARD_REPORTS[name][0](store)
    assert counts[name] == back.count()
    assert _rows(back) == _rows(direct)


def test_chart_datasets_equal_direct_reports(spark, exported):
    store, folder, _ = exported
    datasets = exports.chart_datasets(spark, folder)
    direct = {
        "monthly_revenue": revenue.monthly_revenue(store),
        "cumulative_revenue": revenue.cumulative_revenue(store),
        "growth_direction": charts.growth_direction(store),
        "segment_distribution": customers.segment_distribution(store),
        "artist_revenue_labels": charts.artist_revenue_labels(store),
        "genre_share_labels": charts.genre_share_labels(store),
        "artist_efficiency": catalog.artist_efficiency(store),
    }
    assert set(datasets) == set(direct) == set(exports.CHARTS)
    for name, df in datasets.items():
        assert [tuple(r) for r in df.collect()] == [tuple(r) for r in direct[name].collect()], name


@pytest.mark.parametrize("name", ["monthly_revenue", "customer_genre_diversity"])
def test_exported_reports_deal_the_lines_of_a_large_store(spark, monkeypatch, name):
    monkeypatch.setattr("encore.sources.store.TASK_LINES", 1)
    made = store(spark, invoice=[invoice(1, 1, total="1.00")], buyer=[buyer(1)], track=[track(1, genre=1)], invoice_line=[line(i, 1, 1, "0.99") for i in range(5)])
    made = made.sharing()  # as an export uses it
    plan = exports.STANDARD_REPORTS[name][0](made)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(invoice_line_id" in plan.split("REPARTITION_BY_NUM")[0]
