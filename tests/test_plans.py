"""Physical plans have the shape the reports are designed for."""

from __future__ import annotations

import pytest

from encore.plans import catalog, customers, revenue, team
from encore.sources.store import load_store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [revenue.monthly_revenue, revenue.country_monthly_revenue, customers.customer_loyalty,
       customers.customer_rank_by_country, customers.customer_genre_diversity, customers.top_customer_share,
       customers.purchase_interval_stats, catalog.top_artists, catalog.genre_pairs, catalog.track_pairs,
       catalog.top_artists_by_genre, team.rep_monthly_rank, team.sales_rep_revenue]


@pytest.fixture(scope="module")
def store(spark, data_root):
    return load_store(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("report", ALL, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian_product(store, report):
    plan = plan_of(report(store))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("report", [customers.customer_loyalty, customers.customer_rank_by_country,
                                    team.rep_monthly_rank], ids=lambda f: f.__name__)
def test_ranks_never_gather_all_rows_in_one_task(store, report):
    # Only the table of bucket sizes (one row per value bucket) may meet in one task.
    lines = plan_of(report(store)).splitlines()
    for i, text in enumerate(lines):
        if "Exchange SinglePartition" in text:
            assert "HashAggregate(keys=[_b#" in lines[i + 1], lines[i + 1]


def test_scans_read_only_needed_columns(store):
    plan = plan_of(revenue.monthly_revenue(store))
    assert "ReadSchema: struct<invoice_id:bigint,invoice_date:timestamp_ntz>" in plan
    assert "ReadSchema: struct<invoice_line_id:bigint,invoice_id:bigint,unit_price:decimal(10,2),quantity:int>" in plan


def test_lines_are_deduplicated_by_line_id_and_summed_before_the_invoice_join(store):
    # A hot invoice must not meet in one task before its lines are combined.
    plan = plan_of(revenue.monthly_revenue(store))
    assert "Exchange hashpartitioning(invoice_line_id" in plan
    lines = plan.splitlines()
    exchanges = [i for i, t in enumerate(lines) if "Exchange hashpartitioning(invoice_id" in t]
    line_side = [i for i in exchanges if "HashAggregate(keys=[invoice_id" in lines[i + 1]]
    assert line_side, plan
