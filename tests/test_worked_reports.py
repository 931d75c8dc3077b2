"""Reports over two small made-up stores, with results worked out by hand from what each report promises."""

from __future__ import annotations

import pytest

from encore.plans import catalog, charts, customers, revenue, team
from encore.sources import views
from tests.builders import D, T, buyer, invoice, line, store, track


def collect(df):
    return [tuple(r) for r in df.collect()]


def anyhow(df):
    """Rows of a report whose order is not promised."""
    return sorted(collect(df), key=repr)


def same(found, expected):
    assert found == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def sales(spark):
    """Four buyers who buy, two who never do, a guest, an unknown buyer, repeats and missing totals."""
    first = invoice(1, 1, "2023-01-10 10:00:00", "10.00", billing_country="canada ")
    return store(
        spark,
        buyer=[buyer(1, rep=1), buyer(2, "Bo", "Ray", rep=3), buyer(3, "Cy", "Fox", "France", rep=2),
               buyer(4, "Di", "Sun", "France", rep=2), buyer(5, " ann", "LEE ", "Peru"), buyer(6, "Ed", None, "Peru", rep=99)],
        employee=[{"employee_id": i} for i in (1, 2, 3, 4)],
        invoice=[first, first,
                 invoice(2, 2, "2023-01-20 10:00:00", "20.01", billing_country="France"),
                 invoice(3, 1, "2023-03-05 10:00:00", "5.00"),
                 invoice(4, 3, "2024-01-15 10:00:00", None, billing_country="France"),
                 invoice(5, 3, "2024-03-01 10:00:00", "8.00", billing_country="France"),
                 invoice(6, 6, "2025-02-01 10:00:00", "7.00", billing_country="Peru"),
                 invoice(7, None, "2024-01-20 10:00:00", "100.00"),
                 invoice(8, 77, "2024-02-01 10:00:00", "50.00")],
        invoice_line=[line(1, 1, 1, "1.00", 2), line(1, 1, 1, "1.00", 2), line(2, 1, 2, "1.00", None), line(3, 2, 1, "0.50"),
                      line(4, 3, 3, None, 3), line(5, 999, 1, "1.00"), line(6, 5, 99, "0.50")])


@pytest.fixture(scope="module")
def shop(spark):
    """Two genres and two artists that share names, an album without artist, and lines without invoice or track."""
    hit = line(1, 1, 1, "2.00", 3)
    return store(
        spark, buyer=[], employee=[],
        genre=[{"genre_id": 1, "name": "Rock"}, {"genre_id": 2, "name": "Rock"}, {"genre_id": 3, "name": "Video Episodes"}],
        artist=[{"artist_id": 1, "name": "Ada"}, {"artist_id": 2, "name": "Ben"}, {"artist_id": 3, "name": "Ada"}],
        album=[{"album_id": 1, "title": "One", "artist_id": 1}, {"album_id": 2, "title": "Two", "artist_id": 2},
               {"album_id": 3, "title": "Three"}, {"album_id": 4, "title": "Four", "artist_id": 3}],
        track=[track(1, "Hit", 1, 1), track(2, "B-side", 1, 2), track(3, "Gap", 2, 1), track(4, "Dust", 3), track(5, "Clip", 2, 3),
               track(6, "Echo", 4, 1), track(7, "Mute", 1, 1)],
        invoice=[invoice(1, None, "2024-01-05 10:00:00", "1.00"), invoice(2, None, "2024-02-05 10:00:00", "1.00")],
        invoice_line=[hit, hit, line(2, 1, 2, "1.00"), line(3, 2, 1, "2.00", None), line(4, 2, 5, "9.00"), line(5, 2, 6, "3.00"),
                      line(6, 99, 3, "4.00", 2), line(7, 1, 4, "5.00"), line(8, 1, 77, "50.00")])


def test_revenue_by_buyer_country(sales):
    assert collect(revenue.revenue_by_country(sales)) == [("Canada", D("35.01")), ("France", D("8.00")), ("Peru", D("7.00"))]
    # Canada: 15.00 and 20.01, a mean of 17.505.
    assert collect(revenue.avg_customer_spend_by_country(sales)) == [
        ("Canada", D("17.51")), ("France", D("8.00")), ("Peru", D("7.00"))]


def test_years_count_their_months(sales):
    assert collect(revenue.yearly_coverage(sales)) == [
        ("2023", 2, D("35.01"), D("5.00"), D("30.01")), ("2024", 3, D("158.00"), D("8.00"), D("100.00")),
        ("2025", 1, D("7.00"), D("7.00"), D("7.00"))]


def test_country_months_compare_with_the_one_before(sales):
    same(anyhow(revenue.country_monthly_revenue(sales)), [
        ("Canada", "2023-01", D("30.01"), None, None), ("Canada", "2023-03", D("5.00"), D("30.01"), D("-83.34")),
        ("France", "2024-01", None, None, None), ("France", "2024-03", D("8.00"), None, None),
        ("Peru", "2025-02", D("7.00"), None, None)])


def test_months_compare_with_the_year_before(sales):
    assert collect(revenue.yoy_monthly_growth(sales)) == [
        ("2023-01", D("30.01"), None, None), ("2023-03", D("5.00"), None, None), ("2024-01", D("100.00"), D("30.01"), D("233.22")),
        ("2024-02", D("50.00"), None, None), ("2024-03", D("8.00"), D("5.00"), D("60.00")), ("2025-02", D("7.00"), D("50.00"), D("-86.00"))]


def test_declining_months_are_flagged(spark, sales):
    assert collect(charts.growth_direction(sales)) == [
        ("2023-03", D("-83.34"), True), ("2024-01", D("1900.00"), False), ("2024-02", D("-50.00"), True),
        ("2024-03", D("-84.00"), True), ("2025-02", D("-12.50"), True)]
    flat = store(spark, invoice=[invoice(1, None, "2024-01-05 00:00:00", "5.00"), invoice(2, None, "2024-02-05 00:00:00", "5.00")])
    assert collect(charts.growth_direction(flat)) == [("2024-02", D("0.00"), False)]


def test_first_purchases_are_new_revenue(sales):
    same(anyhow(revenue.new_vs_returning_revenue(sales)), [
        ("2023-01", 2, 0, D("30.01"), D("0.00")), ("2023-03", 0, 1, D("0.00"), D("5.00")), ("2024-01", 1, 0, D("0.00"), D("0.00")),
        ("2024-03", 0, 1, D("0.00"), D("8.00")), ("2025-02", 1, 0, D("7.00"), D("0.00"))])


def test_baskets_and_prices(sales):
    assert collect(revenue.basket_size_distribution(sales)) == [(0, 4, D("157.00")), (1, 3, D("33.01")), (2, 1, D("10.00"))]
    assert collect(revenue.price_point_mix(sales)) == [
        (None, 1, 3, None), (D("0.50"), 2, 2, D("1.00")), (D("1.00"), 3, 3, D("3.00"))]


def test_billing_country_ignores_case_and_spaces(sales):
    same(anyhow(revenue.billing_country_mismatch(sales)), [("France", "Canada", 1, D("20.01")), (None, "Canada", 1, D("5.00"))])


def test_cohorts_keep_their_size(sales):
    same(anyhow(customers.cohort_retention(sales)), [
        ("2023-01", 0, 2, 2, D("100.00")), ("2023-01", 2, 2, 1, D("50.00")), ("2024-01", 0, 1, 1, D("100.00")),
        ("2024-01", 2, 1, 1, D("100.00")), ("2025-02", 0, 1, 1, D("100.00"))])


def test_quiet_buyers_have_lapsed(sales):
    same(anyhow(customers.lapsed_customers(sales)), [
        (1, "Ann Lee", T("2023-03-05 10:00:00"), 2, D("15.00")), (2, "Bo Ray", T("2023-01-20 10:00:00"), 1, D("20.01")),
        (3, "Cy Fox", T("2024-03-01 10:00:00"), 2, D("8.00"))])


def test_namesakes_and_repeat_buyers(sales):
    assert collect(customers.namesake_customers(sales)) == [("ann", "lee", 2, [1, 5])]
    assert collect(customers.repeat_rate_by_country(sales)) == [
        ("France", 1, 1, D("100.00")), ("Canada", 2, 1, D("50.00")), ("Peru", 1, 0, D("0.00"))]


def test_tenths_of_buyers_by_spend(sales):
    same(anyhow(customers.top_customer_share(sales)), [
        (3, 1, D("20.01"), D("40.01")), (5, 1, D("15.00"), D("70.01")), (8, 1, D("8.00"), D("86.00")), (10, 1, D("7.00"), D("100.00"))])


def test_representatives(sales):
    same(anyhow(team.rep_portfolio(sales)), [
        (1, 1, 1, D("15.00"), D("15.00")), (2, 2, 1, D("8.00"), D("8.00")), (3, 1, 1, D("20.01"), D("20.01")), (4, 0, 0, D("0.00"), None)])
    same(anyhow(team.rep_monthly_rank(sales)), [
        (1, "2023-01", D("10.00"), 2), (3, "2023-01", D("20.01"), 1), (1, "2023-03", D("5.00"), 1), (2, "2024-01", None, 1),
        (2, "2024-03", D("8.00"), 1)])


def test_best_sellers(shop):
    assert collect(catalog.top_tracks(shop)) == [
        (1, "Hit", 3, 2, D("6.00")), (3, "Gap", 2, 1, D("8.00")), (2, "B-side", 1, 1, D("1.00")), (4, "Dust", 1, 1, D("5.00")),
        (5, "Clip", 1, 1, D("9.00")), (6, "Echo", 1, 1, D("3.00"))]
    assert collect(catalog.top_albums_by_revenue(shop)) == [
        (2, "Two", "Ben", D("17.00")), (1, "One", "Ada", D("7.00")), (3, "Three", None, D("5.00")), (4, "Four", "Ada", D("3.00"))]


def test_artists_merge_by_name(shop):
    assert collect(catalog.top_artists_excluding(shop)) == [("Ada", D("10.00")), ("Ben", D("8.00"))]
    assert collect(charts.artist_revenue_labels(shop)) == [("Ada", D("10.00"), "$10.00"), ("Ben", D("17.00"), "$17.00")]
    same(anyhow(catalog.top_artists_by_genre(shop)), [
        ("Rock", "Ada", D("10.00"), 1), ("Rock", "Ben", D("8.00"), 2), ("Video Episodes", "Ben", D("9.00"), 1)])


def test_sold_and_unsold_catalogue(shop):
    same(anyhow(catalog.unsold_by_artist(shop)), [(1, "Ada", 3, 1, D("33.33")), (2, "Ben", 2, 0, D("0.00")), (3, "Ada", 1, 0, D("0.00"))])
    same(anyhow(catalog.genre_catalog_coverage(shop)), [("Rock", 5, 4, D("80.00")), ("Video Episodes", 1, 1, D("100.00"))])
    assert collect(catalog.media_type_mix(shop)) == [(1, None, 7, 6, 7, 9, D("32.00"))]


def test_genre_months(shop):
    same(anyhow(catalog.genre_monthly_revenue(shop)), [
        ("Rock", "2024-01", 2, D("7.00")), ("Rock", "2024-02", 2, D("3.00")), ("Video Episodes", "2024-02", 1, D("9.00"))])


def test_views_count_stored_rows(shop):
    same(anyhow(views.store_sql_views(shop)), [("invoice", 2), ("invoice_line", 9), ("buyer", 0), ("employee", 0), ("track", 7),
                                               ("album", 4), ("artist", 3), ("genre", 3)])
