"""Edge cases on small hand-built stores (all names, places and amounts are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from encore.plans import catalog, charts, customers, revenue, team
from tests.builders import D, T, buyer, invoice, line, store, track


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_header_and_line_revenue_differ(spark):
    s = store(spark, invoice=[invoice(1, 1, "2024-01-05 00:00:00", "10.00")], invoice_line=[line(1, 1, 1, "3.00", 2)],
              buyer=[buyer(1)])
    assert collect(revenue.monthly_revenue(s)) == [("2024-01", D("6.00"))]
    assert collect(revenue.cumulative_revenue(s)) == [("2024-01", D("10.00"), D("10.00"))]


def test_repeated_deliveries_count_once(spark):
    inv = invoice(1, 1, "2024-01-05 00:00:00", "10.00")
    s = store(spark, invoice=[inv, inv], invoice_line=[line(1, 1, 1, "3.00", 2)] * 3, buyer=[buyer(1)])
    assert collect(revenue.monthly_revenue(s)) == [("2024-01", D("6.00"))]
    assert collect(revenue.cumulative_revenue(s)) == [("2024-01", D("10.00"), D("10.00"))]
    assert collect(customers.purchase_frequency(s)) == [(1, 1)]


def test_month_gap_compares_with_previous_month_with_sales(spark):
    s = store(spark, invoice=[invoice(1, None, "2024-01-05 00:00:00", "10.00"),
                              invoice(2, None, "2024-03-05 00:00:00", "15.00")])
    assert collect(revenue.month_over_month(s)) == [
        ("2024-01", D("10.00"), None, None, None), ("2024-03", D("15.00"), D("10.00"), D("5.00"), D("50.00"))]


def test_zero_base_has_no_percentage(spark):
    s = store(spark, invoice=[invoice(1, None, "2024-01-05 00:00:00", "0.00"),
                              invoice(2, None, "2024-02-05 00:00:00", "5.00")])
    rows = collect(revenue.month_over_month(s))
    assert rows[1][4] is None
    assert collect(charts.comparable_months(s)) == []


def test_tied_best_months_are_all_kept(spark):
    s = store(spark, invoice=[invoice(1, None, "2024-04-05 00:00:00", "8.00"),
                              invoice(2, None, "2024-05-05 00:00:00", "8.00"),
                              invoice(3, None, "2024-06-05 00:00:00", "3.00")])
    assert collect(revenue.best_month_per_year(s)) == [("2024", "April", D("8.00")), ("2024", "May", D("8.00"))]


def test_half_cent_rounds_away_from_zero(spark):
    s = store(spark, invoice=[invoice(1, 1, total="1.00"), invoice(2, 1, total="1.01")], buyer=[buyer(1)])
    assert collect(revenue.avg_order_by_country(s)) == [("Canada", D("1.01"))]


def test_same_city_in_two_countries_stays_apart(spark):
    s = store(spark, invoice=[invoice(1, 1, total="5.00"), invoice(2, 2, total="7.00")],
              buyer=[buyer(1, city="London", country="Canada"), buyer(2, city="London", country="United Kingdom")])
    assert sorted(collect(revenue.top_cities(s))) == [("London", "Canada", D("5.00")),
                                                      ("London", "United Kingdom", D("7.00"))]


def test_population_deviation(spark):
    s = store(spark, invoice=[invoice(1, 1, total="10.00"), invoice(2, 2, total="30.00")],
              buyer=[buyer(1), buyer(2)])
    assert collect(customers.spending_stats(s)) == [(D("10.00"), D("30.00"), 20.0, 10.0, 30.0)]


def test_segment_boundaries_are_medium(spark):
    spends = ["38.99", "39.00", "45.00", "45.01"]
    s = store(spark, invoice=[invoice(i, i, total=v) for i, v in enumerate(spends, 1)],
              buyer=[buyer(i, first=f"B{i}") for i in range(1, 5)])
    got = {r[1]: r[2] for r in collect(customers.customer_segments(s))}
    assert got == {D("38.99"): "Low", D("39.00"): "Medium", D("45.00"): "Medium", D("45.01"): "High"}


def test_empty_segment_still_has_a_row(spark):
    s = store(spark, invoice=[invoice(1, 1, total="1.00"), invoice(2, 2, total="40.00"), invoice(3, 3, total="2.00")],
              buyer=[buyer(1), buyer(2), buyer(3)])
    assert collect(customers.segment_distribution(s)) == [
        ("High", 0, D("0.0")), ("Medium", 1, D("33.3")), ("Low", 2, D("66.7"))]


def test_no_buyers_gives_three_rows_of_zero(spark):
    s = store(spark)
    assert collect(customers.segment_distribution(s)) == [("High", 0, None), ("Medium", 0, None), ("Low", 0, None)]


def test_rank_gaps_after_ties(spark):
    s = store(spark, invoice=[invoice(1, 1, total="9.00"), invoice(2, 2, total="9.00"), invoice(3, 3, total="4.00")],
              buyer=[buyer(1, first="A"), buyer(2, first="B"), buyer(3, first="C")])
    ranks = sorted(r[3] for r in collect(customers.customer_rank_by_country(s)))
    assert ranks == [1, 1, 3]
    loyalty = sorted((r[3], r[4]) for r in collect(customers.customer_loyalty(s)))
    assert loyalty == [(D("4.00"), 3), (D("9.00"), 1), (D("9.00"), 1)]


def test_null_spend_ranks_last(spark):
    s = store(spark, invoice=[invoice(1, 1, total=None), invoice(2, 2, total="3.00"), invoice(3, 3, total=None)],
              buyer=[buyer(1, first="A"), buyer(2, first="B"), buyer(3, first="C")])
    got = sorted([(r[2], r[3]) for r in collect(customers.customer_rank_by_country(s))], key=lambda x: x[1])
    assert got == [(D("3.00"), 1), (None, 2), (None, 2)]


def test_single_purchase_needs_exactly_one(spark):
    s = store(spark, invoice=[invoice(1, 2, total="1.00"), invoice(2, 3, total="1.00"), invoice(3, 3, total="1.00")],
              buyer=[buyer(1, first="Zero"), buyer(2, first="One"), buyer(3, first="Two")])
    assert collect(customers.single_purchase_customers(s)) == [("One Lee", 1)]


def test_namesakes_rank_apart_but_share_genre_count(spark):
    s = store(spark, invoice=[invoice(1, 1, total="1.00"), invoice(2, 2, total="1.00")],
              invoice_line=[line(1, 1, 10, "1.00"), line(2, 2, 10, "1.00")],
              buyer=[buyer(1), buyer(2)], track=[track(10, genre=7)])
    assert len(collect(customers.customer_segments(s))) == 2
    assert collect(customers.customer_genre_diversity(s)) == [("Ann Lee", 2)]


def test_missing_surname_gives_null_name(spark):
    s = store(spark, invoice=[invoice(1, 1, total="1.00")], buyer=[buyer(1, last=None)])
    assert collect(customers.customer_segments(s))[0][0] is None


def _artist_store(spark, tracks_per_artist, sold_per_artist):
    albums = [{"album_id": 1, "title": "First", "artist_id": 1}, {"album_id": 2, "title": "Second", "artist_id": 2}]
    artists = [{"artist_id": 1, "name": "Echo"}, {"artist_id": 2, "name": "Echo"}]
    tracks, lines = [], []
    tid = 0
    for album in (1, 2):
        for k in range(tracks_per_artist):
            tid += 1
            tracks.append(track(tid, album=album, genre=1))
            if k < sold_per_artist:
                lines.append(line(tid, 1, tid, "1.00"))
    return store(spark, invoice=[invoice(1, total="1.00")], invoice_line=lines, track=tracks, album=albums,
                 artist=artists, genre=[{"genre_id": 1, "name": "Rock"}])


def test_namesake_artists_merge_by_name_but_not_by_id(spark):
    s = _artist_store(spark, 5, 5)
    assert collect(catalog.top_artists(s)) == [("Echo", D("10.00"))]
    assert len(collect(catalog.artist_efficiency(s))) == 2


def test_partly_sold_artist_needs_enough_sold_tracks(spark):
    s = _artist_store(spark, 6, 4)
    assert collect(catalog.artist_efficiency(s)) == []


def test_tracks_without_genre_are_outside_the_share(spark):
    s = store(spark, invoice_line=[line(1, 1, 1, "5.00"), line(2, 1, 2, "5.00")],
              track=[track(1, genre=1), track(2, genre=None)], genre=[{"genre_id": 1, "name": "Jazz"}])
    assert collect(catalog.genre_revenue_share(s)) == [("Jazz", D("5.00"), D("100.00"))]
    assert collect(charts.genre_share_labels(s)) == [("Jazz", D("5.00"), D("100.00"), "100.0%")]


def test_lines_not_units(spark):
    s = store(spark, invoice_line=[line(1, 1, 1, "1.00", 3), line(2, 2, 1, "1.00", 4)], track=[track(1, album=1)],
              album=[{"album_id": 1, "title": "Only", "artist_id": None}])
    assert collect(catalog.top_album_by_unique_tracks(s)) == [("Only", 1)]
    assert collect(catalog.top_album_by_purchases(s)) == [("Only", 2)]


def test_unsold_namesakes(spark):
    s = store(spark, invoice_line=[line(1, 1, 1, "1.00")],
              track=[track(1, name="Sold"), track(2, name="Twin"), track(3, name="Twin")])
    assert sorted(collect(catalog.unsold_tracks(s))) == [("Twin",), ("Twin",)]
    assert collect(catalog.unsold_track_share(s)) == [(3, 2, D("66.67"))]


def test_basket_pairs_count_once_per_invoice(spark):
    genres = [{"genre_id": g, "name": n} for g, n in ((1, "A"), (2, "B"), (3, "C"))]
    tracks = [track(10 + g, genre=g) for g in (1, 2, 3)]
    baskets = {1: [1, 1, 2], 2: [1, 2, 3], 3: [3]}
    lines, lid = [], 0
    for inv_id, gs in baskets.items():
        for g in gs:
            lid += 1
            lines.append(line(lid, inv_id, 10 + g, "1.00"))
    s = store(spark, invoice=[invoice(i) for i in baskets], invoice_line=lines, track=tracks, genre=genres)
    assert collect(catalog.genre_pairs(s)) == [("A", "B", 2), ("A", "C", 1), ("B", "C", 1)]
    affinity = {(r[0], r[1]): r[2:] for r in collect(catalog.genre_pair_affinity(s))}
    assert affinity[("A", "B")] == (2, 2, 2, 1.0, 1.0, 2 * 3 / 4)


def test_buyer_without_rep_is_not_credited(spark):
    s = store(spark, invoice=[invoice(1, 1, total="5.00"), invoice(2, 2, total="7.00")],
              buyer=[buyer(1, rep=9), buyer(2, rep=None)],
              employee=[{"employee_id": 9, "first_name": "Eve", "last_name": "Ng"}])
    assert collect(team.sales_rep_revenue(s)) == [("Eve Ng", D("5.00"))]


def test_empty_store(spark):
    s = store(spark)
    assert collect(customers.spending_stats(s)) == [(None, None, None, None, None)]
    assert collect(catalog.unsold_track_share(s)) == [(0, 0, None)]
    assert collect(revenue.revenue_rollup(s)) == [(None, None, 0, None)]
    assert collect(revenue.monthly_revenue(s)) == []
    assert collect(revenue.rolling_3_month_revenue(s)) == []
    assert collect(catalog.artist_lead(s)) == []


def test_percentages_round_exactly(spark):
    # 1/8 = 12.5 %, 1/3 and 2/3 repeat, 1/200 = 0.5 %: all rounded half away from zero.
    spends = ["1.00"] * 1 + ["0.00"] * 7
    s = store(spark, invoice=[invoice(i, i, total=v) for i, v in enumerate(spends, 1)],
              buyer=[buyer(i, first=f"B{i}") for i in range(1, 9)])
    assert collect(customers.high_spender_mix(s, high="0.50")) == [("Canada", D("1.00"), D("12.50"))]


def test_rolling_calendar_fills_gaps(spark):
    s = store(spark, invoice=[invoice(1, None, "2024-01-05 00:00:00", "1.00"),
                              invoice(2, None, "2024-04-05 00:00:00", "4.00")])
    assert collect(revenue.rolling_3_month_revenue(s)) == [
        ("2024-01", D("1.00"), D("1.00")), ("2024-02", D("0.00"), D("1.00")),
        ("2024-03", D("0.00"), D("1.00")), ("2024-04", D("4.00"), D("4.00"))]


def test_reporting_lines_with_chain_loop_and_dangling_manager(spark):
    staff = [  # 1 <- 2 <- 3 <- 4 is a chain; 5 and 6 report to each other; 7 names a missing manager
        {"employee_id": 1, "reports_to": None}, {"employee_id": 2, "reports_to": 1},
        {"employee_id": 3, "reports_to": 2}, {"employee_id": 4, "reports_to": 3},
        {"employee_id": 5, "reports_to": 6}, {"employee_id": 6, "reports_to": 5},
        {"employee_id": 7, "reports_to": 99},
    ]
    s = store(spark, employee=staff, buyer=[buyer(1, rep=4), buyer(2, rep=2)],
              invoice=[invoice(1, 1, total="4.00"), invoice(2, 2, total="2.00")])
    got = {r[0]: r[1:] for r in collect(team.rep_hierarchy_revenue(s))}
    assert got[1] == (0, 3, D("0.00"), D("6.00"))
    assert got[2] == (1, 2, D("2.00"), D("6.00"))
    assert got[4] == (3, 0, D("4.00"), D("4.00"))
    assert got[5] == (None, 1, D("0.00"), D("0.00"))
    assert got[7] == (0, 0, D("0.00"), D("0.00"))


def test_purchase_intervals_across_many_buckets(spark):
    dates = ["2024-01-01 00:00:00", "2024-01-03 00:00:00", "2024-01-03 00:00:00", "2024-01-10 12:00:00"]
    s = store(spark, invoice=[invoice(i, 1, d, "1.00") for i, d in enumerate(dates, 1)], buyer=[buyer(1)])
    got = collect(customers.purchase_interval_stats(s))
    assert got == [(1, 4, 9.5 / 3, 7.5)]


def test_customer_rfm_recency_in_whole_days(spark):
    s = store(spark, invoice=[invoice(1, 1, "2025-12-30 12:00:00", "2.50")], buyer=[buyer(1)])
    assert collect(customers.customer_rfm(s)) == [(1, T("2025-12-30 12:00:00"), 1, 1, Decimal("2.50"))]
