"""Campaign groups, the anonymous extract and new support employees, on made-up stores."""

from __future__ import annotations

import hmac
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.plans import outreach, team
from tests.builders import buyer, invoice, line, store


def crowd(spark, reverse=False):
    """230 buyers in countries of very different size, with all segments and without purchases."""
    made = random.Random(3)
    buyers = [buyer(i, country=made.choice([" Peru", "peru", "Chile", "Chile", "Chile", f"C{i % 9}"])) for i in range(230)]
    sales = [invoice(i, i, total=made.choice([None, "10", "39.00", "45.00", "45.01"])) for i in range(230) if i % 3]
    return store(spark, buyer=buyers[::-1] if reverse else buyers, invoice=(sales + sales[:9])[::-1] if reverse else sales + sales[:9])


@pytest.mark.parametrize("control", [10, 33])
def test_control_is_a_fair_share_of_every_kind_of_buyer(spark, control):
    rows = outreach.campaign_groups(crowd(spark), control=control).collect()
    assert sorted(r.customer_id for r in rows) == list(range(230))
    kinds = defaultdict(Counter)
    for r in rows:
        kinds[r.country, r.segment][r.campaign_group] += 1
        kinds["all"][r.campaign_group] += 1
    assert ("peru", "Medium") in kinds and ("chile", None) in kinds
    for groups in kinds.values():
        assert groups.keys() <= {"control", "campaign"} and abs(groups["control"] - groups.total() * control / 100) < 1


def test_groups_depend_on_the_seed_only(spark):
    def chosen(made, seed):
        return {r.customer_id for r in outreach.campaign_groups(made, seed=seed).where("campaign_group = 'control'").collect()}

    made = crowd(spark)
    assert chosen(made, 5) == chosen(crowd(spark, reverse=True), 5)
    # Of 12 draws of a tenth, some buyer is in none and none is in nearly all.
    times = Counter(i for seed in range(12) for i in chosen(made, seed))
    assert len(times) > 120 and max(times.values()) <= 7


def test_groups_of_no_buyers(spark):
    assert outreach.campaign_groups(store(spark)).count() == 0


def test_places_are_shown_where_enough_buyers_share_them(spark):
    """Two share Lima; Cusco and no city leave two in Peru; one is alone in Chile; buyer 7 bought nothing and does not count."""
    places = {1: ("Peru", "Lima"), 2: (" peru", "LIMA "), 3: ("Peru", "Cusco"), 4: ("Peru", None), 5: ("Chile", "Arica"), 7: ("Chile", "Arica")}
    lines = [line(i, i, 10 + i, "0.99") for i in range(1, 7)] + [line(1, 1, 11, "0.99"), line(8, 99, 5, "1.00"), line(9, None, 5, None)]
    made = store(spark, buyer=[buyer(i, country=country, city=city) for i, (country, city) in places.items()],
                 invoice=[invoice(i, i) for i in range(1, 7)] + [invoice(1, 1), invoice(20, 7)], invoice_line=lines)
    rows = outreach.anonymous_lines(made, secret=b"made-up secret", k=2).collect()
    assert sorted((r.track_id, r.sale_month, r.country, r.city) for r in rows if r.track_id > 5) == [
        (11, "2024-01", "peru", "lima"), (12, "2024-01", "peru", "lima"), (13, "2024-01", "peru", None), (14, "2024-01", "peru", None),
        (15, "2024-01", None, None), (16, "2024-01", None, None)]
    assert [tuple(r)[:4] for r in rows if r.track_id == 5] == [(None,) * 4] * 2
    codes = {r.track_id: r.buyer_code for r in rows}
    assert codes[13] == hmac.digest(b"made-up secret", b"3", "sha256").hex() and codes[16] is None
    assert len({codes[i] for i in range(11, 16)}) == 5


def test_long_secrets_are_shortened_first(spark):
    code = spark.range(1).select(outreach.keyed_code(F.lit(12), b"made-up " * 20)).head()[0]
    assert code == hmac.digest(b"made-up " * 20, b"12", "sha256").hex()


def test_extract_replaces_the_earlier_one_and_keeps_codes(spark, data_root):
    first = {tuple(r) for r in outreach.anonymous_sales_extract(spark, f"{data_root}/sf0.001").collect()}
    again = outreach.anonymous_sales_extract(spark, f"{data_root}/sf0.001")
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_line.parquet").select("invoice_line_id").distinct().count()
    assert {tuple(r) for r in again.collect()} == first and again.count() == lines
    assert spark.conf.get(outreach.SECRET_SETTING) not in str(first)


def one_at_a_time(buyers, employees):
    """The hand-over as it is defined."""
    load = Counter(rep for _, rep in buyers if rep in employees)
    given = []
    for customer, rep in sorted(buyers):
        if rep not in employees and load:
            least = min(load, key=lambda e: (load[e], e))
            load[least] += 1
            given.append((customer, rep, least, load[least]))
    return given


@pytest.mark.parametrize("unserved", [0, 1, 7, 60, 300])
def test_buyers_go_to_the_least_busy_employee(spark, monkeypatch, unserved):
    """Employee 9 serves nobody and is no candidate; employee 3 serves many more than the others."""
    monkeypatch.setattr(team, "RUN", 7)
    served = [(i, rep) for i, rep in enumerate([1] * 5 + [2] * 2 + [3] * 40 + [4] * 2 + [5] * 11)]
    buyers = served + [(1000 - 3 * i, None if i % 2 else 77) for i in range(unserved)]
    made = store(spark, buyer=[buyer(i, rep=rep) for i, rep in buyers], employee=[{"employee_id": e} for e in (1, 2, 3, 4, 5, 9)])
    found = sorted(map(tuple, team.rep_assignment(made).collect()))
    key = {customer: rep for customer, rep in buyers}
    expected = one_at_a_time([(c, r if r is not None else 0) for c, r in key.items()], {1, 2, 3, 4, 5, 9})
    assert found == [(c, key[c], e, n) for c, _, e, n in expected] and len(found) == unserved


def test_no_employee_serves_anybody(spark):
    assert team.rep_assignment(store(spark, buyer=[buyer(1)], employee=[{"employee_id": 1}])).count() == 0
