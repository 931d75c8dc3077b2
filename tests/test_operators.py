"""Distributed operators agree with their direct (single-task or brute-force) definitions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.measures import pct, rounded_ratio
from encore.operators.joins import lookup_join
from encore.operators.pairs import basket_sets, pair_counts, top_pairs
from encore.operators.ranking import rank_desc
from encore.sources.store import SchemaMismatch, check_schema


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        group = rnd.choice(["a", "b", None]) if rnd.random() < 0.2 else "big"
        r = rnd.random()
        value = None if r < 0.05 else (Decimal("9.99") if r < 0.4 else Decimal(rnd.randint(0, 500)) / 4)
        data.append((i, group, value))
    return spark.createDataFrame(data, "id long, grp string, v decimal(20,2)")


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_rank_desc_equals_sql_rank(spark, by):
    df = _skewed(spark)
    ours = rank_desc(df, "v", by=by, out="r", buckets=16).select("id", "r")
    w = Window.partitionBy(*by).orderBy(F.col("v").desc_nulls_last())
    theirs = df.select("id", F.rank().over(w).cast("long").alias("r"))
    assert sorted(ours.collect()) == sorted(theirs.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_rows", [0, 10_000])
def test_lookup_join_salted_and_broadcast_equal_plain_join(spark, how, max_rows):
    fact = spark.createDataFrame([(i, 1 if i % 3 else i % 17, i * 2) for i in range(2000)] + [(9999, None, 0)],
                                 "fid long, k long, x long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(0, 12)], "k long, name string")
    ours = lookup_join(fact, dim, "k", how, max_rows=max_rows, salts=8)
    theirs = fact.join(dim, "k", how)
    assert ours.columns == theirs.columns
    assert sorted(ours.collect(), key=str) == sorted(theirs.collect(), key=str)


def test_null_safe_lookup_join_matches_nulls(spark):
    fact = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "id long, g string")
    dim = spark.createDataFrame([(None, 10), ("x", 20)], "g string, n long")
    got = sorted(lookup_join(fact, dim, "g", null_safe=True, max_rows=None, salts=4).select("id", "n").collect())
    assert [tuple(r) for r in got] == [(1, 10), (2, 20), (3, 10)]


def test_pair_counts_equal_self_join(spark):
    rnd = random.Random(3)
    items = [(b, rnd.randint(1, 9)) for b in range(400) for _ in range(rnd.randint(1, 6))]
    df = spark.createDataFrame(items, "basket long, item long")
    ours = pair_counts(basket_sets(df, "basket", "item"), "a", "b", "n")
    d = df.distinct()
    theirs = (d.alias("x").join(d.alias("y"), (F.col("x.basket") == F.col("y.basket")) & (F.col("x.item") < F.col("y.item")))
              .groupBy(F.col("x.item").alias("a"), F.col("y.item").alias("b")).agg(F.count(F.lit(1)).alias("n")))
    assert sorted(ours.collect()) == sorted(theirs.collect())



def _brute_top_pairs(rows, n):
    baskets = {}
    for b, i in rows:
        if i is not None:
            baskets.setdefault(b, set()).add(i)
    counts = {}
    for items in baskets.values():
        s = sorted(items)
        for x in range(len(s)):
            for y in range(x + 1, len(s)):
                counts[(s[x], s[y])] = counts.get((s[x], s[y]), 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return [(a, b, c) for (a, b), c in ranked[:n]]


def _top_pair_rows(ours):
    return [tuple(r) for r in ours.collect()]


@pytest.mark.parametrize("case", ["small_only", "hot_basket_pruned", "hot_basket_enumerated", "many_large"])
def test_top_pairs_equal_brute_force(spark, case):
    rnd = random.Random(len(case))
    rows = [(b, rnd.randint(1, 12)) for b in range(300) for _ in range(rnd.randint(1, 4))]
    rows += [(7, None), (7, 3), (7, 3)]  # a NULL item and a repeated line
    n, max_items = 15, 6
    if case == "hot_basket_pruned":
        # One basket holding most items; the top pairs come from many small baskets.
        rows += [(10_000, i) for i in range(1, 200)]
    elif case == "hot_basket_enumerated":
        # Only a few repeated small pairs, so pairs seen in the hot baskets alone fill the top.
        rows = [(b, i) for b in range(5) for i in (b + 1, b + 2)]
        rows += [(10_000, i) for i in range(1, 40)] + [(10_001, i) for i in range(20, 60, 2)]
    elif case == "many_large":
        rows += [(20_000 + b, rnd.randint(1, 60)) for b in range(8) for _ in range(30)]
    df = spark.createDataFrame(rows, "basket long, item long")
    ours = top_pairs(df, "basket", "item", n, "a", "b", "together", max_items=max_items)
    assert _top_pair_rows(ours) == _brute_top_pairs(rows, n)


def test_top_pairs_with_fewer_pairs_than_asked(spark):
    rows = [(1, 1), (1, 2), (2, 5)] + [(9, i) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "basket long, item long")
    got = _top_pair_rows(top_pairs(df, "basket", "item", 100, "a", "b", "together", max_items=3))
    assert got == _brute_top_pairs(rows, 100)


def _times(spark):
    rnd = random.Random(11)
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        key = 1 if i % 2 else rnd.randint(2, 40)
        rows.append((i, key, base + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 300]) * rnd.randint(0, 400))))
    return spark.createDataFrame(rows, "id long, k long, t timestamp_ntz")


def test_rounded_ratio_is_exact(spark):
    rnd = random.Random(5)
    pairs = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, Decimal(rnd.randint(1, 10**7)) / 100) for _ in range(500)]
    pairs += [(Decimal("1.00"), Decimal("8.00")), (Decimal("-0.01"), Decimal("2.00")), (Decimal("1.00"), Decimal("0"))]
    df = spark.createDataFrame(pairs, "a decimal(20,2), b decimal(20,2)")
    got = df.select("a", "b", rounded_ratio("a", "b").alias("r"), pct("a", "b").alias("p")).collect()
    for a, b, r, p in got:
        if b == 0:
            assert r is None and p is None
            continue
        exact_r = (a / b).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        exact_p = (a * 100 / b).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r == exact_r and p == exact_p, (a, b, r, p)


def test_schema_check_rejects_missing_and_mistyped_columns():
    declared = T.StructType([T.StructField("id", T.LongType()), T.StructField("total", T.DecimalType(10, 2))])
    check_schema("t", declared, declared)
    with pytest.raises(SchemaMismatch, match="missing column total"):
        check_schema("t", T.StructType([T.StructField("id", T.LongType())]), declared)
    with pytest.raises(SchemaMismatch, match="total is double"):
        check_schema("t", T.StructType([T.StructField("id", T.LongType()), T.StructField("total", T.DoubleType())]), declared)


def rolled_up_by_walking(parents, values):
    """Follows every chain node by node."""
    above = {}
    for node in parents:
        seen, at = [], parents.get(node)
        while at in parents and at not in seen:
            seen.append(at)
            at = parents[at]
        above[node] = (seen, None if at in parents else len(seen))
    below = {node: {other for other in parents if other != node and node in above[other][0]} for node in parents}
    return sorted((node, above[node][1], len(below[node]), values[node] + sum(values[b] for b in below[node])) for node in parents)


def test_lookup_rows_of_any_width_are_not_broadcast_by_their_number(spark):
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = fact.withColumn("others", F.sequence(F.lit(0), F.col("k")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(fact, dim, "k")
        assert joined.count() == 100
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
