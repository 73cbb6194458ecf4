"""Operators without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.operators import graph, gold, movements, quality, sketches
from ledgerline.operators.neighbours import with_neighbour
from ledgerline.operators.silver import silver_activity, silver_transactions
from ledgerline.operators.skew import broadcast_if_few, heavy_keys, join_isolating_hot_keys
from ledgerline.plans import reports


def test_hot_key_join_equals_plain_join(spark):
    # One key carries most rows; the salted join must return the same rows.
    big = spark.createDataFrame(
        [(i, 1 if i % 3 else i % 7, float(i)) for i in range(3000)] + [(9999, None, 0.0)],
        "id bigint, k bigint, v double",
    )
    small = spark.createDataFrame([(1, "hot"), (1, "twice"), (2, "b"), (5, "c")], "k bigint, s string")
    hot = heavy_keys(big, "k", sample_fraction=0.5)
    assert 1 in hot
    for how in ("inner", "left", "left_anti", "left_semi"):
        want = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
        got = sorted(map(tuple, join_isolating_hot_keys(big, small, "k", hot, how).collect()), key=repr)
        assert got == want, how


def test_preaggregated_gold_equals_row_level_gold(spark, odd):
    m, a, h = tables.movements(spark, odd), tables.accounts(spark, odd), tables.holders(spark, odd)
    fast = gold.customer_summary_from_sources(m, a, h)
    slow = gold.customer_summary(silver_transactions(m, a, h))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)


def test_gold_sorted_positions_are_dense(spark, sf0001):
    out = reports.gold_sorted(spark, sf0001).collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    totals = [(-r.total_amount if r.total_amount is not None else math.inf) for r in out]
    assert totals == sorted(totals)


def _components_brute(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, _ in pairs:
        parent.setdefault(h, h)
    by_id = {}
    for h, n in pairs:
        if n is not None:
            by_id.setdefault(n, []).append(h)
    for hs in by_id.values():
        for other in hs[1:]:
            a, b = find(hs[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {h: find(h) for h in parent}


def test_linked_groups_match_union_find(spark):
    rng = random.Random(3)
    # A long chain (needs many propagation rounds), a star and random links.
    pairs = [(i, f"{i:08d}") for i in range(1, 40)] + [(i + 1, f"{i:08d}") for i in range(1, 40)]
    pairs += [(100 + i, "55555555") for i in range(30)]
    pairs += [(rng.randint(200, 260), f"{rng.randint(0, 30):08d}") for _ in range(60)]
    pairs += [(300, None), (301, "12-34 5678")]
    rows = [(h, "x", "y", n, None, "c") for h, n in pairs]
    holders = spark.createDataFrame(
        rows, "holder_id bigint, first_name string, last_name string, national_id string, birth_date date, city string"
    )
    got = {r.holder_id: (r.group_id, r.group_size) for r in graph.linked_customer_groups(holders).collect()}
    clean = [(h, (n or "").replace(" ", "").replace("-", "") or None) for h, n in pairs]
    want = _components_brute(clean)
    sizes = {}
    for label in want.values():
        sizes[label] = sizes.get(label, 0) + 1
    assert got == {h: (label, sizes[label]) for h, label in want.items()}


def test_exact_quantiles_match_sorted_positions(spark):
    rng = random.Random(5)
    values = [("a", float(rng.randint(-50, 500))) for _ in range(997)] + [("b", 7.0)]
    df = spark.createDataFrame(values, "g string, amount double")
    got = {r.g: r for r in movements.exact_quantiles(df, "g", "amount").collect()}
    for g in ("a", "b"):
        xs = sorted(v for k, v in values if k == g)
        n = len(xs)
        for p in (50, 90, 99):
            assert getattr(got[g], f"p{p}") == xs[max(1, math.ceil(p * n / 100)) - 1]


def test_approx_top_accounts_bounds(spark, sf001):
    m = tables.movements(spark, sf001)
    n = m.where(F.col("account_id").isNotNull()).count()
    exact = {
        r.account_id: r.c
        for r in m.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count("*").alias("c")).collect()
    }
    got = {r.account_id: r.movements_approx for r in movements.approx_top_accounts(m).collect()}
    must = {a for a, c in exact.items() if c >= 0.005 * n}
    assert must <= set(got)
    for a, est in got.items():
        assert exact[a] >= 0.004 * n
        assert abs(est - exact[a]) <= 0.001 * n


def test_approx_quantiles_rank_error(spark, sf001):
    m, a, h = tables.movements(spark, sf001), tables.accounts(spark, sf001), tables.holders(spark, sf001)
    silver = silver_transactions(m, a, h)
    got = {r.city_key: r for r in sketches.approx_amount_quantiles(silver).collect()}
    rows = silver.where(F.col("amount").isNotNull()).select(
        F.lower(F.trim("city")).alias("k"), "amount"
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.k, []).append(r.amount)
    for k, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[k].movements == n
        for p in (50, 90, 99):
            v = getattr(got[k], f"p{p}")
            target = math.ceil(p / 100 * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_customers_error(spark, sf001):
    m, a, h = tables.movements(spark, sf001), tables.accounts(spark, sf001), tables.holders(spark, sf001)
    got = {
        (r.city_key, r.month): r.customers_approx
        for r in sketches.approx_distinct_customers_by_city(m, a, h).collect()
    }
    act = silver_activity(m.where(F.col("transaction_date").isNotNull()), a, h, by=[F.date_format("transaction_date", "yyyy-MM").alias("month")])
    exact = act.groupBy(F.lower(F.trim("city")).alias("k"), "month").agg(F.count_distinct("customer_id").alias("c"))
    for r in exact.collect():
        est = got[(r.k, r.month)]
        if r.c < 100:
            assert est == r.c
        else:
            assert abs(est - r.c) <= 0.05 * r.c


def test_quality_thresholds_fail_or_warn(spark, odd):
    report = quality.data_quality_report(
        tables.holders(spark, odd), tables.accounts(spark, odd), tables.movements(spark, odd)
    )
    rows = {(r.table_name, r.check_name): r for r in report.collect()}
    assert len(rows) == 14
    assert rows[("movements", "null_key")].bad_rows > 0
    limits = {("movements", "null_key"): 0.0}
    with pytest.raises(quality.DataQualityError):
        quality.enforce_quality(report, limits, action="fail")
    with pytest.warns(UserWarning):
        problems = quality.enforce_quality(report, limits, action="warn")
    assert len(problems) == 1
    assert quality.enforce_quality(report, {("movements", "null_key"): 1.0}) == []


def test_neighbours_match_window_lag_and_lead_across_partitions(spark):
    rng = random.Random(9)
    # One key holds most rows, so it spans several range partitions.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 20)}", i, rng.random()) for i in range(2000)]
    rows += [(None, 5000, 1.0), (None, 5001, 2.0)]
    df = spark.createDataFrame(rows, "k string, s bigint, v double")
    w = Window.partitionBy("k").orderBy("s")
    want = df.select("k", "s", "v", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    got = with_neighbour(df, ["k"], "s", ["v"], "previous", partitions=6)
    got = with_neighbour(got, ["k"], "s", ["v"], "next", "next_", partitions=6)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_only_short_lists_of_keys_are_broadcast(spark, capsys):
    keys, rows = spark.range(10).checkpoint(), spark.range(100)
    for most, join in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            kept = rows.join(broadcast_if_few(keys, most), "id", "left_anti")
            kept.explain()
            assert join in capsys.readouterr().out and kept.count() == 90
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
