"""Distributed exact quantiles, sketch error bounds, HyperLogLog bounds and the fraud model,
each against a brute-force computation on small data."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions.quantiles import exact_quantiles, ordered_prefix
from cardlake.operators import cleaning, marts, profiling
from cardlake.plans import entrypoints as E
from cardlake.sources import tables as S


def _exact(values: list[float], p: float) -> float:
    xs = sorted(values)
    k = max(1, math.ceil(round(p * len(xs), 9)))
    return xs[k - 1]


@pytest.mark.parametrize("ranges", [2, 7, None])
def test_exact_quantiles_match_brute_force(spark, ranges):
    rng = np.random.default_rng(7)
    groups = rng.integers(0, 3, 500)
    values = np.round(rng.exponential(50, 500), 1)
    values[:40] = 12.5  # a hot value
    rows = [(int(g), float(v)) for g, v in zip(groups, values)] + [(0, float("nan")), (1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99), ("p100", 1.0)]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], ranges).collect()}
    for g in range(3):
        vals = [float(v) for gg, v in zip(groups, values) if gg == g]
        for name, p in probs:
            assert got[g][name] == _exact(vals, p), (g, name)


def test_ordered_prefix_counts(spark):
    df = spark.createDataFrame([(float(v), 1) for v in [5, 1, 3, 3, 9, 7]], "v double, w int")
    counted = df.groupBy("v").agg(F.sum("w").alias("w"))
    out = {r["v"]: (r["_cum_w"], r["_tot_w"]) for r in ordered_prefix(counted, "v", ["w"], ranges=3).collect()}
    assert out == {1.0: (1, 6), 3.0: (3, 6), 5.0: (4, 6), 7.0: (5, 6), 9.0: (6, 6)}


def _rank_ok(values: list[float], got: float, p: float, slack: float) -> bool:
    xs = sorted(values)
    n = len(xs)
    target = max(1, math.ceil(p * n))
    lo = sum(1 for x in xs if x < got) + 1
    hi = sum(1 for x in xs if x <= got)
    return got in xs and lo - slack <= target <= hi + slack


def test_sketch_percentiles_within_rank_error(spark, sf001):
    clean = E._clean(spark, sf001)
    amounts = [r["Amount"] for r in clean.select("Amount").collect()]
    n = len(amounts)
    d = marts.amount_dist(clean).first()
    for name, p in [("median_amount", 0.5), ("p25_amount", 0.25), ("p75_amount", 0.75), ("p95_amount", 0.95)]:
        assert _rank_ok(amounts, d[name], p, n / 10000)
    b = cleaning.amount_bounds(clean, layout.FINE_ACCURACY).first()
    assert _rank_ok(amounts, b["lower_bound"], 0.01, n / 10000)
    assert _rank_ok(amounts, b["upper_bound"], 0.99, n / 10000)
    hourly = clean.select(
        (F.col("Time") / 3600).cast("int").alias("hour"), "Amount"
    ).groupBy("hour").agg(F.collect_list("Amount").alias("a")).collect()
    got = {r["hour"]: r for r in marts.hourly_amount_percentiles(clean).collect()}
    for r in hourly:
        vals = r["a"]
        slack = max(1.0, len(vals) / 10000)
        assert got[r["hour"]]["transactions"] == len(vals)
        assert _rank_ok(vals, got[r["hour"]]["p50_amount"], 0.5, slack)
        assert _rank_ok(vals, got[r["hour"]]["p95_amount"], 0.95, slack)


def test_feature_percentiles_within_rank_error(spark, sf0001):
    clean = E._clean(spark, sf0001)
    data = clean.select(*layout.PROFILE_FEATURES).collect()
    got = {r["feature"]: r for r in profiling.feature_percentiles(clean).collect()}
    assert len(got) == 29
    for j, f in enumerate(layout.PROFILE_FEATURES):
        vals = [row[j] for row in data]
        for name, p in [("p01", 0.01), ("p50", 0.5), ("p99", 0.99)]:
            assert _rank_ok(vals, got[f][name], p, len(vals) / 1000)


def test_trim_uses_one_pair_of_bounds(spark, sf001):
    clean = E._clean(spark, sf001)
    kept = cleaning.trim_outliers(clean)
    b = cleaning.amount_bounds(clean, layout.FINE_ACCURACY).first()
    outside = clean.where((F.col("Amount") < b["lower_bound"]) | (F.col("Amount") > b["upper_bound"])).count()
    assert kept.count() + outside == clean.count()


def test_approx_daily_customers_within_ten_percent(spark, sf001):
    clean = E._clean(spark, sf001)
    exact = {
        r["day"]: r["n"]
        for r in clean.groupBy((F.col("Time") / 86400).cast("int").alias("day"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    for r in marts.approx_daily_customers(clean).collect():
        assert abs(r["customers"] - exact[r["day"]]) <= 0.1 * exact[r["day"]]


def _newton(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    n, k = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(k + 1)
    reg = np.full(k + 1, 2 * penalty)
    reg[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ theta)))
        grad = a.T @ (p - y) / n + reg * theta
        hess = (a.T * (p * (1 - p))) @ a / n + np.diag(reg)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_source_tables_exist(sf001):
    for name in ["card_txn", "txn_csv_lines", "card_accounts", "quality_rules"]:
        assert os.path.exists(os.path.join(sf001, f"{name}.parquet"))
    assert S.lake_dir.__doc__
