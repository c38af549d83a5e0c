"""Hand-checkable cases for cleaning, marts, checks and profiles."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardlake import layout
from cardlake.operators import cleaning, marts, profiling, quality
from tests.fixtures import NAN, edge_rows, txn


def test_clean_rows_steps(spark):
    df = txn(spark, edge_rows())
    funnel = {r["step"]: r["rows"] for r in cleaning.cleaning_funnel(df).collect()}
    assert funnel["input"] == 16
    assert funnel["complete"] == 12
    assert funnel["distinct"] == 11
    assert funnel["valid"] == 8
    assert funnel["typed"] == 8
    assert funnel["trimmed"] <= 8
    clean = cleaning.clean_rows(df)
    # Rows equal only after Time truncation stay separate.
    assert clean.where(F.col("txn_id") == 5).count() == 2
    assert dict(clean.dtypes)["Time"] == "int"


def test_hourly_and_buckets(spark):
    clean = cleaning.clean_rows(txn(spark, edge_rows()))
    hourly = {r["hour"]: r for r in marts.fraud_hourly(clean).collect()}
    assert {h: r["total_transactions"] for h, r in hourly.items()} == {0: 3, 1: 1, 2: 2, 24: 1, 27: 1}
    assert hourly[0]["fraud_amount"] == 10.0
    assert hourly[1]["fraud_amount"] is None
    assert hourly[24]["fraud_amount"] == 500.0
    buckets = [r["total_transactions"] for r in marts.fraud_amount_buckets(clean).orderBy("bucket_order").collect()]
    assert buckets == [2, 1, 1, 2, 1, 1]
    stats = marts.fraud_stats(clean).first()
    assert (stats["total_frauds"], stats["fraud_rate"]) == (2, 0.25)
    assert math.isclose(stats["total_amount"], 1769.99)


def test_exact_percentiles_observed_values(spark):
    clean = cleaning.clean_rows(txn(spark, edge_rows()))
    d = marts.amount_dist_exact(clean).first()
    assert (d["p25_amount"], d["median_amount"], d["p75_amount"], d["p95_amount"]) == (9.99, 50.0, 100.0, 1000.0)
    rows = [(i, 1, float(i), 0.1, float(a), 0) for i, a in enumerate([1, 2, 3, 4], start=1)]
    d = marts.amount_dist_exact(cleaning.clean_rows(txn(spark, rows))).first()
    assert d["median_amount"] == 2.0


def test_empty_input(spark):
    empty = cleaning.clean_rows(txn(spark, edge_rows()).limit(0))
    stats = marts.fraud_stats(empty).collect()
    assert len(stats) == 1
    assert stats[0]["total_transactions"] == 0 and stats[0]["total_frauds"] == 0
    assert stats[0]["fraud_rate"] is None and stats[0]["avg_amount"] is None
    assert cleaning.trim_outliers(empty).count() == 0
    assert cleaning.trim_outliers_exact(empty).count() == 0
    bounds = cleaning.amount_bounds_exact(empty).first()
    assert bounds["lower_bound"] is None and bounds["upper_bound"] is None
    report = quality.outlier_report_exact(txn(spark, edge_rows()).limit(0)).first()
    assert report["count"] == 0 and report["lower_bound"] is None


def test_one_row_class_has_null_std(spark):
    clean = cleaning.clean_rows(txn(spark, edge_rows()))
    by_class = {r["Class"]: r for r in marts.amount_dist_by_class_exact(clean).collect()}
    assert by_class[1]["std_amount"] is not None
    single = cleaning.clean_rows(txn(spark, [(1, 1, 1.0, 0.1, 5.0, 1), (2, 1, 2.0, 0.1, 6.0, 0), (3, 1, 3.0, 0.1, 7.0, 0)]))
    by_class = {r["Class"]: r for r in marts.amount_dist_by_class(single).collect()}
    assert by_class[1]["std_amount"] is None


def test_raw_checks(spark):
    df = txn(spark, edge_rows())
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_report(df).collect()}
    assert (nulls["Time"], nulls["V1"], nulls["Amount"], nulls["Class"]) == (0, 1, 1, 1)
    ranges = {r["issue"]: r["count"] for r in quality.range_report(df).collect()}
    assert ranges == {"invalid_amount": 1, "invalid_time": 1}
    assert quality.invalid_class(df).first()["count"] == 1
    assert quality.nonpositive_amount(df).first()["count"] == 2
    nonfinite = {r["column_name"]: r for r in quality.nonfinite_report(df).collect()}
    assert (nonfinite["Amount"]["null_count"], nonfinite["Amount"]["nan_count"]) == (1, 1)
    dup = {r["metric"]: r["value"] for r in quality.duplicate_summary(df).collect()}
    assert dup == {"total_rows": 16, "distinct_rows": 15, "duplicate_rows": 1}


def test_duplicate_rows_with_a_column_named_count(spark):
    df = txn(spark, edge_rows()).withColumnRenamed("Class", "count")
    cols = [c if c != "Class" else "count" for c in layout.DATA_COLUMNS]
    rows = quality.duplicate_rows(df, cols).collect()
    assert len(rows) == 1 and rows[0]["copies"] == 2


def test_triple_copy_counts_two_surplus(spark):
    rows = [(1, 1, 1.0, 0.1, 5.0, 0)] * 3 + [(2, 1, 2.0, 0.1, 6.0, 0)]
    df = txn(spark, rows)
    dup = {r["metric"]: r["value"] for r in quality.duplicate_summary(df).collect()}
    assert dup["duplicate_rows"] == 2
    listed = quality.duplicate_rows(df).collect()
    assert len(listed) == 1 and listed[0]["copies"] == 3


def test_schema_report_flags_missing_and_mismatch(spark):
    clean = cleaning.clean_rows(txn(spark, edge_rows()))
    broken = clean.drop("V7").withColumn("Amount", F.col("Amount").cast("string")).withColumn("extra", F.lit(1))
    report = {r["column_name"]: r for r in quality.schema_report(spark, broken.schema).collect()}
    assert len(report) == 31
    assert report["V7"]["actual_type"] == "MISSING" and report["V7"]["status"] == "MISMATCH"
    assert report["Amount"]["actual_type"] == "StringType()" and report["Amount"]["status"] == "MISMATCH"
    assert report["Time"]["status"] == "OK"
    raw = {r["column_name"]: r for r in quality.schema_report(spark, txn(spark, edge_rows()).schema).collect()}
    assert raw["Time"]["actual_type"] == "DoubleType()" and raw["Time"]["status"] == "MISMATCH"


def test_correlation_null_for_constant_and_ranked_last(spark):
    rows = [(i, 1, float(i), float(i % 3), float(10 + i), i % 2) for i in range(1, 9)]
    df = txn(spark, rows, features={2: 1.0})
    corr = {r["feature"]: r["correlation"] for r in profiling.feature_correlations(df).collect()}
    assert corr["V2"] is None
    assert corr["V1"] is not None
    ranked = profiling.rank_features(profiling.feature_correlations(df)).collect()
    null_ranks = [r["rank"] for r in ranked if r["correlation"] is None]
    assert null_ranks == sorted(null_ranks) and min(null_ranks) > max(r["rank"] for r in ranked if r["correlation"] is not None)


def test_describe_nan_semantics(spark):
    df = txn(spark, edge_rows())
    d = {r["column_name"]: r for r in profiling.describe(df).collect()}
    assert d["Amount"]["count"] == 15
    assert math.isnan(d["Amount"]["mean"]) and math.isnan(d["Amount"]["max"])
    assert d["Amount"]["min"] == -1.0
    assert d["txn_id"]["count"] == 16


def test_profile_hourly_rates_on_raw(spark):
    df = txn(spark, edge_rows() + [(20, 1, None, 0.1, 1.0, 1), (21, 1, NAN, 0.1, 1.0, 1)])
    rates = {r["hour"]: r for r in profiling.hourly_rates(df).collect()}
    # -5 s truncates into hour 0; NULL Time is its own group; NaN Time is left out.
    assert rates[None]["total_transactions"] == 1
    assert sum(r["total_transactions"] for r in rates.values()) == 17
    bands = {r["amount_bucket"]: r["total_transactions"] for r in profiling.bucket_rates(df).collect()}
    assert bands["1000+"] == 3


def test_business_rules(spark):
    df = txn(spark, edge_rows())
    rules = spark.createDataFrame(
        [
            (1, "amount_non_negative", "Amount", "range", 0.0, None, True, None, None, "error", True, 1),
            (2, "amount_positive", "Amount", "range", 0.0, None, False, None, None, "warn", True, 1),
            (3, "class_domain", "Class", "in_set", None, None, None, None, [0, 1], "error", True, 1),
            (4, "v1_present", "V1", "not_null", None, None, None, None, None, "warn", True, 1),
            (5, "amount_finite", "Amount", "finite", None, None, None, None, None, "error", True, 1),
            (6, "absent", "Merchant", "in_set", None, None, None, None, [1], "warn", True, 1),
            (7, "inactive", "Amount", "range", 0.0, None, True, None, None, "warn", False, 1),
            (8, "time_window", "Time", "range", 0.0, 86400.0, True, False, None, "warn", True, 1),
        ],
        "rule_id bigint, rule_name string, column_name string, rule_kind string, min_value double, "
        "max_value double, min_inclusive boolean, max_inclusive boolean, allowed_values array<int>, "
        "severity string, active boolean, version int",
    ).withColumn("updated_at", F.current_timestamp())
    out = {r["rule_id"]: r for r in quality.business_rules(df, rules).collect()}
    assert 7 not in out
    assert out[1]["violations"] == 1
    assert out[2]["violations"] == 2
    assert out[3]["violations"] == 1
    assert out[4]["violations"] == 1
    assert out[5]["violations"] == 1
    assert out[6]["violations"] is None and out[6]["violation_rate"] is None
    assert out[8]["violations"] == 3
    assert math.isclose(out[1]["violation_rate"], 1 / 16)


def test_band_of_only_null_labels_has_zero_rate(spark):
    df = txn(spark, [(1, 1, 1.0, 0.1, 5000.0, None), (2, 1, 2.0, 0.1, 5.0, 1)])
    bands = {r["amount_bucket"]: r for r in profiling.bucket_rates(df).collect()}
    assert (bands["1000+"]["total_frauds"], bands["1000+"]["fraud_rate"]) == (0, 0.0)
    assert bands["0-10"]["fraud_rate"] == 1.0


def test_customer_bursts_match_brute_force(spark, sf001):
    from cardlake.plans import entrypoints as E

    clean = E._clean(spark, sf001)
    rows = clean.select("customer_id", "Time", "Amount", "Class").collect()
    want = {}
    # Windows of 3600 s starting every 900 s; a row at t belongs to starts s with s <= t < s + 3600.
    for r in rows:
        t = r["Time"]
        first = (t // 900) * 900 - 2700
        for s in range(first, t + 1, 900):
            if s <= t < s + 3600:
                acc = want.setdefault((r["customer_id"], s), [0, 0.0, 0])
                acc[0] += 1
                acc[1] += r["Amount"]
                acc[2] += r["Class"]
    want = {k: v for k, v in want.items() if v[0] >= 5}
    got = {(r["customer_id"], r["window_start"]): r for r in marts.customer_bursts(clean).collect()}
    assert set(got) == set(want)
    for k, (n, amount, frauds) in want.items():
        assert got[k]["transactions"] == n and got[k]["frauds"] == frauds
        assert got[k]["window_end"] == k[1] + 3600
        assert math.isclose(got[k]["total_amount"], amount, rel_tol=1e-9)
