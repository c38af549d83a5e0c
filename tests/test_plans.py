"""Plan shape: no Python UDFs, filters and column pruning reach the scan, single scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cardlake.operators import profiling, quality
from cardlake.plans import entrypoints as E
from cardlake.sources import tables as S


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "fraud_hourly",
        "amount_dist_exact",
        "segment_fraud_summary",
        "dq_txn_id_conflicts",
        "csv_type_inference",
        "feature_correlations",
        "profile_describe",
        "account_history",
        "hourly_amount_percentiles",
    ],
)
def test_no_python_udfs(spark, sf0001, name):
    text = plan_text(getattr(E, f"run_{name}")(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_clean_rows_filters_reach_the_scan(spark, sf0001):
    text = plan_text(E._clean(spark, sf0001))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "IsNotNull(txn_id)" in pushed and "GreaterThanOrEqual(Amount,0.0)" in pushed


def test_profile_pruned_to_needed_columns(spark, sf0001):
    text = plan_text(E.run_profile_amount_signs(spark, sf0001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<Amount:double>"]


@pytest.mark.parametrize(
    "build",
    [
        quality.null_report,
        quality.range_report,
        quality.null_counts_wide,
        quality.nonfinite_report,
        profiling.amount_signs,
    ],
)
def test_single_scan(spark, sf0001, build):
    text = plan_text(build(S.card_txn(spark, sf0001)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


@pytest.mark.parametrize("name", ["amount_dist_exact", "quantile_bounds_exact", "trim_outliers_exact", "dq_outlier_report_exact"])
def test_exact_percentiles_never_gather_a_group(spark, sf0001, name):
    text = plan_text(getattr(E, f"run_{name}")(spark, sf0001))
    for gathering in ("percentile_disc", "collect_list", "collect_set", "percentile("):
        assert gathering not in text


def test_only_bounded_tables_are_broadcast(spark, sf0001):
    # Explicit broadcasts in the cleaning and trimming path are one-row tables.
    text = plan_text(E.run_trim_outliers(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", text, flags=re.M)) == 1
    assert "BroadcastNestedLoopJoin" in text


def test_row_checks_and_rules_share_one_scan(spark, sf0001):
    """The summary scans the transactions once for all row checks and rules, and once for duplicates."""
    text = plan_text(quality.dq_summary(S.card_txn(spark, sf0001), S.quality_rules(spark, sf0001)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 2


def test_describe_keeps_one_row_per_record(spark, sf0001):
    text = plan_text(E.run_profile_describe(spark, sf0001))
    scans = text[: text.index("(1) Scan parquet")]
    assert "Expand" not in scans and "SortMergeJoin" not in scans
