"""Velocity, corrections and account state on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators import cleaning, histories
from tests.fixtures import txn


def test_velocity_windows_exclude_the_same_second_and_reach_across_days(spark):
    times = [0, 86_399, 86_400, 86_400, 90_000, 90_001, 500_000]
    rows = [(k, 1, float(t), 0.5, 2.0, 0) for k, t in enumerate(times)] + [(9, 2, 5.0, 0.5, 1.0, 0)]
    found = {r.txn_id: r for r in histories.velocity_features(cleaning.clean_rows(txn(spark, rows))).collect()}
    for k, now in enumerate(times):
        hour, day = (sum(now - span <= t < now for t in times) for span in (3600, 86_400))
        earlier = [t for t in times if t < now]
        assert found[k][5:] == (hour, 2.0 * hour or None, day, 2.0 * day or None, now - max(earlier) if earlier else None)
    assert found[9][5:] == (0, None, 0, None, None)


def test_velocity_of_a_customer_busy_every_second(spark):
    columns = [F.col("id").alias("txn_id"), F.lit(1).alias("customer_id"), F.col("id").cast("int").alias("Time"), F.lit(0.5).alias("Amount"), F.lit(0).alias("Class")]
    rows = histories.velocity_features(spark.range(2 * 86_400).select(*columns))
    hour, day = F.least(F.col("Time"), F.lit(3600)), F.least(F.col("Time"), F.lit(86_400))
    right = (F.col("count_1h") == hour) & (F.col("count_24h") == day) & ((F.col("Time") == 0) | ((F.col("amount_24h") == day / 2) & (F.col("seconds_since_previous") == 1)))
    assert rows.where(right).count() == 2 * 86_400


def test_corrections_keep_the_last_landed_version_and_list_the_replaced_ones(spark):
    rows = txn(spark, [(1, 1, 5.0, 0.5, 10.0, 0), (1, 1, 5.0, 0.5, 20.0, 0), (1, 1, 5.0, 0.5, -1.0, 0), (2, 1, 5.5, 0.5, 3.0, 0)])
    later = rows.where("Amount = 10").withColumn("ingestion_timestamp", F.lit(dt.datetime(2026, 3, 9)))
    current, replaced = histories.corrected_records(histories.record_versions(rows.unionByName(later)))
    assert sorted((r.txn_id, r.Time, r.Amount, r.versions) for r in current.collect()) == [(1, 5, 20.0, 2), (2, 5, 3.0, 1)]
    assert [(r.txn_id, r.Amount) for r in replaced.collect()] == [(1, 10.0)]


def test_empty_tables(spark):
    none = txn(spark, [(1, 1, 5.0, 0.5, 10.0, 0)]).limit(0)
    assert histories.velocity_features(cleaning.clean_rows(none)).count() == 0
    assert [t.count() for t in histories.corrected_records(histories.record_versions(none))] == [0, 0]
