"""Dated versions of the hourly fraud table, so that a past report can be reproduced and a later restatement explained.

A version is the whole table as of the end of one UTC landing date. Records count from the date on which they first landed, so that
one grouping of the records and running totals per hour give all versions. Published versions are never written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import columns as C
from cardlake.functions.measures import FRAUD_MEASURE_NAMES
from cardlake.operators import cleaning, histories
from cardlake.plans import incremental as I

TOTALS = ["total_transactions", "total_frauds", "total_amount", "fraud_amount", "nonfraud_amount"]


def hourly_as_of(txn: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The hourly fraud table as of the end of each date, with ``published_on``."""
    records = cleaning.typed_rows(histories.record_versions(txn).withColumn("since", C.utc_date("landed_at")))
    fraud = F.col("Class") == 1
    added = records.groupBy(C.elapsed_hour().alias("hour"), "since").agg(
        F.count("*").alias("total_transactions"),
        F.count_if(fraud).alias("total_frauds"),
        F.sum("Amount").alias("total_amount"),
        F.sum(F.when(fraud, F.col("Amount"))).alias("fraud_amount"),
        F.sum(F.when(~fraud, F.col("Amount"))).alias("nonfraud_amount"),
    )
    # One row per hour and date on which records for it landed.
    by_date = Window.partitionBy("hour").orderBy("since")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = added.select("hour", "since", F.lead("since").over(by_date).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    all_dates = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    valid = F.filter(all_dates, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    versions = totals.withColumn("published_on", F.explode(valid))
    legit = F.col("total_transactions") - F.col("total_frauds")
    means = {
        "fraud_rate": F.try_divide("total_frauds", "total_transactions"),
        "avg_amount": F.try_divide("total_amount", "total_transactions"),
        "avg_fraud_amount": F.try_divide("fraud_amount", "total_frauds"),
        "avg_nonfraud_amount": F.try_divide(F.col("nonfraud_amount"), legit),
    }
    return versions.withColumns(means).select("published_on", "hour", *FRAUD_MEASURE_NAMES)


def publish_versions(txn: DataFrame, lake_dir: str) -> DataFrame:
    """Publish a version for every landing date that has none yet; returns all versions.

    Call it once a date's files have all landed. What lands for a published date afterwards counts from the next version on.
    """
    spark, log_dir = txn.sparkSession, f"{lake_dir}/published"
    log = I.read_or_none(spark, log_dir)
    landed = txn.select(C.utc_date("ingestion_timestamp").alias("published_on")).distinct()
    # One row per landing date.
    dates = sorted(r["published_on"] for r in (landed if log is None else landed.join(log, "published_on", "left_anti")).collect())
    if dates:
        attempt = I.new_attempt("versions")
        hourly_as_of(txn, dates).write.parquet(f"{lake_dir}/versions/attempt_id={attempt}")
        I.commit(spark, log_dir, attempt, attempt, spark.createDataFrame([(d,) for d in dates], "published_on date"))
    return read_versions(spark, lake_dir)


def read_versions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All published versions; none before the first."""
    versions = I.read_committed(spark, f"{lake_dir}/versions", f"{lake_dir}/published")
    return _no_versions(spark) if versions is None else versions


def _no_versions(spark: SparkSession) -> DataFrame:
    counts = ("total_transactions", "total_frauds")
    return spark.createDataFrame([], "published_on date, hour int, " + ", ".join(f"{c} {'bigint' if c in counts else 'double'}" for c in FRAUD_MEASURE_NAMES))


def read_version(spark: SparkSession, lake_dir: str, published_on: dt.date) -> DataFrame:
    """The hourly fraud table as it was published for one date."""
    return read_versions(spark, lake_dir).where(F.col("published_on") == F.lit(published_on)).drop("published_on").orderBy("hour")


def version_changes(versions: DataFrame) -> DataFrame:
    """The hours that gained records in each version, with their figures in the version before; NULL where the hour is new."""
    order = Window.partitionBy("hour").orderBy("published_on")
    before = {"previous_transactions": "total_transactions", "previous_frauds": "total_frauds", "previous_amount": "total_amount"}
    rows = versions.withColumns({name: F.lag(c).over(order) for name, c in before.items()})
    gained = F.col("previous_transactions").isNull() | (F.col("total_transactions") > F.col("previous_transactions"))
    return rows.where(gained).select("published_on", "hour", "total_transactions", "total_frauds", "fraud_rate", "total_amount", *before)
