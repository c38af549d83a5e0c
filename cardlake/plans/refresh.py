"""A lake of bronze, silver and hourly gold that new export files update together.

A load writes its part of every table under its own attempt and then records it with one commit. Readers only see
committed attempts, so a stop between any two writes leaves the lake as it was, and a rerun loads the same files once. Nothing is overwritten: of
an hour's gold rows the one from the latest load counts. Faulty deliveries are withdrawn the same way: the load that withdraws them lists what
leaves each table, and readers skip listed rows of earlier loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.functions.measures import FRAUD_MEASURE_NAMES
from cardlake.operators import cleaning, marts
from cardlake.plans import incremental as I
from cardlake.sources import exports

LOG_SCHEMA = "file_name string, load bigint, batch_id string, attempt_id string, committed_at timestamp"


def loads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The commit log: a row per load and file, and one without a file for the load itself. ``load`` counts up."""
    log = I.read_or_none(spark, f"{lake_dir}/loads")
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def _store(df: DataFrame, lake_dir: str, table: str, attempt: str, partition_by: str | None = None) -> DataFrame:
    """Write a load's part of a table and read it back."""
    path = f"{lake_dir}/{table}/attempt_id={attempt}"
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _add(records: DataFrame, lake_dir: str, attempt: str) -> None:
    """Add the records' clean rows that silver lacks, and the new figures of the hours that these touch."""
    spark = records.sparkSession
    candidates = I.batch_candidates(records)
    silver = read_layer(spark, lake_dir, "silver")
    if silver is not None:
        same_days = silver.where(F.col("day").isin(cleaning.event_days(records)))
        candidates = candidates.join(same_days.select(*I.SILVER_KEY), I.SILVER_KEY, "left_anti")
    fresh = _store(candidates.withColumn("processing_timestamp", F.current_timestamp()), lake_dir, "silver", attempt, "day")
    touched = fresh.select(C.elapsed_hour().alias("_hour")).distinct()
    columns = ["Time", "Amount", "Class"]
    rows = fresh.select(*columns)
    if silver is not None:
        rows = rows.unionByName(silver.where(F.col("day").isin(cleaning.event_days(fresh))).select(*columns))
    rows = rows.withColumn("_hour", C.elapsed_hour()).join(touched, "_hour", "left_semi")
    _store(marts.fraud_hourly(rows), lake_dir, "gold", attempt)


def _commit(files: DataFrame, lake_dir: str, run_id: str, attempt: str) -> None:
    spark = files.sparkSession
    load = (loads(spark, lake_dir).agg(F.max("load")).first()[0] or 0) + 1
    itself = spark.createDataFrame([(None,)], "file_name string")
    I.commit(spark, f"{lake_dir}/loads", run_id, attempt, files.select("file_name").unionByName(itself).withColumn("load", F.lit(load).cast("bigint")))


def start_lake(landed: DataFrame, lake_dir: str) -> None:
    """Fill a new lake from landed transactions; a lake that was filled before stays as it is."""
    if loads(landed.sparkSession, lake_dir).where("batch_id = 'start'").isEmpty():
        attempt = I.new_attempt("start")
        bronze = _store(landed.select(*layout.BRONZE_SCHEMA.fieldNames()), lake_dir, "bronze", attempt)
        _add(bronze, lake_dir, attempt)
        _commit(bronze.select(F.col("source_file").alias("file_name")).limit(0), lake_dir, "start", attempt)


def load_exports(lines: DataFrame, lake_dir: str, run_id: str) -> DataFrame:
    """Load the export files among ``lines`` that the lake does not have yet; returns the hourly gold table.

    Records go to bronze, clean ones that silver lacks to silver, and the hours they touch to gold. Rejected files and malformed
    lines go to the quarantine. A run that was committed under the same id does nothing.
    """
    spark = lines.sparkSession
    run_id = I.batch_folder_id(run_id)
    log = loads(spark, lake_dir)
    if log.where(F.col("batch_id") == run_id).isEmpty():
        attempt = I.new_attempt(run_id)
        known = log.where("file_name is not null").select("file_name")
        # The files are listed first, so that the rows loaded and the files recorded are the same.
        files = _store(lines.select("file_name").distinct().join(known, "file_name", "left_anti"), lake_dir, "pending", attempt)
        arrived = lines.join(files, "file_name", "left_semi")
        bronze = _store(exports.bronze_records(arrived), lake_dir, "bronze", attempt)
        _store(exports.quarantine(arrived), lake_dir, "quarantine", attempt)
        _add(bronze, lake_dir, attempt)
        _commit(files, lake_dir, run_id, attempt)
    return read_hourly(spark, lake_dir)


def withdraw(spark: SparkSession, lake_dir: str, faulty: Column, run_id: str) -> DataFrame:
    """Take deliveries back out of the lake; returns the hours that lose records, with their figures before and after.

    ``faulty`` judges a delivery by its source_file and ingestion_timestamp. Its rows leave bronze. A record leaves silver if no other
    delivery holds it, and only the hours of such records are computed again. Withdrawn files count as loaded, so that a later load
    does not bring them back. A run that was committed under the same id changes nothing and returns the same report.
    """
    run_id = I.batch_folder_id(run_id)
    done = loads(spark, lake_dir).where(F.col("batch_id") == run_id).first()
    attempt = done["attempt_id"] if done else I.new_attempt(run_id)
    if done is None:
        bronze, silver = read_layer(spark, lake_dir, "bronze"), read_layer(spark, lake_dir, "silver")
        deliveries = _store(bronze.select(*layout.LINEAGE_COLUMNS).where(faulty).distinct(), lake_dir, "bronze_removed", attempt)
        withdrawn = bronze.join(deliveries, layout.LINEAGE_COLUMNS, "left_semi")
        others = bronze.join(deliveries, layout.LINEAGE_COLUMNS, "left_anti").join(withdrawn.select("txn_id").distinct(), "txn_id", "left_semi")
        lost = I.batch_candidates(withdrawn).join(I.batch_candidates(others), I.SILVER_KEY, "left_anti").select(*I.SILVER_KEY)
        lost = _store(lost, lake_dir, "silver_removed", attempt)
        touched = lost.select(C.time_to_int("_landed_time").alias("Time")).select(C.elapsed_hour().alias("hour")).distinct()
        days = [r["day"] for r in lost.select("day").distinct().collect()]
        rows = silver.where(F.col("day").isin(days)).join(lost, I.SILVER_KEY, "left_anti").select("Time", "Amount", "Class")
        rows = rows.withColumn("hour", C.elapsed_hour()).join(touched, "hour", "left_semi").drop("hour")
        # An hour without records keeps a row that counts none, which hides the hour's earlier rows.
        after = touched.join(marts.fraud_hourly(rows), "hour", "left").fillna(0, ["total_transactions", "total_frauds"])
        after = _store(after, lake_dir, "gold", attempt)
        _store(_restatement(read_hourly(spark, lake_dir), after), lake_dir, "restated", attempt)
        _commit(spark.createDataFrame([], "file_name string"), lake_dir, run_id, attempt)
    return spark.read.parquet(f"{lake_dir}/restated/attempt_id={attempt}").orderBy("hour")


def _restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts, frauds and amounts of the hours in ``after``, next to those that they replace."""
    names = {"transactions": "total_transactions", "frauds": "total_frauds", "amount": "total_amount"}
    sides = [df.select("hour", *[F.col(c).alias(f"{n}_{side}") for n, c in names.items()]) for df, side in ((before, "before"), (after, "after"))]
    return sides[1].join(sides[0], "hour").select("hour", *[f"{n}_{side}" for n in names for side in ("before", "after")])


def read_layer(spark: SparkSession, lake_dir: str, table: str) -> DataFrame | None:
    """The committed rows of bronze, silver or quarantine without those withdrawn since; None before the first load."""
    rows, removed = I.read_or_none(spark, f"{lake_dir}/{table}"), I.read_or_none(spark, f"{lake_dir}/{table}_removed")
    if rows is None:
        return None
    order = loads(spark, lake_dir).where("file_name is null").select("attempt_id", "load")
    rows = rows.join(order, "attempt_id").drop("attempt_id")
    if removed is not None:
        keys = [c for c in removed.columns if c != "attempt_id"]
        removed = removed.join(order, "attempt_id").select(F.col("load").alias("_removed_in"), *[F.col(c).alias(f"_removed_{c}") for c in keys])
        same = [F.col(c) == F.col(f"_removed_{c}") for c in keys]
        rows = rows.join(removed, [*same, F.col("load") < F.col("_removed_in")], "left_anti")
    return rows.drop("load")


def read_hourly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The fraud measures per elapsed hour, each hour as the last load that touched it left it."""
    gold = I.read_or_none(spark, f"{lake_dir}/gold")
    if gold is None:
        return marts.fraud_hourly(spark.createDataFrame([], "Time int, Amount double, Class int"))
    order = loads(spark, lake_dir).where("file_name is null").select("attempt_id", "load")
    row = F.struct(*[c for c in gold.columns if c != "attempt_id"])
    latest = gold.join(order, "attempt_id").groupBy(F.col("hour").alias("_hour")).agg(F.max_by(row, "load").alias("r"))
    return latest.where("r.total_transactions > 0").select("r.hour", *[f"r.{c}" for c in FRAUD_MEASURE_NAMES]).orderBy("hour")


# Reference SQL (DuckDB dialect) over a view named card_txn: hours restated when the deliveries of 2026-03-06 are withdrawn, redeliveries excepted.
WITHDRAWN_HOURS_SQL = f"""
WITH kept AS (SELECT * FROM card_txn WHERE CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) <> DATE '2026-03-06' OR ends_with(source_file, '_redelivered.csv')),
b AS (SELECT CAST(trunc(Time / 3600) AS INTEGER) AS hour, count(*) AS n, sum(Class) AS f, sum(Amount) AS a FROM ({cleaning.CLEAN_ROWS_SQL}) AS x GROUP BY 1),
k AS (SELECT CAST(trunc(Time / 3600) AS INTEGER) AS hour, count(*) AS n, sum(Class) AS f, sum(Amount) AS a
      FROM ({cleaning.CLEAN_ROWS_SQL.replace("FROM card_txn", "FROM kept")}) AS x GROUP BY 1)
SELECT b.hour, b.n AS transactions_before, coalesce(k.n, 0) AS transactions_after, CAST(b.f AS BIGINT) AS frauds_before,
       CAST(coalesce(k.f, 0) AS BIGINT) AS frauds_after, b.a AS amount_before, k.a AS amount_after
FROM b LEFT JOIN k USING (hour) WHERE b.n > coalesce(k.n, 0)
"""
