"""Transactions seen against what came before them: spending velocity, corrected records, account state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.operators import accounts, cleaning

KEYS = ["txn_id", "customer_id", "Time", "Amount", "Class"]


def velocity_features(clean: DataFrame) -> DataFrame:
    """How often and how much each transaction's customer spent in the hour and the day before it.

    Rows of the same second do not count for each other. Spending is summed per second and then per minute. A window is
    made of whole minutes and, at its ends, of the seconds of two more, so the work grows with the number of busy seconds, and
    the busiest customer has at most one row for each minute.
    """
    seconds = clean.groupBy("customer_id", "Time").agg(F.count("*").alias("n"), F.sum("Amount").alias("amount"))
    minutes = seconds.groupBy("customer_id", F.floor(F.col("Time") / 60).alias("minute")).agg(
        F.sort_array(F.collect_list(F.struct("Time", "n", "amount"))).alias("seconds"), F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    in_time = Window.partitionBy("customer_id").orderBy("minute")
    spans = {"1h": layout.SECONDS_PER_HOUR, "24h": layout.SECONDS_PER_DAY}
    columns = [F.lag(F.element_at("seconds.Time", -1)).over(in_time).alias("earlier")]
    for name, span in spans.items():
        whole, first = in_time.rangeBetween(1 - span // 60, -1), in_time.rangeBetween(-span // 60, -span // 60)
        columns += [F.sum("n").over(whole).alias(f"n_{name}"), F.sum("amount").over(whole).alias(f"amount_{name}"), F.first("seconds").over(first).alias(f"first_{name}")]
    near = minutes.select("customer_id", "seconds", *columns).withColumn("now", F.explode("seconds.Time"))

    before = F.filter("seconds", lambda s: s["Time"] < F.col("now"))
    figures = []
    for name, span in spans.items():
        start = F.col("now") - span
        ends = F.concat(before, F.coalesce(F.filter(f"first_{name}", lambda s: s["Time"] >= start), F.slice("seconds", 1, 0)))
        count = F.aggregate(ends, F.coalesce(f"n_{name}", F.lit(0)).cast("long"), lambda total, s: total + s["n"])
        amount = F.aggregate(ends, F.coalesce(f"amount_{name}", F.lit(0.0)), lambda total, s: total + s["amount"])
        figures += [count.alias(f"count_{name}"), F.when(count > 0, amount).alias(f"amount_{name}")]
    since = F.col("now") - F.coalesce(F.array_max(before)["Time"], "earlier")
    sums = near.select(F.col("customer_id").alias("_customer"), F.col("now").alias("_time"), *figures, since.alias("seconds_since_previous"))
    rows = clean.select(*KEYS).join(sums, (F.col("customer_id") == F.col("_customer")) & (F.col("Time") == F.col("_time")))
    return rows.drop("_customer", "_time")


def record_versions(txn: DataFrame) -> DataFrame:
    """Distinct complete and valid records with ``landed_at``, when each first arrived."""
    rows = cleaning.valid_rows(cleaning.complete_rows(txn))
    values = [C.normalized_zero(c) if c in layout.DOUBLE_COLUMNS else F.col(c) for c in layout.DATA_COLUMNS]
    return rows.select(*values, "ingestion_timestamp").groupBy(*layout.DATA_COLUMNS).agg(F.min("ingestion_timestamp").alias("landed_at"))


def corrected_records(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current version of every transaction id with its number of versions, and all versions that it replaced.

    The version that landed last is current; among equals the greatest record is, column by column.
    """
    order = F.struct("landed_at", *layout.DATA_COLUMNS)
    latest = versions.groupBy("txn_id").agg(F.max(order).alias("latest"), F.count("*").alias("versions"))
    current = latest.select(*[F.col(f"latest.{c}").alias(c) for c in [*layout.DATA_COLUMNS, "landed_at"]], "versions")
    replaced = versions.join(latest.where("versions > 1").select("txn_id", "latest"), "txn_id").where(order < F.col("latest"))
    return cleaning.typed_rows(current), cleaning.typed_rows(replaced.select(*layout.DATA_COLUMNS, "landed_at"))


def with_account_state(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """Each transaction with its customer's account version at the event time; NULLs where there is none yet."""
    state = ["segment", "home_country", "credit_limit", "status", "valid_from"]
    versions = accounts.account_history(feed).select(F.col("customer_id").alias("owner"), *state, "valid_to")
    instant = F.timestamp_seconds(F.lit(layout.CAPTURE_START_EPOCH_SECONDS) + F.col("Time").cast("bigint"))
    valid = (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
    return clean.select(*KEYS).join(versions, (F.col("customer_id") == F.col("owner")) & valid, "left").select(*KEYS, *state)


# Reference SQL (DuckDB dialect) over views named after the landed tables, used in tests.

_KEYS = ", ".join(KEYS)
_DATA = ", ".join(layout.DATA_COLUMNS)

# Spending of the same customer in the hour and the day before each clean transaction.
VELOCITY_FEATURES_SQL = f"""
WITH c AS ({cleaning.CLEAN_ROWS_SQL})
SELECT {_KEYS}, count(*) OVER h AS count_1h, sum(Amount) OVER h AS amount_1h, count(*) OVER d AS count_24h,
       sum(Amount) OVER d AS amount_24h, Time - max(Time) OVER p AS seconds_since_previous
FROM c
WINDOW h AS (PARTITION BY customer_id ORDER BY Time RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
       d AS (PARTITION BY customer_id ORDER BY Time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
       p AS (PARTITION BY customer_id ORDER BY Time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# The version of each transaction id that landed last.
CORRECTED_RECORDS_SQL = f"""
WITH v AS (SELECT {_DATA}, min(ingestion_timestamp) AS landed FROM card_txn
           WHERE {" AND ".join(f"{c} IS NOT NULL" for c in layout.DATA_COLUMNS)}
             AND {" AND ".join(f"NOT {cleaning.sql_is_nan(c)}" for c in layout.DOUBLE_COLUMNS)}
             AND Amount >= 0 AND Time >= 0 AND Class IN (0, 1) GROUP BY {_DATA}),
r AS (SELECT *, count(*) OVER (PARTITION BY txn_id) AS versions,
             row_number() OVER (PARTITION BY txn_id ORDER BY landed DESC, {", ".join(f"{c} DESC" for c in layout.DATA_COLUMNS)}) AS place FROM v)
SELECT {", ".join("CAST(trunc(Time) AS INTEGER) AS Time" if c == "Time" else c for c in layout.DATA_COLUMNS)},
       timezone('UTC', landed) AS landed_at, versions
FROM r WHERE place = 1
"""

# Clean transactions with the account version valid at their event time.
ACCOUNT_STATE_SQL = f"""
WITH c AS ({cleaning.CLEAN_ROWS_SQL}), h AS ({accounts.ACCOUNT_HISTORY_SQL})
SELECT {", ".join("c." + k for k in KEYS)}, segment, home_country, credit_limit, status, valid_from
FROM c LEFT JOIN h ON c.customer_id = h.customer_id
  AND valid_from <= TIMESTAMP '2026-03-02' + to_seconds(c.Time) AND (valid_to IS NULL OR TIMESTAMP '2026-03-02' + to_seconds(c.Time) < valid_to)
"""
