"""Account change feed: current row per customer and validity ranges per version.

Each customer has a handful of versions, so per-customer grouping and windows are small;
exact repeated versions are removed first so they count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = [
    "customer_id",
    "account_ref",
    "segment",
    "home_country",
    "opened_on",
    "credit_limit",
    "status",
    "updated_at",
]


def status_priority() -> Column:
    """Tie-break between versions with the same instant: closed over blocked over active."""
    s = F.col("status")
    return F.when(s == "closed", 3).when(s == "blocked", 2).when(s == "active", 1).otherwise(0)


def standardized(accounts: DataFrame) -> DataFrame:
    """Distinct versions with segment trimmed and lower-cased and country upper-cased."""
    return accounts.select(*ACCOUNT_COLUMNS).distinct().select(
        "customer_id",
        "account_ref",
        F.lower(F.trim(F.col("segment"))).alias("segment"),
        F.upper(F.col("home_country")).alias("home_country"),
        "opened_on",
        "credit_limit",
        "status",
        "updated_at",
        # Equal (instant, status priority) ties go to the greatest values as landed, in table order.
        F.struct("updated_at", status_priority().alias("_prio"), *ACCOUNT_COLUMNS[1:-1]).alias("_order"),
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per customer: the latest version, ties by status priority, with the
    number of distinct versions. Partial aggregation keeps the shuffle one row per
    customer per task."""
    versions = standardized(accounts)
    latest = versions.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max_by(
            F.struct("account_ref", "segment", "home_country", "opened_on", "credit_limit", "status", "updated_at"),
            F.col("_order"),
        ).alias("_v"),
    )
    return latest.select(
        "customer_id",
        *[F.col(f"_v.{c}").alias(c) for c in ACCOUNT_COLUMNS[1:]],
        "versions",
    )


def account_history(accounts: DataFrame) -> DataFrame:
    """Validity ranges: one kept version per (customer, instant), valid until the next."""
    versions = standardized(accounts)
    per_instant = versions.groupBy("customer_id", "updated_at").agg(
        F.max_by(F.struct("segment", "home_country", "credit_limit", "status"), F.col("_order")).alias("_v")
    )
    nxt = Window.partitionBy("customer_id").orderBy("updated_at")
    valid_to = F.lead("updated_at").over(nxt)
    return per_instant.select(
        "customer_id",
        F.col("_v.segment").alias("segment"),
        F.col("_v.home_country").alias("home_country"),
        F.col("_v.credit_limit").alias("credit_limit"),
        F.col("_v.status").alias("status"),
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


# Reference SQL (DuckDB dialect) over a view named card_accounts, used in tests.

_VERSION_ORDER_SQL = """updated_at DESC,
  CASE status WHEN 'closed' THEN 3 WHEN 'blocked' THEN 2 WHEN 'active' THEN 1 ELSE 0 END DESC,
  account_ref DESC NULLS LAST, segment DESC NULLS LAST, home_country DESC NULLS LAST,
  opened_on DESC NULLS LAST, credit_limit DESC NULLS LAST, status DESC NULLS LAST"""

# One current row per customer with its number of distinct versions (instants as UTC timestamps).
ACCOUNT_CURRENT_SQL = f"""
WITH v AS (SELECT DISTINCT {", ".join(ACCOUNT_COLUMNS)} FROM card_accounts),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_VERSION_ORDER_SQL}) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS versions FROM v)
SELECT customer_id, account_ref, lower(trim(segment)) AS segment, upper(home_country) AS home_country, opened_on,
       credit_limit, status, timezone('UTC', updated_at) AS updated_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1
"""

# Validity ranges of the kept version per customer and instant.
ACCOUNT_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {", ".join(ACCOUNT_COLUMNS)} FROM card_accounts),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY {_VERSION_ORDER_SQL}) AS rn FROM v),
k AS (SELECT * FROM r WHERE rn = 1)
SELECT customer_id, lower(trim(segment)) AS segment, upper(home_country) AS home_country, credit_limit, status,
       timezone('UTC', updated_at) AS valid_from,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at)) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM k
"""
