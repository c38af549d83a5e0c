"""Gold marts: fraud measures and amount distributions by time, band, label and customer.

All inputs are clean rows (see ``cleaning.clean_rows``). Groupings use partial (map-side)
aggregation, so a customer holding a large share of rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.functions import measures as M
from cardlake.functions.quantiles import exact_quantiles
from cardlake.operators.cleaning import CLEAN_ROWS_SQL


def fraud_stats(clean: DataFrame) -> DataFrame:
    """One row labelled 'ALL' with the nine fraud measures over every clean row."""
    return clean.agg(*M.fraud_measures()).select(F.lit("ALL").alias("Class"), *M.FRAUD_MEASURE_NAMES)


def fraud_hourly(clean: DataFrame) -> DataFrame:
    """The nine fraud measures per elapsed hour; empty hours have no row."""
    return (
        clean.groupBy(C.elapsed_hour().alias("hour"))
        .agg(*M.fraud_measures())
        .orderBy("hour")
    )


def fraud_amount_buckets(clean: DataFrame) -> DataFrame:
    """The nine fraud measures per amount band, in band order."""
    return (
        clean.groupBy(C.amount_band().alias("amount_bucket"), C.amount_band_order().alias("bucket_order"))
        .agg(*M.fraud_measures())
        .orderBy("bucket_order")
    )


def _dist(grouped, by_cols: list, accuracy: int) -> DataFrame:
    return grouped.agg(*M.moment_measures(), *M.approx_percentile_measures("Amount", accuracy)).select(
        *by_cols, "min_amount", "max_amount", "avg_amount", "std_amount", *M.unpack_percentiles()
    )


def amount_dist(clean: DataFrame, accuracy: int = layout.FINE_ACCURACY) -> DataFrame:
    """Amount distribution over all rows, labelled 'ALL', with sketch percentiles."""
    out = _dist(clean.groupBy(), [], accuracy)
    return out.select(F.lit("ALL").alias("Class"), *out.columns)


def amount_dist_by_class(clean: DataFrame, accuracy: int = layout.FINE_ACCURACY) -> DataFrame:
    """Amount distribution per label, with sketch percentiles."""
    return _dist(clean.groupBy("Class"), ["Class"], accuracy).orderBy("Class")


def _dist_exact(clean: DataFrame, by: list[str]) -> DataFrame:
    moments = clean.groupBy(*by).agg(*M.moment_measures())
    pcts = exact_quantiles(clean, "Amount", M.DIST_PERCENTILES, by)
    joined = moments.crossJoin(pcts) if not by else moments.join(pcts, by, "left")
    return joined.select(
        *by, "min_amount", "max_amount", "avg_amount", "std_amount", *[n for n, _ in M.DIST_PERCENTILES]
    )


def amount_dist_exact(clean: DataFrame) -> DataFrame:
    """Amount distribution over all rows with exact, never interpolated percentiles."""
    out = _dist_exact(clean, [])
    return out.select(F.lit("ALL").alias("Class"), *out.columns)


def amount_dist_by_class_exact(clean: DataFrame) -> DataFrame:
    """Amount distribution per label with exact percentiles."""
    return _dist_exact(clean, ["Class"]).orderBy("Class")


def fraud_hour_bucket_cube(clean: DataFrame) -> DataFrame:
    """Rate measures by (hour, band) with subtotals per hour, per band and overall."""
    keyed = clean.select(
        C.elapsed_hour().alias("hour"), C.amount_band().alias("amount_bucket"), "Class", "Amount"
    )
    cube = keyed.cube("hour", "amount_bucket").agg(
        F.grouping_id().alias("_gid"), *M.rate_measures(), F.sum("Amount").alias("total_amount")
    )
    level = (
        F.when(F.col("_gid") == 0, "hour_bucket")
        .when(F.col("_gid") == 1, "hour")
        .when(F.col("_gid") == 2, "bucket")
        .otherwise("all")
    )
    return cube.select(
        level.alias("level"),
        "hour",
        "amount_bucket",
        "total_transactions",
        "total_frauds",
        "fraud_rate",
        "total_amount",
    )


def daily_amounts(clean: DataFrame) -> DataFrame:
    """Transactions, total and mean amount per capture day."""
    return (
        clean.groupBy(C.elapsed_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("Amount").alias("total_amount"),
            F.avg("Amount").alias("avg_amount"),
        )
        .orderBy("day")
    )


def daily_fraud_rate(clean: DataFrame) -> DataFrame:
    """Fraud count and rate per capture day."""
    return clean.groupBy(C.elapsed_day().alias("day")).agg(*M.rate_measures()).orderBy("day")


def approx_daily_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact transactions and a HyperLogLog++ estimate of distinct customers per day."""
    return (
        clean.groupBy(C.elapsed_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"),
        )
        .orderBy("day")
    )


def hourly_amount_percentiles(clean: DataFrame, accuracy: int = layout.FINE_ACCURACY) -> DataFrame:
    """Exact row count and sketch median and 95th percentile of Amount per elapsed hour."""
    sketch = F.percentile_approx("Amount", [0.5, 0.95], accuracy)
    return (
        clean.groupBy(C.elapsed_hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"), sketch.alias("_q"))
        .select("hour", "transactions", F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p95_amount"))
        .orderBy("hour")
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """The nine fraud measures per customer."""
    return clean.groupBy("customer_id").agg(*M.fraud_measures())


def customer_daily_summary(clean: DataFrame) -> DataFrame:
    """Transactions, amounts and frauds per customer and capture day."""
    return clean.groupBy("customer_id", C.elapsed_day().alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Amount").alias("total_amount"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("bigint").alias("total_frauds"),
        F.sum(F.when(F.col("Class") == 1, F.col("Amount"))).alias("fraud_amount"),
    )


def top_fraud_customers(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the largest fraudulent amount (ties by customer id).

    The per-customer aggregate is partial-aggregated, then a distributed top-k
    (``TakeOrderedAndProject``) keeps k rows per task before the final merge.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.sum(F.when(F.col("Class") == 1, F.col("Amount"))).alias("fraud_amount"),
        F.count_if(F.col("Class") == 1).alias("total_frauds"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    top = per_customer.where(F.col("total_frauds") > 0).orderBy(
        F.col("fraud_amount").desc(), F.col("customer_id").asc()
    ).limit(k)
    ranked = Window.orderBy(F.col("fraud_amount").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(ranked).alias("rank"),
        "customer_id",
        "fraud_amount",
        "total_frauds",
        "total_transactions",
    )


def hour_of_day_fraud(clean: DataFrame) -> DataFrame:
    """Rate measures and amounts per hour of the day (0-23), pooling all days."""
    return (
        clean.groupBy((C.elapsed_hour() % 24).alias("hour_of_day"))
        .agg(
            *M.rate_measures(),
            F.sum("Amount").alias("total_amount"),
            F.sum(F.when(F.col("Class") == 1, F.col("Amount"))).alias("fraud_amount"),
        )
        .orderBy("hour_of_day")
    )


def segment_fraud_summary(clean: DataFrame, current_accounts: DataFrame) -> DataFrame:
    """Rate measures per (segment, home_country) of each customer's current account.

    Transactions are first reduced to one row per customer, so the join with the
    one-row-per-customer account table never meets a hot customer's raw rows.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("Class").alias("_f"),
        F.sum("Amount").alias("_amt"),
    )
    accounts = current_accounts.select("customer_id", "segment", "home_country")
    joined = per_customer.join(accounts, "customer_id", "left")
    return joined.groupBy("segment", "home_country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_n").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("total_frauds"),
        F.try_divide(F.sum("_f").cast("double"), F.sum("_n")).alias("fraud_rate"),
        F.sum("_amt").alias("total_amount"),
    )


# Reference SQL (DuckDB dialect) over a view named card_txn, used to test these marts.

_FRAUD_MEASURES_SQL = """
count(*) AS total_transactions,
CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds,
sum(Class) / count(*) AS fraud_rate,
sum(Amount) AS total_amount,
sum(Amount) FILTER (WHERE Class = 1) AS fraud_amount,
sum(Amount) FILTER (WHERE Class = 0) AS nonfraud_amount,
avg(Amount) AS avg_amount,
avg(Amount) FILTER (WHERE Class = 1) AS avg_fraud_amount,
avg(Amount) FILTER (WHERE Class = 0) AS avg_nonfraud_amount
"""

_BAND_SQL = """CASE WHEN Amount < 10 THEN '0-10' WHEN Amount < 50 THEN '10-50' WHEN Amount < 100 THEN '50-100'
 WHEN Amount < 500 THEN '100-500' WHEN Amount < 1000 THEN '500-1000' ELSE '1000+' END"""

_BAND_ORDER_SQL = """CASE WHEN Amount < 10 THEN 1 WHEN Amount < 50 THEN 2 WHEN Amount < 100 THEN 3
 WHEN Amount < 500 THEN 4 WHEN Amount < 1000 THEN 5 ELSE 6 END"""

_HOUR_SQL = "CAST(trunc(Time / 3600) AS INTEGER)"
_DAY_SQL = "CAST(trunc(Time / 86400) AS INTEGER)"

# Overall fraud measures of the clean rows.
FRAUD_STATS_SQL = f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT 'ALL' AS Class, {_FRAUD_MEASURES_SQL} FROM c"

# Fraud measures per elapsed hour.
FRAUD_HOURLY_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT {_HOUR_SQL} AS hour, {_FRAUD_MEASURES_SQL} FROM c GROUP BY 1 ORDER BY 1"
)

# Fraud measures per amount band.
FRAUD_AMOUNT_BUCKETS_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT {_BAND_SQL} AS amount_bucket, {_BAND_ORDER_SQL} AS bucket_order, "
    f"{_FRAUD_MEASURES_SQL} FROM c GROUP BY 1, 2 ORDER BY 2"
)


def _exact_dist_sql(by: str | None) -> str:
    part = f"PARTITION BY {by}" if by else ""
    key = f"{by}," if by else ""
    pcts = ", ".join(
        f"min(Amount) FILTER (WHERE rn >= ceil(CAST(n AS DECIMAL(38,0)) * {p})) AS {name}"
        for name, p in [("median_amount", "0.5"), ("p25_amount", "0.25"), ("p75_amount", "0.75"), ("p95_amount", "0.95")]
    )
    label = "'ALL' AS Class," if not by else f"{by},"
    group = f"GROUP BY {by} ORDER BY {by}" if by else ""
    return f"""
    WITH c AS ({CLEAN_ROWS_SQL}),
    r AS (SELECT {key} Amount, row_number() OVER ({part} ORDER BY Amount) AS rn, count(*) OVER ({part}) AS n FROM c)
    SELECT {label} min(Amount) AS min_amount, max(Amount) AS max_amount, avg(Amount) AS avg_amount,
           stddev_samp(Amount) AS std_amount, {pcts}
    FROM r {group}
    """


# Amount distribution with exact percentiles, over all clean rows and per label.
AMOUNT_DIST_EXACT_SQL = _exact_dist_sql(None)
AMOUNT_DIST_BY_CLASS_EXACT_SQL = _exact_dist_sql("Class")

# Rate measures by hour and band with every subtotal.
FRAUD_HOUR_BUCKET_CUBE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}), k AS (SELECT {_HOUR_SQL} AS hour, {_BAND_SQL} AS amount_bucket, Class, Amount FROM c)
SELECT CASE GROUPING(hour, amount_bucket) WHEN 0 THEN 'hour_bucket' WHEN 1 THEN 'hour' WHEN 2 THEN 'bucket'
       ELSE 'all' END AS level,
       hour, amount_bucket, count(*) AS total_transactions, CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds,
       sum(Class) / count(*) AS fraud_rate, sum(Amount) AS total_amount
FROM k GROUP BY CUBE (hour, amount_bucket)
"""

# Transactions, total and mean amount per capture day.
DAILY_AMOUNTS_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT {_DAY_SQL} AS day, count(*) AS transactions, "
    f"sum(Amount) AS total_amount, avg(Amount) AS avg_amount FROM c GROUP BY 1 ORDER BY 1"
)

# Fraud count and rate per capture day.
DAILY_FRAUD_RATE_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT {_DAY_SQL} AS day, count(*) AS total_transactions, "
    f"CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds, sum(Class) / count(*) AS fraud_rate "
    f"FROM c GROUP BY 1 ORDER BY 1"
)

# Fraud measures per customer.
CUSTOMER_SUMMARY_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT customer_id, {_FRAUD_MEASURES_SQL} FROM c GROUP BY customer_id"
)

# Transactions, amounts and frauds per customer and day.
CUSTOMER_DAILY_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT customer_id, {_DAY_SQL} AS day, count(*) AS transactions, sum(Amount) AS total_amount,
       CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds, sum(Amount) FILTER (WHERE Class = 1) AS fraud_amount
FROM c GROUP BY 1, 2
"""

# The 20 customers with the largest fraudulent amount.
TOP_FRAUD_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
p AS (SELECT customer_id, sum(Amount) FILTER (WHERE Class = 1) AS fraud_amount,
             count(*) FILTER (WHERE Class = 1) AS total_frauds, count(*) AS total_transactions
      FROM c GROUP BY customer_id HAVING count(*) FILTER (WHERE Class = 1) > 0)
SELECT CAST(row_number() OVER (ORDER BY fraud_amount DESC, customer_id) AS INTEGER) AS rank,
       customer_id, fraud_amount, total_frauds, total_transactions
FROM p ORDER BY rank LIMIT 20
"""

# Rate measures and amounts per hour of the day.
HOUR_OF_DAY_FRAUD_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT CAST({_HOUR_SQL} % 24 AS INTEGER) AS hour_of_day, count(*) AS total_transactions,
       CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds, sum(Class) / count(*) AS fraud_rate,
       sum(Amount) AS total_amount, sum(Amount) FILTER (WHERE Class = 1) AS fraud_amount
FROM c GROUP BY 1 ORDER BY 1
"""

# Rate measures per segment and country of the customer's current account.
SEGMENT_FRAUD_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
v AS (SELECT DISTINCT * FROM card_accounts),
a AS (SELECT customer_id, lower(trim(segment)) AS segment, upper(home_country) AS home_country,
             row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
               CASE v.status WHEN 'closed' THEN 3 WHEN 'blocked' THEN 2 WHEN 'active' THEN 1 ELSE 0 END DESC,
               v.account_ref DESC, v.segment DESC, v.home_country DESC, v.credit_limit DESC, v.opened_on DESC) AS rn
      FROM v)
SELECT a.segment, a.home_country, count(DISTINCT c.customer_id) AS customers, count(*) AS total_transactions,
       CAST(coalesce(sum(c.Class), 0) AS BIGINT) AS total_frauds, sum(c.Class) / count(*) AS fraud_rate,
       sum(c.Amount) AS total_amount
FROM c LEFT JOIN (SELECT * FROM a WHERE rn = 1) AS a ON c.customer_id = a.customer_id
GROUP BY 1, 2
"""


def customer_bursts(
    clean: DataFrame, window_seconds: int = 3600, slide_seconds: int = 900, min_transactions: int = 5
) -> DataFrame:
    """Customers with at least ``min_transactions`` clean transactions inside a sliding
    event-time window (``window_seconds`` long, starting every ``slide_seconds``), with the
    window's amount and frauds: card-testing bursts show up here before they show in labels.

    Windows are Spark's sliding ``window`` over the event instant; each row is expanded into
    its overlapping windows and the counts are partial-aggregated per (customer, window),
    so a customer with many rows is combined map-side.
    """
    event = F.timestamp_seconds(F.lit(layout.CAPTURE_START_EPOCH_SECONDS) + F.col("Time"))
    windowed = clean.groupBy(
        "customer_id", F.window(event, f"{window_seconds} seconds", f"{slide_seconds} seconds").alias("w")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Amount").alias("total_amount"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("bigint").alias("frauds"),
    )
    start = (F.unix_seconds(F.col("w.start")) - F.lit(layout.CAPTURE_START_EPOCH_SECONDS)).cast("int")
    return windowed.where(F.col("transactions") >= min_transactions).select(
        "customer_id",
        start.alias("window_start"),
        (start + F.lit(window_seconds)).alias("window_end"),
        "transactions",
        "total_amount",
        "frauds",
    )

# Customers with five or more transactions in a one-hour window sliding by 15 minutes.
CUSTOMER_BURSTS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
w AS (SELECT customer_id, Time, Amount, Class,
             unnest(range(CAST(floor(Time / 900.0) AS BIGINT) * 900 - 2700, CAST(Time AS BIGINT) + 1, 900)) AS s
      FROM c)
SELECT customer_id, CAST(s AS INTEGER) AS window_start, CAST(s + 3600 AS INTEGER) AS window_end,
       count(*) AS transactions, sum(Amount) AS total_amount, CAST(coalesce(sum(Class), 0) AS BIGINT) AS frauds
FROM w WHERE s <= Time AND Time < s + 3600
GROUP BY customer_id, s HAVING count(*) >= 5
"""
