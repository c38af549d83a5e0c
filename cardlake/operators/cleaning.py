"""Cleaning: complete, distinct, valid, typed and trimmed transaction rows.

The step order matters. Deduplication runs on the raw 33 data columns before ``Time`` is
truncated, so rows that become equal only after truncation stay separate. Catalyst pushes
the validity filter below the deduplication and into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.functions.quantiles import approx_quantiles, exact_quantiles
from cardlake.sources.tables import write_parquet

BOUNDS = [("lower_bound", 0.01), ("upper_bound", 0.99)]


def data_columns(txn: DataFrame, columns: list[str] = layout.DATA_COLUMNS) -> DataFrame:
    """Project the data columns (33 by default), dropping lineage."""
    return txn.select(*columns)


def complete_rows(df: DataFrame, columns: list[str] = layout.DATA_COLUMNS) -> DataFrame:
    """Step 1: drop rows with NULL or NaN in any of the data columns."""
    return df.where(C.is_complete(columns, dict(df.dtypes)))


def distinct_records(df: DataFrame, columns: list[str] = layout.DATA_COLUMNS) -> DataFrame:
    """Step 2: one row per distinct tuple of the data columns (lineage ignored).

    -0.0 is written as 0.0, the value grouping compares it equal to.
    """
    return df.select(
        *[C.normalized_zero(c) if c in layout.DOUBLE_COLUMNS else F.col(c) for c in columns]
    ).distinct()


def valid_rows(df: DataFrame) -> DataFrame:
    """Step 3: keep Amount >= 0, Time >= 0 and Class in (0, 1)."""
    return df.where(C.is_valid())


def typed_rows(df: DataFrame) -> DataFrame:
    """Step 4: truncate Time to int; the other data columns already have their silver types."""
    return df.select(*[C.time_to_int("Time") if c == "Time" else F.col(c) for c in df.columns])


def clean_rows(txn: DataFrame, columns: list[str] = layout.DATA_COLUMNS) -> DataFrame:
    """The clean rows C: steps 1-4 of the silver job over landed transactions.

    Validity depends only on the record, so it is applied before deduplication, on the
    landed columns, where the Parquet scan can use it; the result is the same rows.
    """
    return typed_rows(distinct_records(valid_rows(complete_rows(data_columns(txn, columns), columns)), columns))


def amount_bounds(df: DataFrame, accuracy: int) -> DataFrame:
    """One row: approximate 1st and 99th percentiles of Amount (NULLs when empty)."""
    return approx_quantiles(df, "Amount", BOUNDS, accuracy)


def amount_bounds_exact(df: DataFrame) -> DataFrame:
    """One row: exact, never interpolated 1st and 99th percentiles of Amount."""
    return exact_quantiles(df, "Amount", BOUNDS)


def trim_to_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep rows with lower_bound <= Amount <= upper_bound.

    ``bounds`` is one row, so the join broadcasts a proven single row; kept and removed
    rows of one evaluation see the same bounds.
    """
    joined = df.crossJoin(F.broadcast(bounds))
    kept = joined.where(F.col("Amount").between(F.col("lower_bound"), F.col("upper_bound")))
    return kept.select(*df.columns)


def event_days(rows: DataFrame) -> list[int]:
    """The elapsed days that rows fall on. An int of seconds holds at most 24,856 days."""
    day = (C.time_to_int("Time") / layout.SECONDS_PER_DAY).cast("int").alias("day")
    return [r["day"] for r in rows.select(day).distinct().where("day >= 0").collect()]


def trim_outliers(clean: DataFrame, accuracy: int = layout.FINE_ACCURACY) -> DataFrame:
    """Step 5: remove rows outside approximate 1st/99th percentile bounds of Amount."""
    return trim_to_bounds(clean, amount_bounds(clean, accuracy))


def trim_outliers_exact(clean: DataFrame) -> DataFrame:
    """Remove rows outside the exact 1st/99th percentiles of Amount."""
    return trim_to_bounds(clean, amount_bounds_exact(clean))


def silver_rows(txn: DataFrame, accuracy: int = layout.COARSE_ACCURACY) -> DataFrame:
    """Silver: clean, trim at the cleaning job's accuracy and stamp one processing instant."""
    trimmed = trim_outliers(clean_rows(txn), accuracy)
    return trimmed.withColumn("processing_timestamp", F.current_timestamp())


def cleaning_funnel(
    txn: DataFrame, accuracy: int = layout.COARSE_ACCURACY, stage_dir: str | None = None
) -> DataFrame:
    """Row counts after each silver step, computed in three aggregates over one deduplication.

    The deduplicated rows feed two aggregates; with ``stage_dir`` they are written there once
    instead of being recomputed for each.
    """
    data = data_columns(txn)
    dtypes = dict(data.dtypes)
    landed = data.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(C.is_complete(layout.DATA_COLUMNS, dtypes)).alias("complete"),
    )
    distinct = distinct_records(complete_rows(data))
    if stage_dir is not None:
        distinct = write_parquet(distinct.select("Time", "Amount", "Class"), stage_dir)
    after_distinct = distinct.agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(C.is_valid()).alias("valid"),
    )
    trimmed = trim_outliers(valid_rows(distinct), accuracy).agg(F.count(F.lit(1)).alias("trimmed"))
    counts = landed.crossJoin(after_distinct).crossJoin(trimmed)
    steps = ["input", "complete", "distinct", "valid", "typed", "trimmed"]
    source = {"typed": "valid"}
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(step).alias("step"),
                        F.lit(i).alias("step_order"),
                        F.col(source.get(step, step)).cast("bigint").alias("rows"),
                    )
                    for i, step in enumerate(steps, start=1)
                ]
            )
        )
    )


def normalize_amount(clean: DataFrame) -> DataFrame:
    """Add amount_z (standard score) and amount_minmax (scaled to [0, 1]) over the table."""
    stats = clean.agg(
        F.avg("Amount").alias("_mean"),
        F.stddev_samp("Amount").alias("_sd"),
        F.min("Amount").alias("_min"),
        F.max("Amount").alias("_max"),
    )
    joined = clean.crossJoin(F.broadcast(stats))
    amount = F.col("Amount")
    z = F.when(F.col("_sd") > 0, (amount - F.col("_mean")) / F.col("_sd"))
    spread = F.col("_max") - F.col("_min")
    minmax = F.when(spread > 0, (amount - F.col("_min")) / spread)
    return joined.select(*clean.columns, z.alias("amount_z"), minmax.alias("amount_minmax"))


# Reference SQL (DuckDB dialect) over a view named card_txn, used to test these operators.


def sql_is_nan(c: str) -> str:
    """NaN test in the reference SQL. It compares the text form, which DuckDB evaluates
    correctly inside filtered Parquet scans, where its isnan() can miss a NaN."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _clean_rows_sql() -> str:
    checks = []
    for c in layout.DATA_COLUMNS:
        checks.append(f"{c} IS NOT NULL" + (f" AND NOT {sql_is_nan(c)}" if c in layout.DOUBLE_COLUMNS else ""))
    typed = ", ".join("CAST(trunc(Time) AS INTEGER) AS Time" if c == "Time" else c for c in layout.DATA_COLUMNS)
    return (
        f"SELECT {typed} FROM (SELECT DISTINCT {', '.join(layout.DATA_COLUMNS)} FROM card_txn "
        f"WHERE {' AND '.join(checks)}) AS d WHERE Amount >= 0 AND Time >= 0 AND Class IN (0, 1)"
    )


# The clean rows C: complete, distinct on the raw data columns, valid, Time truncated.
CLEAN_ROWS_SQL = _clean_rows_sql()


def _exact_bounds_sql(source: str) -> str:
    return f"""
    SELECT min(Amount) FILTER (WHERE rn >= ceil(CAST(n AS DECIMAL(38,0)) * 0.01)) AS lower_bound,
           min(Amount) FILTER (WHERE rn >= ceil(CAST(n AS DECIMAL(38,0)) * 0.99)) AS upper_bound
    FROM (SELECT Amount, row_number() OVER (ORDER BY Amount) AS rn, count(*) OVER () AS n FROM {source}) AS r
    """


# Exact 1st and 99th percentiles of clean amounts.
QUANTILE_BOUNDS_EXACT_SQL = f"WITH c AS ({CLEAN_ROWS_SQL}) {_exact_bounds_sql('c')}"

# Clean rows within the exact bounds.
TRIM_OUTLIERS_EXACT_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}), b AS ({_exact_bounds_sql('c')}) "
    f"SELECT c.* FROM c, b WHERE c.Amount BETWEEN b.lower_bound AND b.upper_bound"
)

# Clean rows with standard-score and min-max scaled amounts.
NORMALIZE_AMOUNT_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
s AS (SELECT avg(Amount) AS m, stddev_samp(Amount) AS sd, min(Amount) AS lo, max(Amount) AS hi FROM c)
SELECT c.*,
       CASE WHEN s.sd > 0 THEN (c.Amount - s.m) / s.sd END AS amount_z,
       CASE WHEN s.hi > s.lo THEN (c.Amount - s.lo) / (s.hi - s.lo) END AS amount_minmax
FROM c, s
"""


def _complete_sql() -> str:
    checks = " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT {sql_is_nan(c)}" if c in layout.DOUBLE_COLUMNS else "")
        for c in layout.DATA_COLUMNS
    )
    return f"SELECT * FROM card_txn WHERE {checks}"


# Landed rows with no NULL or NaN in the data columns.
DROP_INCOMPLETE_ROWS_SQL = _complete_sql()

# Distinct data tuples of the complete rows.
DEDUPLICATE_ROWS_SQL = f"SELECT DISTINCT {', '.join(layout.DATA_COLUMNS)} FROM ({DROP_INCOMPLETE_ROWS_SQL}) AS c"

# Complete, distinct, valid records.
FILTER_VALID_ROWS_SQL = f"SELECT * FROM ({DEDUPLICATE_ROWS_SQL}) AS d WHERE Amount >= 0 AND Time >= 0 AND Class IN (0, 1)"

# Clean rows with the elapsed hour.
HOUR_INDEX_SQL = f"SELECT *, CAST(trunc(Time / 3600) AS INTEGER) AS hour FROM ({CLEAN_ROWS_SQL}) AS c"

# Clean rows with band label and order.
AMOUNT_BUCKET_SQL = f"""
SELECT *,
  CASE WHEN Amount < 10 THEN '0-10' WHEN Amount < 50 THEN '10-50' WHEN Amount < 100 THEN '50-100'
       WHEN Amount < 500 THEN '100-500' WHEN Amount < 1000 THEN '500-1000' ELSE '1000+' END AS amount_bucket,
  CASE WHEN Amount < 10 THEN 1 WHEN Amount < 50 THEN 2 WHEN Amount < 100 THEN 3
       WHEN Amount < 500 THEN 4 WHEN Amount < 1000 THEN 5 ELSE 6 END AS bucket_order
FROM ({CLEAN_ROWS_SQL}) AS c
"""

# First 20 clean rows in a total order.
PREVIEW_ROWS_SQL = (
    f"SELECT * FROM ({CLEAN_ROWS_SQL}) AS c ORDER BY Time, txn_id, Amount, "
    + ", ".join(c for c in layout.DATA_COLUMNS if c not in ("Time", "txn_id", "Amount"))
    + " LIMIT 20"
)

# Rows of each landed table.
ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ["card_txn", "txn_csv_lines", "card_accounts", "quality_rules"]
)
