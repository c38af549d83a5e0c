"""Data-quality checks on landed (dirty) transactions.

Checks are advisory: they return report tables and never stop a job. Counting checks over
one table are single aggregates (one scan); duplicate checks group on the 33 data
columns with map-side combining, so exact repeats collapse before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.functions.quantiles import approx_quantiles, exact_quantiles
from cardlake.operators.cleaning import CLEAN_ROWS_SQL, sql_is_nan

# Checks evaluated in one aggregate, so that generated code stays small.
CHECKS_PER_PASS = 200


def _rows(items: list[Column]) -> Column:
    return F.inline(F.array(*items))


def record_checks(columns: list[str]) -> list[tuple[str, str, Column]]:
    """(check, subject, predicate) of the checks that judge each row alone; the predicate is true for violations.

    NaN is a value, not NULL; a NULL or NaN amount, time or label violates nothing but the NULL check.
    """
    return [("null", c, F.col(c).isNull()) for c in columns] + [
        ("range", "invalid_amount", F.col("Amount") < 0),
        ("range", "invalid_time", F.col("Time") < 0),
        ("invalid_class", "Class", ~F.col("Class").isin(*layout.VALID_CLASSES)),
        ("nonpositive_amount", "Amount", F.col("Amount") <= 0),
    ]


def count_violations(df: DataFrame, checks: list[tuple[str, str, Column | None]]) -> DataFrame:
    """(check, subject, violations) per check; violations are NULL where there is no predicate.

    One scan serves up to ``CHECKS_PER_PASS`` checks.
    """
    parts = []
    for at in range(0, len(checks), CHECKS_PER_PASS):
        some = list(enumerate(checks[at : at + CHECKS_PER_PASS]))
        counts = df.agg(*[(F.lit(None) if p is None else F.count_if(p)).cast("bigint").alias(f"_{k}") for k, (_, _, p) in some])
        found = [F.struct(F.lit(c).alias("check"), F.lit(s).alias("subject"), F.col(f"_{k}").alias("violations")) for k, (c, s, _) in some]
        parts.append(counts.select(_rows(found)))
    return reduce(DataFrame.unionByName, parts)


def _only(df: DataFrame, check: str) -> DataFrame:
    return count_violations(df, [c for c in record_checks(df.columns) if c[0] == check])


def null_lines(counts: DataFrame) -> DataFrame:
    """The NULL checks among ``counts`` as column_name and null_count."""
    return counts.where(F.col("check") == "null").select(F.col("subject").alias("column_name"), F.col("violations").alias("null_count"))


def issue_lines(counts: DataFrame, check: str) -> DataFrame:
    """One check among ``counts`` as issue and count; an issue without a name of its own has the check's."""
    issue = F.col("subject") if check == "range" else F.lit(check)
    return counts.where(F.col("check") == check).select(issue.alias("issue"), F.col("violations").alias("count"))


def null_report(df: DataFrame) -> DataFrame:
    """NULL count per column (NaN is a value), one row per column in table order."""
    return null_lines(_only(df, "null"))


def null_counts_wide(df: DataFrame) -> DataFrame:
    """NULL counts as one wide row with a bigint column per input column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def nonfinite_report(df: DataFrame) -> DataFrame:
    """NULL, NaN and infinite counts for each double column."""
    doubles = [c for c, t in df.dtypes if t in ("double", "float")]
    aggs = []
    for c in doubles:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(F.isnan(col)).alias(f"{c}__nan"),
            F.count_if(col.isin(float("inf"), float("-inf"))).alias(f"{c}__inf"),
        ]
    counts = df.agg(*aggs)
    return counts.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").cast("bigint").alias("null_count"),
                    F.col(f"{c}__nan").cast("bigint").alias("nan_count"),
                    F.col(f"{c}__inf").cast("bigint").alias("inf_count"),
                )
                for c in doubles
            ]
        )
    )


def _tuple_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per distinct tuple; grouping treats NULL = NULL, NaN = NaN and -0.0 = 0.0."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """total_rows, distinct_rows and duplicate_rows (surplus copies) over ``columns``."""
    columns = columns or layout.DATA_COLUMNS
    stats = _tuple_counts(df, columns).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return stats.select(
        _rows(
            [
                F.struct(F.lit("total_rows").alias("metric"), F.col("total_rows").alias("value")),
                F.struct(F.lit("distinct_rows").alias("metric"), F.col("distinct_rows").alias("value")),
                F.struct(
                    F.lit("duplicate_rows").alias("metric"),
                    (F.col("total_rows") - F.col("distinct_rows")).alias("value"),
                ),
            ]
        )
    )


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each tuple present at least twice, once, with its number of copies."""
    columns = columns or layout.DATA_COLUMNS
    return (
        _tuple_counts(df, columns)
        .where(F.col("_copies") > 1)
        .select(*columns, F.col("_copies").cast("bigint").alias("copies"))
    )


def range_report(df: DataFrame) -> DataFrame:
    """invalid_amount (Amount < 0) and invalid_time (Time < 0), counted independently."""
    return issue_lines(_only(df, "range"), "range")


def invalid_class(df: DataFrame) -> DataFrame:
    """invalid_class: labels that are not NULL and not 0 or 1."""
    return issue_lines(_only(df, "invalid_class"), "invalid_class")


def nonpositive_amount(df: DataFrame) -> DataFrame:
    """nonpositive_amount: Amount <= 0 (NULL and NaN not counted)."""
    return issue_lines(_only(df, "nonpositive_amount"), "nonpositive_amount")


def _types(spark: SparkSession, schema: T.StructType, name: str) -> DataFrame:
    return spark.createDataFrame([(f.name, str(f.dataType)) for f in schema], f"column_name string, {name} string")


def compare_schemas(spark: SparkSession, expected: T.StructType, actual: T.StructType) -> DataFrame:
    """Both types of every expected column, and whether they agree; reads no data.

    Names are case-sensitive. Columns that only ``actual`` has, order and nullability do not count.
    """
    both = _types(spark, expected, "expected_type").join(_types(spark, actual, "actual_type"), "column_name", "left")
    agrees = F.when(F.col("expected_type").eqNullSafe(F.col("actual_type")), "OK").otherwise("MISMATCH")
    return both.withColumn("status", agrees).fillna("MISSING", ["actual_type"])


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """How a table's column types differ from those of silver."""
    silver = T.StructType([T.StructField(name, kind) for name, kind in layout.EXPECTED_SILVER_TYPES.items()])
    return compare_schemas(spark, silver, schema)


def _finite_amounts(df: DataFrame) -> DataFrame:
    a = F.col("Amount")
    return df.select("Amount").where(a.isNotNull() & ~F.isnan(a))


def outlier_report(df: DataFrame, accuracy: int = layout.COARSE_ACCURACY) -> DataFrame:
    """amount_outliers: amounts strictly outside sketch 1st/99th percentile bounds."""
    amounts = _finite_amounts(df)
    bounds = approx_quantiles(amounts, "Amount", [("lo", 0.01), ("hi", 0.99)], accuracy)
    outside = (F.col("Amount") < F.col("lo")) | (F.col("Amount") > F.col("hi"))
    counts = amounts.crossJoin(F.broadcast(bounds)).agg(F.count_if(outside).cast("bigint").alias("count"))
    return counts.select(F.lit("amount_outliers").alias("issue"), "count")


def outlier_report_exact(df: DataFrame) -> DataFrame:
    """amount_outliers outside the exact 1st/99th percentiles, with the bounds."""
    amounts = _finite_amounts(df)
    bounds = exact_quantiles(amounts, "Amount", [("lower_bound", 0.01), ("upper_bound", 0.99)])
    outside = (F.col("Amount") < F.col("lower_bound")) | (F.col("Amount") > F.col("upper_bound"))
    counts = amounts.crossJoin(F.broadcast(bounds)).agg(F.count_if(outside).cast("bigint").alias("count"))
    return counts.crossJoin(bounds).select(
        F.lit("amount_outliers").alias("issue"), "count", "lower_bound", "upper_bound"
    )


def rule_violation(rule: dict, dtypes: dict[str, str]) -> Column | None:
    """A predicate true for violating rows, or None when the column is absent. No value violates a NULL set."""
    name = rule["column_name"]
    if name not in dtypes:
        return None
    c = F.col(name)
    is_float = dtypes[name] in ("double", "float")
    not_nan = ~F.isnan(c) if is_float else F.lit(True)
    kind = rule["rule_kind"]
    if kind == "range":
        parts = []
        if rule["min_value"] is not None:
            lo = F.lit(float(rule["min_value"]))
            parts.append(c < lo if rule["min_inclusive"] is not False else c <= lo)
        if rule["max_value"] is not None:
            hi = F.lit(float(rule["max_value"]))
            parts.append(c > hi if rule["max_inclusive"] is not False else c >= hi)
        if not parts:
            return F.lit(False)
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out & not_nan
    if kind == "in_set":
        if rule["allowed_values"] is None:
            return F.lit(False)
        return ~c.isin(*rule["allowed_values"]) & not_nan
    if kind == "not_null":
        return c.isNull()
    if kind == "finite":
        if not is_float:
            return F.lit(False)
        return F.isnan(c) | c.isin(float("inf"), float("-inf"))
    raise ValueError(f"unknown rule kind {kind!r}")


def active_rules(rules: DataFrame) -> list[dict]:
    """The active rules, ordered by id. They become expressions, so the driver reads them all."""
    return [r.asDict() for r in rules.where(F.col("active")).orderBy("rule_id").collect()]


def business_rules(txn: DataFrame, rules: DataFrame) -> DataFrame:
    """Violations and violation rate of every active rule; one pass over ``txn`` for each ``CHECKS_PER_PASS`` rules."""
    found = active_rules(rules)
    parts = [_violations(txn, found[k : k + CHECKS_PER_PASS]) for k in range(0, len(found), CHECKS_PER_PASS)]
    if not parts:
        return txn.sparkSession.createDataFrame([], "rule_id bigint, rule_name string, severity string, violations bigint, violation_rate double")
    return reduce(DataFrame.unionByName, parts)


def _violations(txn: DataFrame, rule_list: list[dict]) -> DataFrame:
    dtypes = dict(txn.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(rule_list):
        pred = rule_violation(r, dtypes)
        aggs.append((F.count_if(pred) if pred is not None else F.lit(None)).cast("bigint").alias(f"_r{i}"))
    return txn.agg(*aggs).select(
        _rows(
            [
                F.struct(
                    F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
                    F.lit(r["rule_name"]).alias("rule_name"),
                    F.lit(r["severity"]).alias("severity"),
                    F.col(f"_r{i}").alias("violations"),
                    F.try_divide(F.col(f"_r{i}").cast("double"), F.col("_rows")).alias("violation_rate"),
                )
                for i, r in enumerate(rule_list)
            ]
        )
    )


def fraud_anomalies(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Elapsed hours whose fraud count departs from n*p by more than ``threshold`` sigmas."""
    hourly = clean.groupBy(C.elapsed_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("Class"), F.lit(0)).cast("bigint").alias("total_frauds"),
    )
    overall = hourly.agg(F.try_divide(F.sum("total_frauds").cast("double"), F.sum("total_transactions")).alias("_p"))
    n, f, p = F.col("total_transactions"), F.col("total_frauds"), F.col("_p")
    expected = n * p
    z = (f - expected) / F.sqrt(expected * (F.lit(1.0) - p))
    scored = hourly.crossJoin(F.broadcast(overall)).where((p > 0) & (p < 1))
    return (
        scored.select("hour", "total_transactions", "total_frauds", expected.alias("expected_frauds"), z.alias("z_score"))
        .where(F.abs(F.col("z_score")) > threshold)
        .orderBy("hour")
    )


def by_source_file(txn: DataFrame) -> DataFrame:
    """Per landing file: rows, incomplete, invalid and repeated rows.

    Tuples are counted per (file, tuple) first, so the per-file totals aggregate the
    already-combined rows; one large file never lands whole in one task.
    """
    dtypes = dict(txn.dtypes)
    incomplete = C.any_missing(layout.DATA_COLUMNS, dtypes)
    per_tuple = txn.groupBy("source_file", *layout.DATA_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingestion_timestamp").alias("_ts")
    )
    return per_tuple.groupBy("source_file").agg(
        F.min("_ts").alias("ingestion_timestamp"),
        F.sum("_copies").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(incomplete, F.col("_copies"))), F.lit(0)).cast("bigint").alias("incomplete_rows"),
        F.coalesce(F.sum(F.when(~incomplete & ~F.coalesce(C.is_valid(), F.lit(False)), F.col("_copies"))), F.lit(0))
        .cast("bigint")
        .alias("invalid_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def cross_file_duplicates(txn: DataFrame) -> DataFrame:
    """Data tuples held by two or more landing files, with the earliest holding file."""
    per_file = txn.groupBy(*layout.DATA_COLUMNS, "source_file").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingestion_timestamp").alias("_ts")
    )
    per_tuple = per_file.groupBy(*layout.DATA_COLUMNS).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("_copies").cast("bigint").alias("copies"),
        F.min(F.struct("_ts", "source_file")).alias("_first"),
    )
    return per_tuple.where(F.col("files") > 1).select(
        *layout.DATA_COLUMNS, "files", "copies", F.col("_first.source_file").alias("first_file")
    )


def txn_id_conflicts(txn: DataFrame) -> DataFrame:
    """Transaction ids held by more than one distinct data tuple, with the differing columns.

    A column differs when its values are not all equal across the id's rows: two distinct
    values, or a mix of NULL and non-NULL.
    """
    others = [c for c in layout.DATA_COLUMNS if c != "txn_id"]
    tuples = _tuple_counts(txn, layout.DATA_COLUMNS)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("versions"), F.sum("_copies").cast("bigint").alias("rows")]
    for c in others:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    per_id = tuples.groupBy("txn_id").agg(*aggs)
    differs = {
        c: (F.col(f"{c}__min") != F.col(f"{c}__max"))
        | ((F.col(f"{c}__n") > 0) & (F.col(f"{c}__n") < F.col("versions")))
        for c in others
    }
    names = F.array(*[F.when(differs[c], F.lit(c)) for c in others])
    return per_id.where(F.col("versions") > 1).select(
        "txn_id", "versions", "rows", F.filter(names, lambda x: x.isNotNull()).alias("differing_columns")
    )


def late_arrivals(txn: DataFrame, allowance_hours: float = 6.0) -> DataFrame:
    """Per landing file: rows, rows landed more than the allowance after their event time,
    and the largest delay in hours."""
    t = F.col("Time")
    has_time = t.isNotNull() & ~F.isnan(t)
    delay_seconds = C.timestamp_seconds_exact("ingestion_timestamp") - C.event_seconds_since_epoch("Time")
    delay_hours = F.when(has_time, delay_seconds / F.lit(3600.0))
    return txn.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(has_time & (delay_seconds > F.lit(allowance_hours * 3600.0))).cast("bigint").alias("late_rows"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def orphan_customers(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer ids with transactions but no account row, with their row counts.

    Rows are counted per customer before the anti join, so a hot customer is one row.
    """
    per_customer = (
        txn.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    known = accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def dq_summary(txn: DataFrame, rules: DataFrame) -> DataFrame:
    """All checks on landed transactions as (check, subject, violations, status).

    Row checks and rules share one scan; only the duplicate check, which shuffles, has its own.
    """
    dtypes = dict(txn.dtypes)
    ruled = [("business_rule", r["rule_name"], rule_violation(r, dtypes)) for r in active_rules(rules)]
    duplicates = duplicate_summary(txn).where(F.col("metric") == "duplicate_rows")
    mismatch = (F.col("status") == "MISMATCH").cast("bigint")
    parts = [
        count_violations(txn, record_checks(txn.columns) + ruled),
        duplicates.select(F.lit("duplicate").alias("check"), F.lit("rows").alias("subject"), F.col("value").alias("violations")),
        schema_report(txn.sparkSession, txn.schema).select(F.lit("schema").alias("check"), F.col("column_name").alias("subject"), mismatch.alias("violations")),
    ]
    v = F.col("violations")
    status = F.when(v.isNull(), "unknown").when(v > 0, "fail").otherwise("pass")
    return reduce(DataFrame.unionByName, parts).select("check", "subject", "violations", status.alias("status"))


# Reference SQL (DuckDB dialect) over views named after the landed tables, used in tests.

_ALL_TXN_COLUMNS = [*layout.DATA_COLUMNS, *layout.LINEAGE_COLUMNS]
_DATA = ", ".join(layout.DATA_COLUMNS)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {sql_is_nan(c)})" if c in layout.DOUBLE_COLUMNS else f"{c} IS NULL"


_INCOMPLETE_SQL = " OR ".join(_missing_sql(c) for c in layout.DATA_COLUMNS)
_VALID_SQL = "(Amount >= 0 AND Time >= 0 AND Class IN (0, 1))"

# NULL count per landed column.
DQ_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM card_txn"
    for c in _ALL_TXN_COLUMNS
)

# NULL, NaN and infinity counts per double column.
DQ_NONFINITE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {sql_is_nan(c)}) AS BIGINT) AS nan_count, "
    f"CAST(count(*) FILTER (WHERE CAST({c} AS VARCHAR) IN ('inf', '-inf')) AS BIGINT) AS inf_count FROM card_txn"
    for c in layout.DOUBLE_COLUMNS
)

# Total, distinct and surplus rows over the data columns.
DQ_DUPLICATE_SUMMARY_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM card_txn GROUP BY {_DATA})
SELECT 'total_rows' AS metric, CAST(coalesce(sum(n), 0) AS BIGINT) AS value FROM g
UNION ALL SELECT 'distinct_rows', CAST(count(*) AS BIGINT) FROM g
UNION ALL SELECT 'duplicate_rows', CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) FROM g
"""

# Each repeated data tuple with its number of copies.
DQ_DUPLICATE_ROWS_SQL = (
    f"SELECT {_DATA}, CAST(count(*) AS BIGINT) AS copies FROM card_txn GROUP BY {_DATA} HAVING count(*) > 1"
)

# Negative amounts and negative times.
DQ_RANGE_REPORT_SQL = """
SELECT 'invalid_amount' AS issue, CAST(count(*) FILTER (WHERE Amount < 0) AS BIGINT) AS count FROM card_txn
UNION ALL SELECT 'invalid_time', CAST(count(*) FILTER (WHERE Time < 0) AS BIGINT) FROM card_txn
"""

# Labels outside 0 and 1.
DQ_INVALID_CLASS_SQL = (
    "SELECT 'invalid_class' AS issue, CAST(count(*) FILTER (WHERE Class NOT IN (0, 1)) AS BIGINT) AS count "
    "FROM card_txn"
)

# Zero or negative amounts.
DQ_NONPOSITIVE_AMOUNT_SQL = (
    "SELECT 'nonpositive_amount' AS issue, CAST(count(*) FILTER (WHERE Amount <= 0) AS BIGINT) AS count "
    "FROM card_txn"
)

# Amounts outside the exact 1st and 99th percentiles, with the bounds.
DQ_OUTLIER_REPORT_EXACT_SQL = f"""
WITH a AS (SELECT Amount FROM card_txn WHERE Amount IS NOT NULL AND NOT {sql_is_nan("Amount")}),
r AS (SELECT Amount, row_number() OVER (ORDER BY Amount) AS rn, count(*) OVER () AS n FROM a),
b AS (SELECT min(Amount) FILTER (WHERE rn >= ceil(CAST(n AS DECIMAL(38,0)) * 0.01)) AS lower_bound,
             min(Amount) FILTER (WHERE rn >= ceil(CAST(n AS DECIMAL(38,0)) * 0.99)) AS upper_bound FROM r)
SELECT 'amount_outliers' AS issue,
       CAST((SELECT count(*) FROM a WHERE a.Amount < b.lower_bound OR a.Amount > b.upper_bound) AS BIGINT) AS count,
       b.lower_bound, b.upper_bound
FROM b
"""

# Per landing file: rows, incomplete, invalid and repeated rows.
DQ_BY_SOURCE_FILE_SQL = f"""
WITH t AS (SELECT source_file, {_DATA}, count(*) AS n, min(ingestion_timestamp) AS ts,
                  bool_or({_INCOMPLETE_SQL}) AS incomplete
           FROM card_txn GROUP BY source_file, {_DATA})
SELECT source_file, timezone('UTC', min(ts)) AS ingestion_timestamp, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE incomplete), 0) AS BIGINT) AS incomplete_rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT incomplete AND NOT {_VALID_SQL}), 0) AS BIGINT) AS invalid_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM t GROUP BY source_file
"""

# Data tuples landed in two or more files.
DQ_CROSS_FILE_DUPLICATES_SQL = f"""
SELECT {_DATA}, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS copies,
       arg_min(source_file, (ingestion_timestamp, source_file)) AS first_file
FROM card_txn GROUP BY {_DATA} HAVING count(DISTINCT source_file) > 1
"""

_OTHERS = [c for c in layout.DATA_COLUMNS if c != "txn_id"]

# Transaction ids with conflicting data tuples and the columns that differ.
DQ_TXN_ID_CONFLICTS_SQL = f"""
WITH t AS (SELECT {_DATA}, count(*) AS n FROM card_txn GROUP BY {_DATA}),
g AS (SELECT txn_id, count(*) AS versions, sum(n) AS rows,
             {", ".join(f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*))) AS d_{c}" for c in _OTHERS)}
      FROM t GROUP BY txn_id HAVING count(*) > 1)
SELECT txn_id, CAST(versions AS BIGINT) AS versions, CAST(rows AS BIGINT) AS rows,
       list_filter([{", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in _OTHERS)}], lambda x: x IS NOT NULL)
         AS differing_columns
FROM g
"""

# Per landing file: rows landed more than six hours after their event time.
DQ_LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT source_file, Time,
                  CASE WHEN Time IS NOT NULL AND NOT {sql_is_nan("Time")}
                       THEN epoch(ingestion_timestamp) - ({layout.CAPTURE_START_EPOCH_SECONDS} + Time) END AS delay
           FROM card_txn)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 21600) AS BIGINT) AS late_rows,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY source_file
"""

# Customer ids with transactions but no account.
DQ_ORPHAN_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM card_txn
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM card_accounts WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""


def _fraud_anomalies_sql() -> str:
    return f"""
    WITH c AS ({CLEAN_ROWS_SQL}),
    p AS (SELECT sum(Class) / count(*) AS p FROM c),
    h AS (SELECT CAST(trunc(Time / 3600) AS INTEGER) AS hour, count(*) AS n, CAST(sum(Class) AS BIGINT) AS f
          FROM c GROUP BY 1),
    z AS (SELECT hour, n, f, n * p AS e, (f - n * p) / sqrt(n * p * (1 - p)) AS z FROM h, p WHERE p > 0 AND p < 1)
    SELECT hour, n AS total_transactions, f AS total_frauds, e AS expected_frauds, z AS z_score
    FROM z WHERE abs(z) > 3.0 ORDER BY hour
    """


# Hours whose fraud count departs from the overall rate by more than three sigmas.
DQ_FRAUD_ANOMALIES_SQL = _fraud_anomalies_sql()


def _business_rules_sql() -> str:
    numeric = layout.DATA_COLUMNS
    known = [*layout.DATA_COLUMNS, *layout.LINEAGE_COLUMNS]
    value = " ".join(f"WHEN '{c}' THEN CAST(t.{c} AS DOUBLE)" for c in numeric)
    is_null = " ".join(f"WHEN '{c}' THEN t.{c} IS NULL" for c in known)
    floats = ", ".join(f"'{c}'" for c in layout.DOUBLE_COLUMNS)
    names = ", ".join(f"'{c}'" for c in known)
    return f"""
    WITH r AS (SELECT * FROM quality_rules WHERE active),
    v AS (
      SELECT r.rule_id, r.rule_kind, r.min_value, r.max_value, r.min_inclusive, r.max_inclusive,
             r.allowed_values, r.column_name IN ({floats}) AS is_float,
             CASE r.column_name {value} END AS x,
             CASE r.column_name {is_null} END AS x_null
      FROM r CROSS JOIN card_txn AS t WHERE r.column_name IN ({names})
    ),
    f AS (
      SELECT *, CAST(x AS VARCHAR) IN ('nan', '-nan') AS x_nan, CAST(x AS VARCHAR) IN ('inf', '-inf') AS x_inf FROM v
    ),
    c AS (
      SELECT rule_id, count(*) FILTER (WHERE CASE rule_kind
          WHEN 'range' THEN NOT x_nan AND (
               (min_value IS NOT NULL AND (x < min_value OR (x = min_value AND NOT coalesce(min_inclusive, true))))
            OR (max_value IS NOT NULL AND (x > max_value OR (x = max_value AND NOT coalesce(max_inclusive, true)))))
          WHEN 'in_set' THEN NOT x_nan AND NOT list_contains(list_transform(allowed_values, lambda a: CAST(a AS DOUBLE)), x)
          WHEN 'not_null' THEN x_null
          WHEN 'finite' THEN is_float AND (x_nan OR x_inf)
        END) AS violations
      FROM f GROUP BY rule_id
    ),
    n AS (SELECT count(*) AS total FROM card_txn)
    SELECT r.rule_id, r.rule_name, r.severity, CAST(c.violations AS BIGINT) AS violations,
           CASE WHEN n.total > 0 THEN c.violations / n.total END AS violation_rate
    FROM r CROSS JOIN n LEFT JOIN c ON r.rule_id = c.rule_id
    """


# Violations and rate of each active rule, evaluated from the rule table.
DQ_BUSINESS_RULES_SQL = _business_rules_sql()

_DUCK_TO_SPARK_TYPE_SQL = """CASE data_type WHEN 'DOUBLE' THEN 'DoubleType()' WHEN 'INTEGER' THEN 'IntegerType()'
  WHEN 'BIGINT' THEN 'LongType()' WHEN 'VARCHAR' THEN 'StringType()' WHEN 'FLOAT' THEN 'FloatType()'
  WHEN 'BOOLEAN' THEN 'BooleanType()' WHEN 'DATE' THEN 'DateType()' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TimestampType()'
  ELSE data_type END"""


def _schema_report_sql() -> str:
    expected = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{repr(t)}' AS expected_type, {i} AS pos"
        for i, (c, t) in enumerate(layout.EXPECTED_SILVER_TYPES.items())
    )
    return f"""
    WITH e AS ({expected}),
    a AS (SELECT column_name, {_DUCK_TO_SPARK_TYPE_SQL} AS actual_type
          FROM information_schema.columns WHERE table_name = 'card_txn')
    SELECT e.column_name, e.expected_type, coalesce(a.actual_type, 'MISSING') AS actual_type,
           CASE WHEN a.actual_type = e.expected_type THEN 'OK' ELSE 'MISMATCH' END AS status
    FROM e LEFT JOIN a ON e.column_name = a.column_name ORDER BY e.pos
    """


# Landed column types against the silver types.
DQ_SCHEMA_REPORT_SQL = _schema_report_sql()

# Every check on the landed transactions with pass, fail or unknown.
DQ_SUMMARY_SQL = f"""
WITH s AS (
  SELECT 'null' AS "check", column_name AS subject, null_count AS violations FROM ({DQ_NULL_REPORT_SQL})
  UNION ALL SELECT 'duplicate', 'rows', value FROM ({DQ_DUPLICATE_SUMMARY_SQL}) WHERE metric = 'duplicate_rows'
  UNION ALL SELECT 'range', issue, count FROM ({DQ_RANGE_REPORT_SQL})
  UNION ALL SELECT 'invalid_class', 'Class', count FROM ({DQ_INVALID_CLASS_SQL})
  UNION ALL SELECT 'nonpositive_amount', 'Amount', count FROM ({DQ_NONPOSITIVE_AMOUNT_SQL})
  UNION ALL SELECT 'schema', column_name, CAST(CASE WHEN status = 'MISMATCH' THEN 1 ELSE 0 END AS BIGINT)
            FROM ({DQ_SCHEMA_REPORT_SQL})
  UNION ALL SELECT 'business_rule', rule_name, violations FROM ({DQ_BUSINESS_RULES_SQL})
)
SELECT "check", subject, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations IS NULL THEN 'unknown' WHEN violations > 0 THEN 'fail' ELSE 'pass' END AS status
FROM s
"""
