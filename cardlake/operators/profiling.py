"""Column profiles of landed or clean transactions and feature-versus-label statistics.

Each profile is one aggregate (one scan of the needed columns) whose single result row is
turned into report rows with ``inline``; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.functions import measures as M
from cardlake.operators.cleaning import CLEAN_ROWS_SQL, sql_is_nan


# Columns measured in one aggregate. Generated code for more of them gets too long to be compiled to machine code.
COLUMNS_PER_PASS = 6


def _groups(columns: list[str]) -> list[list[str]]:
    return [columns[k : k + COLUMNS_PER_PASS] for k in range(0, len(columns), COLUMNS_PER_PASS)]


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, stddev (sample), min and max per numeric column, all doubles but count.

    NULLs are skipped; NaN orders above every number, so it shows in mean, stddev and max. Every few
    columns share an aggregate that reads only them. Integer columns are measured from their minimum,
    read first, so that large ids keep their precision.
    """
    return reduce(DataFrame.unionByName, [_describe(df, some) for some in _groups(columns or layout.DATA_COLUMNS)])


def _describe(df: DataFrame, columns: list[str]) -> DataFrame:
    integral = [c for c, t in df.select(*columns).dtypes if t in ("bigint", "int", "smallint", "tinyint")]
    rows = df.select(*columns)
    if integral:
        rows = rows.crossJoin(F.broadcast(df.agg(*[F.min(c).cast("double").alias(f"_{c}") for c in integral])))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        moved = x - F.col(f"_{c}") if c in integral else x
        aggs.append(F.struct(F.count(c).alias("n"), F.avg(moved).alias("mean"), F.stddev_samp(moved).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")).alias(c))
    stats = rows.agg(*aggs)
    lines = []
    for c in columns:
        s = F.col(c)
        mean = s["mean"] + s["min"] if c in integral else s["mean"]
        lines.append(F.struct(F.lit(c).alias("column_name"), s["n"].alias("count"), mean.alias("mean"), s["stddev"].alias("stddev"), s["min"].alias("min"), s["max"].alias("max")))
    return stats.select(F.inline(F.array(*lines)))


def amount_signs(df: DataFrame) -> DataFrame:
    """Negative and zero amounts (-0.0 is zero; NULL and NaN are neither)."""
    a = F.col("Amount")
    return df.agg(
        F.count_if(a < 0).cast("bigint").alias("negative_amounts"),
        F.count_if(a == 0).cast("bigint").alias("zero_amounts"),
    )


def time_range(df: DataFrame) -> DataFrame:
    """Earliest and latest Time (NaN counts as the largest value)."""
    return df.agg(F.min("Time").cast("double").alias("min_time"), F.max("Time").cast("double").alias("max_time"))


def class_counts(df: DataFrame) -> DataFrame:
    """Rows per label value; NULL is its own group."""
    return df.groupBy("Class").agg(F.count(F.lit(1)).cast("bigint").alias("count")).orderBy("Class")


def class_shares(df: DataFrame) -> DataFrame:
    """Rows and share of all rows per label value.

    The window total runs over the aggregated rows (one per label value), not over data rows.
    """
    counts = df.groupBy("Class").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("Class", "count", (F.col("count") / total).alias("rate")).orderBy("Class")


def bucket_rates(df: DataFrame) -> DataFrame:
    """Rate measures per amount band on raw rows; NULL and NaN amounts fall in '1000+'."""
    return (
        df.groupBy(C.amount_band().alias("amount_bucket"))
        .agg(*M.rate_measures())
        .orderBy("amount_bucket")
    )


def hourly_rates(df: DataFrame) -> DataFrame:
    """Rate measures per elapsed hour on raw rows; NaN Time is left out, NULL Time is a group."""
    t = F.col("Time")
    hour = (t / layout.SECONDS_PER_HOUR).try_cast("int")
    return (
        df.where(t.isNull() | ~F.isnan(t))
        .groupBy(hour.alias("hour"))
        .agg(*M.rate_measures())
        .orderBy("hour")
    )


def feature_correlations(df: DataFrame, features: list[str] | None = None, target: str = "Class") -> DataFrame:
    """Pearson correlation of each feature with the label over pairs with no NULL or NaN.

    Every few features share an aggregate. A constant side or fewer than two pairs gives NULL.
    """
    features = features or layout.PROFILE_FEATURES
    place = {f: i for i, f in enumerate(features, start=1)}
    y = F.col(target).cast("double")
    parts = []
    for some in _groups(features):
        aggs = []
        for f in some:
            x = F.col(f).cast("double")
            paired = x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)
            one, other = F.when(paired, x), F.when(paired, y)
            aggs.append(F.struct(F.covar_samp(one, other).alias("xy"), F.stddev_samp(one).alias("x"), F.stddev_samp(other).alias("y")).alias(f))
        lines = []
        for f in some:
            m = F.col(f)
            corr = F.when((m["x"] > 0) & (m["y"] > 0), m["xy"] / (m["x"] * m["y"]))
            lines.append(F.struct(F.lit(f).alias("feature"), F.lit(place[f]).alias("position"), corr.alias("correlation")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*lines))))
    return reduce(DataFrame.unionByName, parts).orderBy("position")


def rank_features(correlations: DataFrame) -> DataFrame:
    """Rank by absolute correlation, strongest first; ties and NULLs by feature position.

    The window runs over one row per feature.
    """
    strength = F.abs(F.col("correlation"))
    order = Window.orderBy(strength.desc_nulls_last(), F.col("position").asc())
    return correlations.select(
        F.row_number().over(order).alias("rank"),
        "feature",
        "correlation",
        strength.alias("abs_correlation"),
    ).orderBy("rank")


def feature_stats_by_class(clean: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Rows, mean and sample standard deviation of each feature per label."""
    features = features or layout.PROFILE_FEATURES
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__sd")]
    stats = clean.groupBy("Class").agg(*aggs)
    return stats.select(
        "Class",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col("_rows").cast("bigint").alias("rows"),
                        F.col(f"{f}__mean").alias("mean"),
                        F.col(f"{f}__sd").alias("stddev"),
                    )
                    for f in features
                ]
            )
        ),
    )


def feature_percentiles(
    clean: DataFrame, features: list[str] | None = None, accuracy: int = layout.FINE_ACCURACY
) -> DataFrame:
    """Sketch 1st, 50th and 99th percentiles of each feature, one sketch per feature."""
    features = features or layout.PROFILE_FEATURES
    sketches = clean.agg(
        *[F.percentile_approx(f, [0.01, 0.5, 0.99], accuracy).alias(f) for f in features]
    )
    return sketches.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f)[0].alias("p01"),
                        F.col(f)[1].alias("p50"),
                        F.col(f)[2].alias("p99"),
                    )
                    for f in features
                ]
            )
        )
    )


# Reference SQL (DuckDB dialect) over views named after the landed tables, used in tests.

_CASTS = {c: f"CAST({c} AS DOUBLE)" for c in layout.DATA_COLUMNS}

# count, mean, stddev, min and max per numeric data column; deviations around a shift near the mean.
PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({_CASTS[c]}) AS mean, "
    f"stddev_samp({_CASTS[c]} - (SELECT coalesce(round(avg({c})), 0) FROM card_txn WHERE NOT {sql_is_nan(c)})) AS stddev, "
    f"min({_CASTS[c]}) AS min, max({_CASTS[c]}) AS max FROM card_txn"
    for c in layout.DATA_COLUMNS
)

# NULL counts as one wide row.
PROFILE_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in [*layout.DATA_COLUMNS, *layout.LINEAGE_COLUMNS]
) + " FROM card_txn"

# Negative and zero amounts.
PROFILE_AMOUNT_SIGNS_SQL = (
    "SELECT CAST(count(*) FILTER (WHERE Amount < 0) AS BIGINT) AS negative_amounts, "
    "CAST(count(*) FILTER (WHERE Amount = 0) AS BIGINT) AS zero_amounts FROM card_txn"
)

# Earliest and latest event time.
PROFILE_TIME_RANGE_SQL = "SELECT min(Time) AS min_time, max(Time) AS max_time FROM card_txn"

# Rows per label value.
CLASS_COUNTS_SQL = "SELECT Class, CAST(count(*) AS BIGINT) AS count FROM card_txn GROUP BY Class ORDER BY Class"

# Share of rows per label value.
CLASS_SHARES_SQL = (
    "SELECT Class, CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER () AS rate "
    "FROM card_txn GROUP BY Class ORDER BY Class"
)

# Rate measures per amount band on raw rows.
PROFILE_BUCKET_RATES_SQL = """
SELECT CASE WHEN Amount < 10 THEN '0-10' WHEN Amount < 50 THEN '10-50' WHEN Amount < 100 THEN '50-100'
            WHEN Amount < 500 THEN '100-500' WHEN Amount < 1000 THEN '500-1000' ELSE '1000+' END AS amount_bucket,
       count(*) AS total_transactions, CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds,
       coalesce(sum(Class), 0) / count(*) AS fraud_rate
FROM card_txn GROUP BY 1 ORDER BY 1
"""

# Rate measures per elapsed hour on raw rows.
PROFILE_HOURLY_RATES_SQL = f"""
SELECT CAST(trunc(Time / 3600) AS INTEGER) AS hour, count(*) AS total_transactions,
       CAST(coalesce(sum(Class), 0) AS BIGINT) AS total_frauds, coalesce(sum(Class), 0) / count(*) AS fraud_rate
FROM card_txn WHERE Time IS NULL OR NOT {sql_is_nan("Time")} GROUP BY 1 ORDER BY 1
"""


def _corr_sql(f: str) -> str:
    ok = f"{f} IS NOT NULL AND NOT {sql_is_nan(f)} AND Class IS NOT NULL"
    y, x = "CAST(Class AS DOUBLE)", f"CAST({f} AS DOUBLE)"
    sxx = f"regr_sxx({y}, {x}) FILTER (WHERE {ok})"
    syy = f"regr_syy({y}, {x}) FILTER (WHERE {ok})"
    sxy = f"regr_sxy({y}, {x}) FILTER (WHERE {ok})"
    return f"CASE WHEN {sxx} * {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END"


# Pearson correlation of each feature with the label.
FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, {_corr_sql(f)} AS correlation FROM card_txn"
    for i, f in enumerate(layout.PROFILE_FEATURES, start=1)
)

# Features ranked by absolute correlation with the label.
RANK_FEATURES_SQL = f"""
WITH c AS ({FEATURE_CORRELATIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, position) AS INTEGER) AS rank,
       feature, correlation, abs(correlation) AS abs_correlation
FROM c ORDER BY rank
"""


def _feature_stats_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT Class, '{f}' AS feature, CAST(count(*) AS BIGINT) AS rows, avg({f}) AS mean, "
        f"stddev_samp({f}) AS stddev FROM c GROUP BY Class"
        for f in layout.PROFILE_FEATURES
    )
    return f"WITH c AS ({CLEAN_ROWS_SQL}) {parts}"


# Mean and spread of each feature per label over clean rows.
FEATURE_STATS_BY_CLASS_SQL = _feature_stats_sql()


def preview_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a total order (a distributed top-k, not an arbitrary sample)."""
    return df.orderBy(*order_by).limit(n)
