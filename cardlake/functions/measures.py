"""Reusable aggregate measure sets, passed to ``agg`` so Spark computes them in one pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_fraud() -> Column:
    return F.col("Class") == 1


def _is_legit() -> Column:
    return F.col("Class") == 0


def rate_measures() -> list[Column]:
    """Rows, label sum (NULL labels add nothing) and their ratio; NULL ratio with no rows."""
    frauds = F.coalesce(F.sum("Class"), F.lit(0))
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        frauds.cast("bigint").alias("total_frauds"),
        F.try_divide(frauds.cast("double"), F.count(F.lit(1))).alias("fraud_rate"),
    ]


def fraud_measures() -> list[Column]:
    """The nine fraud measures: counts, rate, amount totals and means per label.

    A conditional sum or mean over no rows is NULL, as SQL aggregates are.
    """
    amount = F.col("Amount")
    return [
        *rate_measures(),
        F.sum(amount).alias("total_amount"),
        F.sum(F.when(_is_fraud(), amount)).alias("fraud_amount"),
        F.sum(F.when(_is_legit(), amount)).alias("nonfraud_amount"),
        F.avg(amount).alias("avg_amount"),
        F.avg(F.when(_is_fraud(), amount)).alias("avg_fraud_amount"),
        F.avg(F.when(_is_legit(), amount)).alias("avg_nonfraud_amount"),
    ]


FRAUD_MEASURE_NAMES = [
    "total_transactions",
    "total_frauds",
    "fraud_rate",
    "total_amount",
    "fraud_amount",
    "nonfraud_amount",
    "avg_amount",
    "avg_fraud_amount",
    "avg_nonfraud_amount",
]

# Percentiles reported by the amount distribution, in output order.
DIST_PERCENTILES = [("median_amount", 0.5), ("p25_amount", 0.25), ("p75_amount", 0.75), ("p95_amount", 0.95)]


def moment_measures(name: str = "Amount") -> list[Column]:
    """Exact distribution measures: min, max, mean and sample standard deviation."""
    c = F.col(name)
    return [
        F.min(c).alias("min_amount"),
        F.max(c).alias("max_amount"),
        F.avg(c).alias("avg_amount"),
        F.stddev_samp(c).alias("std_amount"),
    ]


def approx_percentile_measures(name: str, accuracy: int) -> list[Column]:
    """The four amount percentiles from a single quantile sketch per group."""
    probs = [p for _, p in DIST_PERCENTILES]
    sketch = F.percentile_approx(F.col(name), probs, accuracy)
    return [sketch.alias("_pcts")]


def unpack_percentiles(array_col: str = "_pcts") -> list[Column]:
    return [F.col(array_col)[i].alias(label) for i, (label, _) in enumerate(DIST_PERCENTILES)]
