"""Row-level predicates and derived keys, all built from Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake import layout


def is_missing(name: str, dtype: str) -> Column:
    """NULL, or NaN for floating-point columns: what cleaning treats as missing."""
    c = F.col(name)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_complete(columns: list[str], dtypes: dict[str, str]) -> Column:
    """True when none of ``columns`` is NULL or NaN."""
    return ~reduce(lambda a, b: a | b, [is_missing(c, dtypes[c]) for c in columns])


def any_missing(columns: list[str], dtypes: dict[str, str]) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(c, dtypes[c]) for c in columns])


def is_valid() -> Column:
    """The validity rule of the cleaning job: non-negative amount and time, label 0 or 1.

    NULL compares as unknown, so a row with a NULL in these columns is neither kept
    by a filter on this predicate nor counted by ``count_if`` on its negation.
    """
    return (F.col("Amount") >= 0) & (F.col("Time") >= 0) & F.col("Class").isin(*layout.VALID_CLASSES)


def normalized_zero(name: str) -> Column:
    """The value with -0.0 replaced by 0.0, so equality-based grouping and state agree."""
    c = F.col(name)
    return F.when(c == 0.0, F.lit(0.0)).otherwise(c).alias(name)


def record_key(columns: Sequence[str]) -> Column:
    """128 bits that stand for the values of the given columns: equal records share a key, others do not in practice."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def time_to_int(name: str = "Time") -> Column:
    """Truncate elapsed seconds toward zero into an int, saturating instead of overflowing."""
    c = F.col(name)
    bounded = F.least(F.greatest(c, F.lit(-2147483648.0)), F.lit(2147483647.0))
    return bounded.cast("int").alias(name)


def elapsed_hour(name: str = "Time") -> Column:
    """Elapsed hours since capture start, truncated toward zero (not hour of day)."""
    return (F.col(name) / layout.SECONDS_PER_HOUR).cast("int")


def elapsed_day(name: str = "Time") -> Column:
    """Elapsed days since capture start, truncated toward zero."""
    return (F.col(name) / layout.SECONDS_PER_DAY).cast("int")


def amount_band(name: str = "Amount") -> Column:
    """Band label; bands are closed on the left and the top band takes everything else
    (NULL and NaN included, as a failed comparison falls through)."""
    c = F.col(name)
    expr = None
    for edge, label, _ in layout.AMOUNT_BANDS:
        if edge is None:
            return expr.otherwise(F.lit(label))
        expr = F.when(c < edge, F.lit(label)) if expr is None else expr.when(c < edge, F.lit(label))
    return expr


def amount_band_order(name: str = "Amount") -> Column:
    """Ordinal 1..6 of the band that ``amount_band`` assigns."""
    c = F.col(name)
    expr = None
    for edge, _, order in layout.AMOUNT_BANDS:
        if edge is None:
            return expr.otherwise(F.lit(order))
        expr = F.when(c < edge, F.lit(order)) if expr is None else expr.when(c < edge, F.lit(order))
    return expr


def event_seconds_since_epoch(name: str = "Time") -> Column:
    """Unix seconds of the event instant: capture start plus elapsed Time."""
    return F.lit(float(layout.CAPTURE_START_EPOCH_SECONDS)) + F.col(name)


def timestamp_seconds_exact(name: str) -> Column:
    """Unix seconds (with microseconds) of a timestamp column, independent of session zone."""
    return F.unix_micros(F.col(name)) / F.lit(1_000_000.0)


def utc_date(name: str) -> Column:
    """The UTC date of a timestamp column, independent of session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(name)) / F.lit(86_400_000_000)).cast("int"))
