"""Percentiles: a mergeable sketch for scale, and an exact distributed selection.

The exact form never gathers a group's values into one task. Values are first counted per
distinct value (map-side combined), then split into value ranges cut at approximate
quantiles, so each range is a bounded slice of the ordered values. Running counts are
computed inside each range and shifted by the counts of all earlier ranges, which come
from a table of at most (groups x ranges) rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, parts)


def ordered_prefix(
    df: DataFrame,
    order_col: str,
    weights: list[str],
    by: list[str] | tuple[str, ...] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running totals ``_cum_<w>`` of each weight in ``order_col`` order within
    ``by`` groups, plus group totals ``_tot_<w>``. Rows tied on ``order_col`` share a total.

    ``df`` should already be combined per (group, order value) so a hot value is one row.
    """
    by = list(by)
    n_ranges = _range_count(df, ranges)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.agg(F.percentile_approx(F.col(order_col), probs, 10 * n_ranges).alias("_cuts"))
    # One row, so the nested-loop join broadcasts a proven single row.
    ranged = df.crossJoin(F.broadcast(cuts)).withColumn(
        "_range",
        F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(order_col))), F.lit(0)),
    ).drop("_cuts")

    blocks = ranged.groupBy(*by, "_range").agg(*[F.sum(w).alias(f"_blk_{w}") for w in weights])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = blocks.select(
        *by,
        "_range",
        *[F.coalesce(F.sum(f"_blk_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_blk_{w}").over(whole).alias(f"_tot_{w}") for w in weights],
    )

    within = Window.partitionBy(*by, "_range").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(w).over(within).alias(f"_loc_{w}") for w in weights])
    joined = local.join(offsets, [*by, "_range"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{w}") + F.col(f"_loc_{w}")).alias(f"_cum_{w}") for w in weights],
        *[F.col(f"_tot_{w}") for w in weights],
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    from cardlake.sources.tables import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def target_rank(total: Column, p: float) -> Column:
    """ceil(p * n) computed in exact decimal arithmetic, at least 1."""
    exact = F.ceil(total.cast("decimal(38,0)") * F.lit(Decimal(repr(p))))
    return F.greatest(exact.cast("bigint"), F.lit(1).cast("bigint"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: list[tuple[str, float]],
    by: list[str] | tuple[str, ...] = (),
    ranges: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact, never interpolated percentiles: for each (name, p) the smallest value v with at
    least p*n of the group's n values <= v. NULL and NaN values are ignored.

    With no ``by`` the result is one row, NULL percentiles when there are no values. ``weight`` names a
    column that says how often each row's value counts.
    """
    by = list(by)
    v = F.col(value_col)
    counted = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*by, value_col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_w"))
    # The value counts feed three steps (cut points, range totals, running counts); a
    # reliable checkpoint computes them once and cuts the lineage back to the source.
    counted = reliable_checkpoint(counted)
    pref = ordered_prefix(counted, value_col, ["_w"], by, ranges)
    return pref.groupBy(*by).agg(
        *[F.min(F.when(F.col("_cum__w") >= target_rank(F.col("_tot__w"), p), v)).alias(name) for name, p in probs]
    )


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: list[tuple[str, float]],
    accuracy: int,
    by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Sketch percentiles (one sketch per group); rank error about n / accuracy."""
    by = list(by)
    sketch = F.percentile_approx(F.col(value_col), [p for _, p in probs], accuracy).alias("_q")
    agg = df.groupBy(*by).agg(sketch)
    return agg.select(*by, *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(probs)])
