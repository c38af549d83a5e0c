"""How far the features of new deliveries depart from the landed history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.functions.quantiles import exact_quantiles, reliable_checkpoint, target_rank
from cardlake.operators import cleaning

BINS = 10
# Of the sketch that finds where the deciles lie; a rank is off by at most the number of values over this.
SKETCH_ACCURACY = 2000


def clean_by_file(bronze: DataFrame) -> DataFrame:
    """Complete, valid records, each distinct record once per source_file."""
    values = [C.normalized_zero(c) if c in layout.DOUBLE_COLUMNS else F.col(c) for c in layout.DATA_COLUMNS]
    return cleaning.valid_rows(cleaning.complete_rows(bronze)).select("source_file", *values).distinct()


def _by_feature(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """(keys, feature, value, n): the value of each feature in each row, which counts once."""
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    return rows.select(*keys, pairs).withColumn("n", F.lit(1).cast("long"))


def _place(value: Column, cuts: list[Column], first: int = 0) -> Column:
    """The number of a value's range between ordered cuts. A value that is a cut has a range of its own."""
    if not cuts:
        return F.lit(2 * first)
    m = len(cuts) // 2
    at_cut = F.when(value < cuts[m], _place(value, cuts[:m], first)).when(value == cuts[m], 2 * (first + m) + 1)
    return at_cut.otherwise(_place(value, cuts[m + 1 :], first + m + 1))


def _near_edges(rows: DataFrame, features: list[str], probs: list[float]) -> DataFrame:
    """(feature, value, n) with the same exact quantiles ``probs`` and counts between them as ``rows``, but far fewer values.

    Sketched quantiles cut each feature's values into narrow ranges around the wanted ranks and wide ones between them. The
    ranges are counted exactly: one that holds no wanted rank becomes a single row at its greatest value, the others keep
    their values. A poor sketch therefore costs time, never exactness.
    """
    # Twice the greatest error in rank that the sketch allows.
    margin = 2 / SKETCH_ACCURACY
    around = [p + side for p in probs for side in (-margin, margin)]
    sketches = rows.agg(*[F.percentile_approx(f, around, SKETCH_ACCURACY).alias(f) for f in features])
    names = [f"cut{i}" for i in range(len(around))]
    cuts = _by_feature(sketches, [], features).select("feature", *[F.get("value", F.lit(i)).alias(c) for i, c in enumerate(names)])
    # One row per feature.
    found = _by_feature(rows, [], features).join(F.broadcast(reliable_checkpoint(cuts)), "feature")
    placed = found.select("feature", "value", "n", _place(F.col("value"), [F.col(c) for c in names]).alias("place"))
    ranges = placed.groupBy("feature", "place").agg(F.max("value").alias("value"), F.sum("n").alias("n"))
    whole = Window.partitionBy("feature")
    last, total = F.sum("n").over(whole.orderBy("place")), F.sum("n").over(whole)
    ranges = ranges.withColumn("last", last).withColumn("total", total)
    ranks = F.array(*[target_rank(F.col("total"), p) for p in probs])
    wanted = F.exists(ranks, lambda r: (r > F.col("last") - F.col("n")) & (r <= F.col("last")))
    ranges = reliable_checkpoint(ranges.select("feature", "place", "value", "n", wanted.alias("wanted")))
    kept = placed.join(F.broadcast(ranges.where("wanted").select("feature", "place")), ["feature", "place"])
    near = kept.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    return near.unionByName(ranges.where("not wanted").select("feature", "value", "n"))


def _bin_shares(counts: DataFrame, keys: list[str], edges: DataFrame) -> DataFrame:
    """(keys, feature, rows, shares): a smoothed share of the values in each bin; a value's bin is the number of edges below it."""
    place = F.size(F.filter("edges", lambda e: e < F.col("value")))
    # One row per feature.
    binned = counts.join(F.broadcast(edges), "feature").withColumn("bin", place)
    sizes = [F.coalesce(F.sum(F.when(F.col("bin") == k, F.col("n"))), F.lit(0)) for k in range(BINS)]
    found = binned.groupBy(*keys, "feature").agg(F.sum("n").alias("rows"), F.array(*sizes).alias("sizes"))
    shares = F.transform("sizes", lambda s: (s + 0.5) / (F.col("rows") + BINS / 2))
    return found.select(*keys, "feature", "rows", shares.alias("shares"))


def stability_index(p: Column, q: Column) -> Column:
    """The population stability index of two arrays of shares: 0 if they are equal, never negative."""
    parts = F.zip_with(p, q, lambda x, y: (y - x) * F.ln(y / x))
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)


def feature_drift(history: DataFrame, deliveries: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(source_file, feature, rows, psi) for every file of ``deliveries`` and feature.

    Bins are the exact deciles of ``history``. Features have no missing values in either table; all are measured
    together: values far from the deciles are only counted, and ranks come from running counts over ranges of values,
    so no feature is gathered in one task. ``history`` is read several times. Without history there is nothing to
    compare with and no result.
    """
    features = features or layout.PROFILE_FEATURES
    names = [f"edge{k}" for k in range(1, BINS)]
    probs = [k / BINS for k in range(1, BINS)]
    known = reliable_checkpoint(_near_edges(history, features, probs))
    edges = exact_quantiles(known, "value", list(zip(names, probs)), by=["feature"], weight="n")
    edges = reliable_checkpoint(edges.select("feature", F.array(*names).alias("edges")))
    before = _bin_shares(known, [], edges).select("feature", F.col("shares").alias("before"))
    now = _bin_shares(_by_feature(deliveries, ["source_file"], features), ["source_file"], edges)
    psi = stability_index(F.col("before"), F.col("shares"))
    return now.join(F.broadcast(before), "feature").select("source_file", "feature", "rows", psi.alias("psi"))
