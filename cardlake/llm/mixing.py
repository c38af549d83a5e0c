"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.storage import row_key, saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 16


def word_count(text: Column) -> Column:
    """Words (runs without ASCII white space) of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add target: each source's part of ``share`` times all words.

    ``sources`` has source and source_size. In order of their names (code points, NULL last) the sources weigh
    ``weights``, repeated. No target is above ``most`` times its source's size; what is cut
    off goes to the others by weight. The windows order one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sources.select("*", weight.alias("_weight"), (F.col("source_size") * float(most)).alias("_cap"))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full = F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) * share - F.coalesce(full, F.lit(0.0))
    level = left / F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.select("*", level.alias("_level"))
    rows = rows.select("*", F.max("_level").over(everything).alias("_top"))
    return rows.withColumn("target", F.least("_cap", F.col("_top") * F.col("_weight"))).drop("_weight", "_cap", "_level", "_top")


def _ranked(rows: DataFrame, most: float) -> DataFrame:
    """Add to rows with size, key, weight and their source's figures: whole copies and the rank of the copy above them.

    Expected copies are the source's target per word, times the document's relative weight. The
    rank is Pareto's: random odds divided by the odds of including the document. _bucket rises with it.
    """
    expected = F.least(F.lit(float(most)), F.coalesce(F.col("target") * F.col("weight") / F.col("_weighted"), F.lit(0.0)))
    random = (F.shiftrightunsigned("key.a", 11) + 0.5) / float(1 << 53)
    rows = rows.withColumn("_whole", F.floor(expected + 1e-12)).withColumn("_part", F.greatest(expected - F.col("_whole"), F.lit(1e-12)))
    typical = F.greatest(F.col("target") / F.col("source_size") % 1, F.lit(1e-12))
    rows = rows.withColumn("_odds", random / (1 - random) * (1 - F.col("_part")) / F.col("_part"))
    spread = F.col("_odds") * typical / (1 - typical)
    bucket = F.least(F.floor(BUCKETS * spread / (1 + spread)), F.lit(BUCKETS - 1))
    return rows.withColumn("_rank", F.struct("_odds", "key.a", "key.b")).withColumn("_bucket", F.coalesce(bucket, F.lit(0)))


def plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """How often to take each document so that sources get their target words.

    Returns the rows (doc_id, source, size, key, weight) and one row per source: its size and target,
    and the rank up to which documents get one copy more than their whole ones. Ranked documents are taken
    while their words fit the target; then the one document that fills the rest best is added.
    Ranks are summed per bucket first, so no task orders more than a small part of a source.
    """
    narrow = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key("doc_id", "text").alias("key"), (F.lit(1.0) if weight is None else weight).alias("weight"))
    rows = saved(narrow)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("_weighted"))
    sources = saved(targets(sizes, weights, share, most))
    ranked = _ranked(_with_source(rows, sources), most)
    whole = F.sum(F.col("_whole") * F.col("size"))
    buckets = saved(ranked.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"), whole.alias("_taken"), F.first("target").alias("target")))
    order = Window.partitionBy("source").orderBy("_bucket")
    rest = F.col("target") - F.sum("_taken").over(Window.partitionBy("source"))
    last = buckets.select("source", "_bucket", "_words", rest.alias("_rest"), F.sum("_words").over(order).alias("_sum")).where("_sum > _rest")
    last = last.groupBy("source").agg(F.min_by(F.struct("_bucket", F.expr("_rest - _sum + _words").alias("_room")), "_bucket").alias("_last"))
    cut = _with_source(ranked, last).where("_bucket = _last._bucket")
    in_order = Window.partitionBy("source").orderBy("_rank")
    cut = cut.select("source", "size", "_rank", "_last", F.sum("size").over(in_order).alias("_sum")).where("_sum <= _last._room")
    cut = cut.groupBy("source").agg(F.max("_rank").alias("_cut"), F.max("_sum").alias("_used"))
    ends = saved(_with_source(_with_source(sources, last), cut))
    gap = F.col("_last._room") - F.coalesce("_used", F.lit(0))
    open_ = _ranked(_with_source(rows, ends), most).where(~_inside()).where(f"_whole < {most}").withColumn("_off", F.abs(F.col("size") - gap))
    filler = open_.where(F.col("_off") < gap).groupBy("source").agg(F.min_by("key", F.struct("_off", "_rank")).alias("_filler"))
    return rows, saved(_with_source(ends, filler))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Left join on the source, NULL included; the planner broadcasts the right side if it is small."""
    right = by_source.drop(*[c for c in by_source.columns if c in rows.columns and c != "source"]).withColumnRenamed("source", "_source")
    return rows.join(right, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _inside() -> Column:
    """Whether the document's rank is among those that get the extra copy."""
    before = F.coalesce(F.col("_bucket") < F.col("_last._bucket"), F.lit(True))
    return before | ((F.col("_bucket") == F.col("_last._bucket")) & F.coalesce(F.col("_rank") <= F.col("_cut"), F.lit(False)))


def _copies(rows: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    ranked = _ranked(_with_source(rows, sources), most)
    extra = _inside() | F.coalesce(F.col("key") == F.col("_filler"), F.lit(False))
    return ranked.withColumn("copies", F.least(F.col("_whole") + extra.cast("int"), F.lit(int(most))).cast("int"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, weight: Column | None = None) -> DataFrame:
    """How many words of each document (doc_id, source, text) the mix takes.

    Returns doc_id, size, source_size, target, taken and copies for every row. The choice depends only on the
    ids and texts, so reruns agree, and equal rows are taken alike. ``weight`` (positive) makes
    documents likelier within their source. Texts without words are never missed: their size is 0. A source of NULL is
    a source; an empty table gives an empty result.
    """
    rows, sources = plan(docs, weights, share, most, weight)
    return _copies(rows, sources, most).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its copy number in ``copy``."""
    _, sources = plan(docs, weights, share, most)
    columns = [c for c in docs.columns if c != "copy"]
    rows = docs.select(F.struct(*columns).alias("_doc"), "source", row_key("doc_id", "text").alias("key"), F.lit(1.0).alias("weight"))
    taken = _copies(rows, sources, most).where("copies > 0")
    return taken.select("_doc.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
