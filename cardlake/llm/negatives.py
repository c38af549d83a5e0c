"""Hard negatives by exact inner products of packed integer vectors.

A stated set of anchors is scored against all rows, block by block. Several candidates' components lie side by side in
one wide integer, so one multiplication by an anchor's component serves them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.storage import saved

EXACT_BITS = 53
"""A double holds every integer of this many bits, so wide integers are multiplied as doubles."""
BLOCK_VALUES = 1 << 20
"""Components in a block of candidates."""
ANCHOR_VALUES = 1 << 14
"""Components in a block of anchors."""

BLOCK = "ids binary, labels binary, width int, vectors binary"


@dataclass
class Block:
    """Some rows in order of label and id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    """A row per vector."""

    def row(self) -> list[bytes | int]:
        small = self.vectors.astype(np.int16)
        vectors = small if np.array_equal(small, self.vectors) else self.vectors
        return [self.ids.tobytes(), self.labels.tobytes(), self.vectors.shape[1], vectors.tobytes()]

    @staticmethod
    def of(row: dict, side: str) -> Block:
        ids, labels = (np.frombuffer(row[f"{side}_{c}"], np.int64) for c in ("ids", "labels"))
        data, width = row[f"{side}_vectors"], row[f"{side}_width"]
        kind = np.int16 if len(data) == 2 * width * len(ids) else np.int64
        return Block(ids, labels, np.frombuffer(data, kind).astype(np.int64).reshape(len(ids), width))

    def part(self, rows: slice) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows])


def products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The exact inner product of each anchor with each other vector, all integers; the shorter vectors end in zeros.

    Components are biased to be at least 0. A field holds the largest possible biased product, and as many candidates
    share a wide integer as it has room for fields; the biases' share is taken off after unpacking. Components too large for one
    field are multiplied as 64-bit integers, exact as long as the result fits.
    """
    width = min(anchors.shape[1], others.shape[1])
    anchors, others = anchors[:, :width], others[:, :width]
    if not anchors.size or not others.size:
        return np.zeros((len(anchors), len(others)), np.int64)
    low, base = int(anchors.min()), int(others.min())
    field = (width * (int(anchors.max()) - low) * (int(others.max()) - base)).bit_length()
    if field > EXACT_BITS:
        return anchors @ others.T
    fields = EXACT_BITS // max(field, 1)
    fields = min(fields, len(others))
    biased = np.zeros((-(-len(others) // fields) * fields, width))
    biased[: len(others)] = others - base
    packed = sum(biased[k::fields] * 2.0 ** (field * k) for k in range(fields))
    wide = ((anchors - low).astype(np.float64) @ packed.T).astype(np.int64)
    scores = np.empty((len(anchors), len(biased)), np.int64)
    for k in range(fields):
        scores[:, k::fields] = (wide >> (field * k)) & ((1 << field) - 1)
    scores = scores[:, : len(others)]
    scores += low * others.sum(axis=1) + base * anchors.sum(axis=1)[:, None] - width * low * base
    return scores


def highest(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest allowed scores of each row and of all that tie with the last of them."""
    least = np.iinfo(np.int64).min
    if scores.shape[1] > most:
        ranked = np.where(allowed, scores, least)
        cut = np.partition(ranked, -most, axis=1)[:, -most]
        allowed = allowed & (scores >= cut[:, None])
    return np.nonzero(allowed)


def _first(rows: np.ndarray, order: tuple[np.ndarray, ...], most: int) -> np.ndarray:
    """Places of the first ``most`` entries of each row by score (descending), then id."""
    at = np.lexsort((*order[::-1], rows))
    rows = rows[at]
    return at[np.arange(len(rows)) - np.searchsorted(rows, rows) < most]


def _blocks(rows: DataFrame, values: int) -> DataFrame:
    """Rows (id, label, vector) in blocks of about ``values`` components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, list[int]]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            held.sort(key=lambda r: (r[1], r[0]))
            vectors = np.zeros((len(held), max(len(v) for _, _, v in held)), np.int64)
            for k, (_, _, v) in enumerate(held):
                vectors[k, : len(v)] = v
            row = Block(np.array([r[0] for r in held], np.int64), np.array([r[1] for r in held], np.int64), vectors).row()
            return pa.record_batch([pa.array([x], pa.int32() if isinstance(x, int) else pa.binary()) for x in row], ["ids", "labels", "width", "vectors"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "vector"))):
                if held and size + len(row[2]) > values:
                    yield packed()
                    held.clear()
                    size = 0
                held.append(row)
                size += len(row[2])
        if held:
            yield packed()

    return rows.mapInArrow(run, BLOCK)


def _pairs(anchors: DataFrame, others: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows, a pair per row, dealt evenly over the tasks."""
    most = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one, two = (t.select(*[F.col(c).alias(f"{side}_{c}") for c in t.columns]).repartition(max(min(t.count(), most), 1)) for t, side in ((anchors, "anchor"), (others, "other")))
    return one.hint("shuffle_replicate_nl").crossJoin(two)


def _nearest_of_label(pairs: DataFrame, most: int) -> DataFrame:
    """(anchor, id, score): the best ``most`` rows of each anchor's own label in each block, ties in the order of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, others = Block.of(row, "anchor"), Block.of(row, "other")
                for label in np.unique(anchors.labels):
                    one, two = (b.part(slice(*np.searchsorted(b.labels, (label, label + 1)))) for b in (anchors, others))
                    scores = products(one.vectors, two.vectors)
                    a, o = highest(scores, one.ids[:, None] != two.ids, most)
                    kept = _first(a, (-scores[a, o], two.ids[o]), most)
                    a, o = a[kept], o[kept]
                    yield pa.record_batch([pa.array(one.ids[a]), pa.array(two.ids[o]), pa.array(scores[a, o])], ["anchor", "id", "score"])

    return pairs.mapInArrow(run, "anchor long, id long, score long")


def _within_band(pairs: DataFrame, low: int, high: int, most: int) -> DataFrame:
    """(anchor, positive, negative, positive_score, score): the best ``most`` rows of other labels within each positive's band in each block.

    The anchors' blocks hold a row per anchor and positive, with the positive's id and score as the vector's first two components.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, others = Block.of(row, "anchor"), Block.of(row, "other")
                first = np.flatnonzero(np.diff(anchors.ids, prepend=anchors.ids[:1] - 1) != 0)
                scores = products(anchors.vectors[first, 2:], others.vectors)
                scores = scores[np.searchsorted(first, np.arange(len(anchors.ids)), "right") - 1]
                positive, target = anchors.vectors[:, 0], anchors.vectors[:, 1]
                # Whole numbers: low * p <= 100 * s <= high * p.
                least, top = -(-low * target // 100), high * target // 100
                allowed = (scores >= least[:, None]) & (scores <= top[:, None]) & (anchors.labels[:, None] != others.labels)
                a, o = highest(scores, allowed, most)
                kept = _first(a, (-scores[a, o], others.ids[o]), most)
                a, o = a[kept], o[kept]
                values = (anchors.ids[a], positive[a], others.ids[o], target[a], scores[a, o])
                yield pa.record_batch([pa.array(v) for v in values], ["anchor", "positive", "negative", "positive_score", "score"])

    return pairs.mapInArrow(run, "anchor long, positive long, negative long, positive_score long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label: the nearest rows of other labels that score within a band.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` chooses the anchors among them. Components are
    scaled by ``scale`` and rounded down; a score is the integer inner product. An anchor's positives are its best
    ``positives`` other rows of its label. A negative's score is between ``low`` and ``high`` percent of the positive's.
    Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a NULL
    id, label, vector or component, or one that is not finite, take no part. Ids should tell rows apart: a repeated
    anchor counts once, other repeated rows can each take a rank. Shorter vectors count as if they ended in zeros. Scores
    must fit a long. Anchors without positives or negatives have no rows; an empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where("vec_id is not null and label is not null").where(F.coalesce(finite, F.lit(False)))
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")]
    anchors = saved(used.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"))
    blocks = saved(_blocks(used.select(*columns), BLOCK_VALUES))

    near = _nearest_of_label(_pairs(saved(_blocks(anchors, ANCHOR_VALUES)), blocks), positives)
    near = saved(_ranked(near, ["anchor"], "id", positives))
    known = near.join(anchors, near.anchor == anchors.id).select(anchors.id, "label", F.concat(F.array(near.id, "score"), "vector").alias("vector"))
    found = _within_band(_pairs(saved(_blocks(known, ANCHOR_VALUES)), blocks), low, high, negatives)
    found = _ranked(found, ["anchor", "positive"], "negative", negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _ranked(rows: DataFrame, group: list[str], tie: str, most: int) -> DataFrame:
    """The ``most`` highest scores of each group with their rank; Spark drops lower ones before the shuffle."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
