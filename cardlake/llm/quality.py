"""Document quality classifier: naive Bayes features under a linear support vector machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import Block, blocks, scramble

FEATURE_BITS = 18
BIAS = 1 << FEATURE_BITS
TRAIN_ROWS = 8_000
MARK_ORDERS = (1, 2, 3)


def _classes() -> np.ndarray:
    """Small letters 1, capitals 2, digits 3, every other ASCII character a class of its own."""
    table = np.arange(4, 132, dtype=np.uint64)
    table[97:123], table[65:91], table[48:58] = 1, 2, 3
    return table


CLASSES = _classes()


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs: hashed words and hashed n-grams of word marks.

    A word's mark is the class of its first, second and last character and whether it repeats the
    word before it.
    """
    starts, ends = block.words
    owner = block.owner(starts).astype(np.int64)
    words = block.hashes(starts, ends)
    kind = lambda at: np.where(block.codes[at] < 128, CLASSES[np.minimum(block.codes[at], 127)], 0)
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    marks = scramble(((kind(starts) * 256 + kind(np.minimum(starts + 1, ends - 1))) * 256 + kind(ends - 1)) * np.uint64(2) + again)
    found = [(owner, words)]
    for order in MARK_ORDERS:
        if len(marks) >= order:
            h = np.full(len(marks) - order + 1, order, np.uint64)
            for k in range(order):
                h = scramble(h * np.uint64(31) + marks[k : len(marks) - order + 1 + k])
            whole = owner[: len(h)] == owner[order - 1 :]
            found.append((owner[: len(h)][whole], h[whole]))
    pairs = np.unique(np.concatenate([(o << FEATURE_BITS) | (h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for o, h in found]))
    return pairs >> FEATURE_BITS, pairs & (BIAS - 1)


@dataclass
class Model:
    """Weights of the features and the bias; a text's margin is their sum over the root of its number of features."""

    weights: np.ndarray

    def margins(self, block: Block) -> np.ndarray:
        owner, found = features(block)
        n = len(block.starts) - 1
        sums = np.bincount(owner, self.weights[found], n)
        return sums / np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1)) + self.weights[BIAS]


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in positive texts than in negative ones, as a smoothed log ratio."""
    counts = np.ones((2, BIAS))
    for row, side in zip(rows, positive):
        counts[0 if side else 1, row] += 1
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit(rows: list[np.ndarray], positive: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 7) -> Model:
    """Fit a hinge-loss linear model by dual coordinate descent over texts given as feature indices.

    Both classes weigh the same in total. With one class only, every text gets it; without
    texts, every text is positive.
    """
    weights = np.zeros(BIAS + 1)
    if positive.all() or not positive.any():
        weights[BIAS] = 1.0 if positive.all() else -1.0
        return Model(weights)
    ratios = log_count_ratios(rows, positive)
    scale = [1 / np.sqrt(max(len(r), 1)) for r in rows]
    norms = [s * s * (ratios[r] @ ratios[r]) + 1 for r, s in zip(rows, scale)]
    sign = np.where(positive, 1.0, -1.0)
    limit = cost * len(rows) / 2 / np.where(positive, positive.sum(), (~positive).sum())
    alpha = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]] * scale[i]
            slack = 1 - sign[i] * (weights[rows[i]] @ values + weights[BIAS])
            step = np.clip(alpha[i] + slack / norms[i], 0, limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * sign[i] * values
                weights[BIAS] += step * sign[i]
    weights[:BIAS] *= ratios
    return Model(weights)


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Learn quality from ``labels`` (doc_id, quality 0 or 1) of documents (doc_id, text).

    Uses at most ``train_rows`` labelled documents, chosen by a hash of their ids. NULL labels and ids with
    both labels are left out.
    """
    clear = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("_low"), F.max("quality").alias("_high"))
    chosen = clear.where("_low = _high").orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows).select("doc_id", "_low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column("text").to_pylist()):
                owner, found = features(block)
                rows += [part.astype(np.int32).tobytes() for part in np.split(found, np.searchsorted(owner, np.arange(1, len(block.starts) - 1)))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("_low").cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "quality", "found"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "_low", "text")
    table = joined.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, quality int, found binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("found", "ascending")])
    return fit([np.frombuffer(x.as_buffer(), np.int32) for x in table["found"]], table["quality"].to_numpy() == 1)


def scorer(model: Model) -> Callable[[Column], Column]:
    """A column function: text to the score 0 to 1, higher for better texts; NULL texts are empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.margins(block) for block in blocks(texts.tolist())]
        return pd.Series(1 / (1 + np.exp(-2 * np.concatenate(parts)))) if parts else pd.Series(dtype=float)

    return score


def in_fold(doc_id: Column, fold: int, folds: int = 3) -> Column:
    """Whether the CRC-32 of the id's text falls into a fold; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def drop_low_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Keep the documents that score 0.5 or more; the columns and rows stay as they are."""
    return docs.where(scorer(train(docs, labels, train_rows))(F.col("text")) >= 0.5)
