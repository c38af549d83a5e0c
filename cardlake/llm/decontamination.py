"""Benchmark decontamination: find benchmark passages in documents, small edits included.

By the q-gram lemma, a passage of n characters that occurs with at most e edits shares at least
n + 1 - q * (e + 1) of its q-grams with the document, all within e + 1 neighbouring diagonals
(position in the document minus position in the passage). Shared q-grams are counted per passage in
overlapping diagonal bands; bands that reach the bound are verified by a banded alignment. Short
passages have too few q-grams for this and are found by exact match at word boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import Block, blocks

Q = 12
EDIT_RATE = 0.05
LEAST_CHARS = 32
"""Shorter passages (after normalising) must occur without edits, as whole words."""
INDEX_CHARS = 2_000_000
"""Benchmark text that one pass over the documents searches for; a longer benchmark takes more passes."""
FILTER_BITS = 22
STEP = 20


def _folded() -> np.ndarray:
    """Characters up to U+05FF in lower case, with a space for all but letters and digits."""
    lower = [chr(c).lower() for c in range(0x600)]
    return np.array([ord(x) if len(x) == 1 and x.isalnum() else 32 for x in lower], np.uint32)


FOLDED = _folded()


def normalised(block: Block) -> tuple[Block, np.ndarray]:
    """The block in lower case with one space for each run of other characters, and where its characters came from.

    Each text still ends with one character of its own, now code 0, that no passage has.
    """
    c = block.codes
    folded = np.where(c < len(FOLDED), FOLDED[np.minimum(c, len(FOLDED) - 1)], c)
    folded[(c >= 0x2000) & (c < 0x2070) | (c >= 0x3000) & (c < 0x3040)] = 32
    folded[block.starts[1:] - 1] = 0
    keep = np.ones(len(c), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    came = np.flatnonzero(keep)
    return Block(folded[came], np.searchsorted(came, block.starts)), came


def align(passage: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The best match of the whole passage in the region: (edits, start, end), or None above ``most`` edits.

    The match may start at any diagonal from 0 to the region's length minus the passage's; the
    path stays within these diagonals.
    """
    width = len(region) - len(passage) + 1
    if width < 1:
        return None
    slope = np.arange(width, dtype=np.int64) << STEP
    best = np.arange(width, dtype=np.int64)  # edits in the high bits, where the match began in the low ones
    for i, char in enumerate(passage):
        new = best + ((region[i : i + width] != char).astype(np.int64) << STEP)
        new[:-1] = np.minimum(new[:-1], best[1:] + (1 << STEP))
        best = np.minimum.accumulate(new - slope) + slope
        if best.min() >> STEP > most:
            return None
    last = int(best.argmin())
    edits, start = int(best[last]) >> STEP, int(best[last]) & ((1 << STEP) - 1)
    return edits, start, last + len(passage)


class PassageIndex:
    """The q-grams of benchmark passages, searchable in any number of texts."""

    def __init__(self, passages: Sequence[str | None], edit_rate: float = EDIT_RATE):
        self.texts = [x for b in blocks(passages, 1 << 62) for n in [normalised(b)[0]] for x in np.split(n.codes, n.starts[1:-1])]
        self.texts = [np.trim_zeros(x, "b") for x in self.texts]
        self.texts = [x[int(x[0] == 32) : len(x) - int(x[-1] == 32)] if len(x) > 1 else x for x in self.texts]
        self.size = np.array([len(x) for x in self.texts], np.int64)
        self.edits = np.minimum((edit_rate * self.size).astype(np.int64), self.size // Q - 1)
        self.bound = self.size + 1 - Q * (self.edits + 1)
        used = [k for k in range(len(self.texts)) if self.size[k] >= LEAST_CHARS]
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique(self.size[(self.size > 0) & (self.size < LEAST_CHARS)]).tolist():
            items = np.flatnonzero(self.size == length)
            whole = np.concatenate([Block(self.texts[k], np.array([0, length])).hashes(np.array([0]), np.array([length])) for k in items])
            order = np.argsort(whole, kind="stable")
            self.short[length] = whole[order], items[order]
        grams = [Block(self.texts[k], np.array([0, self.size[k]])).windows(Q) for k in used]
        empty = [np.zeros(0, np.uint64)]
        hashes = np.concatenate(grams or empty)
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(used, [len(g) for g in grams]).astype(np.int64)[order] if used else np.zeros(0, np.int64)
        self.at = np.concatenate([np.arange(len(g)) for g in grams] or empty).astype(np.int64)[order]
        self.grams, self.first = np.unique(hashes[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(hashes)))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def _bands(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, band) of every diagonal band with enough shared q-grams."""
        hits = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        if not len(hits) or not len(self.grams):
            return
        place = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[place] == grams[hits]
        hits, place = hits[real], place[real]
        longest = int(self.size.max())
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.cumsum(self.count[place])
        for part in np.split(np.arange(len(hits)), np.searchsorted(ends, np.arange(1_000_000, ends[-1] if len(ends) else 0, 1_000_000))):
            n = self.count[place[part]]
            posting = np.repeat(self.first[place[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.item[posting]
            band = (np.repeat(hits[part], n) - self.at[posting] + longest) // (self.edits[item] + 1)
            both = np.concatenate(((item << 40) | band, (item << 40) | (band - 1)))
            keys, at = np.unique(np.concatenate((keys, both)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, np.ones(len(both)))), len(keys)).astype(np.int64)
        enough = keys[counts >= self.bound[keys >> 40]]
        for key in enough.tolist():
            item = key >> 40
            yield item, (key & ((1 << 40) - 1)) * (int(self.edits[item]) + 1) - longest

    def _whole(self, norm: Block) -> Iterator[tuple[int, int, int, int]]:
        """(text, passage, start, end) of the first occurrence of each short passage in each text of a normalised block."""
        if not self.short:
            return
        gap = (norm.codes == 32) | (norm.codes == 0)
        words = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        for length, (hashes, items) in self.short.items():
            at = words[words + length < len(gap)]
            at = at[gap[at + length]]
            found = norm.hashes(at, at + length)
            low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, "right")
            at, low, high = at[low < high], low[low < high], high[low < high]
            text = np.searchsorted(norm.starts, at, "right") - 1
            first = np.unique(text * len(hashes) + low, return_index=True)[1]
            for k in first.tolist():
                for item in items[low[k] : high[k]].tolist():
                    yield int(text[k]), item, int(at[k]), int(at[k]) + length

    def search(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, passage number, start, end, edits) of the best occurrence of each passage in each text."""
        before = 0
        for block in blocks(texts):
            norm, came = normalised(block)
            best: dict[tuple[int, int], tuple[int, int, int]] = {(text, item): (0, start, end) for text, item, start, end in self._whole(norm)}
            for item, diagonal in self._bands(norm.windows(Q)):
                low, high = diagonal, diagonal + 2 * int(self.edits[item]) + 2 + int(self.size[item])
                text = int(np.searchsorted(norm.starts, max(low, 0), "right")) - 1
                while text < len(norm.starts) - 1 and norm.starts[text] < high:
                    start, end = max(low, norm.starts[text]), min(high, norm.starts[text + 1] - 1)
                    room = int(self.size[item] - (end - start))
                    region = np.concatenate((norm.codes[start:end], np.zeros(max(room, 0) + int(self.edits[item]), np.uint32)))
                    found = align(self.texts[item], region, int(self.edits[item]))
                    if found and found < best.get((text, item), (1 << 30,)):
                        best[text, item] = (found[0], start + found[1], min(start + found[2], end))
                    text += 1
            for (text, item), (edits, start, end) in sorted(best.items()):
                offset = block.starts[text]
                yield before + text, item, int(came[start] - offset), int(came[end - 1] + 1 - offset), edits
            before += len(block.starts) - 1


def indexes(benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> Iterator[tuple[list, PassageIndex]]:
    """The benchmark (item_id, text) in indexes of about ``INDEX_CHARS`` characters, with the ids of each."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // INDEX_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        rows = benchmark.where(part == k).select("item_id", "text").orderBy("item_id", "text").collect()
        yield [r.item_id for r in rows], PassageIndex([r.text for r in rows], edit_rate)


def leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Every benchmark passage that a document holds with at most ``edit_rate`` edits per character.

    Case, punctuation and white space do not count. Returns doc_id, item_id, start and end (code
    points of the text) and edits of the best occurrence of each passage in each row of
    ``docs`` (doc_id, text). NULL and empty texts hold nothing; passages under ``LEAST_CHARS``
    characters must occur exactly, as whole words; equal rows are reported each. Documents without a leak have no row.
    """
    ids = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}"
    schema = f"{ids}, start int, end int, edits int"
    found = None
    for names, index in indexes(benchmark, edit_rate):

        def run(batches: Iterator[pa.RecordBatch], names: list = names, index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(index.search(batch.column("text").to_pylist()))
                text, item, start, end, edits = (np.array(x, np.int32) for x in (zip(*rows) if rows else [[]] * 5))
                named = pa.array(names).take(pa.array(item)) if len(rows) else pa.array([], pa.int64())
                yield pa.record_batch([batch.column("doc_id").take(pa.array(text)), named, *map(pa.array, (start, end, edits))], ["doc_id", "item_id", "start", "end", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def _clean(index: PassageIndex) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        result = np.ones(len(texts), bool)
        result[[row[0] for row in index.search(texts.tolist())]] = False
        return pd.Series(result)

    return clean


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Keep the documents that hold no benchmark passage; columns and rows stay as they are."""
    for _, index in indexes(benchmark, edit_rate):
        docs = docs.where(_clean(index)(F.col("text")))
    return docs
