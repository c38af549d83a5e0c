"""Language of texts: script ranges narrow the candidates, then Viterbi labels spans of mixed-language text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import Block, blocks

TRAIN_DOCS = 4_000
"""About how many documents of each language the model learns from."""
SWITCH_PENALTY = 12.0
"""How much likelier (as a natural logarithm) another language must make some words to get a span of its own."""
ORDERS = (2, 3, 4)
SLOT_BITS = 18
NO_GRAM = 1 << SLOT_BITS
UNSEEN = 1e-6
"""Probability added to every character n-gram."""
SCRIPT_SHARE = 0.01
"""A language is a candidate for the words of a script that holds this share of its letters."""
OFF_SCRIPT = 5.0
"""How much less likely a word is in a language that does not use its script than one of unseen n-grams."""
PIECE = 32
"""Words of a long text that are worked through one after another."""

# First and last code point of the scripts' Unicode blocks.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x0870, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
}
CODES = 0x34000
"""Code points from here on are no letters."""


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: 2 for letters and 1 for marks, its script's number (0: none), its small letter."""
    chars = [chr(c) for c in range(CODES)]
    kind = np.array([{"L": 2, "M": 1}.get(unicodedata.category(c)[0], 0) for c in chars], np.int8)
    script = np.zeros(CODES, np.int8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    small = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    return kind, script, small


@dataclass
class Words:
    """The words of a block, runs of letters of one script, with their character n-grams."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    edges: np.ndarray
    """Where the n-grams of each word start in ``grams``; one more entry holds the end."""
    grams: list[np.ndarray]
    """For each order the slots of the n-grams that begin at each place, ``NO_GRAM`` where none does."""
    letters: np.ndarray
    """How many letters each text has."""


def split_words(block: Block) -> Words:
    kinds, scripts, small = _characters()
    codes = np.minimum(block.codes, CODES - 1)
    kind = kinds[codes]
    letter = np.maximum.accumulate(np.where(kind == 2, np.arange(len(codes)), 0))
    at = np.flatnonzero(kind)
    script = scripts[codes[letter[at]]]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (script[1:] != script[:-1])
    first = np.flatnonzero(new)
    padded = np.zeros(len(at) + len(first) + 1, np.uint64)
    padded[np.arange(len(at)) + np.cumsum(new)] = small[codes[at]]
    edge = padded == 0
    grams, h = [], padded
    inner = np.zeros(len(padded), bool)
    for order in range(2, max(ORDERS) + 1):
        h = h[:-1] * np.uint64(0x100000001B3) + padded[order - 1 :]
        inner = inner[: len(h)] | (edge[order - 2 : order - 2 + len(h)] if order > 2 else False)
        if order in ORDERS:
            slots = np.full(len(padded), NO_GRAM, np.int32)
            slots[: len(h)] = np.where(inner, NO_GRAM, (h + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS))
            grams.append(slots)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return Words(at[first], at[last] + 1, script[first], np.flatnonzero(edge), grams, block.per_text(kind == 2))


@dataclass
class Model:
    """Log probabilities of hashed character n-grams by language, and the scripts each language uses."""

    names: list[str]
    table: np.ndarray
    uses: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """A row per language: the log probability of each word in it. A language that does not use its script counts its n-grams as unseen."""
        many = np.diff(np.concatenate(([0], np.cumsum(sum(g != NO_GRAM for g in words.grams))))[words.edges])
        out = np.tile(many * (np.log(UNSEEN) / len(ORDERS)) - OFF_SCRIPT, (len(self.names), 1))
        for k in np.flatnonzero(self.uses[np.unique(words.scripts)].any(axis=0)):
            sums = np.concatenate(([0], np.cumsum(sum(self.table[k][g] for g in words.grams), dtype=np.float64)))
            fits = self.uses[words.scripts, k]
            out[k, fits] = np.diff(sums[words.edges])[fits] / len(ORDERS)
        return out


def train(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Learn the languages that ``docs`` (doc_id, text, lang) name.

    Learns from about ``train_docs`` whole documents of each language, chosen by a hash of their ids and texts; rows
    without lang are left out. The driver gets one row per language and n-gram slot.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("_place"))
    sizes = dict(known.groupBy("lang").count().collect())
    names = sorted(sizes)
    table = np.zeros((len(names), NO_GRAM + 1))
    uses = np.zeros((len(SCRIPTS) + 1, len(names)))
    if not names:
        return Model(names, table, uses > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), NO_GRAM + 1 + len(SCRIPTS) + 1), np.int64)
        number = {name: k for k, name in enumerate(names)}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for name in set(langs):
                for block in blocks([t for t, x in zip(batch.column("text").to_pylist(), langs) if x == name]):
                    words = split_words(block)
                    for slots in words.grams:
                        total[number[name], : NO_GRAM + 1] += np.bincount(slots, minlength=NO_GRAM + 1)
                    total[number[name], NO_GRAM + 1 :] += np.bincount(words.scripts, words.ends - words.starts, len(SCRIPTS) + 1).astype(np.int64)
        lang, slot = np.nonzero(total)
        for k in range(0, len(lang), 100_000):
            part = slice(k, k + 100_000)
            yield pa.record_batch([pa.array(lang[part]), pa.array(slot[part]), pa.array(total[lang[part], slot[part]])], ["lang", "slot", "n"])

    share = F.element_at(F.create_map(*[F.lit(x) for name in names for x in (name, train_docs / sizes[name])]), F.col("lang"))
    chosen = known.where((F.shiftrightunsigned("_place", 11) / float(1 << 53)) < share)
    counts = chosen.select("lang", "text").mapInArrow(run, "lang long, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    lang, slot, n = (counts[c].to_numpy() for c in ("lang", "slot", "n"))
    gram = slot < NO_GRAM
    table[lang[gram], slot[gram]] = n[gram]
    table = np.log(table / np.maximum(table.sum(axis=1, keepdims=True), 1) + UNSEEN)
    table[:, NO_GRAM] = 0
    script = slot > NO_GRAM
    uses[slot[script] - NO_GRAM - 1, lang[script]] = n[script]
    return Model(names, table.astype(np.float32), uses > SCRIPT_SHARE * uses.sum(axis=0))


def best_labels(scores: np.ndarray, texts: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on the best path of its text, where a path pays ``penalty`` for each change of label.

    ``scores`` has a row per label and a column per word. ``texts`` holds where the words of each text start, and the end. Texts are cut into pieces that are worked on side by side: the best
    scores through a piece from every label before it link the pieces of a long text.
    """
    labels, sizes = len(scores), np.diff(texts)
    pieces = -(-sizes // PIECE)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(texts[:-1], pieces) + place * PIECE
    size = np.minimum(np.repeat(texts[1:], pieces) - start, PIECE)
    follows = place > 0
    leads = np.append(follows[1:], False)
    by_place = [np.flatnonzero(place == k) for k in range(1, place.max(initial=0) + 1)]

    def steps(chosen: np.ndarray, backward: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """The pieces' words one after another: how many of the pieces, longest first, still have one, and which."""
        longest = size[chosen]
        for t in range(longest.max(initial=0))[:: -1 if backward else 1]:
            many = np.searchsorted(-longest, -t)
            yield many, start[chosen[:many]] + t

    # Labels come first in all tables, so that every step works on long rows.
    order = np.argsort(-size, kind="stable")
    through = np.full((labels, labels, len(start)), -np.inf)
    through[range(labels), range(labels)] = 0
    chosen = order[leads[order]]
    now = through[:, :, chosen]
    for many, word in steps(chosen):
        part = now[:, :, :many]
        now[:, :, :many] = np.maximum(part, part.max(axis=1, keepdims=True) - penalty) + scores[:, word]
    through[:, :, chosen] = now
    entry = np.zeros((labels, len(start)))
    for at in by_place:
        entry[:, at] = (entry[:, at - 1][:, None] + through[:, :, at - 1]).max(axis=0)
        entry[:, at] -= entry[:, at].max(axis=0)

    # For each label of a word the best label of the word before it.
    before = np.zeros(scores.shape, np.int16)
    own = np.arange(labels, dtype=np.int16)[:, None]
    now = entry[:, order]
    for many, word in steps(order):
        part = now[:, :many]
        switched = part.max(axis=0) - penalty
        before[:, word] = np.where(part >= switched, own, part.argmax(axis=0))
        now[:, :many] = np.maximum(part, switched) + scores[:, word]
    last = np.zeros(len(start), np.int64)
    last[order] = now.argmax(axis=0)

    chosen = order[follows[order]]
    entered = np.zeros((labels, len(start)), np.int64)
    now = np.repeat(own, len(chosen), axis=1)
    for many, word in steps(chosen, backward=True):
        now[:, :many] = before[now[:, :many], word]
    entered[:, chosen] = now
    for at in reversed(by_place):
        last[at - 1] = entered[last[at], at]
    result = np.zeros(scores.shape[1], np.int64)
    now = last[order]
    for many, word in steps(order, backward=True):
        result[word] = now[:many]
        now[:many] = before[now[:many], word]
    return result


def identify(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The languages of every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns a row per row: doc_id, language (that of most letters), share (its part of the letters, 0 to 1) and spans, the
    stretches of one language in order, as start, end (exclusive, in characters) and lang. Texts that are NULL or
    have no letter are ``und`` with share 0 and no spans, and so is every text if the model knows no language. Equal
    texts get equal results; an empty table gives an empty result.
    """
    names = np.array([*model.names, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, share, spans = [], [], []
            for block in blocks(batch.column("text").to_pylist()):
                texts = len(block.starts) - 1
                words = split_words(block)
                if not len(words.starts) or not model.names:
                    language += ["und"] * texts
                    share += [0.0] * texts
                    spans += [[]] * texts
                    continue
                first = np.searchsorted(words.starts, block.starts)
                label = best_labels(model.scores(words), first, penalty)
                owner = np.repeat(np.arange(texts), np.diff(first))
                size = np.bincount(owner * len(model.names) + label, words.ends - words.starts, texts * len(model.names)).reshape(texts, -1)
                known = words.letters > 0
                language += names[np.where(known, size.argmax(axis=1), -1)].tolist()
                share += np.where(known, size.max(axis=1) / np.maximum(size.sum(axis=1), 1), 0).tolist()
                cut = np.flatnonzero(np.diff(owner * len(model.names) + label, prepend=-1))
                end = np.append(cut[1:], len(label)) - 1
                text = owner[cut]
                rows = [dict(start=a, end=b, lang=x) for a, b, x in zip((words.starts[cut] - block.starts[text]).tolist(), (words.ends[end] - block.starts[text]).tolist(), names[label[cut]])]
                bounds = np.searchsorted(text, np.arange(texts + 1)).tolist()
                spans += [rows[a:b] if k else [] for a, b, k in zip(bounds, bounds[1:], known)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(share, pa.float64()), pa.array(spans, kind)], ["doc_id", "language", "share", "spans"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, language string, share double, spans array<struct<start: int, end: int, lang: string>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
