"""Quality rules: text statistics and language-specific perplexity bands.

The language model is a modified Kneser-Ney model of character 4-grams, one per language. Spark counts the n-grams of all texts, so
the model grows with the corpus. It is kept as arrays sorted by packed n-gram. A model of many n-grams is cut into pieces by
the two characters before the predicted one; each piece scores its own characters of every text in a pass of its own, so
that no process holds more than one piece. Texts are dealt into two halves, near copies mostly into the same one, and each half
is scored by the other half's counts: no text is likely because it was counted itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import row_key, saved
from cardlake.llm.text import Block, blocks, repeated, scramble

ORDER = 4
SYMBOL_BITS = 16
PIECE_GRAMS = 4_000_000
"""N-grams of the highest order in one piece of the model, at about 30 bytes each."""
REPEAT_WORDS = 8
MARKUP = "#*$%&|<>"
SPREADS = 3.0
"""How many spreads (distance from the median to the 10th or 90th percentile) a band is wide."""

BASE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MODEL = ["lang", "half"]


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The packed 4-gram that ends at each position, and whether it lies inside one text.

    Characters beyond 16 bits share the 6,400 private-use ones.
    """
    c = block.codes.astype(np.uint64)
    s = np.where(c >> np.uint64(SYMBOL_BITS) == 0, c, np.uint64(0xE000) + c % np.uint64(6400))
    packed = s.copy()
    for back in range(1, ORDER):
        packed[back:] |= s[:-back] << np.uint64(SYMBOL_BITS * back)
    inside = np.ones(len(c), bool)
    for ahead in range(-1, ORDER - 1):
        at = block.starts + ahead
        inside[at[(at >= 0) & (at < len(c))]] = False
    return packed, inside


def last(packed: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of packed n-grams."""
    return packed & np.uint64((1 << (SYMBOL_BITS * order)) - 1)


def halves(texts: list[str | None]) -> list[int]:
    """0 or 1 for each text by the smallest hash among its words, which copies with a few edits mostly share."""
    result = []
    for block in blocks(texts):
        starts, ends = block.words
        least = np.zeros(len(block.starts) - 1, np.uint64)
        first = np.searchsorted(starts, block.starts)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            least[filled] = np.minimum.reduceat(block.hashes(starts, ends), first[filled])
        result += (scramble(least) & np.uint64(1)).astype(int).tolist()
    return result


def by_model(batch: pa.RecordBatch) -> dict[tuple[str | None, int], list[int]]:
    """Rows of a batch by language and half."""
    groups = defaultdict(list)
    for k, key in enumerate(zip(batch.column("lang").to_pylist(), halves(batch.column("text").to_pylist()))):
        groups[key].append(k)
    return groups


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their total counts."""
    found, at = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, half, gram, n): how often each packed 4-gram occurs in the texts of a language and half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(list)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for key, rows in by_model(batch).items():
                for block in blocks([texts[k] for k in rows]):
                    packed, inside = grams(block)
                    total[key].append(np.unique(packed[inside], return_counts=True))
                if len(total[key]) > 16:
                    total[key] = [_merged(total[key])]
        for (lang, half), parts in total.items():
            found, times = _merged(parts)
            for k in range(0, len(found), 100_000):
                part = found[k : k + 100_000]
                yield pa.record_batch([pa.array([lang] * len(part), pa.string()), pa.array(np.full(len(part), half)), pa.array(part.view(np.int64)), pa.array(times[k : k + 100_000])], [*MODEL, "gram", "n"])

    return docs.select("text", "lang").mapInArrow(run, "lang string, half long, gram long, n long").groupBy(*MODEL, "gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """One order of the model: sorted n-grams with log probabilities, sorted contexts with log back-off weights."""

    grams: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def discounts(many: list[int]) -> np.ndarray:
    """What to take off n-grams seen 0, 1, 2, and 3 or more times, from how many were seen 1, 2, 3 and 4 times."""
    of = [max(k, 1) for k in many]
    y = of[0] / (of[0] + 2 * of[1])
    return np.clip([0, *(k - (k + 1) * y * of[k] / of[k - 1] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.9])


def kneser_ney(counts: list[tuple[np.ndarray, np.ndarray]], cuts: list[np.ndarray]) -> list[Level]:
    """The interpolated model from sorted packed n-grams with counts and discounts, order by order from 1.

    Below the highest order a count is the number of different characters seen before the n-gram.
    """
    below, below_keys = np.full(1, 1 / (1 << SYMBOL_BITS)), np.zeros(1, np.uint64)
    levels = []
    for order, ((keys, n), cut) in enumerate(zip(counts, cuts), 1):
        off = cut[np.minimum(n, 3)]
        contexts, at = np.unique(keys >> np.uint64(SYMBOL_BITS), return_inverse=True)
        size = np.bincount(at, n, len(contexts))
        weight = np.bincount(at, off, len(contexts)) / np.maximum(size, 1)
        lower = below[np.searchsorted(below_keys, last(keys, order - 1))]
        p = (n - off) / size[at] + weight[at] * lower
        levels.append(Level(keys, np.log(p).astype(np.float32), contexts, np.log(np.maximum(weight, 1e-9)).astype(np.float32)))
        below, below_keys = p, keys
    return levels


def log_probability(levels: list[Level], packed: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last character after the others, backing off where it was never seen."""
    result = np.zeros(len(packed), np.float32)
    open_ = np.arange(len(packed))
    for order in range(len(levels), 0, -1):
        level, keys = levels[order - 1], last(packed[open_], order)
        if not len(keys) or not len(level.grams):
            continue
        at = np.minimum(np.searchsorted(level.grams, keys), len(level.grams) - 1)
        seen = level.grams[at] == keys
        result[open_[seen]] += level.logp[at[seen]]
        open_, keys = open_[~seen], keys[~seen] >> np.uint64(SYMBOL_BITS)
        at = np.minimum(np.searchsorted(level.contexts, keys), len(level.contexts) - 1)
        result[open_] += np.where(level.contexts[at] == keys, level.backoff[at], 0)
    result[open_] -= np.float32(SYMBOL_BITS * np.log(2))
    return result


@dataclass
class Counts:
    """The counted n-grams as tables, and what every piece of the model needs of them."""

    whole: DataFrame
    pieces: int
    pairs: dict[tuple[str | None, int], tuple[np.ndarray, np.ndarray]]
    cuts: dict[tuple[str | None, int], list[np.ndarray]]

    @staticmethod
    def of(docs: DataFrame, piece_grams: int) -> Counts:
        orders = {ORDER: saved(count_grams(docs))}
        for order in range(ORDER - 1, 0, -1):
            suffix = F.col("gram").bitwiseAND((1 << (SYMBOL_BITS * order)) - 1)
            orders[order] = saved(orders[order + 1].groupBy(*MODEL, suffix.alias("gram")).agg(F.count("*").alias("n")))
        cuts = defaultdict(list)
        for order in range(1, ORDER + 1):
            for lang, half, *many in orders[order].groupBy(*MODEL).agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).collect():
                cuts[lang, half].append(discounts(many))
        # An odd number of pieces spreads neighbouring characters.
        pieces = orders[ORDER].count() // piece_grams * 2 + 1
        return Counts(orders[ORDER], pieces, _by_key(orders[2]), dict(cuts))

    def piece(self, number: int) -> dict[tuple[str | None, int], list[Level]]:
        """One piece of the models, by language and half."""
        context = F.shiftrightunsigned("gram", SYMBOL_BITS).bitwiseAND((1 << (2 * SYMBOL_BITS)) - 1)
        models = {}
        for key, top in _by_key(self.whole.where(context % self.pieces == number)).items():
            pairs = self.pairs[key]
            lower = [np.unique(last(pairs[0], 1), return_counts=True), pairs, np.unique(last(top[0], 3), return_counts=True)]
            models[key] = kneser_ney([*lower, top], self.cuts[key])
        return models


def _by_key(table: DataFrame) -> dict[tuple[str | None, int], tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and their counts by language and half."""
    rows = table.toArrow()
    found = rows["gram"].to_numpy().view(np.uint64)
    langs, half, n = rows["lang"].combine_chunks().dictionary_encode(null_encoding="encode"), rows["half"].to_numpy(), rows["n"].to_numpy()
    names, lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()
    result = {}
    for k, name in enumerate(names):
        for side in (0, 1):
            at = np.flatnonzero((lang == k) & (half == side))
            if len(at):
                at = at[np.argsort(found[at])]
                result[name, side] = found[at], n[at]
    return result


def statistics(block: Block) -> dict[str, np.ndarray]:
    """The base statistics of each text of a block."""
    starts, ends = block.words
    first = np.searchsorted(starts, block.starts)
    owner = scramble(block.owner(starts).astype(np.uint64))
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= REPEAT_WORDS:
        h = block.hashes(starts, ends)
        for step in (1, 2, 4):
            h = scramble(h[:-step] + np.uint64(step)) * np.uint64(31) + h[step:]
        whole = owner[: len(h)] == owner[REPEAT_WORDS - 1 :]
        at = np.flatnonzero(whole)
        at = at[repeated((h ^ owner[: len(h)])[at])[0]]
        covered[at] += 1
        covered[at + REPEAT_WORDS] -= 1
        covered = (np.cumsum(covered) > 0).astype(np.int64)
    breaks = np.flatnonzero(block.codes == 10)
    line = np.concatenate(([0], breaks[:-1] + 1))
    words_before = np.concatenate(([0], np.cumsum(block.in_word)))
    has_word = words_before[breaks] > words_before[line]
    line, breaks = line[has_word], breaks[has_word]
    later = repeated(block.hashes(line, breaks) ^ scramble(block.owner(line).astype(np.uint64)))[1]
    total = lambda values, at: np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[at])
    return {
        "n_words": np.diff(first),
        "word_chars": block.per_text(block.in_word),
        "n_symbols": block.per_text(np.isin(block.codes, np.array([ord(x) for x in MARKUP], np.uint32))),
        "n_dup_lines": total(later, np.searchsorted(line, block.starts)),
        "n_repeat_words": total(covered[:-1], first),
    }


def _scored_by(docs: DataFrame, counts: Counts, number: int) -> DataFrame:
    """(doc_id, lang, key, the base statistics, log_sum, n_scored): each text's log probability over the characters of one piece."""
    models = counts.piece(number)
    pieces = np.uint64(counts.pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, order = [], []
            texts = batch.column("text").to_pylist()
            for (lang, half), rows in by_model(batch).items():
                levels = models.get((lang, 1 - half), [])
                order += rows
                for block in blocks([texts[k] for k in rows]):
                    packed, inside = grams(block)
                    many = block.per_text(inside)
                    if pieces > 1:
                        inside &= last(packed >> np.uint64(SYMBOL_BITS), 2) % pieces == number
                    logp = np.zeros(len(packed))
                    logp[inside] = log_probability(levels, packed[inside])
                    sums = np.diff(np.concatenate(([0], np.cumsum(logp)))[block.starts])
                    parts.append(pd.DataFrame(statistics(block) | {"log_sum": sums, "n_scored": many}))
            stats = pd.concat(parts).iloc[np.argsort(order)]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "lang", "key")), *(pa.array(stats[c].to_numpy()) for c in stats)], ["doc_id", "lang", "key", *stats])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(run, f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, key {kinds['key']}, {BASE_COLUMNS}, log_sum double, n_scored long")


def scored(docs: DataFrame, piece_grams: int = PIECE_GRAMS) -> DataFrame:
    """(doc_id, lang, the base statistics, log_perplexity) of every whole text.

    log_perplexity is the mean negative log probability of a character under the model of the text's language; texts of
    fewer than four characters have none (NULL).
    """
    rows = docs.select("doc_id", "lang", "text", row_key("text", "lang").alias("key"))
    counts = Counts.of(rows, piece_grams)
    result = _scored_by(rows, counts, 0)
    for number in range(1, counts.pieces):
        # Equal texts have equal sums.
        more = saved(_scored_by(rows, counts, number).select("key", F.col("log_sum").alias("_more")).dropDuplicates(["key"]))
        result = saved(result).join(more, "key").withColumn("log_sum", F.col("log_sum") + F.col("_more")).drop("_more")
    return result.withColumn("log_perplexity", F.when(F.col("n_scored") > 0, -F.col("log_sum") / F.col("n_scored"))).drop("key", "log_sum", "n_scored")


def quality_rules(docs: DataFrame, spreads: float = SPREADS) -> DataFrame:
    """Judge every document by text statistics and by its language's perplexity band.

    Takes doc_id, text and lang; other columns are ignored. base_failed: fewer than 20
    words, or more than 30 % of them inside 8-word windows that recur in the text. kept is false for
    those and for texts whose log perplexity lies outside the band of their language: from the
    median, ``spreads`` times the distance to the 10th percentile down and to the 90th up, over the distinct
    values of the documents that pass the base rules. NULL texts are empty; NULL is a language
    of its own. Equal rows get equal results; an empty table gives an empty result.
    """
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rows = saved(scored(docs).withColumn("base_failed", failed))
    cuts = F.percentile_approx("log_perplexity", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), 10_000)
    values = rows.where("not base_failed").select("lang", "log_perplexity").distinct()
    bands = values.groupBy(F.col("lang").alias("_lang")).agg(cuts.alias("q"))
    bands = bands.select("_lang", F.expr(f"q[1] - {spreads} * (q[1] - q[0])").alias("low"), F.expr(f"q[1] + {spreads} * (q[2] - q[1])").alias("high"))
    fits = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    joined = rows.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return joined.select(*rows.columns, (~F.col("base_failed") & fits).alias("kept"))
