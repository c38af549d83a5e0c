"""Near-duplicate groups by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected
from cardlake.llm.storage import row_key, saved

BITS = 64
SLICE = 100_000
PAIRS_PER_SIGNATURE = 10
"""How many pairs can be compared in the time that writing and sorting one signature takes."""


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number.

    A-Z is lower-cased; words are runs without ASCII white space. A text with fewer words is
    one shingle, a text without words has fingerprint 0. A bit is 1 if more than half of the
    shingles' XXH64 hashes (seed 42) have it.
    """
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    size = min(shingle_words, len(gaps) + 1)
    starts = np.concatenate(([0], gaps + 1))[: len(gaps) + 2 - size].tolist()
    ends = np.concatenate((gaps, [len(data)]))[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), SLICE):
        hashes = np.array([digest(data[a:b], 42) for a, b in zip(starts[k : k + SLICE], ends[k : k + SLICE])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, key, fp): each row's id, its key (see ``row_key``) and fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), pa.array(values.view(np.int64))], ["doc_id", "key", "fp"])

    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, key struct<a: bigint, b: bigint>, fp bigint")


def certain_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that are equal but for one run of ``max_bits`` bits.

    Such fingerprints are always linked, so they need no check and no pairs within a group: each
    points to the smallest. A group has at most 2 ** max_bits values.
    """
    runs = [((1 << min(max_bits, BITS - k)) - 1) << k for k in range(0, BITS, max_bits)]
    forms = F.array(*[_masked(F.col("fp"), k, ~run) for k, run in enumerate(runs)])
    groups = prints.select("fp", F.explode(forms).alias("form")).groupBy("form").agg(F.collect_set("fp").alias("all"))
    return groups.where(F.size("all") > 1).select(F.explode("all").alias("a"), F.array_min("all").alias("b"))


def signature_masks(max_bits: int, cuts: int) -> list[tuple[int, int]]:
    """The bits that each deletion-variant signature keeps, when fingerprints are cut into ``cuts`` segments.

    Of two fingerprints at most ``max_bits`` apart, some ``cuts - max_bits + 1`` segments (at least one, which takes
    ``cuts > max_bits / 2``) differ by one bit or none in total. Each such choice of segments is indexed once for each of
    its bits, with that bit left out. The second number holds bits of which one must differ for a pair to count:
    two that agree on all chosen segments share all their signatures, and count under the first only.
    """
    edges = [BITS * k // cuts for k in range(cuts + 1)]
    masks = []
    for chosen in combinations(list(map(range, edges, edges[1:])), max(cuts - max_bits + 1, 1)):
        bits = [bit for segment in chosen for bit in segment]
        whole = sum(1 << bit for bit in bits)
        masks += [(whole & ~(1 << bit), whole if k else (1 << BITS) - 1) for k, bit in enumerate(bits)]
    return masks


def best_cuts(count: int, max_bits: int) -> int:
    """Into how many segments to cut ``count`` fingerprints for the least work.

    More segments give longer signatures, so fewer pairs to compare, but more signatures for each
    fingerprint. Every choice finds the same links.
    """

    def work(cuts: int) -> float:
        masks = signature_masks(max_bits, cuts)
        return len(masks) * (PAIRS_PER_SIGNATURE + count / 2 ** (1 + min(kept.bit_count() for kept, _ in masks)))

    return min([max_bits // 2 + 1, *range(max_bits + 1, min(max_bits + 4, BITS))], key=work)


def links_between(parts: DataFrame, max_bits: int, cuts: int | None = None) -> DataFrame:
    """Pairs (a, b) of parts that hold fingerprints at most ``max_bits`` apart.

    ``parts`` has distinct fingerprints fp and the part each is known to belong to. An equality join on
    their signatures (see ``signature_masks``) finds every such pair; all 64 bits are then compared.
    ``cuts`` is chosen by the number of fingerprints if it is not given.
    """
    masks = signature_masks(max_bits, cuts or best_cuts(parts.count(), max_bits))
    kept, telling = (F.array(*map(_long, column)) for column in zip(*masks))
    index = parts.select("fp", "part", F.posexplode(kept).alias("number", "mask"))
    index = index.select("fp", "part", "number", F.xxhash64("number", F.col("fp").bitwiseAND(F.col("mask"))).alias("form"))
    one, two = index.alias("one"), index.alias("two")
    differ = F.col("one.fp").bitwiseXOR(F.col("two.fp"))
    close = F.bit_count(differ) <= max_bits
    once = differ.bitwiseAND(F.get(telling, F.col("one.number"))) != 0
    # The planner takes the index for as small as the fingerprints and would gather all of it in the driver to broadcast it.
    pairs = one.join(two.hint("merge"), (F.col("one.form") == F.col("two.form")) & (F.col("one.part") < F.col("two.part")) & close & once)
    return pairs.select(F.col("one.part").alias("a"), F.col("two.part").alias("b")).distinct()


def _masked(value: Column, place: int, mask: int) -> Column:
    """The value's bits under the mask, as a key that also tells which mask it was."""
    return F.xxhash64(F.lit(place), value.bitwiseAND(_long(mask)))


def _long(mask: int) -> Column:
    return F.lit((mask + 2**63) % 2**64 - 2**63).cast("long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ by ``max_bits`` or fewer, directly or through others.

    Returns a row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, key,
    fp, root (the group's smallest fingerprint) and component_id, the smallest doc_id of the group. NULL
    and empty texts share fingerprint 0. A group whose ids are all NULL has component_id
    NULL. An empty table gives an empty result.
    """
    rows = saved(fingerprints(docs, shingle_words))
    prints = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("low")))
    parts = prints.withColumn("part", F.col("fp"))
    if max_bits:
        near = connected(certain_links(prints, max_bits))
        parts = saved(prints.join(near, prints.fp == near.node, "left").select("fp", "low", F.coalesce("root", "fp").alias("part")))
    tops = connected(links_between(parts, max_bits)) if max_bits else parts.select(F.col("part").alias("node"), F.col("part").alias("root"))
    groups = parts.join(tops, parts.part == tops.node, "left").select("fp", "low", F.coalesce("root", "part").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(saved(groups.join(lowest, "root").select("fp", "root", "component_id")), "fp", "left")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id (NULL ids last).

    Of equal rows one stays. The columns are those of ``docs``.
    """
    rows = near_duplicates(docs, shingle_words, max_bits)
    first = rows.groupBy("root").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("_row"))
    marked = docs.select(F.struct(*docs.columns).alias("_doc"), row_key("doc_id", "text").alias("_row"))
    return marked.join(first.select("_row"), "_row", "left_semi").dropDuplicates(["_row"]).select("_doc.*")
