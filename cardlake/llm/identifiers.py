"""Personal identifiers: fixed formats, and bootstrapped context patterns for what these miss.

Formats find e-mail and IP addresses, card and phone numbers. Each is a seed of its kind. The
words around seeds are lexical patterns; Spark scores the graph of patterns and the instances
they surround in turns: a pattern is trusted by the share of known identifiers among its
instances, an instance by the patterns around it. Instances of trusted patterns become
identifiers of that kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import row_key, saved

KINDS = ("email", "ip", "card", "phone")
TURNS = 3
SUPPORT = 3
"""Different known identifiers that a pattern must surround before it is trusted at all."""
TRUST = 0.6
REACH = 64
"""Characters on either side of an identifier that count as its context."""

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(
    r"(?<!\w)[+(]{0,3}+[0-9]++(?:(?:[ .-]|\)[ .-]?|[ .-]?\()[0-9]++)+(?![\w@])"
    r"|(?<!\w)(?<![^\W\d_]['’-])(?=\w)[^\W\d_]*+(?:['’-][^\W\d_]++)*+\S*\w"
)
"""Digit groups joined by blanks, dots, hyphens or brackets, and every token but plain words, which no kind can look like."""
WORD = re.compile(r"[^\W\d_]+")

SPANS = "array<struct<kind: int, start: int, end: int>>"
MENTIONS = "array<struct<kind: int, start: int, end: int, value: string, patterns: array<string>>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def formatted(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the identifiers that their format shows, by kind and then start."""
    found = []
    free = 0
    for m in DOMAIN.finditer(text):
        free = max(free, text.rfind("@", free, m.start()) + 1)
        start = free + len(text[free : m.start()].rstrip(LOCAL))
        if start < m.start():
            found.append((0, start, m.end()))
            free = m.end()
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def patterns(text: str, start: int, end: int) -> list[str]:
    """The contexts of a span: two words before it, one on either side, two after it."""
    before = _words(text, start, -1)
    after = _words(text, end, 1)
    return [f"{before[0]} {before[1]} _", f"{before[1]} _ {after[0]}", f"_ {after[0]} {after[1]}"]


def _words(text: str, at: int, way: int) -> list[str]:
    """The two words next to a position, in reading order; | stands for the edge of the text or context."""
    part = text[max(at - REACH, 0) : at] if way < 0 else text[at : at + REACH]
    words = WORD.findall(part)
    words = [w.lower() for w in words]
    return (["|", "|", *words])[-2:] if way < 0 else [*words, "|", "|"][:2]


def mentions(text: str) -> tuple[list[dict], list[dict]]:
    """The formatted identifiers, and these with other identifier-like tokens (kind -1) in their contexts."""
    found = formatted(text)
    other, free = [], 0
    for start, end in [*sorted((start, end) for _, start, end in found), (len(text), len(text))]:
        if start > free:
            other += [(-1, m.start(), m.end()) for m in CANDIDATE.finditer(text, free, start)]
        free = max(free, end)
    spans = [{"kind": k, "start": s, "end": e} for k, s, e in found]
    return spans, [{"kind": k, "start": s, "end": e, "value": text[s:e].lower(), "patterns": patterns(text, s, e)} for k, s, e in found + other]


def _read(docs: DataFrame) -> DataFrame:
    """(doc_id, key, spans, mentions) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, around = zip(*(mentions(t or "") for t in batch.column("text").to_pylist())) if batch.num_rows else ((), ())
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), pa.array(spans, _arrow(False)), pa.array(around, _arrow(True))], ["doc_id", "key", "spans", "mentions"])

    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, key struct<a: bigint, b: bigint>, spans {SPANS}, mentions {MENTIONS}")


def _arrow(full: bool) -> pa.DataType:
    fields = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    return pa.list_(pa.struct(fields + [("value", pa.string()), ("patterns", pa.list_(pa.string()))] * full))


def discovered(rows: DataFrame, turns: int = TURNS, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """(value, kind) of identifiers that only their contexts show, from the rows of all documents.

    Values and patterns count once however often a text is copied. In each turn a pattern's trust in a kind
    is the summed belief in its known values over all its values, if at least ``support`` of them are
    known; the belief in a new value is one minus the product of its patterns' doubts.
    """
    graph = rows.select(F.explode("mentions").alias("m")).select("m.kind", "m.value", F.explode("m.patterns").alias("pattern"))
    graph = saved(graph.distinct())
    sizes = graph.groupBy("pattern").agg(F.countDistinct("value").alias("values"))
    seeds = graph.where("kind >= 0").select("value", "kind").distinct().withColumn("belief", F.lit(1.0))
    edges = graph.select("value", "pattern").distinct()
    known = seeds
    for _ in range(turns):
        scores = edges.join(known, "value").groupBy("pattern", "kind").agg(F.sum("belief").alias("sum"), F.count("*").alias("n"))
        trusted = scores.where(F.col("n") >= support).join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / F.col("values")).alias("trust"))
        trusted = trusted.where(F.col("trust") >= trust)
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))
        new = graph.where("kind < 0").join(trusted.withColumnRenamed("kind", "as"), "pattern").groupBy("value", "as").agg((1 - doubt).alias("belief"))
        new = new.groupBy("value").agg(F.max_by(F.struct(F.col("as").alias("kind"), "belief"), F.struct("belief", -F.col("as"))).alias("b"))
        new = saved(new.select("value", "b.kind", "b.belief"))
        known = seeds.unionByName(new)
    return new.select("value", "kind")


def identifiers(docs: DataFrame) -> DataFrame:
    """All identifiers of every document (doc_id, text; other columns are ignored).

    Returns doc_id, key, spans (by format) and found (by context), both arrays of kind, start
    and end in code points. NULL texts are empty. Equal rows get equal results; an empty table gives an
    empty result.
    """
    rows = saved(_read(docs))
    new = discovered(rows)
    tokens = rows.select("key", F.explode("mentions").alias("m")).where("m.kind < 0").select("key", "m.value", "m.start", "m.end")
    spans = tokens.join(new, "value").groupBy("key").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("found"))
    none = F.expr(f"cast(array() as {SPANS})")
    return rows.select("doc_id", "key", "spans").join(saved(spans), "key", "left").select("doc_id", "key", "spans", F.coalesce("found", none).alias("found"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and then start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def _mask(texts: pd.Series, found: pd.Series) -> pd.Series:
    result = []
    for text, more in zip(texts, found):
        if text is not None:
            spans = sorted([(s, e, k) for k, s, e in formatted(text)] + [(m["start"], m["end"], m["kind"]) for m in (more if more is not None else ())])
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        result.append(text)
    return pd.Series(result, dtype=object)


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """Replace every identifier in the texts by its kind, as in <email>; n_chars follows where the table has it.

    Rows and columns stay as they are, and NULL texts stay NULL.
    """
    found = saved(identifiers(docs).where(F.size("found") > 0).select(F.col("key").alias("known"), "found").distinct())
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key("doc_id", "text").alias("key"))
    rows = rows.join(found, F.col("key") == F.col("known"), "left").withColumn("masked", F.pandas_udf(_mask, "string")("doc.text", "found"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("masked").cast(dict(docs.dtypes)["n_chars"])
    return rows.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
