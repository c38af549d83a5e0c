"""URL filter: host and path rules, and boosted trees on lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import saved

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
TRAIN_ROWS = 20_000
TREES = 10
DEPTH = 4
SURE = 0.8
"""The probability from which the trees' verdict is to block."""
PRIOR = 20.0
"""Labelled URLs' worth of the overall block rate in the rate of one suffix or section."""
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_rate", "section_rate"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; then the path up to ``?`` or ``#``.

    Both are empty for NULL and for URLs without ``://``.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _under(host: Column, name: str) -> Column:
    return (host == name) | host.endswith(f".{name}")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits as (verdict, rule), or NULL. A rule covers its host's subdomains and all paths that start with its own."""
    result = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = _under(host, name) & path.startswith(f"/{start}")
        result = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(result)
    return result


def known_label(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """1.0 for URLs that the rules block, 0.0 for those that they allow or spare, else NULL.

    A rule that blocks only some paths of a host spares its other paths: who wrote it saw the host and left them open.
    """
    verdict = matching_rule(host, path, rules)["verdict"]
    spared = F.lit(False)
    for name, _, start in (rule.partition("/") for kind, rule in rules if kind == "block"):
        if start:
            spared |= _under(host, name)
    return F.when(verdict == "block", 1.0).when(verdict.isNotNull() | spared, 0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: size - F.length(F.replace(url, c, F.lit(""))))
    share = lambda n: n / size * F.log2(F.greatest(n, F.lit(1)) / size)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": count(path, "/[^/]"),
        "labels": count(host, "[^.]+"),
        "digit_ratio": count(url, "[0-9]") / size,
        "hyphens": count(host, "-"),
        "entropy": -F.aggregate(counts, F.lit(0.0), lambda total, n: total + share(n)),
        "parameters": count(url, r"[?&][^=&#]+="),
    }


def _with_rate(rows: DataFrame, part: str, overall: float) -> DataFrame:
    """Add <part>_rate: how many of the labelled URLs with this value of ``part`` are blocked. Rare values lean to the overall rate."""
    counts = rows.groupBy(part).agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked"))
    rate = (F.col("blocked") + PRIOR * overall) / (F.col("n") + PRIOR)
    return rows.join(saved(counts.select(part, rate.alias(f"{part}_rate"))), part)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, label: Column | None = None, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Allow or block the URL of every page (page_id, url; other columns serve ``label`` only).

    Returns page_id, host, path, rule (NULL where none fits), verdict and block_probability (NULL where a rule decides).
    ``label`` marks URLs to learn from: 1.0 to block, 0.0 to allow, NULL unknown; without it the rules do (see
    ``known_label``). At most ``train_rows`` labelled URLs, chosen by hash, train gradient-boosted trees that judge what no
    rule decides; both labels weigh the same in total. The block rates of a host's last label (its suffix) and of a
    path's first part (its section) are counted over all labelled URLs. Each example is also learnt with its suffix and
    with its section unknown, so that nothing is blocked only for being new.
    If the labelled URLs are all of one kind, so are the others; without any, they are allowed.
    """
    host, path = host_and_path(F.col("url"))
    own = F.lit(None).cast("double") if label is None else label.cast("double")
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"), own.alias("label"))
    host, path = F.col("host"), F.col("path")
    if label is None:
        rows = rows.withColumn("label", known_label(host, path, rules))
    rows = rows.withColumn("r", matching_rule(host, path, rules))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("section", F.regexp_extract("path", "^/([^/]*)/", 1))
    rows = saved(rows.select("*", *[c.alias(n) for n, c in lexical_features(F.col("url"), host, path).items()]))
    n, blocked = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < blocked < n:
        rows = _with_rate(_with_rate(rows, "suffix", blocked / n), "section", blocked / n)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        labelled = rows.where("label is not null").orderBy(F.xxhash64("url", "page_id"), "url").limit(train_rows)
        weight = F.when(F.col("label") == 1, n / 2 / blocked).otherwise(n / 2 / (n - blocked))
        labelled = labelled.select("label", weight.alias("weight"), *FEATURES)
        unseen = [labelled.withColumn(name, F.lit(blocked / n)) for name in ("suffix_rate", "section_rate")]
        sample = saved(labelled.unionByName(unseen[0]).unionByName(unseen[1]))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight")
        model = trees.fit(vectors.transform(sample).select("label", "weight", "features"))
        rows = model.transform(vectors.transform(rows)).withColumn("p", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("p", F.lit(float(blocked > 0)))
    verdict = F.coalesce(F.col("r.verdict"), F.when(F.col("p") >= SURE, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("r.rule").alias("rule"), verdict.alias("verdict"), F.when(F.col("r").isNull(), F.col("p")).alias("block_probability"))
