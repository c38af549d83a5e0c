"""Quality rules as they changed while files landed: violations under the version then in force and under the one before.

The change log is small and becomes expressions: every version is a time range of landings, so that one
aggregate per group of versions counts all of them and a later change cannot alter earlier figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.operators.cleaning import sql_is_nan
from cardlake.operators.quality import CHECKS_PER_PASS, rule_violation

DAY_MICROS = 86_400_000_000
SCHEMA = (
    "change_id bigint, landed_on date, rule_name string, version int, rows bigint, violations bigint, violation_rate double, previous_violations bigint"
)


def rule_versions(changes: DataFrame) -> list[dict]:
    """Every version of every rule with the instants (in microseconds) between which it is in force and the version before it."""
    order = Window.partitionBy("rule_name").orderBy("effective_at", "version", "change_id")
    since = F.unix_micros("effective_at")
    rows = changes.withColumn("since", since).withColumn("until", F.lead(since).over(order)).withColumn("place", F.row_number().over(order))
    found = {(r["rule_name"], r["place"]): r.asDict() for r in rows.collect()}
    return [rule | {"previous": found.get((name, place - 1))} for (name, place), rule in sorted(found.items())]


def _counts(rule: dict, at: Column, dtypes: dict[str, str]) -> list[Column]:
    """The rows that landed under a version, those that violate it, and those that violate the version before it."""
    in_force = at >= rule["since"]
    if rule["until"] is not None:
        in_force &= at < rule["until"]
    previous = rule["previous"]
    found = rule_violation(rule, dtypes)
    earlier = rule_violation(previous, dtypes) if previous and previous["enabled"] else None
    return [F.count_if(in_force), *(F.lit(None).cast("bigint") if p is None else F.count_if(in_force & p) for p in (found, earlier))]


def rule_history(txn: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per enabled rule version and UTC date on which rows landed under it.

    ``changes`` holds versions of rules with effective_at; in force is the last version that took effect by a row's
    ingestion_timestamp, in order of effective_at, version and change_id. Versions that take effect at the same instant as a later one never
    apply. previous_violations is what the version before would have reported for the same rows, NULL if there is none or it was off.
    """
    at = F.unix_micros("ingestion_timestamp")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(at / DAY_MICROS).cast("int"))
    versions = [v for v in rule_versions(changes) if v["enabled"] and v["since"] != v["until"]]
    parts = []
    for k in range(0, len(versions), CHECKS_PER_PASS // 3):
        some = versions[k : k + CHECKS_PER_PASS // 3]
        counts = [F.struct(*[c.alias(n) for c, n in zip(_counts(v, at, dict(txn.dtypes)), ("rows", "violations", "previous"))]).alias(f"_{i}") for i, v in enumerate(some)]
        lines = [F.struct(F.lit(v["change_id"]).alias("id"), F.lit(v["rule_name"]).alias("name"), F.lit(v["version"]).alias("version"), F.col(f"_{i}").alias("n")) for i, v in enumerate(some)]
        parts.append(txn.groupBy(day.alias("landed_on")).agg(*counts).select("landed_on", F.inline(F.array(*lines))))
    if not parts:
        return txn.sparkSession.createDataFrame([], SCHEMA)
    return reduce(DataFrame.unionByName, parts).where("n.rows > 0").select(
        F.col("id").cast("bigint").alias("change_id"),
        "landed_on",
        F.col("name").alias("rule_name"),
        "version",
        "n.rows",
        "n.violations",
        (F.col("n.violations") / F.col("n.rows")).alias("violation_rate"),
        F.col("n.previous").alias("previous_violations"),
    )


# Reference SQL (DuckDB dialect) over views named card_txn and rule_changes, used in tests.

_VALUE = "CASE v.column_name " + " ".join(f"WHEN '{c}' THEN CAST(t.{c} AS DOUBLE)" for c in layout.DATA_COLUMNS) + " END"


def _violates(r: str) -> str:
    return f"""coalesce(CASE {r}.rule_kind WHEN 'not_null' THEN x IS NULL
      WHEN 'finite' THEN {sql_is_nan("x")} OR abs(x) = 'inf'
      WHEN 'in_set' THEN NOT {sql_is_nan("x")} AND NOT list_contains({r}.allowed_values, CAST(x AS INTEGER))
      ELSE NOT {sql_is_nan("x")} AND (coalesce(x < {r}.min_value, false) OR coalesce(x > {r}.max_value, false)
        OR coalesce(x = {r}.min_value AND NOT {r}.min_inclusive, false) OR coalesce(x = {r}.max_value AND NOT {r}.max_inclusive, false)) END, false)"""


# Violations per rule version and landing date, each row checked under the version in force when it landed.
RULE_HISTORY_SQL = f"""
WITH v AS (SELECT *, lead(effective_at) OVER w AS until, lag(change_id) OVER w AS before
           FROM rule_changes WINDOW w AS (PARTITION BY rule_name ORDER BY effective_at, version, change_id)),
c AS (SELECT v AS r, p AS q, v.column_name IN ({", ".join(f"'{c}'" for c in layout.DATA_COLUMNS)}) AS known, {_VALUE} AS x,
             CAST(timezone('UTC', t.ingestion_timestamp) AS DATE) AS landed_on
      FROM card_txn AS t JOIN v ON t.ingestion_timestamp >= v.effective_at AND (v.until IS NULL OR t.ingestion_timestamp < v.until) AND v.enabled
      LEFT JOIN v AS p ON p.change_id = v.before AND p.enabled AND p.column_name = v.column_name)
SELECT r.change_id AS change_id, landed_on, r.rule_name AS rule_name, r.version AS version, count(*) AS rows,
       CASE WHEN any_value(known) THEN count(*) FILTER (WHERE {_violates("r")}) END AS violations,
       CASE WHEN any_value(known) THEN count(*) FILTER (WHERE {_violates("r")}) / count(*) END AS violation_rate,
       CASE WHEN any_value(known) AND max(q.change_id) IS NOT NULL THEN count(*) FILTER (WHERE {_violates("q")}) END AS previous_violations
FROM c GROUP BY ALL
"""
