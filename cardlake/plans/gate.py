"""A gate before silver: landing files that break an error rule too often are held back, all others are published.

Held files are listed with each rule they fail, and their rows are kept so that they can be released later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.functions import columns as C
from cardlake.operators import cleaning
from cardlake.operators.quality import CHECKS_PER_PASS, active_rules, rule_violation
from cardlake.sources.tables import write_parquet

FAILURE_SCHEMA = "source_file string, rule_id bigint, rule_name string, violations bigint, violation_rate double"


def failed_rules(txn: DataFrame, rules: DataFrame, max_rate: float) -> DataFrame:
    """Every active error rule that more than ``max_rate`` of a file's rows violate; one pass over ``txn`` for each ``CHECKS_PER_PASS`` rules."""
    dtypes = dict(txn.dtypes)
    checks = [(r, rule_violation(r, dtypes)) for r in active_rules(rules.where("severity = 'error'"))]
    checks = [(r, found) for r, found in checks if found is not None]
    parts = [txn.sparkSession.createDataFrame([], FAILURE_SCHEMA)]
    for at in range(0, len(checks), CHECKS_PER_PASS):
        some = list(enumerate(checks[at : at + CHECKS_PER_PASS]))
        counts = txn.groupBy("source_file").agg(F.count("*").alias("_rows"), *[F.count_if(found).alias(f"_{k}") for k, (_, found) in some])
        lines = [
            F.struct(
                F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
                F.lit(r["rule_name"]).alias("rule_name"),
                F.col(f"_{k}").alias("violations"),
                (F.col(f"_{k}") / F.col("_rows")).alias("violation_rate"),
            )
            for k, (r, _) in some
        ]
        parts.append(counts.select("source_file", F.inline(F.array(*lines))).where(F.col("violation_rate") > max_rate))
    return reduce(DataFrame.unionByName, parts)


def gated_publish(txn: DataFrame, rules: DataFrame, lake_dir: str, max_rate: float = 0.01, released: tuple[str, ...] = ()) -> DataFrame:
    """Publish the clean records of good files to silver; returns one row per file with its verdict.

    Files named in ``released`` are published whatever rules they fail. Writes silver (each record once, with the first published file that
    delivers it), failed_rules and held_rows under ``lake_dir``, replacing them. ``new_records`` counts a file's records in silver.
    """
    failures = write_parquet(failed_rules(txn, rules, max_rate), f"{lake_dir}/failed_rules")
    files = txn.groupBy("source_file").agg(F.min("ingestion_timestamp").alias("_first_at"), F.count("*").alias("rows"))
    verdicts = files.join(failures.groupBy("source_file").agg(F.count("*").alias("failed_rules")), "source_file", "left").fillna(0, ["failed_rules"])
    held = (F.col("failed_rules") > 0) & ~F.col("source_file").isin(*released)
    # The order of the files is one row per file. A record is then grouped with a number, which is cheaper than with a name.
    position = F.row_number().over(Window.orderBy("_first_at", "source_file"))
    verdicts = verdicts.withColumns({"status": F.when(held, "held").otherwise("published"), "_position": position})
    verdicts = write_parquet(verdicts, f"{lake_dir}/_verdicts")
    write_parquet(txn.join(verdicts.where("status = 'held'").select("source_file"), "source_file", "left_semi"), f"{lake_dir}/held_rows")

    published = verdicts.where("status = 'published'").select("source_file", "_position")
    rows = cleaning.valid_rows(cleaning.complete_rows(txn)).join(published, "source_file")
    values = [C.normalized_zero(c) if c in layout.DOUBLE_COLUMNS else F.col(c) for c in layout.DATA_COLUMNS]
    records = rows.select(*values, "_position").groupBy(*layout.DATA_COLUMNS).agg(F.min("_position").alias("_position"))
    silver = cleaning.typed_rows(records).join(published, "_position").drop("_position")
    silver = write_parquet(silver.withColumn("processing_timestamp", F.current_timestamp()), f"{lake_dir}/silver")

    delivered = silver.groupBy("source_file").agg(F.count("*").alias("new_records"))
    return verdicts.join(delivered, "source_file", "left").fillna(0, ["new_records"]).select("source_file", "status", "rows", "failed_rules", "new_records")
