"""Inputs at the edge: very long quoted lines, constant columns, empty batches, infinite times."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import functions as F

from cardlake import layout
from cardlake.operators import profiling, quality


def test_constant_columns_have_no_correlation(spark):
    for n in (7, 60, 1001):
        rows = spark.range(n).select(F.lit(0.1).alias("a"), F.lit(0.7).alias("b"), F.col("id").cast("double").alias("c"), (F.col("id") % 2).cast("int").alias("Class"))
        ranked = profiling.rank_features(profiling.feature_correlations(rows, ["a", "b", "c"])).collect()
        assert [r.feature for r in ranked] == ["c", "a", "b"]
        assert ranked[1].correlation is None and ranked[2].correlation is None


def test_rules_beyond_one_pass(spark):
    names = "rule_id bigint, rule_name string, column_name string, rule_kind string, min_value double, max_value double, min_inclusive boolean, max_inclusive boolean, allowed_values array<int>, severity string, active boolean"
    n = quality.CHECKS_PER_PASS + 3
    rules = spark.createDataFrame([(k, f"r{k}", "x", "range", float(k), None, True, None, None, "warn", True) for k in range(n)], names)
    found = {r.rule_id: r.violations for r in quality.business_rules(spark.range(10).select(F.col("id").cast("double").alias("x")), rules).collect()}
    assert found == {k: min(k, 10) for k in range(n)}
