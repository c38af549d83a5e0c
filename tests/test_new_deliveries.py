"""Drift and fraud scores of new export files against plain Python versions."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.operators import drift
from tests.fixtures import txn


def plain_drift(history: list[dict], files: dict[str, list[dict]]):
    for feature in layout.PROFILE_FEATURES:
        values = sorted(r[feature] for r in history)
        edges = [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)]
        shares = lambda xs: [(n + 0.5) / (len(xs) + 5) for n in map(Counter(sum(e < x for e in edges) for x in xs).__getitem__, range(10))]
        p = shares(values)
        for name, rows in files.items():
            q = shares([r[feature] for r in rows])
            yield (name, feature), (len(rows), sum((b - a) * math.log(b / a) for a, b in zip(p, q)))


def test_drift_of_equal_and_empty_tables(spark):
    rows = txn(spark, [(k, 1, float(k), k / 7, float(k % 5), 0, "a") for k in range(50)])
    same = drift.feature_drift(rows, drift.clean_by_file(rows.unionByName(rows)))
    assert {(r.rows, round(r.psi, 12)) for r in same.collect()} == {(50, 0.0)}
    assert drift.feature_drift(rows.limit(0), rows).count() == drift.feature_drift(rows, rows.limit(0)).count() == 0


@pytest.mark.parametrize("accuracy", [50, drift.SKETCH_ACCURACY])
def test_deciles_come_from_few_of_the_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(drift, "SKETCH_ACCURACY", accuracy)
    n = 40_000
    often = F.when(F.col("id") % 3 == 0, 9_000.0).otherwise(F.col("id").cast("double"))
    rows = spark.range(n).select((F.col("id") * 1.5).alias("even"), often.alias("often"))
    probs = [k / 10 for k in range(1, 10)]
    known = drift._near_edges(rows, ["even", "often"], probs).collect()
    assert accuracy == 50 or len(known) < n / 10
    for feature in rows.columns:
        values = sorted(r[feature] for r in rows.collect())
        kept = sorted((r.value, r.n) for r in known if r.feature == feature)
        assert sum(k for _, k in kept) == n
        for p in range(1, 10):
            edge = values[p * n // 10 - 1]
            assert edge in dict(kept)
            assert sum(k for v, k in kept if v < edge) == bisect_left(values, edge)
            assert sum(k for v, k in kept if v <= edge) == bisect_right(values, edge)
