"""Backtests and anomaly scores against numpy. All small rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake import layout
from cardlake.operators import anomalies, cleaning
from cardlake.plans import entrypoints as E
from cardlake.sources import tables as S

FEATURES = ["Amount", "V1"]


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and weights that minimise mean log-loss + 0.005 * |w|^2."""
    x, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.0] + [0.01] * (len(b) - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ b)
    return b


def test_distances_equal_numpy(spark, sf0001):
    clean = cleaning.clean_rows(S.card_txn(spark, sf0001)).toPandas()
    x = clean[layout.PROFILE_FEATURES].to_numpy()
    finite = np.isfinite(x).all(axis=1)
    centred = x - x[finite].mean(axis=0)
    with np.errstate(invalid="ignore"):
        squares = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x[finite].T)), centred)
    keys = list(zip(clean["txn_id"], clean["Time"], clean["Amount"]))
    expected = sorted((k, math.sqrt(s) if ok else -1.0) for k, s, ok in zip(keys, squares, finite))
    rows = E.run_anomaly_scores(spark, sf0001).collect()
    found = sorted(((r.txn_id, r.Time, r.Amount), -1.0 if r.distance is None else r.distance) for r in rows)
    assert [k for k, _ in found] == [k for k, _ in expected]
    assert np.allclose([d for _, d in found], [d for _, d in expected], rtol=1e-6)
    n = finite.sum()
    assert sum(d * d for _, d in found if d >= 0) / n == pytest.approx(29 * (n - 1) / n)


def test_distances_of_odd_tables(spark):
    random = np.random.default_rng(3)
    rows = [(k, 1, k, float(a), float(v), 0) for k, (a, v) in enumerate(random.normal(size=(40, 2)))]
    table = spark.createDataFrame(rows + [(99, 1, 1, math.inf, 0.0, 1)], "txn_id bigint, customer_id bigint, Time int, Amount double, V1 double, Class int")
    distances = lambda df: {r.txn_id: r.distance for r in anomalies.anomaly_scores(df, FEATURES).collect()}
    plain = distances(table)
    assert plain[99] is None and all(plain[k] > 0 for k in range(40))
    assert distances(table.withColumn("V1", F.col("V1") * -1e-15).withColumn("Class", F.lit(1))) == pytest.approx(plain)
    for without_spread in (F.lit(2.0), F.col("Amount") * 3 + 1):
        assert set(distances(table.where("txn_id < 99").withColumn("V1", without_spread)).values()) == {None}
    assert set(distances(table.limit(2)).values()) == {None} and distances(table.limit(0)) == {}
