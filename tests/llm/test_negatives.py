"""Packed products and mined negatives on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import negatives


@pytest.mark.parametrize("size", [1, 100, 10**6, 2**30])
def test_products_are_exact(size):
    random = np.random.default_rng(size)
    one, two = random.integers(-size, size, (7, 9)), random.integers(-size // 2, size, (23, 6))
    expected = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in two] for a in one]
    assert negatives.products(one, two).tolist() == expected
    assert negatives.products(one, two[:0]).shape == (7, 0)


def test_bands_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 1, [0.5, 1.0]), (3, 2, [0.5, 0.0]), (4, 2, [0.5, 9.0]), (5, 2, [0.95, 0.0]), (6, 3, [0.4])]
    odd = [(7, None, [1.0, 0.0]), (8, 2, None), (9, 2, [0.5, None]), (10, 2, [nan, 0.5]), (11, 2, [inf, 0.0]), (12, 2, []), (None, 2, [0.5, 0.0]), (0, 1, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, id string")
    found = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    one, half = 256 * 256, 256 * 128
    # 0.4 becomes 102 of 256.
    assert sorted(map(tuple, found)) == [(0, 1, 1, 3, one, half), (0, 1, 2, 4, one, half), (0, 1, 3, 6, one, 256 * 102), (0, 2, 1, 6, half, 256 * 102)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
