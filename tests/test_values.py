"""Jobs and sketches whose values are checked against plain Python, by rank where percentiles are approximate."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from cardlake import layout
from cardlake.operators import quality
from cardlake.plans import entrypoints as E
from cardlake.sources import tables as S
from tests.fixtures import txn


def plain_clean(rows) -> list[dict]:
    """The clean rows of landed ones: complete, valid, distinct, then with whole seconds."""
    distinct = set()
    for r in rows:
        values = tuple(r[c] for c in layout.DATA_COLUMNS)
        if not any(v is None or v != v for v in values) and r["Amount"] >= 0 and r["Time"] >= 0 and r["Class"] in (0, 1):
            distinct.add(values)
    found = [dict(zip(layout.DATA_COLUMNS, v)) for v in distinct]
    return [r | {"Time": int(r["Time"])} for r in found]


def rank_is_near(value: float, ordered: list[float], p: float, error: float) -> bool:
    """Whether a value's ranks come within ``error`` of the table's size to the rank of the percentile."""
    low, high = bisect_left(ordered, value), bisect_right(ordered, value)
    return low < high and low - error * len(ordered) - 1 <= p * len(ordered) <= high + error * len(ordered) + 1


def test_silver_holds_the_clean_rows_but_for_outermost_amounts(spark, sf001):
    silver = [tuple(r[c] for c in layout.DATA_COLUMNS) for r in E.run_silver_clean(spark, sf001).collect()]
    clean = Counter(tuple(r.values()) for r in plain_clean(S.card_txn(spark, sf001).collect()))
    trimmed = clean - Counter(silver)
    assert not Counter(silver) - clean and silver
    ordered = sorted(r[-2] for r in clean.elements())
    edges = ordered[int(0.02 * len(ordered))], ordered[int(0.98 * len(ordered))]
    assert all(r[-2] <= edges[0] or r[-2] >= edges[1] for r in trimmed)


def test_sketch_percentiles_of_each_class(spark, sf001):
    clean = plain_clean(S.card_txn(spark, sf001).collect())
    rows = E.run_amount_dist_by_class(spark, sf001).collect()
    assert [r.Class for r in rows] == sorted({c["Class"] for c in clean})
    for r in rows:
        amounts = sorted(c["Amount"] for c in clean if c["Class"] == r.Class)
        assert (r.min_amount, r.max_amount) == (amounts[0], amounts[-1])
        assert math.isclose(r.avg_amount, sum(amounts) / len(amounts), rel_tol=1e-9)
        for p, value in ((0.5, r.median_amount), (0.25, r.p25_amount), (0.75, r.p75_amount), (0.95, r.p95_amount)):
            assert rank_is_near(value, amounts, p, 1e-4)


def test_outlier_report_counts_what_lies_outside(spark):
    rows = txn(spark, [(k, 1, 1.0, 0.5, float(k), 0) for k in range(1, 1001)] + [(0, 1, 1.0, 0.5, None, 0)])
    # The 1st percentile is 10 and the 99th 990: nine amounts lie below and ten above.
    assert [tuple(r) for r in quality.outlier_report(rows, 20_000).collect()] == [("amount_outliers", 19)]
