"""Small hand-built inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardlake import layout

LOADED = dt.datetime(2026, 3, 2, 6, 0, 0)
NAN = float("nan")


def txn(spark: SparkSession, rows: list[tuple], features: dict[int, float] | None = None) -> DataFrame:
    """card_txn-shaped rows from (txn_id, customer_id, Time, V1, Amount, Class[, source_file]).

    V2..V28 are filled with a constant per row unless ``features`` overrides them by index.
    """
    out = []
    for r in rows:
        txn_id, customer_id, time, v1, amount, cls = r[:6]
        source = r[6] if len(r) > 6 else "landing/a.csv"
        vs = [v1] + [0.5 + i for i in range(2, 29)]
        for i, v in (features or {}).items():
            vs[i - 1] = v
        out.append((txn_id, customer_id, time, *vs, amount, cls, source, LOADED))
    return spark.createDataFrame(out, layout.BRONZE_SCHEMA)


def edge_rows() -> list[tuple]:
    """Sixteen rows covering repeats, fractional times, missing and invalid values."""
    return [
        (1, 10, 0.0, 0.5, 0.0, 0),
        (2, 10, 10.0, 0.5, 9.99, 0),
        (2, 10, 10.0, 0.5, 9.99, 0),
        (3, 11, 3599.0, -1.0, 10.0, 1),
        (4, 11, 3600.0, 0.25, 50.0, 0),
        (5, 12, 7200.2, 1.0, 100.0, 0),
        (5, 12, 7200.7, 1.0, 100.0, 0),
        (6, 12, 86400.0, -2.0, 500.0, 1),
        (7, 13, 1e5, 0.75, 1000.0, 0),
        (8, 13, 20.0, None, 5.0, 0),
        (9, 13, 30.0, 0.1, NAN, 0),
        (10, 13, 40.0, 0.1, -1.0, 0),
        (11, 13, -5.0, 0.1, 5.0, 0),
        (12, 13, 50.0, 0.1, 5.0, 2),
        (13, 13, 60.0, 0.1, 5.0, None),
        (14, 13, 70.0, 0.1, None, 0),
    ]
