"""A lake updated by new files equals one built from everything at once, also after stops between any two writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlake.operators import marts
from cardlake.operators.cleaning import clean_rows
from cardlake.plans import entrypoints as E
from cardlake.plans import refresh
from tests.compare import assert_same, duck, spark_rows
from tests.fixtures import txn


def _rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in sorted(spark_rows(df)[1])]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_withdrawn_hours_equal_their_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(E.run_withdraw_deliveries(spark, source), duck(source), refresh.WITHDRAWN_HOURS_SQL)


def test_withdrawing_equals_never_having_loaded(spark, tmp_path):
    rows = txn(spark, [
        (1, 1, 10.0, 0.5, 5.0, 0, "a"), (2, 1, 20.0, 0.5, 7.0, 1, "b"), (1, 1, 10.0, 0.5, 5.0, 0, "b"),
        (3, 1, 4000.0, 0.5, 9.0, 0, "b"), (4, 1, 8000.0, 0.5, 1.0, 0, "a"), (5, 1, 30.0, None, 1.0, 0, "b"),
    ])
    lake = str(tmp_path / "lake")
    refresh.start_lake(rows, lake)
    earlier = refresh.read_hourly(spark, lake)
    report = [(0, 2, 1, 1, 0, 12.0, 5.0), (1, 1, 0, 0, 0, 9.0, None)]
    faulty = F.col("source_file") == "b"
    assert [tuple(r) for r in refresh.withdraw(spark, lake, faulty, "w").collect()] == report
    assert [tuple(r) for r in refresh.withdraw(spark, lake, faulty, "w").collect()] == report
    assert refresh.withdraw(spark, lake, faulty, "again").count() == 0
    kept = rows.where("source_file = 'a'")
    assert _rows(refresh.read_hourly(spark, lake)) == _rows(marts.fraud_hourly(clean_rows(kept)))
    assert _rows(refresh.read_layer(spark, lake, "bronze").select(*kept.columns)) == _rows(kept)
    assert refresh.read_layer(spark, lake, "silver").count() == 2
    assert earlier.count() == 3
    # The same records delivered once more, by a load after the withdrawal, count again.
    attempt = refresh.I.new_attempt("later")
    refresh._add(refresh._store(rows.where("source_file = 'b'"), lake, "bronze", attempt), lake, attempt)
    refresh._commit(spark.createDataFrame([("b",)], "file_name string"), lake, "later", attempt)
    assert _rows(refresh.read_hourly(spark, lake)) == _rows(marts.fraud_hourly(clean_rows(rows)))
    assert refresh.read_layer(spark, lake, "bronze").count() == 6
