"""Replace-on-write sinks, CSV header binding and lineage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.operators import profiling
from cardlake.plans import entrypoints
from cardlake.sources import tables as S

SCHEMA = T.StructType([T.StructField("Time", T.DoubleType()), T.StructField("Amount", T.DoubleType())])


def test_parquet_overwrite_keeps_only_second_write(spark, tmp_path):
    path = str(tmp_path / "t")
    S.write_parquet(spark.range(10).withColumnRenamed("id", "x"), path)
    again = S.write_parquet(spark.range(3).withColumnRenamed("id", "x"), path)
    assert sorted(r["x"] for r in again.collect()) == [0, 1, 2]


def test_readers_keep_their_version_and_stopped_writes_change_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    assert S.current_version(spark, path) is None
    first = S.write_parquet(spark.range(10), path)
    stopped = S.new_version(spark, path)
    spark.range(5).write.parquet(stopped)
    (tmp_path / "t" / stopped.rsplit("/", 1)[1] / "_SUCCESS").unlink()
    assert S.read_current(spark, path).count() == 10
    second = S.write_parquet(spark.range(3), path)
    assert (first.count(), second.count(), S.read_current(spark, path).count()) == (10, 3, 3)


REWRITTEN = ["trim_outliers", "normalize_amount", "fraud_stats", "dq_range_report", "dq_summary", "silver_clean", "gold_publish", "account_history"]


@pytest.mark.parametrize("name", REWRITTEN)
def test_a_result_stays_readable_after_the_same_report_runs_again(spark, sf0001, name):
    run = getattr(entrypoints, f"run_{name}")
    first = run(spark, sf0001)
    again = run(spark, sf0001).count()
    assert first.count() == again


def test_csv_round_trip_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "c")
    df = spark.createDataFrame([(1.0, 2.5), (3.0, None)], SCHEMA)
    S.write_csv(df, path)
    back = S.write_csv(df.limit(1), path)
    assert back.count() == 1 and back.schema == SCHEMA


def test_csv_reordered_header_is_rejected(spark, tmp_path):
    path = tmp_path / "swapped.csv"
    path.write_text("Amount,Time\n1.0,2.0\n")
    with pytest.raises(Exception):
        S.read_csv(spark, str(path), SCHEMA).collect()
    inferred = S.read_csv(spark, str(path))
    assert inferred.columns == ["Amount", "Time"]


def test_export_csv_lineage(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("Time,Amount\n1.0,2.0\n3,4\n")
    df = S.read_export_csv(spark, str(path), SCHEMA)
    rows = df.collect()
    assert len(rows) == 2 and rows[0]["source_file"].endswith("export.csv")
    assert df.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1


def test_preview_rows_total_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r["x"] for r in profiling.preview_rows(df, 2, ["x"]).collect()] == [1, 2]


def test_shared_root_requires_setting_on_a_cluster():
    class _Conf:
        def get(self, key, default=None):
            return default

    class _Context:
        master = "yarn"
        applicationId = "app-1"

        def getConf(self):
            return _Conf()

    class _Session:
        conf = _Conf()
        sparkContext = _Context()

    with pytest.raises(RuntimeError):
        S.shared_root(_Session())


def test_lake_dir_is_stable_unless_fresh(spark):
    a = S.lake_dir(spark, "/data/x", "job")
    assert a == S.lake_dir(spark, "/data/x", "job")
    assert a != S.lake_dir(spark, "/data/y", "job")
    assert S.lake_dir(spark, "/data/x", "job", fresh=True) != S.lake_dir(spark, "/data/x", "job", fresh=True)
