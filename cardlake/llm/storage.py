"""Narrow intermediate tables, written once to the shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.sources.tables import shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the folder ``spark.checkpoint.dir`` names.

    Later reads survive lost executors and the planner knows the real size, so it only
    broadcasts what is small. The table is removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/cardlake-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """128 bits that tell rows apart by the given columns; equal rows share a key."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
