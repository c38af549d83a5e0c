"""Table locations, readers and sinks that replace a table without disturbing its readers.

A table's folder holds one subfolder per version, numbered in the order of writing. The current version is the last
one that was written whole, so a stopped write changes nothing, and results that still read an earlier version keep it. A version that the
same application replaced is removed when the application ends; older ones stay until whoever owns the folder removes them.

Job outputs live under a lake folder inside the shared folder the session names in
``spark.checkpoint.dir``: on a cluster that is a shared file system every executor sees.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOCAL_FALLBACK: dict[str, str] = {}
_VERSION = re.compile(r"v(\d{9,})-[0-9a-f]{12}$")
# By table the version that this application wrote last.
_LAST_WRITTEN: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="cardlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def lake_dir(spark: SparkSession, source_dir: str, job: str, fresh: bool = False) -> str:
    """A stable per-source, per-job output folder, so a rerun replaces the same tables.

    ``fresh`` adds a folder unique to this call, for replays that build state from nothing.
    """
    base = os.path.basename(source_dir.rstrip("/")) or "source"
    slug = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:10]
    path = f"{shared_root(spark)}/cardlake-lake/{slug}-{digest}/{job}"
    return f"{path}/replay-{uuid.uuid4().hex}" if fresh else path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def card_txn(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "card_txn")


def txn_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "txn_csv_lines")


def card_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "card_accounts")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "quality_rules")


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def existing_folders(spark: SparkSession, folders: list[str]) -> list[str]:
    """Those of the given folders that exist."""
    return [f for f in folders for system, path in [_file_system(spark, f)] if system.exists(path)]


def _versions(spark: SparkSession, path: str, whole: bool) -> list[str]:
    """Names of a table's versions in order; with ``whole`` only those whose write was finished."""
    system, folder = _file_system(spark, path)
    if not system.exists(folder):
        return []
    names = sorted(name for name in (entry.getPath().getName() for entry in system.listStatus(folder)) if _VERSION.match(name))
    return [n for n in names if not whole or system.exists(_file_system(spark, f"{path}/{n}/_SUCCESS")[1])]


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``. It becomes current once Spark has written it whole."""
    last = max((int(_VERSION.match(n)[1]) for n in _versions(spark, path, whole=False)), default=0)
    return f"{path}/v{last + 1:09d}-{uuid.uuid4().hex[:12]}"


def _written(spark: SparkSession, path: str, version: str) -> None:
    """Note a finished version; the one that this application wrote before it goes when the application ends."""
    if path in _LAST_WRITTEN:
        remove_at_end(spark, _LAST_WRITTEN[path])
    _LAST_WRITTEN[path] = version


def remove_at_end(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this application made when the application ends, once nobody reads it any more."""
    system, path = _file_system(spark, folder)
    system.deleteOnExit(path)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's current version; None if there is no table."""
    names = _versions(spark, path, whole=True)
    return f"{path}/{names[-1]}" if names else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a Parquet table. What is read stays the same when the table is replaced."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(version)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table as written."""
    version = new_version(df.sparkSession, path)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(version)
    _written(df.sparkSession, path, version)
    reader = df.sparkSession.read
    return reader.parquet(version) if partition_by else reader.schema(df.schema).parquet(version)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace the CSV table at ``path`` (part files with a header row) and return it as written."""
    version = new_version(df.sparkSession, path)
    df.write.option("header", True).csv(version)
    _written(df.sparkSession, path, version)
    return read_csv(df.sparkSession, version, df.schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header. With a schema the header must name its columns in order
    (``enforceSchema`` off makes a mismatched header an error, not a positional bind);
    without one, types are inferred from the data."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace the JSON-lines table at ``path``."""
    version = new_version(df.sparkSession, path)
    df.write.json(version)
    _written(df.sparkSession, path, version)


def add_lineage(df: DataFrame, source_file=None, ingestion_ts=None) -> DataFrame:
    """Append ``source_file`` (by default the file each row was read from) and one
    ``ingestion_timestamp`` for the whole load."""
    from pyspark.sql import functions as F

    source = source_file if source_file is not None else F.col("_metadata.file_path")
    ts = ingestion_ts if ingestion_ts is not None else F.current_timestamp()
    return df.select("*", source.alias("source_file"), ts.alias("ingestion_timestamp"))


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load CSV export files with a header into the bronze layout, with load lineage.

    The declared schema binds columns by header name and rejects a mismatching header,
    instead of silently binding by position.
    """
    return add_lineage(read_csv(spark, path, schema))
