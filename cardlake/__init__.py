"""cardlake: ingest, clean, quality-check and analyse labelled card transactions on Spark.

Every transformation is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
functions, so Catalyst can prune columns, push filters into the Parquet scan and fuse the
work into whole-stage code. Jobs (bronze, silver, quality reports, gold) compose those
transformations and write Parquet or CSV tables.
"""

__all__ = ["layout"]
