"""Unusual transactions without labels: the Mahalanobis distance of each row from all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import layout

# Below this smallest eigenvalue of the correlations, columns count as dependent on each other.
DEPENDENT = 1e-10


def whitening(standardized: DataFrame, features: list[str]) -> np.ndarray | None:
    """The matrix that turns standardised columns into uncorrelated ones of variance 1; None if one column follows from the others.

    Spark sums up the correlations; only their matrix, a few hundred numbers, reaches the driver.
    """
    vectors = VectorAssembler(inputCols=features, outputCol="x").transform(standardized).select("x")
    correlations = Correlation.corr(vectors, "x").first()[0].toArray()
    if not np.isfinite(correlations).all():
        return None
    spread, directions = np.linalg.eigh(correlations)
    return directions / np.sqrt(spread) if spread[0] > DEPENDENT else None


def anomaly_scores(clean: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Each row with ``distance``, how far its features lie from the mean, measured by their sample covariance.

    Rows with an infinite feature have no distance and do not count for the others. No row has one if a feature is constant or follows
    from others, or if there are not more finite rows than features. Labels play no part, and neither does a feature's unit.
    """
    features = features or layout.PROFILE_FEATURES
    finite = F.lit(True)
    for f in features:
        finite &= F.abs(f) < float("inf")
    kept = [F.col(c) for c in ("txn_id", "customer_id", "Time", "Amount", "Class")]
    stats = clean.where(finite).agg(F.count("*").alias("rows"), *[F.struct(F.avg(f), F.stddev_samp(f)).alias(f) for f in features]).first()
    matrix = None
    if stats["rows"] > len(features) and all(0 < stats[f][1] < float("inf") for f in features):
        values = [((F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1])).alias(f) for f in features]
        matrix = whitening(clean.where(finite).select(*values), features)
    if matrix is None:
        return clean.select(*kept, F.lit(None).cast("double").alias("distance"))

    @F.pandas_udf("double")
    def distance(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(np.sqrt(np.square(rows.to_numpy() @ matrix).sum(axis=1)))

    return clean.select(*kept, F.when(finite, distance(F.struct(*values))).alias("distance"))
