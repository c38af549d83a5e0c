"""The transaction layout: column roles, target types and the fixed values the jobs share."""

from __future__ import annotations

import calendar

from pyspark.sql import types as T

# The 28 anonymised principal-component features, in table order.
FEATURE_COLUMNS = [f"V{i}" for i in range(1, 29)]

# The 33 data columns of a transaction record, in table and export order.
DATA_COLUMNS = ["txn_id", "customer_id", "Time", *FEATURE_COLUMNS, "Amount", "Class"]

# The original public layout, without transaction and customer ids.
CLASSIC_COLUMNS = ["Time", *FEATURE_COLUMNS, "Amount", "Class"]

# Load lineage appended by the bronze job.
LINEAGE_COLUMNS = ["source_file", "ingestion_timestamp"]

# Double-typed data columns as landed.
DOUBLE_COLUMNS = ["Time", *FEATURE_COLUMNS, "Amount"]

# Features profiled and ranked against the label: Amount first, then V1..V28.
PROFILE_FEATURES = ["Amount", *FEATURE_COLUMNS]

# Bronze types: what the raw export fields are parsed into.
BRONZE_TYPES = {
    "txn_id": T.LongType(),
    "customer_id": T.LongType(),
    "Time": T.DoubleType(),
    **{c: T.DoubleType() for c in FEATURE_COLUMNS},
    "Amount": T.DoubleType(),
    "Class": T.IntegerType(),
}

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, BRONZE_TYPES[c], True) for c in DATA_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
    ]
)

# Silver types checked by the schema report: Time and Class integers, the rest doubles.
EXPECTED_SILVER_TYPES = {
    "Time": T.IntegerType(),
    **{c: T.DoubleType() for c in FEATURE_COLUMNS},
    "Amount": T.DoubleType(),
    "Class": T.IntegerType(),
}

# Labels that count as valid: 0 legitimate, 1 fraud.
VALID_CLASSES = (0, 1)

# Amount bands, closed on the left: (upper edge, label, order). The last band is unbounded.
AMOUNT_BANDS = [
    (10.0, "0-10", 1),
    (50.0, "10-50", 2),
    (100.0, "50-100", 3),
    (500.0, "100-500", 4),
    (1000.0, "500-1000", 5),
    (None, "1000+", 6),
]

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Event time is elapsed seconds since the capture start, 2026-03-02 00:00:00 UTC.
CAPTURE_START_EPOCH_SECONDS = calendar.timegm((2026, 3, 2, 0, 0, 0))

# Percentile accuracy the silver cleaning job trims with: 1% rank error.
COARSE_ACCURACY = 100
# Fine accuracy: rank error well inside n/10000.
FINE_ACCURACY = 20000
