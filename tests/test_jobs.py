"""Job composition: full refresh order and stop on failure, gold counts, reports."""

from __future__ import annotations

import os

import pytest
from cardlake.plans import settings


def test_scale_settings_size_partitions():
    assert settings.scale_settings(input_bytes=10 * settings.PARTITION_BYTES, cores=8)[
        "spark.sql.shuffle.partitions"
    ] == "16"
    assert settings.scale_settings(input_bytes=1000 * settings.PARTITION_BYTES, cores=8)[
        "spark.sql.shuffle.partitions"
    ] == "1000"
    assert "spark.sql.shuffle.partitions" not in settings.scale_settings()
