"""Limits that keep Python workers small when rows hold long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send rows to Python workers in batches of about ``size``, whatever the length of their texts.

    This sets the session's Arrow batch limit, because Spark reads it when a query is planned.
    """
    spark.conf.set(_LIMIT, size)
