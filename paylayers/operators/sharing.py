"""Copies of silver for analysts who may not know whose payments they see."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARED_COLUMNS = ["merchant", "category", "amount", "currency", "status", "country", "event_time"]
LEAST_SECRET_BYTES = 16


def token(ids: Column, secret: bytes, kind: str) -> Column:
    """A keyed digest (HMAC-SHA-256) of each id; NULL stays NULL.

    Equal ids of one ``kind`` have equal tokens under one secret. Ids are easy to guess, so a digest
    without a secret would give them away. The secret travels inside the function, not as a value of
    the query, so it appears in no plan and no event log.
    """
    if len(secret) < LEAST_SECRET_BYTES:
        raise ValueError(f"the secret must have at least {LEAST_SECRET_BYTES} bytes")
    key = hmac.digest(secret, kind.encode(), hashlib.sha256)

    @F.pandas_udf("string")
    def keyed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(key, text.encode(), hashlib.sha256).hex(), na_action="ignore")

    return keyed(ids)


def shared_copy(silver_rows: DataFrame, secret: bytes) -> DataFrame:
    """Silver with tokens in place of users and cards, and without places, ids of payments and raw text."""
    return silver_rows.select(
        token(F.col("user_id"), secret, "user").alias("user_token"),
        token(F.col("card_id"), secret, "card").alias("card_token"),
        *SHARED_COLUMNS,
    )
