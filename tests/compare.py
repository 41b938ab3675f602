"""Order-insensitive comparison of Spark results with DuckDB results or plain Python rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000) if v.microsecond == 0 else (
            int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    """Rows of a DataFrame as a multiset; instants become epoch microseconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.select(*cols).collect())


def duck_rows(sql: str, tables_dir: str, digits: int = 6) -> Counter:
    """Run reference SQL over the stored tables, each registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(a: Counter, b: Counter) -> None:
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, f"{sum(only_a.values())} rows only left, e.g. {list(only_a)[:3]}; " \
                                      f"{sum(only_b.values())} only right, e.g. {list(only_b)[:3]}"
