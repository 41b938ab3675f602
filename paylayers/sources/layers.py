"""Reading stored layers with their fixed schema while retention deletes files underneath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylayers.schemas import LAYER_SCHEMAS
from paylayers.sinks.csv_options import CSV_READ_OPTIONS, unmark_null_lookalikes
from paylayers.sources.topic import spread


def read_layer(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    csv_options: dict | None = None,
    parallel: bool = False,
) -> DataFrame:
    """Scan a layer folder with a fixed schema: no inference, no schema merge, and a file
    removed during the read is skipped instead of failing it.

    ``schema`` is a StructType or a layer name (bronze, quarantine, silver, gold, raw_csv).
    ``parallel`` spreads a small scan over all cores before CPU-heavy work such as parsing.
    """
    if isinstance(schema, str):
        schema = LAYER_SCHEMAS[schema]
    reader = spark.read.schema(schema).option("ignoreMissingFiles", "true")
    if fmt == "csv":
        opts = dict(CSV_READ_OPTIONS)
        opts.update(csv_options or {})
        for k, v in opts.items():
            reader = reader.option(k, v)
        return unmark_null_lookalikes(reader.csv(path))
    if fmt != "parquet":
        raise ValueError(f"unknown layer format {fmt!r}")
    df = reader.option("mergeSchema", "false").parquet(path)
    return spread(df) if parallel else df
