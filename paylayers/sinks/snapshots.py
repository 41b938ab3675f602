"""Layers that are replaced as a whole while others read them.

Every version has a folder of its own. When its files are complete, a small pointer file named by
the version's number tells where they are; the highest number is the current version. Readers look
it up once and then keep to that folder, and no file of an earlier version is changed or deleted.

    <layer>/data-<id>/part-...       files of a version, named or not
    <layer>/_versions/2              holds 'data-<id>'
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylayers.session import HadoopFS


def _pointers(spark: SparkSession, layer: str) -> str:
    return f"{layer.rstrip('/')}/_versions"


def versions(spark: SparkSession, layer: str) -> dict[int, str]:
    """Folder of every published version of a layer, by number."""
    fs = HadoopFS(spark, layer)
    named = {int(p.rsplit("/", 1)[-1]): fs.read_text(p) for p in fs.names_like(_pointers(spark, layer), "[0-9]*")}
    # A pointer whose writer stopped while writing it has no end of line and names nothing.
    return {n: f"{layer.rstrip('/')}/{name.strip()}" for n, name in sorted(named.items()) if name.endswith("\n")}


def write_version(rows: DataFrame, layer: str) -> str:
    """Write the files of a new version, which no reader sees before it is published; its name."""
    name = f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{layer.rstrip('/')}/{name}")
    return name


def publish_version(spark: SparkSession, layer: str, name: str) -> int:
    """Make a completely written version the current one; its number.

    Two writers can't take one number: the second one's attempt is an error, and the layer keeps the
    first one's version.
    """
    fs = HadoopFS(spark, layer)
    if not fs.exists(f"{layer.rstrip('/')}/{name}/_SUCCESS"):
        raise ValueError(f"version {name} of {layer} isn't completely written")
    taken = [int(p.rsplit("/", 1)[-1]) for p in fs.names_like(_pointers(spark, layer), "[0-9]*")]
    number = max(taken, default=0) + 1
    fs.write_new(f"{_pointers(spark, layer)}/{number}", f"{name}\n")
    return number


def replace_layer(rows: DataFrame, layer: str) -> int:
    """Write ``rows``, which may be read from the layer itself, as its new current version."""
    return publish_version(rows.sparkSession, layer, write_version(rows, layer))


def read_version(spark: SparkSession, layer: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The layer's rows in a version, by default the one that is current now."""
    published = versions(spark, layer)
    if not published:
        raise FileNotFoundError(f"{layer} has no published version")
    return spark.read.schema(schema).parquet(published[max(published) if version is None else version])
