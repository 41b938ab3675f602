"""Compaction of a layer made of many small per-batch files into fewer large files.

The compacted layer is written to a folder of its own and the source layer is only read. A run that
stops half way therefore leaves neither repeated nor missing rows: readers move to the new folder
once it is complete, and the old one can go when nothing reads it any more.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from paylayers.session import HadoopFS
from paylayers.sources.layers import read_layer

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def compact_layer(
    spark: SparkSession,
    layer_dir: str,
    compacted_dir: str,
    schema: T.StructType,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> str:
    """Write the rows of a Parquet layer to ``compacted_dir`` as files of about ``target_bytes``.

    Returns the folder that holds the compacted layer: ``layer_dir`` itself, with nothing written,
    when it has no more files than its size calls for. Neighbouring small files are joined without a
    shuffle.
    """
    sizes = [
        length for path, is_dir, _, length in HadoopFS(spark, layer_dir).list(layer_dir)
        if not is_dir and path.endswith(".parquet")
    ]
    files = max(1, math.ceil(sum(sizes) / target_bytes))
    if len(sizes) <= files:
        return layer_dir
    read_layer(spark, layer_dir, schema).coalesce(files).write.parquet(compacted_dir)
    return compacted_dir
