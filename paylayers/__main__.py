"""Run the streaming medallion job: ``python -m paylayers`` (or spark-submit this module).

Settings come from the environment (see ``JobConfig.from_env``). The source is the Kafka topic,
or, when ``TOPIC_FILES_PATH`` is set, a folder of stored envelope Parquet files read as a stream.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from paylayers.config import JobConfig
from paylayers.sources.topic import first_start, read_envelope_file_stream, read_kafka_stream
from paylayers.streaming.pipeline import StreamTrigger, run_medallion


def main() -> None:
    config = JobConfig.from_env()
    spark = (
        SparkSession.builder.appName("paylayers-medallion")
        .config("spark.sql.shuffle.partitions", str(config.shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    files = os.environ.get("TOPIC_FILES_PATH")
    if files:
        after = first_start(spark, config.checkpoint_root, config.starting_offsets)

        def source():
            return read_envelope_file_stream(spark, files, max_files_per_trigger=None, after=after)
    else:
        def source():
            return read_kafka_stream(spark, config)
    run_medallion(source, config, StreamTrigger(config.trigger_interval))
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
