"""Settings, Kafka source and sink options."""

from __future__ import annotations

import pytest

from paylayers.config import JobConfig
from paylayers.sinks.topic import PRODUCER_OPTIONS, kafka_sink_options
from paylayers.sources.topic import kafka_options


def test_defaults():
    c = JobConfig.from_env({})
    assert c.bootstrap_servers == "kafka:9092" and c.topic == "transactions"
    assert c.starting_offsets == "latest" and c.fail_on_data_loss is False
    assert c.trigger_interval == "30 seconds" and c.max_files_per_sink == 48
    assert c.max_offsets_per_trigger is None and c.show_previews is False
    assert c.checkpoint_root == "/opt/spark-output/parquet/_chk"
    assert c.layer_path("raw_csv") == "/opt/spark-output/parquet/raw_csv"


def test_environment_overrides():
    c = JobConfig.from_env({"STARTING_OFFSETS": "earliest", "FAIL_ON_DATA_LOSS": "true", "SHOW_PREVIEWS": "1",
                            "MAX_OFFSETS_PER_TRIGGER": "5000", "MAX_FILES_PER_SINK": "3",
                            "SPARK_CHECKPOINT_DIR": "/chk", "OUTPUT_PATH": "/out"})
    assert c.starting_offsets == "earliest" and c.fail_on_data_loss and c.show_previews
    assert c.max_offsets_per_trigger == 5000 and c.max_files_per_sink == 3 and c.checkpoint_root == "/chk"
    assert JobConfig.from_env({"MAX_OFFSETS_PER_TRIGGER": ""}).max_offsets_per_trigger is None
    assert JobConfig.from_env({"SHOW_PREVIEWS": "true"}).show_previews is False
    assert JobConfig.from_env({"STATE_STORE": "rocksdb"}).state_store == "rocksdb"


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError):
        JobConfig(max_files_per_sink=0)
    with pytest.raises(ValueError):
        JobConfig(starting_offsets="middle")
    with pytest.raises(ValueError):
        JobConfig().layer_path("platinum")
    with pytest.raises(ValueError):
        JobConfig(state_store="memory")


def test_kafka_source_options():
    opts = kafka_options(JobConfig(starting_offsets="earliest", max_offsets_per_trigger=5000))
    assert opts == {"kafka.bootstrap.servers": "kafka:9092", "subscribe": "transactions",
                    "startingOffsets": "earliest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "5000"}
    assert "maxOffsetsPerTrigger" not in kafka_options(JobConfig())


def test_kafka_sink_options():
    opts = kafka_sink_options(JobConfig())
    assert opts["topic"] == "transactions" and opts["kafka.bootstrap.servers"] == "kafka:9092"
    assert PRODUCER_OPTIONS["kafka.compression.type"] == "gzip"
    assert PRODUCER_OPTIONS["kafka.acks"] == "1" and PRODUCER_OPTIONS["kafka.retries"] == "5"
    assert PRODUCER_OPTIONS["kafka.max.in.flight.requests.per.connection"] == "1"
