"""Job settings: one object with the stream job's environment variables and defaults."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

DEFAULT_FALLBACK_PATTERNS = (
    # Patterns tried on event_ts (T replaced by a space) after the ISO reading fails.
    "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
)

LAYERS = ("bronze", "quarantine", "silver", "gold", "raw_csv")
# State store providers for the windowed gold aggregate; RocksDB keeps state off the JVM heap.
STATE_STORES = {
    "default": None,
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# File name prefix of each layer's published files.
LAYER_PREFIX = {
    "bronze": "bronze",
    "quarantine": "quarantine",
    "silver": "silver",
    "gold": "gold",
    "raw_csv": "raw",
}
LAYER_FORMAT = {
    "bronze": "parquet",
    "quarantine": "parquet",
    "silver": "parquet",
    "gold": "parquet",
    "raw_csv": "csv",
}


@dataclass(frozen=True)
class JobConfig:
    """Settings of the medallion job, with its defaults."""

    bootstrap_servers: str = "kafka:9092"
    topic: str = "transactions"
    output_path: str = "/opt/spark-output/parquet"
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    show_previews: bool = False
    trigger_interval: str = "30 seconds"
    max_files_per_sink: int | None = 48
    max_offsets_per_trigger: int | None = None
    checkpoint_dir: str | None = None
    shuffle_partitions: int = 4
    watermark_delay: str = "5 minutes"
    window_duration: str = "1 minute"
    group_keys: tuple[str, ...] = ("card_id",)
    required_fields: tuple[str, ...] = ("txn_id", "event_ts")
    fallback_patterns: tuple[str, ...] = DEFAULT_FALLBACK_PATTERNS
    quarantine_unparseable_time: bool = False
    skip_empty_batches: bool = False
    files_per_batch: int = 1
    # A batch of more rows is written as more files, so that no single task writes it all.
    rows_per_file: int | None = None
    layer_ids: bool = True
    state_store: str = "default"
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.max_files_per_sink is not None and self.max_files_per_sink < 1:
            raise ValueError("max_files_per_sink must be at least 1, or None to keep every file")
        if self.starting_offsets not in ("earliest", "latest") and not self.starting_offsets.startswith("{"):
            raise ValueError("starting_offsets must be 'earliest', 'latest' or a JSON offset map")
        if self.state_store not in STATE_STORES:
            raise ValueError(f"state_store must be one of {sorted(STATE_STORES)}")
        if self.files_per_batch < 1:
            raise ValueError("files_per_batch must be at least 1")
        if self.rows_per_file is not None and self.rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1, or None for any number of rows")

    @property
    def checkpoint_root(self) -> str:
        return self.checkpoint_dir or os.path.join(self.output_path, "_chk")

    def layer_path(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return os.path.join(self.output_path, layer)

    def with_(self, **changes) -> "JobConfig":
        return replace(self, **changes)

    @classmethod
    def from_env(cls, env: dict | None = None) -> "JobConfig":
        """Read the job's environment variables; unset ones keep their defaults."""
        env = os.environ if env is None else env
        d = cls()
        max_offsets = env.get("MAX_OFFSETS_PER_TRIGGER") or None
        return cls(
            bootstrap_servers=env.get("KAFKA_BOOTSTRAP_SERVERS", d.bootstrap_servers),
            topic=env.get("KAFKA_TOPIC", d.topic),
            output_path=env.get("OUTPUT_PATH", d.output_path),
            starting_offsets=env.get("STARTING_OFFSETS", d.starting_offsets),
            fail_on_data_loss=env.get("FAIL_ON_DATA_LOSS", "false").lower() == "true",
            show_previews=env.get("SHOW_PREVIEWS", "0") == "1",
            trigger_interval=env.get("TRIGGER_INTERVAL", d.trigger_interval),
            max_files_per_sink=int(env.get("MAX_FILES_PER_SINK", "48")),
            max_offsets_per_trigger=int(max_offsets) if max_offsets else None,
            checkpoint_dir=env.get("SPARK_CHECKPOINT_DIR") or None,
            shuffle_partitions=int(env.get("SPARK_SQL_SHUFFLE_PARTITIONS", "4")),
            state_store=env.get("STATE_STORE", d.state_store),
        )
