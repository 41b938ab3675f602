"""Session helpers: where a job writes its working tables, and filesystem access.

Working tables go below the shared folder the session names in ``spark.checkpoint.dir``.
A local session without that setting gets a fresh folder of its own; a cluster session
without it is refused, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="paylayers-")
        spark.conf.set(_CONF_KEY, root)
    # Spark adds a per-application subfolder below the given folder; use what it reports.
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, unique per call."""
    return f"{checkpoint_root(spark).rstrip('/')}/paylayers/{name}-{uuid.uuid4().hex[:12]}"


class HadoopFS:
    """Thin access to the Hadoop filesystem that owns a path (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._Path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self._Path(p))

    def list(self, p: str) -> list[tuple[str, bool, int, int]]:
        """(path, is_dir, modification millis, length) of the entries directly below ``p``."""
        if not self.exists(p):
            return []
        return [
            (s.getPath().toString(), bool(s.isDirectory()), int(s.getModificationTime()), int(s.getLen()))
            for s in self.fs.listStatus(self._Path(p))
        ]

    def names_like(self, folder: str, pattern: str) -> list[str]:
        """Paths directly below ``folder`` whose names match a glob, filtered by the filesystem."""
        if not self.exists(folder):
            return []
        matches = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return [s.getPath().toString() for s in self.fs.listStatus(self._Path(folder), matches)]

    def touch(self, p: str) -> int:
        """Create an empty file unless it exists; its modification time in epoch milliseconds."""
        if not self.exists(p):
            self.fs.create(self._Path(p), False).close()
        return int(self.fs.getFileStatus(self._Path(p)).getModificationTime())

    def write_new(self, p: str, text: str) -> None:
        """Create a small text file; an error if the path exists."""
        out = self.fs.create(self._Path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        """The text of a small file."""
        stream = self.fs.open(self._Path(p))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def copy(self, src: str, dst: str) -> None:
        """Copy one file within this filesystem."""
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self.fs, self._Path(src), self.fs, self._Path(dst), False, self.fs.getConf()
        )

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self._Path(src), self._Path(dst)):
            raise IOError(f"could not rename {src} to {dst}")

    def delete(self, p: str, recursive: bool = False) -> bool:
        return bool(self.fs.delete(self._Path(p), recursive))

    def set_mtime(self, p: str, millis: int) -> None:
        self.fs.setTimes(self._Path(p), int(millis), -1)
