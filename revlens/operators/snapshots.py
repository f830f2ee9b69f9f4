"""Table folders that change as a whole.

A job writes its tables to a new folder and then publishes it: one small file, added to a log,
names the folder that counts from now on. Readers ask the log first, so they see the old tables or
the new ones, never a mixture. A job that stops before it publishes leaves everything as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from revlens.operators.upsert import read_if_exists


class Snapshots:
    """The snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: list[str] = []

    def fresh(self) -> str:
        """A new folder to write the next snapshot to."""
        self._made.append(f"{self.root}/snapshot-{uuid.uuid4().hex}")
        return self._made[-1]

    def _last(self):
        log = read_if_exists(self.spark, f"{self.root}/published")
        return None if log is None else log.orderBy(F.desc("number"), "path").first()

    def current(self) -> str | None:
        """The folder that was published last."""
        last = self._last()
        return last and last.path

    def publish(self, path: str) -> None:
        last = self._last()
        entry = self.spark.createDataFrame([((last.number if last else 0) + 1, path)], "number long, path string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def clear_replaced(self) -> list[str]:
        """Delete the folders that this object made and that no longer count; return them.

        Call it once no reader can still be busy with them. Folders of earlier runs stay."""
        now = self.current()
        gone, self._made = [p for p in self._made if p != now], [p for p in self._made if p == now]
        for path in gone:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        return gone
