"""Saved stages of a job run, so that a stopped run can be continued.

Every stage is a folder below the run folder, and every attempt to write it is
a folder of its own.  An attempt counts once its writer has finished; what an
interrupted one left behind is ignored and stays where it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from station_profiles.sources.store import new_load_id, path_exists


class SavedStages:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _attempts(self, stage: str) -> list[str]:
        folder = f"{self.path}/{stage}"
        if not path_exists(self.spark, folder):
            return []
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f"{folder}/{status.getPath().getName()}" for status in fs.listStatus(jpath))

    def finished(self, stage: str) -> str | None:
        """The folder of the first finished attempt at a stage, if there is one."""
        return next((a for a in self._attempts(stage) if path_exists(self.spark, f"{a}/_SUCCESS")), None)

    def save(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The saved table of a stage; ``build`` makes it if no run has yet."""
        path = self.finished(stage)
        if path is None:
            path = f"{self.path}/{stage}/{new_load_id()}"
            build().write.parquet(path)
        return self.spark.read.parquet(path)
