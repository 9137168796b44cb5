"""An append-only table of committed loads, for jobs that must resume.

Layout below the store path:

* ``data/load=<id>/``     - rows of one load (parquet);
* ``<extra>/load=<id>/``  - optional side outputs of the load (a quarantine);
* ``_commits/load=<id>/`` - the commit entry: the batch ids the load applied,
  its kind (``delta`` or ``base``) and, for a base, the loads it replaces.

A load counts only once its commit entry exists, and the entry is written
after the data.  If a job stops in between, readers ignore the orphaned data
and a rerun loads those batches again, so nothing is lost or counted twice.
Load ids sort by creation time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "kind string, batch_id bigint, replaces string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def new_load_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def epoch_kind(stream: str) -> str:
    """The kind of a commit entry that records epochs of one stream.  Every
    stream counts its epochs from 0, so its id is part of the entry."""
    return f"epoch:{stream}"


class LoadStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits: DataFrame | None = None
        self._active: list[str] | None = None

    def _changed(self) -> None:
        if self._commits is not None:
            self._commits.unpersist()
        self._commits = None
        self._active = None

    # -- commit log -------------------------------------------------------
    def commits(self) -> DataFrame:
        """The commit log, read once per change and cached; this object's own
        writes refresh it."""
        if self._commits is None:
            p = f"{self.path}/_commits"
            if not path_exists(self.spark, p):
                return self.spark.createDataFrame([], f"load string, {COMMIT_SCHEMA}")
            self._commits = (
                self.spark.read.parquet(p)
                .select(F.col("load").cast("string"), "kind", "batch_id", "replaces")
                .persist()
            )
        return self._commits

    def active_loads(self) -> list[str]:
        """Committed loads not replaced by a later base (a short list)."""
        if self._active is None:
            c = self.commits()
            replaced = c.where(F.col("replaces").isNotNull()).select(F.col("replaces").alias("load"))
            rows = c.select("load").distinct().join(replaced.distinct(), "load", "left_anti").collect()
            self._active = sorted(r.load for r in rows)
        return self._active

    def applied_batches(self) -> DataFrame:
        """``batch_id`` of every batch some committed load applied."""
        c = self.commits()
        return c.where(F.col("batch_id").isNotNull() & ~F.col("kind").startswith("epoch")).select("batch_id").distinct()

    def _commit(self, load: str, rows: DataFrame) -> None:
        # One small file.  The ids are shuffled to it: coalesce(1) would find them in
        # the delivered rows within one task where these already lie by batch.
        rows.select(
            F.col("kind").cast("string"), F.col("batch_id").cast("bigint"), F.col("replaces").cast("string")
        ).repartition(1).write.mode("overwrite").parquet(f"{self.path}/_commits/load={load}")
        self._changed()

    def _batch_rows(self, batch_ids: DataFrame | list[int] | None, kind: str) -> DataFrame:
        if batch_ids is None:
            batch_ids = []
        if isinstance(batch_ids, DataFrame):
            ids = batch_ids.select(F.col(batch_ids.columns[0]).cast("bigint").alias("batch_id")).distinct()
        else:
            ids = self.spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id bigint")
        return ids.select(F.lit(kind).alias("kind"), "batch_id", F.lit(None).cast("string").alias("replaces"))

    # -- data -------------------------------------------------------------
    def read(self, part: str = "data") -> DataFrame | None:
        """Rows of all active loads, with their ``load`` id; None when empty."""
        loads = self.active_loads()
        if not loads:
            return None
        return self.spark.read.parquet(f"{self.path}/{part}").where(F.col("load").cast("string").isin(loads))

    def append(
        self,
        data: DataFrame,
        batch_ids: DataFrame | list[int],
        extra: dict[str, DataFrame] | None = None,
        kind: str = "delta",
    ) -> str | None:
        """Write one load and commit it as applying ``batch_ids`` (a
        one-column DataFrame or a list).  The commit entry is written from
        the ids directly, after the data.  ``kind=epoch_kind(stream)`` records
        epochs of a stream instead of delivery batches.  Nothing is written
        when there are no ids."""
        rows = self._batch_rows(batch_ids, kind)
        if rows.limit(1).count() == 0:
            return None
        load = new_load_id()
        data.write.parquet(f"{self.path}/data/load={load}")
        for name, df in (extra or {}).items():
            df.write.parquet(f"{self.path}/{name}/load={load}")
        self._commit(load, rows)
        return load

    def has_epoch(self, stream: str, epoch: int) -> bool:
        """Whether this epoch of this stream is committed."""
        return not self.commits().where((F.col("kind") == epoch_kind(stream)) & (F.col("batch_id") == epoch)).isEmpty()

    def compact(self, merged: DataFrame, batch_ids: DataFrame | list[int] | None = None) -> str:
        """Write ``merged`` (the state of all active loads, plus ``batch_ids``
        if given) as a base that replaces them.  Readers see either the old
        loads or the base."""
        loads = self.active_loads()
        load = new_load_id()
        merged.write.parquet(f"{self.path}/data/load={load}")
        replaced = self.spark.createDataFrame(
            [("base", None, old) for old in loads] or [("base", None, None)], COMMIT_SCHEMA
        )
        self._commit(load, replaced.unionByName(self._batch_rows(batch_ids, "base")))
        return load


def batch_chunks(df: DataFrame, chunks: int, col: str = "batch_id") -> list[tuple[int, int]]:
    """Split the range of ``col`` into about ``chunks`` consecutive,
    non-overlapping ``[lo, hi]`` ranges with similar row counts."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return []
    if chunks <= 1 or lo == hi:
        return [(int(lo), int(hi))]
    qs = df.approxQuantile(col, [i / chunks for i in range(1, chunks)], 0.001)
    cuts = sorted({int(q) for q in qs if lo <= q < hi})
    bounds, start = [], int(lo)
    for c in cuts:
        if c >= start:
            bounds.append((start, c))
            start = c + 1
    bounds.append((start, int(hi)))
    return bounds
