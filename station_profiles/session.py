"""Session helpers: shared work folders for lineage cuts and job outputs.

Jobs that must survive executor loss write intermediate tables into the
shared folder named by ``spark.checkpoint.dir``.  The folder is read from
the session; library code never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, or raise if unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a shared folder for them"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Compute ``df`` once, save it in the shared checkpoint folder and return
    a DataFrame that reads it back, cached.  Iterative jobs build every
    iteration on this so lineage stays flat and a lost executor recomputes
    from the saved files, not from the raw input."""
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = staged.checkpoint(eager=True)
    staged.unpersist()
    return saved.persist(StorageLevel.MEMORY_AND_DISK)
