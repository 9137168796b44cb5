"""Reading, saving and naming columns of tables that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from station_profiles.session import new_work_dir, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back: its
    rows are computed once and outlive the executors that made them."""
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
