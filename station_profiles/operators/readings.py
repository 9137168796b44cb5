"""Row-level preparation of readings: completeness and calendar keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("temperature", "humidity")


def is_complete(measures: tuple[str, ...] = MEASURES):
    """Both measures present.  NaN is a value, not a missing one."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return cond


def drop_missing(obs: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Keep a reading only when every measure is present (``dropna`` would
    also drop NaN, which the statistics must see)."""
    return obs.where(is_complete(measures))


def with_period(obs: DataFrame, period: str = "month", ts: str = "ts") -> DataFrame:
    """Add ``month`` (1-12) and/or ``year`` from a ``timestamp_ntz`` column.

    ``period`` is ``month``, ``year`` or ``both``.  The time carries no zone,
    so the session zone cannot move a reading across a month boundary.
    """
    if period not in ("month", "year", "both"):
        raise ValueError(f"unknown period {period!r}; use month, year or both")
    out = obs
    if period in ("month", "both"):
        out = out.withColumn("month", F.month(ts).cast("int"))
    if period in ("year", "both"):
        out = out.withColumn("year", F.year(ts).cast("int"))
    return out
