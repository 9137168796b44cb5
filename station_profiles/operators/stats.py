"""Monthly and yearly statistics, and the two station profile shapes.

Aggregates are exact for a whole group whatever the partitioning: Spark's
partial (map-side) aggregation carries sums and counts, and the exact
median keeps a value-to-count map per group, so a station holding a large
share of all rows is combined on the map side before the shuffle instead of
landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_profiles.operators.readings import MEASURES, drop_missing, with_period

METHODS = ("mean", "median", "min", "max")


def _agg(method: str, col: str) -> Column:
    if method == "mean":
        return F.avg(col)
    if method == "median":
        return F.median(col)
    if method == "min":
        return F.min(col)
    if method == "max":
        return F.max(col)
    raise ValueError(f"unknown method {method!r}; use one of {METHODS}")


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")
    return method


def period_stats(
    obs: DataFrame,
    period: str,
    method: str = "mean",
    measures: tuple[str, ...] = MEASURES,
    key: str = "station",
    with_count: bool = False,
) -> DataFrame:
    """Per key and period (``month`` of year, all years pooled, or ``year``),
    each measure's statistic over complete readings.  Each measure is
    aggregated on its own, so a minimum temperature and a minimum humidity
    may come from different readings.  NaN sorts above every number."""
    check_method(method)
    if period not in ("month", "year"):
        raise ValueError(f"unknown period {period!r}; use month or year")
    rows = with_period(drop_missing(obs, measures), period)
    aggs = [_agg(method, m).alias(m) for m in measures]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return rows.groupBy(key, period).agg(*aggs)


def monthly_stats(obs: DataFrame, method: str = "mean", **kw) -> DataFrame:
    """``station, month, temperature, humidity``: one row per station and
    month of the year that has a complete reading."""
    return period_stats(obs, "month", method, **kw)


def yearly_stats(obs: DataFrame, method: str = "mean", **kw) -> DataFrame:
    """``station, year, temperature, humidity``: per calendar year."""
    return period_stats(obs, "year", method, **kw)


def annual_profiles(yearly: DataFrame, measures: tuple[str, ...] = MEASURES, key: str = "station") -> DataFrame:
    """Unweighted mean of the yearly values: every year counts once however
    many readings it holds.  NaN propagates."""
    return yearly.groupBy(key).agg(*[F.avg(m).alias(m) for m in measures])


def seasonal_profiles(monthly: DataFrame, measures: tuple[str, ...] = MEASURES, key: str = "station") -> DataFrame:
    """Pivot month rows into one 12-slot array per measure, slot m = month m.

    A month without a row stays null; later months never shift into the
    hole, which a sorted ``collect_list`` would do.  Each (key, month) has at
    most one row, so ``max`` just picks it up.
    """
    cols = []
    for m in measures:
        slots = [F.max(F.when(F.col("month") == i, F.col(m))) for i in range(1, 13)]
        cols.append(F.array(*slots).alias(m))
    return monthly.groupBy(key).agg(*cols)


def monthly_means_from_sums(sums: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Means from running ``<measure>_sum`` and ``n`` columns."""
    return sums.select(
        "station", "month",
        *[(F.col(f"{m}_sum") / F.col("n")).alias(m) for m in measures],
    )


def approx_monthly_median(
    obs: DataFrame, accuracy: int = 10000, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Approximate monthly medians with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size quantile summary per group
    whatever the group holds, so memory no longer grows with the number of
    distinct values.  Its rank error is at most ``n / accuracy``; the default
    keeps it well inside one percent of the group.  The result is always one
    of the group's own values.
    """
    rows = with_period(drop_missing(obs, measures), "month")
    # The quantile summary cannot order NaN, so NaN enters as +Infinity (both
    # rank above every number) and a result of +Infinity reads back as NaN
    # when the group held a NaN.
    aggs = []
    for m in measures:
        ranked = F.when(F.isnan(m), F.lit(float("inf"))).otherwise(F.col(m))
        aggs.append(F.percentile_approx(ranked, 0.5, accuracy).alias(m))
        aggs.append(F.max(F.isnan(m).cast("int")).alias(f"_{m}_nan"))
    out = rows.groupBy("station", "month").agg(*aggs)
    return out.select(
        "station", "month",
        *[
            F.when((F.col(m) == float("inf")) & (F.col(f"_{m}_nan") == 1), F.lit(float("nan")))
            .otherwise(F.col(m)).alias(m)
            for m in measures
        ],
    )
