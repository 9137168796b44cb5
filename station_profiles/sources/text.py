"""Write tables in the plain-text layouts downstream tools read.

Numbers are printed as the shortest decimal that reads back to the same
double (``28.0``, ``1.0E-4``, ``NaN``), holes as ``null``.  Writers fail when
the target exists, so a finished output is never overwritten by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_profiles.functions.numbers import java_double_array_text, java_double_text


def seasonal_line(station: Column, temperature: Column, humidity: Column) -> Column:
    """``station<TAB>t1;...;t12,h1;...;h12``."""
    return F.concat(
        station, F.lit("\t"), java_double_array_text(temperature), F.lit(","), java_double_array_text(humidity)
    )


def period_line(station: Column, period: Column, temperature: Column, humidity: Column) -> Column:
    """``station,period<TAB>t,h`` for monthly or yearly statistics."""
    return F.concat(
        station, F.lit(","), period.cast("string"), F.lit("\t"),
        java_double_text(temperature), F.lit(","), java_double_text(humidity),
    )


def annual_line(station: Column, temperature: Column, humidity: Column) -> Column:
    return F.concat(station, F.lit("\t"), java_double_text(temperature), F.lit(","), java_double_text(humidity))


def members_line(cluster_id: Column, stations: Column) -> Column:
    """``id<TAB>name,name,...``."""
    return F.concat(cluster_id.cast("string"), F.lit("\t"), F.array_join(stations, ","))


def centroid_line(cluster_id: Column, centroid: Column) -> Column:
    """``id<TAB>`` followed by the profile value: halves joined by ``;`` for
    seasonal centroids, or ``t,h`` for annual ones."""
    half = F.size(centroid) / 2
    first = F.slice(centroid, F.lit(1), half.cast("int"))
    second = F.slice(centroid, (half + 1).cast("int"), half.cast("int"))
    return F.concat(
        cluster_id.cast("string"), F.lit("\t"), java_double_array_text(first), F.lit(","), java_double_array_text(second)
    )


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row; fails if ``path`` exists."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


LAYOUTS = ("monthly", "yearly", "seasonal", "annual", "centroids", "members")


def layout_lines(df: DataFrame, layout: str) -> DataFrame:
    """One ``line`` per row in the named text layout."""
    c = F.col
    if layout == "monthly":
        return df.select(period_line(c("station"), c("month"), c("temperature"), c("humidity")).alias("line"))
    if layout == "yearly":
        return df.select(period_line(c("station"), c("year"), c("temperature"), c("humidity")).alias("line"))
    if layout == "seasonal":
        return df.select(seasonal_line(c("station"), c("temperature"), c("humidity")).alias("line"))
    if layout == "annual":
        return df.select(annual_line(c("station"), c("temperature"), c("humidity")).alias("line"))
    if layout == "centroids":
        return df.select(centroid_line(c("cluster_id"), c("centroid")).alias("line"))
    if layout == "members":
        return df.select(members_line(c("cluster_id"), c("stations")).alias("line"))
    raise ValueError(f"unknown layout {layout!r}; use one of {LAYOUTS}")


def write_table(df: DataFrame, path: str, layout: str | None = None, format: str = "parquet") -> None:
    """Save a table, failing if ``path`` exists: parquet as it is, or text
    in one of the layouts."""
    if format == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif format == "text":
        if layout is None:
            raise ValueError("text output needs a layout")
        write_lines(layout_lines(df, layout), path)
    else:
        raise ValueError("format must be parquet or text")
