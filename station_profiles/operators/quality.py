"""Data-quality reports over readings, raw lines and saved profiles.

Every report pre-aggregates on a fine key before grouping by station, so a
station holding a large share of all rows is reduced map-side and never
lands whole on one task.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from station_profiles.operators.readings import is_complete

# Executors may not have this package installed: ship its Python helpers
# with the task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _month_bit(month: Column) -> Column:
    return F.pow(F.lit(2), month).cast("int")


def station_coverage(readings: DataFrame) -> DataFrame:
    """``station, rows, complete_rows, first_ts, last_ts, months_present,
    years_present``.  Months present are kept as a 12-bit mask, so the
    distinct count needs no extra pass."""
    complete = is_complete()
    per_year = readings.groupBy("station", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(complete, 1)).alias("complete_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bit_or(F.when(complete, _month_bit(F.month("ts")))).alias("mask"),
    )
    return per_year.groupBy("station").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("complete_rows").cast("bigint").alias("complete_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(F.bit_count(F.bit_or("mask")), F.lit(0)).cast("int").alias("months_present"),
        F.count(F.when(F.col("complete_rows") > 0, 1)).cast("int").alias("years_present"),
    )


def profile_holes(readings: DataFrame) -> DataFrame:
    """``station, missing_months``: stations with a complete reading that lack
    one in some month of the year (years pooled)."""
    masks = readings.where(is_complete()).groupBy("station").agg(F.bit_or(_month_bit(F.month("ts"))).alias("mask"))
    missing = F.filter(
        F.sequence(F.lit(1), F.lit(12)),
        lambda m: (F.col("mask").bitwiseAND(F.pow(F.lit(2), m).cast("int"))) == 0,
    )
    return masks.select("station", missing.alias("missing_months")).where(F.size("missing_months") > 0)


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """``station, rows, distinct_rows, times, conflicting_times``.  Grouping
    treats null as equal to null and NaN as equal to NaN."""
    cols = readings.columns
    distinct_rows = (
        readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("station").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    pairs = readings.groupBy("station", "ts", "temperature", "humidity").agg(F.lit(1).alias("one"))
    per_time = pairs.groupBy("station", "ts").agg(F.count(F.lit(1)).alias("versions"))
    times = per_time.groupBy("station").agg(
        F.count(F.lit(1)).alias("times"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_times"),
    )
    return distinct_rows.join(times, "station").select(
        "station",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("times").cast("bigint"),
        F.col("conflicting_times").cast("bigint"),
    )


def delay_micros(ts: str = "ts", arrived: str = "ingested_at") -> Column:
    """Arrival delay in microseconds, on zone-free timestamps."""
    # The difference of two zone-free times is exact; timestamp_diff would go
    # through the session's time zone and its clock changes.
    delay = F.col(arrived) - F.col(ts)
    part = lambda name: F.extract(F.lit(name), delay)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def late_arrival_report(readings: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """``feed, rows, late_rows, max_delay_seconds``: rows arriving more than
    ``threshold_seconds`` after their observation time, and the worst delay
    in whole seconds (rounded down)."""
    d = delay_micros()
    per = readings.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d > F.lit(int(threshold_seconds) * 1_000_000), 1)).alias("late_rows"),
        F.max(d).alias("_max"),
    )
    return per.select(
        "feed", "rows", "late_rows",
        F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def _name_key(name: str | None) -> str | None:
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Lenient comparison key of a station name: Unicode NFC, surrounding
    white space trimmed, lower case.  Spark has no Unicode normalisation, so
    this small helper runs on Arrow batches of distinct names only."""
    return names.map(_name_key, na_action="ignore")


def unregistered_station_names(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """``station, rows, likely_match``: reading names the registry does not
    hold byte for byte, with the one registered name they equal after
    normalisation (null when none or several do)."""
    names = readings.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    reg = registry.select("station").where(F.col("station").isNotNull()).distinct()
    unregistered = names.join(reg, "station", "left_anti")
    keys = reg.select(name_key("station").alias("key"), F.col("station").alias("match")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("match").alias("match")
    )
    keyed = unregistered.withColumn("key", name_key("station"))
    return keyed.join(keys, "key", "left").select(
        "station",
        F.col("rows").cast("bigint"),
        F.when(F.col("n") == 1, F.col("match")).alias("likely_match"),
    )


def line_quality_report(parsed: DataFrame) -> DataFrame:
    """``batch_id, feed, lines, accepted, with_missing, malformed`` from parsed
    raw lines (see ``sources.reading_lines.parse_lines``)."""
    ok = F.col("reason").isNull()
    missing = ok & (F.col("temperature").isNull() | F.col("humidity").isNull())
    per = parsed.groupBy("batch_id").agg(
        F.min("feed").alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(missing, 1)).alias("with_missing"),
    )
    return per.withColumn("malformed", F.col("lines") - F.col("accepted"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """``batch_id, same_as``: files (batch_ids) whose set of ``(line_no,
    line)`` pairs equals that of a smaller batch_id, with the smallest one.

    Files are grouped by an order-free fingerprint (line count and two sums
    of 64-bit hashes), then each candidate is verified line by line against
    its group's smallest file with an equi-join on (line_no, line); no pair of
    files is compared unless they share a fingerprint, and a verified match
    is exact.  Candidates that fail verification (a hash collision) are
    regrouped among themselves until none is left.
    """
    lines = lines.select("batch_id", "line_no", "line")
    fp = _fingerprints(lines).persist()
    pending = fp.select("batch_id", "n", "h1", "h2")
    found = None
    while True:
        reps = pending.groupBy("n", "h1", "h2").agg(F.min("batch_id").alias("rep"))
        cand = pending.join(reps, ["n", "h1", "h2"]).where(F.col("batch_id") != F.col("rep"))
        if cand.limit(1).count() == 0:
            break
        cand_lines = lines.join(cand.select("batch_id", "rep", "n"), "batch_id")
        rep_lines = lines.select(F.col("batch_id").alias("rep"), "line_no", "line")
        matched = (
            cand_lines.join(rep_lines, ["rep", "line_no", "line"])
            .groupBy("batch_id", "rep", "n").agg(F.count(F.lit(1)).alias("m"))
            .where(F.col("m") == F.col("n"))
            .select("batch_id", F.col("rep").alias("same_as"))
        ).persist()
        found = matched if found is None else found.unionByName(matched)
        failed = cand.join(matched, "batch_id", "left_anti").select("batch_id", "n", "h1", "h2")
        if failed.limit(1).count() == 0:
            break
        pending = failed.persist()
    if found is None:
        return lines.sparkSession.createDataFrame([], "batch_id bigint, same_as bigint")
    return found


def station_drift(readings: DataFrame) -> DataFrame:
    """``station, year, months, temperature_drift, humidity_drift``: for each
    station and year, the mean absolute difference between that year's
    monthly means and the station's pooled monthly means, over the months
    the year has complete readings for.  A relocated or failing sensor shows
    as a year that drifts away from its own profile."""
    rows = readings.where(is_complete()).select(
        "station", F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month"),
        "temperature", "humidity",
    )
    # Sums per station, year and month are combined map-side; the pooled
    # profile is rebuilt from them, so the readings are aggregated once.
    per_year = rows.groupBy("station", "year", "month").agg(
        F.sum("temperature").alias("t_sum"), F.sum("humidity").alias("h_sum"), F.count(F.lit(1)).alias("n")
    ).persist()
    pooled = per_year.groupBy("station", "month").agg(
        (F.sum("t_sum") / F.sum("n")).alias("t_pool"), (F.sum("h_sum") / F.sum("n")).alias("h_pool")
    )
    joined = per_year.join(pooled, ["station", "month"]).select(
        "station", "year",
        F.abs(F.col("t_sum") / F.col("n") - F.col("t_pool")).alias("t_diff"),
        F.abs(F.col("h_sum") / F.col("n") - F.col("h_pool")).alias("h_diff"),
    )
    return joined.groupBy("station", "year").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("t_diff").alias("temperature_drift"),
        F.avg("h_diff").alias("humidity_drift"),
    )


def array_diffs(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() & y.isNotNull(), F.abs(x - y)))


def profiles_compared(computed: DataFrame, saved: DataFrame) -> DataFrame:
    """``station, months_compared, max_diff_temperature, max_diff_humidity``
    for stations in both tables."""
    c = computed.select("station", F.col("temperature").alias("ct"), F.col("humidity").alias("ch"))
    s = saved.select("station", F.col("temperature").alias("st"), F.col("humidity").alias("sh"))
    both_t = F.zip_with("ct", "st", lambda x, y: x.isNotNull() & y.isNotNull())
    return c.join(s, "station").select(
        "station",
        F.size(F.filter(both_t, lambda x: x)).cast("int").alias("months_compared"),
        F.array_max(array_diffs(F.col("ct"), F.col("st"))).alias("max_diff_temperature"),
        F.array_max(array_diffs(F.col("ch"), F.col("sh"))).alias("max_diff_humidity"),
    )
