"""Parse raw CSV reading lines into typed readings plus a quarantine.

Rules, as the original loaders apply them:

* split on commas with no quoting; fields 1-4 are station, time,
  temperature, humidity and later fields are ignored; fewer than four
  fields is malformed;
* a measure exactly ``M`` is missing; otherwise it must be a number
  (see ``functions.numbers``), else the line is malformed;
* when both measures are present the time must be a real minute in the
  given layout, else malformed; with a missing measure a bad time only
  gives a null ``ts`` (the line is dropped later as incomplete anyway).

Headers, empty lines and times in the other layout are therefore malformed.
Everything is column expressions, so parsing runs in generated code on the
executors and splits with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from station_profiles.functions.calendar import ISO_MINUTE, parse_minute_time
from station_profiles.functions.numbers import to_double

MISSING = "M"
ACCEPTED_COLUMNS = ("batch_id", "line_no", "station", "ts", "temperature", "humidity")


def parse_lines(lines: DataFrame, time_layout: str | tuple[str, ...] = ISO_MINUTE, line_col: str = "line") -> DataFrame:
    """All input columns plus ``station, ts, temperature, humidity`` and
    ``reason`` (null for a well-formed line).  With several layouts a time may
    be written in any of them.

    Fields and values are columns of their own before they are judged, so
    each line is split once and each field parsed once."""
    layouts = (time_layout,) if isinstance(time_layout, str) else time_layout
    split = lines.select("*", F.split(F.col(line_col), ",", -1).alias("_fields"))
    field = lambda i: F.get("_fields", F.lit(i))
    values = split.select(
        "*",
        F.coalesce(*[parse_minute_time(field(1), layout) for layout in layouts]).alias("_ts"),
        to_double(field(2)).alias("_temperature"),
        to_double(field(3)).alias("_humidity"),
    )
    enough = F.size("_fields") >= 4
    t_missing, h_missing = field(2) == MISSING, field(3) == MISSING
    reason = (
        F.when(~enough, F.lit("too_few_fields"))
        .when(~t_missing & F.col("_temperature").isNull(), F.lit("bad_temperature"))
        .when(~h_missing & F.col("_humidity").isNull(), F.lit("bad_humidity"))
        .when(~t_missing & ~h_missing & F.col("_ts").isNull(), F.lit("bad_time"))
    )
    return values.select(
        *[F.col(f"`{c}`") for c in lines.columns],
        F.when(enough, field(0)).alias("station"),
        F.when(enough, F.col("_ts")).alias("ts"),
        F.when(enough, F.col("_temperature")).alias("temperature"),
        F.when(enough, F.col("_humidity")).alias("humidity"),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as readings; repeated lines stay repeated."""
    return parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed lines: the input columns (``batch_id, line_no, line`` ...)
    and ``reason``."""
    parsed_cols = {"station", "ts", "temperature", "humidity"}
    keep = [c for c in parsed.columns if c not in parsed_cols]
    return parsed.where(F.col("reason").isNotNull()).select(*keep)


def read_line_files(spark, path: str) -> DataFrame:
    """Lines of all text files in a folder: ``batch_id, line_no, line, file``.

    ``batch_id`` is a 64-bit code of the file's path and ``line_no`` counts from
    1.  Large files are read in blocks by several tasks; the few block sizes are
    added up to number the lines, so no file passes through one task."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return raw.join(blocks, ["file", "block"]).select(
        F.xxhash64("file").alias("batch_id"), (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line", "file")


def read_observation_text(spark, path: str, time_layout: str = ISO_MINUTE) -> DataFrame:
    """Scan a file or folder of headerless CSV observation files.

    Returns ``file, line, station, ts, temperature, humidity, reason``; rows
    with a null ``reason`` are the accepted readings.
    """
    raw = spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    return parse_lines(raw, time_layout)


read_observations = read_observation_text
