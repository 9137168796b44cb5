"""Read the text layouts saved by earlier runs.

Layouts (fields after the first tab are the value):

* seasonal  ``station<TAB>t1;...;t12,h1;...;h12`` - ``null`` marks a hole;
* annual    ``station<TAB>t,h``;
* monthly   ``station,month<TAB>t,h`` - the key splits at its last comma;
* yearly    ``station,year<TAB>t,h``;
* centroids ``id<TAB>`` followed by a seasonal or annual value.

Every reader returns typed rows plus ``reason`` (null when well formed), so
callers split accepted rows from the quarantine with one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_profiles.functions.numbers import is_number, to_double

HOLE = "null"


def _split_key(line: Column) -> tuple[Column, Column, Column]:
    tab = F.instr(line, "\t")
    has_tab = tab > 0
    key = F.when(has_tab, F.substring_index(line, "\t", 1))
    value = F.when(has_tab, line.substr(tab + 1, F.length(line)))
    return has_tab, key, value


def _numbers_ok(tokens: Column, allow_hole: bool) -> Column:
    def ok(x):
        good = F.coalesce(is_number(x), F.lit(False))
        return (x == F.lit(HOLE)) | good if allow_hole else good

    return F.forall(tokens, ok)


def _numbers(tokens: Column, allow_hole: bool) -> Column:
    if allow_hole:
        return F.transform(tokens, lambda x: F.when(x != F.lit(HOLE), to_double(x)))
    return F.transform(tokens, to_double)


def _pair(value: Column) -> tuple[Column, Column, Column]:
    parts = F.split(value, ",", -1)
    ok = (F.size(parts) == 2) & _numbers_ok(parts, allow_hole=False)
    return ok, to_double(F.get(parts, 0)), to_double(F.get(parts, 1))


def parse_seasonal(lines: DataFrame, line_col: str = "line", width: int = 12) -> DataFrame:
    """``station, temperature, humidity`` (arrays of ``width``) and ``reason``."""
    line = F.col(line_col)
    has_tab, key, value = _split_key(line)
    parts = F.split(value, ",", -1)
    t_tok = F.split(F.get(parts, 0), ";", -1)
    h_tok = F.split(F.get(parts, 1), ";", -1)
    shape_ok = (F.size(parts) == 2) & (F.size(t_tok) == width) & (F.size(h_tok) == width)
    nums_ok = _numbers_ok(t_tok, True) & _numbers_ok(h_tok, True)
    reason = (
        F.when(~has_tab, F.lit("no_tab"))
        .when(~shape_ok, F.lit("bad_shape"))
        .when(~nums_ok, F.lit("bad_number"))
    )
    good = reason.isNull()
    return lines.select(
        "*",
        key.alias("station"),
        F.when(good, _numbers(t_tok, True)).alias("temperature"),
        F.when(good, _numbers(h_tok, True)).alias("humidity"),
        reason.alias("reason"),
    )


def parse_annual(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``station, temperature, humidity`` and ``reason``."""
    has_tab, key, value = _split_key(F.col(line_col))
    ok, t, h = _pair(value)
    reason = F.when(~has_tab, F.lit("no_tab")).when(~F.coalesce(ok, F.lit(False)), F.lit("bad_value"))
    good = reason.isNull()
    return lines.select(
        "*", key.alias("station"), F.when(good, t).alias("temperature"), F.when(good, h).alias("humidity"), reason.alias("reason")
    )


def parse_period(lines: DataFrame, period: str, line_col: str = "line") -> DataFrame:
    """Monthly or yearly statistic lines: ``station, <period>, temperature,
    humidity`` and ``reason``.  Months are integers 1-12, years four digits."""
    if period not in ("month", "year"):
        raise ValueError("period must be month or year")
    has_tab, key, value = _split_key(F.col(line_col))
    comma = F.regexp_extract(key, r"^(.*),([^,]*)$", 0) != ""
    station = F.regexp_extract(key, r"^(.*),([^,]*)$", 1)
    tok = F.regexp_extract(key, r"^(.*),([^,]*)$", 2)
    if period == "month":
        p_ok = tok.rlike(r"^[0-9]{1,2}$") & tok.cast("int").between(1, 12)
    else:
        p_ok = tok.rlike(r"^[0-9]{4}$")
    ok, t, h = _pair(value)
    reason = (
        F.when(~has_tab, F.lit("no_tab"))
        .when(~F.coalesce(comma, F.lit(False)), F.lit("bad_key"))
        .when(~F.coalesce(p_ok, F.lit(False)), F.lit(f"bad_{period}"))
        .when(~F.coalesce(ok, F.lit(False)), F.lit("bad_value"))
    )
    good = reason.isNull()
    return lines.select(
        "*",
        F.when(good, station).alias("station"),
        F.when(good, tok.cast("int")).alias(period),
        F.when(good, t).alias("temperature"),
        F.when(good, h).alias("humidity"),
        reason.alias("reason"),
    )


def parse_centroids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id<TAB>value`` centroid lines: ``cluster_id, centroid`` (seasonal
    values become 24 numbers, temperatures first; annual ones 2) and
    ``reason``.  Holes are not allowed in a centroid."""
    has_tab, key, value = _split_key(F.col(line_col))
    parts = F.split(value, ",", -1)
    tokens = F.flatten(F.transform(parts, lambda p: F.split(p, ";", -1)))
    id_ok = F.coalesce(key.rlike(r"^[0-9]+$"), F.lit(False))
    shape_ok = (F.size(parts) == 2) & (
        F.forall(parts, lambda p: F.size(F.split(p, ";", -1)) == F.size(F.split(F.get(parts, 0), ";", -1)))
    )
    reason = (
        F.when(~has_tab, F.lit("no_tab"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~shape_ok, F.lit("bad_shape"))
        .when(~_numbers_ok(tokens, False), F.lit("bad_number"))
    )
    good = reason.isNull()
    return lines.select(
        "*",
        F.when(good, key.cast("int")).alias("cluster_id"),
        F.when(good, _numbers(tokens, False)).alias("centroid"),
        reason.alias("reason"),
    )


def well_formed(parsed: DataFrame, *cols: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*cols)


def malformed(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(F.col(line_col).alias("line"), "reason")


def read_layout_text(spark, path: str, layout: str) -> DataFrame:
    """Scan saved text files of one layout from ``path`` into parsed rows."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if layout == "seasonal":
        return parse_seasonal(lines)
    if layout == "annual":
        return parse_annual(lines)
    if layout in ("monthly", "yearly"):
        return parse_period(lines, "month" if layout == "monthly" else "year")
    if layout == "centroids":
        return parse_centroids(lines)
    raise ValueError(f"unknown layout {layout!r}")
