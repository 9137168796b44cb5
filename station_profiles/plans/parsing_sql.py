"""Reference SQL (DuckDB) for the text-parsing jobs, over views named like
the tables.  It applies the same token rules as the Spark readers: a measure
or value is a number when it matches ``functions.numbers.NUMBER_PATTERN``."""

from __future__ import annotations

from station_profiles.functions.numbers import NUMBER_PATTERN

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
DAY_FIRST_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def _is_num(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{NUMBER_PATTERN}'), false)"


def _num(x: str) -> str:
    return f"CASE WHEN {_is_num(x)} THEN CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


def _parsed_lines(shape: str, layout: str, where: str = "true") -> str:
    return f"""
WITH q AS (
  SELECT batch_id, line_no, line, feed, string_split(line, ',') AS f FROM reading_lines WHERE {where}
), r AS (
  SELECT *, len(f) >= 4 AS enough, f[1] AS station, f[3] AS t, f[4] AS h,
         CASE WHEN regexp_matches(f[2], '{shape}') THEN try_strptime(f[2], '{layout}') END AS ts
  FROM q
), s AS (
  SELECT *, t = 'M' AS tm, h = 'M' AS hm,
         enough AND (t = 'M' OR {_is_num('t')}) AND (h = 'M' OR {_is_num('h')})
           AND (t = 'M' OR h = 'M' OR ts IS NOT NULL) AS ok
  FROM r
)
"""


_PARSED_LINES = _parsed_lines(ISO_TIME, "%Y-%m-%d %H:%M")

INGEST_READING_LINES_SQL = _PARSED_LINES + f"""
SELECT batch_id, line_no, station, CAST(ts AS TIMESTAMP) AS ts,
       CASE WHEN NOT tm THEN {_num('t')} END AS temperature,
       CASE WHEN NOT hm THEN {_num('h')} END AS humidity
FROM s WHERE ok
"""

_ACCEPTED = f"""
SELECT batch_id, line_no, station, CAST(ts AS TIMESTAMP) AS ts,
       CASE WHEN NOT tm THEN {_num('t')} END AS temperature,
       CASE WHEN NOT hm THEN {_num('h')} END AS humidity
FROM s WHERE ok
"""

INGEST_DAYFIRST_LINES_SQL = _parsed_lines(DAY_FIRST_TIME, "%d/%m/%Y %H:%M", "feed = 'legacy'") + _ACCEPTED

LINE_QUALITY_REPORT_SQL = _PARSED_LINES + """
SELECT batch_id, min(feed) AS feed, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE ok AND (tm OR hm)) AS with_missing, count(*) FILTER (WHERE NOT ok) AS malformed
FROM s GROUP BY batch_id
"""


def _split_tab(layout: str) -> str:
    return f"""
WITH p AS (SELECT line, strpos(line, chr(9)) AS tab FROM profile_lines WHERE layout = '{layout}'),
     q AS (SELECT substr(line, 1, tab - 1) AS k, substr(line, tab + 1) AS val FROM p WHERE tab > 0)
"""


def _all_tokens(lst: str, allow_hole: bool) -> str:
    test = f"x = 'null' OR {_is_num('x')}" if allow_hole else _is_num("x")
    return f"list_bool_and(list_transform({lst}, lambda x: {test}))"


def _tokens(lst: str) -> str:
    return f"list_transform({lst}, lambda x: CASE WHEN x = 'null' THEN NULL ELSE {_num('x')} END)"


READ_SEASONAL_PROFILE_LINES_SQL = _split_tab("seasonal") + f"""
, r AS (SELECT k AS station, string_split(val, ',') AS parts FROM q),
  s AS (SELECT station, string_split(parts[1], ';') AS tt, string_split(parts[2], ';') AS hh FROM r WHERE len(parts) = 2)
SELECT station, {_tokens('tt')} AS temperature, {_tokens('hh')} AS humidity
FROM s WHERE len(tt) = 12 AND len(hh) = 12 AND {_all_tokens('tt', True)} AND {_all_tokens('hh', True)}
"""

READ_ANNUAL_PROFILE_LINES_SQL = _split_tab("annual") + f"""
, r AS (SELECT k AS station, string_split(val, ',') AS parts FROM q)
SELECT station, {_num('parts[1]')} AS temperature, {_num('parts[2]')} AS humidity
FROM r WHERE len(parts) = 2 AND {_is_num('parts[1]')} AND {_is_num('parts[2]')}
"""


def _period_sql(layout: str, period: str, token_rule: str) -> str:
    return _split_tab(layout) + f"""
, r AS (SELECT regexp_extract(k, '^(.*),([^,]*)$', 1) AS station, regexp_extract(k, '^(.*),([^,]*)$', 2) AS tok,
               regexp_matches(k, '^(.*),([^,]*)$') AS has_comma, string_split(val, ',') AS parts FROM q)
SELECT station, CAST(tok AS INTEGER) AS {period}, {_num('parts[1]')} AS temperature, {_num('parts[2]')} AS humidity
FROM r WHERE has_comma AND {token_rule} AND len(parts) = 2 AND {_is_num('parts[1]')} AND {_is_num('parts[2]')}
"""


READ_MONTHLY_STAT_LINES_SQL = _period_sql(
    "monthly", "month", "regexp_matches(tok, '^[0-9]{1,2}$') AND CAST(tok AS INTEGER) BETWEEN 1 AND 12"
)
READ_YEARLY_STAT_LINES_SQL = _period_sql("yearly", "year", "regexp_matches(tok, '^[0-9]{4}$')")

SEASONAL_PROFILES_FROM_SAVED_MONTHLY_SQL = f"""
WITH m AS (SELECT station, month, avg(temperature) AS temperature, avg(humidity) AS humidity
           FROM ({READ_MONTHLY_STAT_LINES_SQL}) GROUP BY station, month)
SELECT station,
       [{", ".join(f"max(temperature) FILTER (WHERE month = {i})" for i in range(1, 13))}] AS temperature,
       [{", ".join(f"max(humidity) FILTER (WHERE month = {i})" for i in range(1, 13))}] AS humidity
FROM m GROUP BY station
"""

ANNUAL_PROFILES_FROM_SAVED_YEARLY_SQL = f"""
WITH y AS (SELECT station, year, avg(temperature) AS temperature, avg(humidity) AS humidity
           FROM ({READ_YEARLY_STAT_LINES_SQL}) GROUP BY station, year)
SELECT station, avg(temperature) AS temperature, avg(humidity) AS humidity FROM y GROUP BY station
"""


EXCLUDE_LISTED_STATIONS_SQL = f"""
SELECT * FROM ({READ_SEASONAL_PROFILE_LINES_SQL})
WHERE station IS NULL OR station NOT IN (SELECT station FROM excluded_stations WHERE station IS NOT NULL)
"""


def _saved_once() -> str:
    return _split_tab("seasonal") + f"""
, r AS (SELECT k AS station, val, string_split(val, ',') AS parts FROM q),
  s AS (SELECT station, val, string_split(parts[1], ';') AS tt, string_split(parts[2], ';') AS hh FROM r WHERE len(parts) = 2),
  w AS (SELECT station, val, {_tokens('tt')} AS temperature, {_tokens('hh')} AS humidity
        FROM s WHERE len(tt) = 12 AND len(hh) = 12 AND {_all_tokens('tt', True)} AND {_all_tokens('hh', True)})
SELECT station, any_value(temperature) AS temperature, any_value(humidity) AS humidity
FROM w GROUP BY station HAVING count(DISTINCT val) = 1
"""


def _diff(a: str, b: str) -> str:
    return f"list_max(list_transform(range(1, 13), lambda i: CASE WHEN {a}[i] IS NOT NULL AND {b}[i] IS NOT NULL THEN abs({a}[i] - {b}[i]) END))"


def _profiles_saved_vs_computed() -> str:
    from station_profiles.plans.statistics import SEASONAL_PROFILES_MEAN_SQL

    return f"""
SELECT c.station,
       CAST(len(list_filter(range(1, 13), lambda i: c.temperature[i] IS NOT NULL AND s.temperature[i] IS NOT NULL)) AS INTEGER)
         AS months_compared,
       {_diff("c.temperature", "s.temperature")} AS max_diff_temperature,
       {_diff("c.humidity", "s.humidity")} AS max_diff_humidity
FROM ({SEASONAL_PROFILES_MEAN_SQL}) c JOIN ({_saved_once()}) s USING (station)
"""


PROFILES_SAVED_VS_COMPUTED_SQL = _profiles_saved_vs_computed()
