"""Reference SQL (DuckDB) for the Manhattan k-means jobs.

The loop is written out as ``max_iter`` materialized steps.  Each step
assigns every vector to its nearest centroid (lowest id on ties), takes the
members' means (an empty cluster keeps its centroid) and carries a ``done``
flag: once an update moves no coordinate by more than ``tol`` the centroids
that entered it are frozen as the labelling ones; at the cap the newest
label.  The statements read views named like the tables.
"""

from __future__ import annotations

from station_profiles.plans.statistics import monthly_stat_sql


def seasonal_vectors_sql(method: str = "mean", source: str = "readings") -> str:
    agg = {"mean": "avg", "median": "median", "min": "min", "max": "max"}[method]
    return f"""
SELECT station, list_concat(
         [{", ".join(f"max(temperature) FILTER (WHERE month = {i})" for i in range(1, 13))}],
         [{", ".join(f"max(humidity) FILTER (WHERE month = {i})" for i in range(1, 13))}]) AS f
FROM ({monthly_stat_sql(agg, source)}) GROUP BY station
HAVING count(*) = 12
   AND bool_and(isfinite(temperature) AND isfinite(humidity))
"""


def annual_vectors_sql(source: str = "readings") -> str:
    return f"""
SELECT station, [avg(temperature), avg(humidity)] AS f FROM (
  SELECT station, year(ts) AS y, avg(temperature) AS temperature, avg(humidity) AS humidity
  FROM {source} WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY station, year(ts)
) GROUP BY station
HAVING isfinite(avg(temperature)) AND isfinite(avg(humidity))
"""


ANNUAL_VECTORS_SQL = annual_vectors_sql()


def seeds_sql(seed_set: str) -> str:
    return f"""
SELECT list(centroid ORDER BY cluster_id) AS cents, max(iteration) AS start
FROM (SELECT DISTINCT cluster_id, centroid, iteration FROM centroid_seeds WHERE seed_set = '{seed_set}')
"""


def _dist(metric: str, a: str, b: str) -> str:
    term = f"abs({a}[j] - {b}[j])" if metric == "l1" else f"({a}[j] - {b}[j]) * ({a}[j] - {b}[j])"
    return f"list_reduce(list_transform(range(1, len({a}) + 1), lambda j: {term}), lambda x, y: x + y)"


def fit_sql(vectors: str, seeds: str, width: int, metric: str = "l1", tol: float = 0.001, max_iter: int = 100) -> str:
    """CTEs ``v`` (station, f), ``fit`` (final centroids as ``cents``) and
    ``hist`` (iteration, cluster_id, centroid, members).  Append a SELECT."""
    parts = [f"v AS MATERIALIZED ({vectors})",
             f"s0 AS MATERIALIZED (SELECT cents, false AS done, CAST(NULL AS DOUBLE[][]) AS final, "
             f"CAST(start AS INTEGER) AS it FROM ({seeds}))"]
    hist = ["SELECT s0.it AS iteration, CAST(g.i - 1 AS INTEGER) AS cluster_id, s0.cents[g.i] AS centroid, "
            "CAST(NULL AS BIGINT) AS members FROM s0, range(1, len(s0.cents) + 1) g(i)"]
    means = ", ".join(f"avg(a.f[{j}])" for j in range(1, width + 1))
    for i in range(1, max_iter + 1):
        p = f"s{i - 1}"
        parts.append(f"""c{i} AS MATERIALIZED (
  SELECT CAST(g.i - 1 AS INTEGER) AS cid, p.cents[g.i] AS c FROM {p} p, range(1, len(p.cents) + 1) g(i) WHERE NOT p.done)""")
        parts.append(f"""a{i} AS MATERIALIZED (
  SELECT station, f, cid FROM (
    SELECT v.station, v.f, c.cid, row_number() OVER (PARTITION BY v.station ORDER BY {_dist(metric, "v.f", "c.c")}, c.cid) AS rn
    FROM v, c{i} c) WHERE rn = 1)""")
        parts.append(f"""n{i} AS MATERIALIZED (
  SELECT c.cid, coalesce(m.newc, c.c) AS newc, coalesce(m.members, 0) AS members, c.c AS oldc
  FROM c{i} c LEFT JOIN (SELECT a.cid, [{means}] AS newc, count(*) AS members FROM a{i} a GROUP BY a.cid) m USING (cid))""")
        parts.append(f"""s{i} AS MATERIALIZED (
  SELECT CASE WHEN p.done THEN p.cents WHEN x.shift <= {tol!r} THEN p.cents ELSE x.newcents END AS cents,
         p.done OR x.shift <= {tol!r} OR p.it + 1 >= {max_iter} AS done,
         CASE WHEN p.done THEN p.final WHEN x.shift <= {tol!r} THEN p.cents
              WHEN p.it + 1 >= {max_iter} THEN x.newcents END AS final,
         CASE WHEN p.done THEN p.it ELSE p.it + 1 END AS it
  FROM {p} p LEFT JOIN (
    SELECT list(newc ORDER BY cid) AS newcents,
           max(list_max(list_transform(range(1, len(newc) + 1), lambda j: abs(newc[j] - oldc[j])))) AS shift
    FROM n{i}) x ON true)""")
        hist.append(f"SELECT p.it + 1, n.cid, n.newc, n.members FROM n{i} n, {p} p WHERE NOT p.done")
    parts.append(f"fit AS (SELECT final AS cents, it FROM s{max_iter})")
    parts.append("hist AS (" + " UNION ALL ".join(hist) + ")")
    return "WITH " + ",\n".join(parts) + "\n"


def labels_sql(metric: str = "l1") -> str:
    """Rows of ``station, cluster_id, distance`` under the fitted centroids."""
    d = _dist(metric, "v.f", "c.c")
    dist = d if metric == "l1" else f"sqrt({d})"
    return f"""
SELECT station, cid AS cluster_id, distance FROM (
  SELECT v.station, c.cid, {dist} AS distance,
         row_number() OVER (PARTITION BY v.station ORDER BY {d}, c.cid) AS rn
  FROM v, (SELECT CAST(g.i - 1 AS INTEGER) AS cid, fit.cents[g.i] AS c FROM fit, range(1, len(fit.cents) + 1) g(i)) c
) WHERE rn = 1
"""


def members_sql(vectors: str, seeds: str, width: int) -> str:
    return fit_sql(vectors, seeds, width) + f"""
SELECT cluster_id, list(station ORDER BY station) AS stations FROM ({labels_sql()}) GROUP BY cluster_id
"""


def seasonal_members_sql(method: str) -> str:
    return members_sql(seasonal_vectors_sql(method), seeds_sql("seasonal_preset"), 24)


SEASONAL_CLUSTERS_MEAN_SQL = seasonal_members_sql("mean")
SEASONAL_CLUSTERS_MEDIAN_SQL = seasonal_members_sql("median")
SEASONAL_CLUSTERS_MIN_SQL = seasonal_members_sql("min")
SEASONAL_CLUSTERS_MAX_SQL = seasonal_members_sql("max")
ANNUAL_CLUSTERS_PRESET_SQL = members_sql(ANNUAL_VECTORS_SQL, seeds_sql("annual_preset"), 2)
SEASONAL_CLUSTERS_EXCLUDING_LISTED_SQL = members_sql(
    f"SELECT * FROM ({seasonal_vectors_sql('mean')}) WHERE station NOT IN (SELECT station FROM excluded_stations)",
    seeds_sql("seasonal_preset"), 24,
)
RESUME_SEASONAL_FIT_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_checkpoint"), 24) + f"""
SELECT station, cluster_id FROM ({labels_sql()})
"""
MANHATTAN_KMEANS_HISTORY_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24) + """
SELECT iteration, cluster_id, centroid, members FROM hist
"""
EUCLIDEAN_KMEANS_PRESET_SEEDS_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24, "l2") + f"""
SELECT station, cluster_id, distance FROM ({labels_sql("l2")})
"""
CLUSTER_SUMMARY_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24) + f"""
, lab AS ({labels_sql()}),
  sq AS (SELECT lab.cluster_id, lab.distance,
                {_dist("l2", "v.f", "fit.cents[lab.cluster_id + 1]")} AS sq
         FROM lab JOIN v USING (station), fit)
SELECT CAST(g.i AS INTEGER) AS cluster_id, count(sq.cluster_id) AS size, avg(sq.distance) AS mean_distance,
       max(sq.distance) AS max_distance, coalesce(sum(sq.sq), 0.0) AS inertia
FROM range(0, 4) g(i) LEFT JOIN sq ON sq.cluster_id = g.i GROUP BY g.i
"""


def cluster_view_sql(vectors: str, seeds: str, width: int, t_slot: int, h_slot: int) -> str:
    return fit_sql(vectors, seeds, width) + f"""
SELECT 'station' AS kind, lab.station, lab.cluster_id, v.f[{t_slot + 1}] AS temperature, v.f[{h_slot + 1}] AS humidity
FROM ({labels_sql()}) lab JOIN v USING (station)
UNION ALL
SELECT 'centroid', NULL, CAST(g.i - 1 AS INTEGER), fit.cents[g.i][{t_slot + 1}], fit.cents[g.i][{h_slot + 1}]
FROM fit, range(1, len(fit.cents) + 1) g(i)
"""


CLUSTER_VIEW_MONTH_SQL = cluster_view_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24, 0, 12)
CLUSTER_VIEW_ANNUAL_SQL = cluster_view_sql(ANNUAL_VECTORS_SQL, seeds_sql("annual_preset"), 2, 0, 1)

WRITE_CLUSTER_MEMBERS_TEXT_SQL = f"""
SELECT cluster_id, CAST(cluster_id AS VARCHAR) || chr(9) || array_to_string(stations, ',') AS line
FROM ({SEASONAL_CLUSTERS_MEAN_SQL})
"""


def _labels_of(method: str) -> str:
    return fit_sql(seasonal_vectors_sql(method), seeds_sql("seasonal_preset"), 24) + f"SELECT station, cluster_id FROM ({labels_sql()})"


COMPARE_MEAN_MEDIAN_CLUSTERS_SQL = f"""
SELECT m.cluster_id AS mean_cluster, d.cluster_id AS median_cluster, count(*) AS stations
FROM ({_labels_of("mean")}) m JOIN ({_labels_of("median")}) d USING (station)
GROUP BY m.cluster_id, d.cluster_id
"""


def _raw_lines_source() -> str:
    from station_profiles.plans.parsing_sql import INGEST_READING_LINES_SQL

    return f"({INGEST_READING_LINES_SQL})"


SEASONAL_CLUSTERS_FROM_RAW_LINES_SQL = members_sql(
    seasonal_vectors_sql("mean", _raw_lines_source()), seeds_sql("seasonal_preset"), 24
)
ANNUAL_CLUSTERS_FROM_RAW_LINES_SQL = members_sql(
    annual_vectors_sql(_raw_lines_source()), seeds_sql("annual_preset"), 2
)


def _lof_sql(n_neighbors: int = 30, contamination: float = 0.05) -> str:
    d = _dist("l2", "a.f", "b.f")
    return f"""
WITH v AS ({seasonal_vectors_sql("mean")}),
     n AS (SELECT least({n_neighbors}, count(*) - 1) AS k FROM v),
     d AS (SELECT a.station AS p, b.station AS o, sqrt({d}) AS dist FROM v a, v b WHERE a.station <> b.station),
     nb AS (SELECT p, o, dist FROM (SELECT *, row_number() OVER (PARTITION BY p ORDER BY dist, o) AS rk FROM d), n
            WHERE rk <= n.k),
     kd AS (SELECT p, max(dist) AS kdist FROM nb GROUP BY p),
     lrd AS (SELECT nb.p, 1.0 / (avg(greatest(nb.dist, kd.kdist)) + 1e-10) AS lrd FROM nb JOIN kd ON nb.o = kd.p GROUP BY nb.p),
     lof AS (SELECT nb.p AS station, avg(o.lrd) / s.lrd AS lof
             FROM nb JOIN lrd o ON nb.o = o.p JOIN lrd s ON nb.p = s.p GROUP BY nb.p, s.lrd),
     cut AS (SELECT quantile_cont(lof, {1.0 - contamination!r}) AS c FROM lof)
SELECT station, lof, CASE WHEN lof > c THEN -1 ELSE 1 END AS anomaly FROM lof, cut
"""


LOCAL_OUTLIER_SCORES_SQL = _lof_sql()
OUTLIER_COUNTS_SQL = f"SELECT anomaly, count(*) AS n FROM ({LOCAL_OUTLIER_SCORES_SQL}) GROUP BY anomaly"


REGISTRY_COVERAGE_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24) + f"""
, lab AS ({labels_sql()}),
  rep AS (SELECT DISTINCT station FROM readings)
SELECT s.network, count(*) AS registered, count(rep.station) AS reporting, count(lab.cluster_id) AS eligible,
       {", ".join(f"count(*) FILTER (WHERE lab.cluster_id = {i}) AS cluster_{i}" for i in range(4))}
FROM stations s LEFT JOIN rep USING (station) LEFT JOIN lab USING (station)
GROUP BY s.network
"""


LABEL_INCOMPLETE_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24) + f"""
, slots AS (
  SELECT station, m.measure * 12 + month AS slot, CASE WHEN m.measure = 0 THEN temperature ELSE humidity END AS x
  FROM (SELECT station, month(ts) AS month, avg(temperature) AS temperature, avg(humidity) AS humidity FROM readings
        WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY ALL), (VALUES (0), (1)) m(measure)),
  means AS (
  SELECT station, g.i - 1 AS cid, avg(abs(x - fit.cents[g.i][slot])) AS distance
  FROM slots, fit, range(1, len(fit.cents) + 1) g(i) WHERE isfinite(x) GROUP BY ALL)
SELECT s.station, CAST(s.n AS INTEGER) AS slots, CAST(arg_min(m.cid, (m.distance, m.cid)) AS INTEGER) AS cluster_id, min(m.distance) AS distance
FROM (SELECT station, count(*) FILTER (WHERE isfinite(x)) AS n FROM slots GROUP BY station) s LEFT JOIN means m USING (station)
WHERE s.n < 24 GROUP BY s.station, s.n
"""

_SPLIT = "TIMESTAMP '2020-01-01 00:00:00'"
CLIMATE_ZONE_SHIFTS_SQL = fit_sql(
    seasonal_vectors_sql("mean", f"(SELECT * FROM readings WHERE ts < {_SPLIT})"), seeds_sql("seasonal_preset"), 24) + f"""
, late AS ({seasonal_vectors_sql("mean", f"(SELECT * FROM readings WHERE ts >= {_SPLIT})")}),
  early_labels AS ({labels_sql()}),
  late_labels AS ({labels_sql().replace("FROM v,", "FROM late v,")})
SELECT e.station, e.cluster_id AS early_cluster, l.cluster_id AS late_cluster, {_dist("l1", "v.f", "late.f")} AS shift
FROM early_labels e JOIN late_labels l USING (station) JOIN v USING (station) JOIN late USING (station)
"""


_NAME_KEY = "lower(trim(nfc_normalize(station)))"
_CORRECTED_SQL = f"""
SELECT station, ts, unnest(arg_max(struct_pack(temperature, humidity), struct_pack(a := ingested_at, b := batch_id,
         c := temperature IS NOT NULL, d := coalesce(temperature, 0), e := humidity IS NOT NULL, f := coalesce(humidity, 0))))
FROM (SELECT coalesce(s.station, k.station) AS station, r.ts, r.temperature, r.humidity, r.ingested_at, r.batch_id
      FROM (SELECT *, {_NAME_KEY} AS key FROM readings) r LEFT JOIN stations s ON s.station = r.station
      LEFT JOIN (SELECT {_NAME_KEY} AS key, min(station) AS station FROM stations GROUP BY key HAVING count(*) = 1) k ON k.key = r.key)
WHERE station IS NOT NULL GROUP BY station, ts
"""
STATION_CATALOGUE_SQL = fit_sql(seasonal_vectors_sql("mean", f"({_CORRECTED_SQL})"), seeds_sql("seasonal_preset"), 24) + f"""
, lab AS ({labels_sql()}),
  used AS (SELECT station, count(*) AS readings, count(DISTINCT month(ts)) AS months FROM ({_CORRECTED_SQL})
           WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY station)
SELECT s.station, s.network, coalesce(used.readings, 0) AS readings, CAST(coalesce(used.months, 0) AS INTEGER) AS months, lab.cluster_id
FROM stations s LEFT JOIN used USING (station) LEFT JOIN lab USING (station)
"""

SIMILAR_STATIONS_SQL = f"""
WITH v AS ({seasonal_vectors_sql("mean")}),
     d AS (SELECT a.station, b.station AS similar_station, {_dist("l1", "a.f", "b.f")} AS distance FROM v a, v b WHERE a.station <> b.station)
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY distance, similar_station) AS INTEGER) AS rank, similar_station, distance
FROM d QUALIFY rank <= 10
"""

CLIMATE_TRENDS_SQL = fit_sql(seasonal_vectors_sql("mean"), seeds_sql("seasonal_preset"), 24) + f"""
, lab AS ({labels_sql()}),
  complete AS (SELECT station, year(ts) AS y, month(ts) AS m, temperature AS t, humidity AS h FROM readings
               WHERE temperature IS NOT NULL AND humidity IS NOT NULL),
  normals AS (SELECT station, m, avg(t) AS t, avg(h) AS h FROM complete GROUP BY station, m),
  levels AS (SELECT cluster_id, avg(t) AS t, avg(h) AS h FROM normals JOIN lab USING (station) GROUP BY cluster_id),
  months AS (SELECT station, y, m, avg(t) AS t, avg(h) AS h FROM complete GROUP BY station, y, m),
  years AS (SELECT station, y, avg(a.t - n.t) AS t, avg(a.h - n.h) AS h FROM months a JOIN normals n USING (station, m) GROUP BY station, y)
SELECT cluster_id, CAST(y AS INTEGER) AS year, count(*) AS stations, any_value(l.t) + avg(years.t) AS temperature, any_value(l.h) + avg(years.h) AS humidity
FROM years JOIN lab USING (station) JOIN levels l USING (cluster_id) GROUP BY cluster_id, y
"""
