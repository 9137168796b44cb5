"""Whole Manhattan k-means jobs against their unrolled reference SQL."""

import pytest

from station_profiles.plans import annual, explore, kmeans_sql, saved_text, seasonal, zones
from tests.helpers import duck_rows, spark_rows

TABLES = ["readings", "centroid_seeds", "excluded_stations", "stations"]
CASES = [
    (seasonal.seasonal_clusters_mean, kmeans_sql.SEASONAL_CLUSTERS_MEAN_SQL),
    (seasonal.seasonal_clusters_median, kmeans_sql.SEASONAL_CLUSTERS_MEDIAN_SQL),
    (seasonal.seasonal_clusters_min, kmeans_sql.SEASONAL_CLUSTERS_MIN_SQL),
    (seasonal.seasonal_clusters_max, kmeans_sql.SEASONAL_CLUSTERS_MAX_SQL),
    (annual.annual_clusters_preset, kmeans_sql.ANNUAL_CLUSTERS_PRESET_SQL),
    (seasonal.seasonal_clusters_excluding_listed, kmeans_sql.SEASONAL_CLUSTERS_EXCLUDING_LISTED_SQL),
    (seasonal.resume_seasonal_fit, kmeans_sql.RESUME_SEASONAL_FIT_SQL),
    (seasonal.manhattan_kmeans_history, kmeans_sql.MANHATTAN_KMEANS_HISTORY_SQL),
    (explore.euclidean_kmeans_preset_seeds, kmeans_sql.EUCLIDEAN_KMEANS_PRESET_SEEDS_SQL),
    (seasonal.cluster_summary, kmeans_sql.CLUSTER_SUMMARY_SQL),
    (seasonal.cluster_view_month, kmeans_sql.CLUSTER_VIEW_MONTH_SQL),
    (annual.cluster_view_annual, kmeans_sql.CLUSTER_VIEW_ANNUAL_SQL),
    (saved_text.write_cluster_members_text, kmeans_sql.WRITE_CLUSTER_MEMBERS_TEXT_SQL),
    (seasonal.registry_coverage, kmeans_sql.REGISTRY_COVERAGE_SQL),
    (explore.similar_stations, kmeans_sql.SIMILAR_STATIONS_SQL),
    (zones.cluster_climate_trends, kmeans_sql.CLIMATE_TRENDS_SQL),
    (zones.label_incomplete_stations, kmeans_sql.LABEL_INCOMPLETE_SQL),
    (zones.climate_zone_shifts, kmeans_sql.CLIMATE_ZONE_SHIFTS_SQL),
    (zones.station_climate_catalogue, kmeans_sql.STATION_CATALOGUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_unrolled_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    assert spark_rows(df) == duck_rows(sql, d, TABLES, df.columns)
