"""Text-parsing jobs against their reference SQL."""

import pytest

from station_profiles.plans import incremental, parsing_sql, quality, saved_text
from tests.helpers import duck_rows, spark_rows

CASES = [
    (incremental.ingest_reading_lines, parsing_sql.INGEST_READING_LINES_SQL, ["reading_lines"]),
    (quality.line_quality_report, parsing_sql.LINE_QUALITY_REPORT_SQL, ["reading_lines"]),
    (incremental.ingest_dayfirst_lines, parsing_sql.INGEST_DAYFIRST_LINES_SQL, ["reading_lines"]),
    (saved_text.read_seasonal_profile_lines, parsing_sql.READ_SEASONAL_PROFILE_LINES_SQL, ["profile_lines"]),
    (saved_text.read_annual_profile_lines, parsing_sql.READ_ANNUAL_PROFILE_LINES_SQL, ["profile_lines"]),
    (saved_text.read_monthly_stat_lines, parsing_sql.READ_MONTHLY_STAT_LINES_SQL, ["profile_lines"]),
    (saved_text.read_yearly_stat_lines, parsing_sql.READ_YEARLY_STAT_LINES_SQL, ["profile_lines"]),
    (saved_text.seasonal_profiles_from_saved_monthly, parsing_sql.SEASONAL_PROFILES_FROM_SAVED_MONTHLY_SQL, ["profile_lines"]),
    (saved_text.annual_profiles_from_saved_yearly, parsing_sql.ANNUAL_PROFILES_FROM_SAVED_YEARLY_SQL, ["profile_lines"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_matches_reference_sql(spark, data_root, job, sql, tables, folder):
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    assert spark_rows(df) == duck_rows(sql, d, tables, df.columns)


def _more_cases():
    from station_profiles.plans import explore, kmeans_sql, seasonal, annual, statistics

    return [
        (explore.exclude_listed_stations, parsing_sql.EXCLUDE_LISTED_STATIONS_SQL, ["profile_lines", "excluded_stations"]),
        (quality.profiles_saved_vs_computed, parsing_sql.PROFILES_SAVED_VS_COMPUTED_SQL, ["profile_lines", "readings"]),
        (statistics.feature_problems, statistics.FEATURE_PROBLEMS_SQL, ["readings"]),
        (seasonal.seasonal_clusters_from_raw_lines, kmeans_sql.SEASONAL_CLUSTERS_FROM_RAW_LINES_SQL, ["reading_lines", "centroid_seeds"]),
        (annual.annual_clusters_from_raw_lines, kmeans_sql.ANNUAL_CLUSTERS_FROM_RAW_LINES_SQL, ["reading_lines", "centroid_seeds"]),
        (seasonal.compare_mean_median_clusters, kmeans_sql.COMPARE_MEAN_MEDIAN_CLUSTERS_SQL, ["readings", "centroid_seeds"]),
        (explore.local_outlier_scores, kmeans_sql.LOCAL_OUTLIER_SCORES_SQL, ["readings"]),
        (explore.outlier_counts, kmeans_sql.OUTLIER_COUNTS_SQL, ["readings"]),
    ]


MORE = _more_cases()


@pytest.mark.parametrize("job,sql,tables", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_jobs_match_reference_sql(spark, data_root, job, sql, tables, folder):
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    assert spark_rows(df) == duck_rows(sql, d, tables, df.columns)
