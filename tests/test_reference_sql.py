import pytest

from station_profiles.plans import incremental, quality, steps
from tests.helpers import duck_rows, spark_rows

CASES = [
    (quality.station_coverage, quality.STATION_COVERAGE_SQL, ["readings"]),
    (quality.profile_holes, quality.PROFILE_HOLES_SQL, ["readings"]),
    (quality.duplicate_readings_report, quality.DUPLICATE_READINGS_SQL, ["readings"]),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_SQL, ["readings"]),
    (quality.unregistered_station_names, quality.UNREGISTERED_NAMES_SQL, ["readings", "stations"]),
    (quality.duplicate_files, quality.DUPLICATE_FILES_SQL, ["reading_lines"]),
    (quality.station_drift_report, quality.STATION_DRIFT_SQL, ["readings"]),
    (steps.assign_preset_clusters_l1, steps.ASSIGN_PRESET_L1_SQL, ["readings", "centroid_seeds"]),
    (steps.assign_preset_clusters_l2, steps.ASSIGN_PRESET_L2_SQL, ["readings", "centroid_seeds"]),
    (steps.label_with_checkpoint_centroids, steps.LABEL_WITH_CHECKPOINT_SQL, ["readings", "centroid_seeds"]),
    (steps.cluster_members_preset_assignment, steps.CLUSTER_MEMBERS_PRESET_SQL, ["readings", "centroid_seeds"]),
    (steps.update_centroids_once, steps.UPDATE_CENTROIDS_ONCE_SQL, ["readings", "centroid_seeds"]),
    (steps.centroid_shift_once, steps.CENTROID_SHIFT_ONCE_SQL, ["readings", "centroid_seeds"]),
    (incremental.merge_readings_latest, incremental.MERGE_LATEST_SQL, ["readings"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, tables, folder):
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    assert spark_rows(df) == duck_rows(sql, d, tables, df.columns)
