"""The file archive job against plain Python, and stopped and continued runs."""

import collections
import datetime
import os
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from station_profiles.operators import kmeans as km
from station_profiles.plans import archive_job
from station_profiles.plans.common import seasonal_vectors
from station_profiles.plans.seasonal import preset
from station_profiles.sources import reading_lines, tables
from station_profiles.sources.stages import SavedStages
from tests.test_jobs import members, numpy_fit

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?([eE][+-]?\d+)?|NaN|Infinity)\s*")
STAGES = ["settings", "repeated", "readings", "quarantine", "monthly_stats", "profiles", "assignments", "members"]


def month_of(text):
    for layout, shape in (("%Y-%m-%d %H:%M", r"\d{4}-\d\d-\d\d \d\d:\d\d"), ("%d/%m/%Y %H:%M", r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d")):
        if re.fullmatch(shape, text):
            try:
                return datetime.datetime.strptime(text, layout).month
            except ValueError:
                return None


def expected(folder, start):
    """Clusters of the archive's stations by plain Python and NumPy."""
    files = collections.defaultdict(set)
    for batch, no, line in duckdb.sql(f"SELECT batch_id, line_no, line FROM read_parquet('{folder}/archive_lines.parquet')").fetchall():
        files[batch].add((no, line))
    months = collections.defaultdict(list)
    for lines in {frozenset(f) for f in files.values()}:
        for _, line in lines:
            fields = line.split(",")
            if len(fields) >= 4 and NUMBER.fullmatch(fields[2]) and NUMBER.fullmatch(fields[3]) and month_of(fields[1]):
                months[fields[0], month_of(fields[1])].append((float(fields[2]), float(fields[3])))
    vectors = {}
    for name in sorted({n for n, _ in months}, key=lambda n: n.encode()):
        means = [np.mean(months[name, m], axis=0) if (name, m) in months else [np.nan] * 2 for m in range(1, 13)]
        vector = np.array(means).T.reshape(-1)
        if np.isfinite(vector).all():
            vectors[name] = vector
    _, labels, _ = numpy_fit(np.array(list(vectors.values())), start)
    return members(list(vectors), labels)


def clusters(df):
    return {r.cluster_id: r.stations for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert clusters(archive_job.cluster_file_archive(spark, d)) == expected(d, preset(spark, d, "seasonal_preset"))


def test_continues_after_a_stop_at_any_stage(spark, sf001, scratch, monkeypatch):
    lines, start = tables.archive_lines(spark, sf001), preset(spark, sf001, "seasonal_preset")
    whole = clusters(archive_job.cluster_files(spark, lines, f"{scratch}/whole", start))
    save, built = SavedStages.save, []

    def stop_after(last):
        def saving(self, stage, build):
            made = save(self, stage, lambda: built.append(stage) or build())
            if stage == last:
                raise InterruptedError(stage)
            return made
        return saving

    for stage in STAGES:
        monkeypatch.setattr(SavedStages, "save", stop_after(stage))
        with pytest.raises(InterruptedError):
            archive_job.cluster_files(spark, lines, f"{scratch}/stopped", start)
    monkeypatch.setattr(SavedStages, "save", stop_after(None))
    assert clusters(archive_job.cluster_files(spark, lines, f"{scratch}/stopped", start)) == whole
    assert built == STAGES  # every stage was built once
    with pytest.raises(ValueError):
        archive_job.cluster_files(spark, lines, f"{scratch}/stopped", start, method="median")


def test_fit_goes_on_from_its_last_saved_centroids(spark, sf001, scratch, monkeypatch):
    start, vectors = preset(spark, sf001, "seasonal_preset"), seasonal_vectors(spark, sf001).persist()
    whole = archive_job.continue_fit(vectors, start, f"{scratch}/whole")
    last, _ = archive_job.saved_centroids(spark, f"{scratch}/whole", 4)
    write = km.write_centroid_iteration

    def failing(at):
        def writing(spark, folder, iteration, *rest):
            if iteration >= at:
                raise InterruptedError(iteration)
            write(spark, folder, iteration, *rest)
        return writing

    for at in (1, 3, last):
        monkeypatch.setattr(km, "write_centroid_iteration", failing(at))
        with pytest.raises(InterruptedError):
            archive_job.continue_fit(vectors, start, f"{scratch}/stopped")
        assert archive_job.saved_centroids(spark, f"{scratch}/stopped", 4)[0] == at - 1
    monkeypatch.setattr(km, "write_centroid_iteration", write)
    for _ in range(2):  # once to finish, once more from the finished fit
        assert np.allclose(archive_job.continue_fit(vectors, start, f"{scratch}/stopped"), whole)


def test_reads_a_folder_of_text_files(spark, tmp_path, scratch):
    # Invented files: one in each time format, one delivered twice, one malformed line.
    rows = [(s, m, 10.0 * s + m, 50.0 + s) for s in range(4) for m in range(1, 13)]
    iso = [f"S{s},2020-{m:02}-03 04:05,{t},{h}" for s, m, t, h in rows] + ["S0,2020-02-30 00:00,1,1"]
    first = [f"S{s},3/{m}/2021 4:05,{t + 2},{h}" for s, m, t, h in rows]
    for name, lines in (("a.csv", iso), ("b.csv", first), ("c.csv", first)):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    read = reading_lines.read_line_files(spark, str(tmp_path)).where(F.col("file").endswith("a.csv")).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in read] == list(enumerate(iso, 1))
    start = [[10.0 * s + m for m in range(1, 13)] + [50.0 + s] * 12 for s in range(4)]
    assert clusters(archive_job.cluster_files(spark, str(tmp_path), scratch, start)) == {s: [f"S{s}"] for s in range(4)}
    monthly = spark.read.parquet(f"{scratch}/monthly_stats/*").where("station = 'S1' and month = 2").collect()
    assert [(r.temperature, r.humidity) for r in monthly] == [(13.0, 51.0)]
    bad = spark.read.parquet(f"{scratch}/quarantine/*").collect()
    assert [(r.line, r.reason) for r in bad] == [("S0,2020-02-30 00:00,1,1", "bad_time")]


def test_numbers_lines_of_files_read_in_blocks(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(5000)]
    os.makedirs(tmp_path / "big")
    (tmp_path / "big" / "a.csv").write_text("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        read = reading_lines.read_line_files(spark, str(tmp_path / "big"))
        assert read.rdd.getNumPartitions() > 3
        assert [r.line for r in read.orderBy("line_no").collect()] == lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
