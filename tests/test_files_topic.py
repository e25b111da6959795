"""Ride file and topic jobs against their reference SQL."""

import gzip

import pytest

from ridestream.plans import files as PF
from ridestream.plans import topic as PT
from ridestream.session import prepare
from ridestream.sources.ride_files import classify_ride_lines, read_ride_file_lines
from ridestream.sources.tables import read_table
from tests.oracle import assert_same_rows

JOBS = [
    (PF, "ride_file_scan", PF.RIDE_FILE_SCAN_SQL),
    (PF, "ride_file_rejects", PF.RIDE_FILE_REJECTS_SQL),
    (PF, "ride_file_quality", PF.RIDE_FILE_QUALITY_SQL),
    (PF, "ride_cleansing", PF.RIDE_CLEANSING_SQL),
    (PF, "ride_cleansing_table", PF.RIDE_CLEANSING_TABLE_SQL),
    (PT, "ride_topic_ingest", PT.RIDE_TOPIC_INGEST_SQL),
    (PT, "ride_topic_rejects", PT.RIDE_TOPIC_REJECTS_SQL),
    (PT, "ride_topic_dedup", PT.RIDE_TOPIC_DEDUP_SQL),
]


@pytest.mark.parametrize("mod,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, medium, mod, name, sql):
    assert_same_rows(getattr(mod, name)(spark, medium), sql, medium)


def test_file_lines_accounted_once(spark, medium):
    from pyspark.sql import functions as F
    q = PF.ride_file_quality(spark, medium).agg(*[F.sum(c).alias(c) for c in ("lines", "skipped", "valid", "invalid", "kept")]).first()
    assert q.lines == q.skipped + q.valid + q.invalid and q.kept <= q.valid
    assert q.valid == PF.ride_file_scan(spark, medium).count()
    assert q.invalid == PF.ride_file_rejects(spark, medium).count()


def test_topic_messages_accounted_once(spark, medium):
    total = spark.read.parquet(f"{medium}/ride_messages.parquet").count()
    assert PT.ride_topic_ingest(spark, medium).count() + PT.ride_topic_rejects(spark, medium).count() == total


def test_each_line_is_parsed_once(spark, medium):
    """No filter on parsed values may reach below the parser, where it would repeat it."""
    plan = PF.cleanse(classify_ride_lines(read_table(spark, medium, "ride_files")))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    numbered = max(i for i, line in enumerate(lines) if "monotonically_increasing_id" in line)
    assert any("Filter" in line for line in lines[:numbered]) and not any("Filter" in line for line in lines[numbered:])


def test_cleansing_of_gzip_files(spark, tmp_path):
    """Made-up lines: one ride in the box, one outside, a broken one and a header; a rerun replaces the tables."""
    ride = "7,true,2025-06-02T08:00:00Z,,%s,40.75,-73.98,40.76,1"
    landed = tmp_path / "landed"
    landed.mkdir()
    with gzip.open(landed / "rides.csv.gz", "wt") as fh:
        fh.write("\n".join(["ride_id,is_start", ride % "-73.99", ride % "-70.0", "7,maybe"]))
    for _ in range(2):
        kept = PF.publish_cleansed(read_ride_file_lines(prepare(spark), str(landed)), str(tmp_path / "out"))
        assert [(r.path, r.line_no, r.ride_id) for r in kept.collect()] == [("rides.csv.gz", 2, 7)]
        rejects = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
        assert [(r.line_no, r.value, r.reason) for r in rejects] == [(4, "7,maybe", "field_count")]
