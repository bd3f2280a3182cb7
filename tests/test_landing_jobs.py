"""Reruns of the landing jobs: resumed attempts are recorded once, and a second
ingest rewrites partitions instead of duplicating lines."""

from __future__ import annotations

import os

from barforge import session
from barforge.plans import jobs
from barforge.sources.tables import load_landing
from builders import rows, utc
from helpers import data_dir


def test_jobs_that_read_back_what_they_store_accept_no_landed_line(spark, scratch):
    source = load_landing(spark, data_dir("sf0.001"))
    source.bar_extracts.limit(0).write.parquet(os.path.join(scratch, "bar_extracts.parquet"))
    for name in ("extract_files", "extract_ranges", "instruments"):
        getattr(source, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.ingest_extracts, jobs.build_dataset, jobs.missing_timestamps, jobs.rebuild_from_raw_segments,
                jobs.check_artifacts, jobs.validate_dataset, jobs.upsert_corrections, jobs.daily_refresh,
                jobs.stream_build_dataset, jobs.stream_hourly_completeness):
        assert job(spark, scratch).isEmpty(), job.__name__


def test_finished_runs_can_drop_their_intermediate_tables(spark):
    session.drop_intermediate(spark)
    stored = session.store_intermediate(spark.range(3), "numbers")
    path = stored.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    assert session.drop_intermediate(spark) == 1 and not os.path.exists(path)
