"""Streaming builds: several micro-batches and a restart end where the batch build does."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from barforge.operators import clean, grid
from barforge.plans import jobs
from barforge.sources.tables import load_landing
from barforge.streaming import build as streaming
from helpers import assert_same_rows, data_dir, duck_rows, spark_rows

COLS = ["source", "pair", "side", "timestamp", "open", "high", "low", "close", "volume", "missing_bar"]


def _stage(folder: str, parts: int, scratch: str) -> list[str]:
    """Split the landed lines into ``parts`` files by file id (arrival batches)."""
    table = pq.read_table(os.path.join(folder, "bar_extracts.parquet"))
    ids = table.column("file_id").to_pylist()
    out = []
    for i in range(parts):
        mask = [fid % parts == i for fid in ids]
        path = os.path.join(scratch, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        out.append(path)
    return out


def test_stream_build_with_restart_equals_batch_build(spark, scratch):
    folder = data_dir("sf0.01")
    land = load_landing(spark, folder)
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    staged = _stage(folder, 4, scratch)
    root = os.path.join(scratch, "stream")
    for path in staged[:2]:
        os.link(path, os.path.join(arrivals, os.path.basename(path)))
    lines = streaming.line_stream(spark, arrivals, files_per_batch=1)
    streaming.stream_build_dataset(spark, lines, land.extract_files, root)
    for path in staged[2:]:
        os.link(path, os.path.join(arrivals, os.path.basename(path)))
    lines = streaming.line_stream(spark, arrivals, files_per_batch=1)
    got = streaming.stream_build_dataset(spark, lines, land.extract_files, root)
    want = grid.build_dataset(clean.keyed_clean_bars(land.bar_extracts, land.extract_files))
    assert_same_rows(spark_rows(got.select(*COLS)), spark_rows(want.select(*COLS)))
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).select("file_id", "line_no").distinct()
    assert quarantined.count() == 22


def test_stream_reads_a_table_in_one_file_or_in_parts(spark, scratch):
    folder = data_dir("sf0.001")
    parts = os.path.join(scratch, "bar_extracts.parquet")
    os.makedirs(parts)
    _stage(folder, 3, parts)
    counts = []
    for i, place in enumerate((folder, scratch)):
        lines = streaming.line_stream(spark, place, pattern=jobs.LINE_TABLE)
        query = lines.writeStream.format("memory").queryName(f"lines_{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"lines_{i}").count())
    assert counts[0] == counts[1] == load_landing(spark, folder).bar_extracts.count()


def test_stream_hourly_completeness_matches_statement(spark, scratch):
    folder = data_dir("sf0.01")
    land = load_landing(spark, folder)
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    for path in _stage(folder, 3, scratch):
        os.link(path, os.path.join(arrivals, os.path.basename(path)))
    lines = streaming.line_stream(spark, arrivals, files_per_batch=1)
    got = streaming.stream_hourly_completeness(spark, lines, land.extract_files, os.path.join(scratch, "hourly"))
    want = duck_rows(folder, streaming.STREAM_HOURLY_COMPLETENESS_SQL)
    assert_same_rows(spark_rows(got.select("source", "pair", "side", "hour", "bars_on_time", "bars_final")), want)
