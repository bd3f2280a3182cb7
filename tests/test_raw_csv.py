"""Raw extract CSV files: both header layouts, landing order from the storage
listing, and the round trip through raw range files."""

from __future__ import annotations

import os

import pytest

from barforge.operators import clean, grid
from barforge.plans import jobs
from barforge.sources import raw_csv
from helpers import assert_same_rows, data_dir, duck_rows, spark_rows

SEGMENT_A = """timestamp,open,high,low,close,volume
2021-01-08 23:56:00+00:00,1.10,1.12,1.09,1.11,10
2021-01-08 23:58:00+00:00,1.11,1.14,1.10,1.13,20
"""
SEGMENT_B = """UTC,Open,High,Low,Close,Volume
2021-01-11 00:01:00+00:00,1.21,1.23,1.20,1.22,50
2021-01-08 23:58:00+00:00,0.5,0.5,0.5,0.5,99
2021-01-10 23:58:00+00:00,1.20,1.22,1.19,1.21,40
"""


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))
    return path


def test_both_layouts_and_landing_order(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Segment a lands after segment b, so its bar wins the duplicate minute.
    _write(folder, "EURUSD_1m_raw_2021-01-08_2021-01-09.csv", SEGMENT_A, 1_700_000_100)
    _write(folder, "EURUSD_1m_raw_2021-01-10_2021-01-11.csv", SEGMENT_B, 1_700_000_000)
    headers = raw_csv.raw_headers(spark, folder).collect()
    assert len(headers) == 2 and all(r["accepted"] for r in headers)
    lines = raw_csv.read_raw_csv(spark, folder, "feed000", "EURUSD")
    log = raw_csv.landing_log(spark, folder, "feed000", "EURUSD", "bid")
    assert {r["segment"] for r in log.collect()} == {"2021-01-08_2021-01-09", "2021-01-10_2021-01-11"}
    got = grid.build_dataset(clean.keyed_clean_bars(lines, log)).orderBy("timestamp").collect()
    assert [(r["timestamp"], r["close"], r["volume"], r["missing_bar"]) for r in got] == [
        ("2021-01-08T23:56:00Z", 1.11, 10.0, False), ("2021-01-08T23:57:00Z", 1.11, 10.0, True),
        ("2021-01-08T23:58:00Z", 1.13, 20.0, False), ("2021-01-08T23:59:00Z", 1.13, 20.0, True),
        ("2021-01-11T00:00:00Z", 1.21, 40.0, True), ("2021-01-11T00:01:00Z", 1.22, 50.0, False),
    ]
    profile = {os.path.basename(r["path"]): (r["rows"], r["columns"]) for r in raw_csv.segment_profile(spark, folder).collect()}
    assert sorted(profile.values()) == [(2, 6), (3, 6)]


def test_values_follow_the_header_names(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    _write(folder, "x.csv", "timestamp,close,open,high,low,volume\n2021-01-04 00:00:00,4,1,2,3,5\n", 1_700_000_000)
    row = raw_csv.read_raw_csv(spark, folder, "feed000", "EURUSD").first()
    assert (row["open"], row["high"], row["low"], row["close"], row["volume"]) == (1.0, 2.0, 3.0, 4.0, 5.0)


def test_unknown_header_is_flagged(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    _write(folder, "x.csv", "Timestamp,Close,Open,High,Low,Volume\n2021-01-04 00:00:00,1,1,1,1,1\n", 1_700_000_000)
    assert [r["accepted"] for r in raw_csv.raw_headers(spark, folder).collect()] == [False]


def test_rebuild_from_raw_segments_equals_build_over_ranges(spark):
    folder = data_dir("sf0.01")
    got = jobs.rebuild_from_raw_segments(spark, folder)
    want = duck_rows(folder, jobs.REBUILD_FROM_RAW_SEGMENTS_SQL)
    assert_same_rows(spark_rows(got), want)


def _tree(root, side, segment, name, text):
    folder = os.path.join(root, "source=007", f"side={side}", "pair=EURUSD", f"segment={segment}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_merge_keeps_text_and_finds_values_by_name(spark, scratch):
    _tree(scratch, "bid", "a", "1.csv", 'timestamp,open,high,low,close,volume\n 2021-01-04 ,1,2,3,4,5\n"a, ""b""\r\n c",NaN,,3,4,5\n')
    _tree(scratch, "bid", "a", "2.csv", "UTC,Open,High,Low,Close,Volume\ntimestamp,1,2,3,4,5\ntimestamp,1,2,3,4,5\n")
    _tree(scratch, "ask", "b", "1.csv", 'Volume,Close,Low,High,Open,UTC\n5,4,3,2,1,""\n')
    _tree(scratch, "ask", "b", "2.csv", "close,timestamp,volume,low,high,open\n4,x,5,3,2,0.1\n")
    _tree(scratch, "ask", "b", "3.csv", "UTC,Open,High,Low,Close,Volume\n")
    got = sorted((tuple(r) for r in raw_csv.merge_raw_files(spark, scratch).collect()), key=str)
    assert got == sorted([
        ("007", "EURUSD", "bid", "a", " 2021-01-04 ", 1.0, 2.0, 3.0, 4.0, 5.0),
        ("007", "EURUSD", "bid", "a", 'a, "b"\r\n c', None, None, 3.0, 4.0, 5.0),
        *[("007", "EURUSD", "bid", "a", "timestamp", 1.0, 2.0, 3.0, 4.0, 5.0)] * 2,
        ("007", "EURUSD", "ask", "b", None, 1.0, 2.0, 3.0, 4.0, 5.0),
        ("007", "EURUSD", "ask", "b", "x", 0.1, 2.0, 3.0, 4.0, 5.0),
    ], key=str)


def test_merge_rejects_a_file_that_lacks_a_column(spark, scratch):
    _tree(scratch, "bid", "a", "1.csv", "timestamp,open,high,low,close,volume\nx,1,2,3,4,5\n")
    _tree(scratch, "bid", "a", "short.csv", "timestamp,open,high,low,close\nx,1,2,3,4\n")
    with pytest.raises(ValueError, match="short.csv"):
        raw_csv.merge_raw_files(spark, scratch)


def test_merge_of_no_files_is_empty(spark, scratch):
    assert raw_csv.merge_raw_files(spark, scratch).collect() == []
