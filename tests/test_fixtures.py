"""Hand-worked cases: weekend edge, duplicates, disorder, partial rows, NaN,
off-grid bars, time-text forms, per-series grids, empty input and the
published five-year calendar span."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barforge.operators import clean, grid, ingest, quality, segments
from builders import landing, line, rows, utc


def bars_of(land):
    return clean.keyed_clean_bars(land.bar_extracts, land.extract_files)


def delivered(df):
    return [
        (r["timestamp"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["missing_bar"])
        for r in df.orderBy("timestamp").collect()
    ]


@pytest.fixture()
def weekend_edge(spark):
    # 2021-01-08 is a Friday. File 2 lands later than file 1, so it wins the duplicate.
    lines = [
        line(2, 1, "2021-01-08 23:56:00+00:00", 1.10, 1.12, 1.09, 1.11, 10),
        line(2, 2, "2021-01-08 23:58:00+00:00", 1.11, 1.14, 1.10, 1.13, 20),
        line(1, 1, "2021-01-11 00:01:00+00:00", 1.21, 1.23, 1.20, 1.22, 50),
        line(1, 2, "2021-01-08 23:58:00+00:00", 0.5, 0.5, 0.5, 0.5, 99),
        line(1, 3, "2021-01-10 23:58:00+00:00", 1.20, 1.22, 1.19, 1.21, 40),
    ]
    return bars_of(landing(spark, lines))


def test_weekend_edge_dataset(weekend_edge):
    got = delivered(grid.build_dataset(weekend_edge))
    assert got == [
        ("2021-01-08T23:56:00Z", 1.10, 1.12, 1.09, 1.11, 10.0, False),
        ("2021-01-08T23:57:00Z", 1.10, 1.12, 1.09, 1.11, 10.0, True),
        ("2021-01-08T23:58:00Z", 1.11, 1.14, 1.10, 1.13, 20.0, False),
        ("2021-01-08T23:59:00Z", 1.11, 1.14, 1.10, 1.13, 20.0, True),
        ("2021-01-11T00:00:00Z", 1.20, 1.22, 1.19, 1.21, 40.0, True),
        ("2021-01-11T00:01:00Z", 1.21, 1.23, 1.20, 1.22, 50.0, False),
    ]


def test_weekend_edge_counts(weekend_edge):
    gs = quality.gap_summary(weekend_edge).collect()[0]
    assert (gs["expected"], gs["actual"], gs["filled"]) == (2886, 4, 2882)
    comp = quality.dataset_composition(weekend_edge).collect()[0]
    assert (comp["total_rows"], comp["real_rows"], comp["filled_rows"]) == (6, 3, 3)
    assert quality.missing_timestamps(weekend_edge).count() == 2882
    meta = quality.dataset_metadata(weekend_edge).collect()[0]
    assert (meta["from"], meta["to"]) == ("2021-01-08T23:56:00Z", "2021-01-11T00:01:00Z")


def test_weekend_edge_fill_variants(weekend_edge):
    none = delivered(grid.build_dataset(weekend_edge, fill="none"))
    assert [r[1:6] for r in none if r[6]] == [(None,) * 5] * 3
    assert sum(v is None for r in none for v in r[1:6]) == 15
    flat = delivered(grid.build_dataset(weekend_edge, fill="prior_close"))
    assert [r[1:6] for r in flat if r[6]] == [
        (1.11, 1.11, 1.11, 1.11, 0.0), (1.13, 1.13, 1.13, 1.13, 0.0), (1.21, 1.21, 1.21, 1.21, 0.0)
    ]


def test_partial_rows_nan_and_off_grid(spark):
    nan = float("nan")
    lines = [
        line(1, 1, "2021-01-04 00:00:00+00:00", 1.0, 1.5, 0.5, None, 10),
        line(1, 2, "2021-01-04 00:01:00+00:00", None, 2.5, 1.5, 2.2, 20),
        line(1, 3, "2021-01-04 00:02:00+00:00", 3.0, 3.5, 2.5, nan, 30),
        line(1, 4, "2021-01-04 00:03:30+00:00", 9.0, 9.0, 9.0, 9.0, 99),
        line(1, 5, "2021-01-04 00:04:00+00:00", 5.0, 5.5, 4.5, 5.2, 50),
    ]
    bars = bars_of(landing(spark, lines))
    got = delivered(grid.build_dataset(bars))
    assert got == [
        ("2021-01-04T00:00:00Z", 1.0, 1.5, 0.5, None, 10.0, False),
        ("2021-01-04T00:01:00Z", 1.0, 2.5, 1.5, 2.2, 20.0, True),
        ("2021-01-04T00:02:00Z", 3.0, 3.5, 2.5, 2.2, 30.0, False),
        ("2021-01-04T00:03:00Z", 3.0, 3.5, 2.5, 2.2, 30.0, True),
        ("2021-01-04T00:04:00Z", 5.0, 5.5, 4.5, 5.2, 50.0, False),
    ]
    audit = quality.null_audit(bars).collect()[0]
    assert audit["total_nulls"] == 1 and audit["close_nulls"] == 1


PARSE_CASES = [
    ("2021-01-04 00:00:00+00:00", utc(2021, 1, 4, 0, 0)),
    ("2021-01-04T00:01:00Z", utc(2021, 1, 4, 0, 1)),
    ("2021-01-04 02:02:00+02:00", utc(2021, 1, 4, 0, 2)),
    ("2021-01-04 00:03:00", utc(2021, 1, 4, 0, 3)),
    ("04.01.2021 00:04:00.000", utc(2021, 1, 4, 0, 4)),
    ("04/01/2021 00:05", utc(2021, 1, 4, 0, 5)),
    ("03.01.2021 19:06:00.000 -05:00", utc(2021, 1, 4, 0, 6)),
    ("  2021-01-04T00:07:00Z\t", utc(2021, 1, 4, 0, 7)),
    ("04/01/2021 00:08:30", utc(2021, 1, 4, 0, 8, 30)),
]
BAD_TEXTS = ["junk", "31.02.2021 00:00:00", "12:30", "2021", "N/A", "#ERR", "2021-01-04t00:00:00z",
             "2021-01-04 24:00:00", "<html><body>error</body></html>"]


def test_parse_forms(spark):
    texts = [t for t, _ in PARSE_CASES] + BAD_TEXTS + ["", "   ", None]
    lines = [line(1, i + 1, t, 1.0) for i, t in enumerate(texts)]
    parsed = {r["line_no"]: (r["ts"], r["status"]) for r in ingest.parse_bar_times(landing(spark, lines).bar_extracts).collect()}
    for i, (_, want) in enumerate(PARSE_CASES):
        ts, status = parsed[i + 1]
        assert status == "ok" and ts.replace(tzinfo=None) == want.replace(tzinfo=None), texts[i]
    for j in range(len(PARSE_CASES), len(PARSE_CASES) + len(BAD_TEXTS)):
        assert parsed[j + 1] == (None, "bad"), texts[j]
    for j in range(len(PARSE_CASES) + len(BAD_TEXTS), len(texts)):
        assert parsed[j + 1] == (None, "empty")


def test_two_pairs_have_their_own_grids(spark):
    lines = [
        line(1, 1, "2021-01-04 00:00:00", 1.0, pair="AAABBB"),
        line(1, 2, "2021-01-04 00:02:00", 2.0, pair="AAABBB"),
        line(2, 1, "2021-01-04 00:01:30", 7.0, pair="CCCDDD"),
        line(2, 2, "2021-01-04 00:03:45", 8.0, pair="CCCDDD"),
    ]
    got = rows(grid.build_dataset(bars_of(landing(spark, lines))), "pair", "timestamp", "close", "missing_bar")
    assert got == [
        ("AAABBB", "2021-01-04T00:00:00Z", 1.0, False), ("AAABBB", "2021-01-04T00:01:00Z", 1.0, True),
        ("AAABBB", "2021-01-04T00:02:00Z", 2.0, False),
        ("CCCDDD", "2021-01-04T00:01:30Z", 7.0, False), ("CCCDDD", "2021-01-04T00:02:30Z", 7.0, True),
        ("CCCDDD", "2021-01-04T00:03:30Z", 7.0, True),
    ]


def test_empty_single_and_weekend_only(spark):
    empty = bars_of(landing(spark, []))
    assert grid.build_dataset(empty).count() == 0 and quality.gap_summary(empty).count() == 0
    single = bars_of(landing(spark, [line(1, 1, "2021-01-04 10:00:00", 1.0)]))
    assert delivered(grid.build_dataset(single)) == [("2021-01-04T10:00:00Z", 1.0, 1.0, 1.0, 1.0, 1.0, False)]
    weekend = bars_of(landing(spark, [line(1, 1, "2021-01-09 10:00:00", 1.0), line(1, 2, "2021-01-10 10:00:00", 2.0)]))
    assert grid.build_dataset(weekend).count() == 0
    assert quality.gap_summary(weekend).collect()[0]["expected"] == 1441


def test_published_calendar_span(spark):
    lines = [line(1, 1, "2020-11-22 22:00:00+00:00", 1.0), line(1, 2, "2025-11-21 21:59:00+00:00", 2.0)]
    bars = grid.materialise(bars_of(landing(spark, lines)))
    assert quality.gap_summary(bars).collect()[0]["expected"] == 2_628_000
    assert grid.aligned_bars(bars).count() == 2_628_000
    ds = grid.build_dataset(bars)
    edges = ds.agg(F.count("*").alias("n"), F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).collect()[0]
    assert (edges["n"], edges["a"], edges["b"]) == (1_879_080, "2020-11-23T00:00:00Z", "2025-11-21T21:59:00Z")


def test_year_segments_clip_first_and_last(spark):
    lines = [line(1, 1, "2020-11-22 00:00:00", 1.0), line(1, 2, "2025-11-22 23:59:00", 2.0)]
    segs = rows(segments.year_segments(bars_of(landing(spark, lines))), "segment")
    assert [s for (s,) in segs] == [
        "2020-11-22_2020-12-31", "2021-01-01_2021-12-31", "2022-01-01_2022-12-31",
        "2023-01-01_2023-12-31", "2024-01-01_2024-12-31", "2025-01-01_2025-11-22",
    ]
    ranges = segments.year_segments(bars_of(landing(spark, lines)))
    probe = bars_of(landing(spark, [line(1, 1, "2020-12-31 23:59:00", 1.0), line(1, 2, "2021-01-01 00:00:00", 1.0)]))
    got = rows(segments.assign_segments(probe, ranges), "ts", "segment")
    assert [s for _, s in got] == ["2020-11-22_2020-12-31", "2021-01-01_2021-12-31"]


def test_duplicate_survivor_takes_all_values_from_one_line(spark):
    lines = [
        line(1, 1, "2021-01-04 00:00:00", 1.0, 1.0, 1.0, 1.0, 1.0),
        line(3, 1, "2021-01-04 00:00:00", 3.0, None, 3.0, 3.0, 3.0),
        line(2, 1, "2021-01-04 00:00:00", 2.0, 2.0, 2.0, 2.0, 2.0),
        line(3, 1, "2021-01-04 00:00:00", 3.0, None, 3.0, 3.0, 3.0),
    ]
    got = clean.clean_bars(landing(spark, lines).bar_extracts, landing(spark, lines).extract_files).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["open"], r["high"], r["file_id"]) == (3.0, None, 3)
    assert not math.isnan(r["close"])
