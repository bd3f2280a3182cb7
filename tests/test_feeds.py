"""Merging feeds before the fill, and why minutes are filled: worked by hand."""

from __future__ import annotations

from barforge.operators import backfill, causes, clean, grid, quality
from builders import landing, line, rows, utc


def _bars(land):
    return grid.materialise(clean.keyed_clean_bars(land.bar_extracts, land.extract_files))


def test_gaps_of_the_best_feed_are_closed_by_whole_bars_of_others(spark):
    lines = [
        *(line(1, m, f"2021-01-04 00:0{m}:00", 1.0 + m, source="feed002") for m in (0, 1, 4)),
        (1, 9, "feed002", "EURUSD", "bid", "2021-01-04 00:02:00", None, 7.0, 7.0, 7.0, 7.0),  # no open
        line(2, 2, "2021-01-04 00:01:00", 50.0, source="feed001"),
        (2, 3, "feed001", "EURUSD", "bid", "2021-01-04 00:02:00", 60.0, None, 58.0, None, 5.0),  # its gaps stay its own
        line(2, 4, "2021-01-04 00:03:30", 70.0, source="feed001"),  # off the minute
        line(3, 1, "2021-01-04 00:02:00", 80.0, source="feed003"), line(3, 2, "2021-01-04 00:05:00", 81.0, source="feed003"),
    ]
    got = backfill.backfilled_dataset(backfill.merge_feeds(_bars(landing(spark, lines))))
    assert rows(got, "timestamp", "open", "high", "close", "missing_bar", "source") == [
        ("2021-01-04T00:00:00Z", 1.0, 1.0, 1.0, False, "feed002"), ("2021-01-04T00:01:00Z", 2.0, 2.0, 2.0, False, "feed002"),
        # feed001 and feed003 have two usable bars each, so the name decides.
        ("2021-01-04T00:02:00Z", 60.0, 2.0, 2.0, False, "feed001"), ("2021-01-04T00:03:00Z", 60.0, 2.0, 2.0, True, None),
        ("2021-01-04T00:04:00Z", 5.0, 5.0, 5.0, False, "feed002"), ("2021-01-04T00:05:00Z", 81.0, 81.0, 81.0, False, "feed003"),
    ]


def test_each_filled_minute_has_its_first_cause(spark):
    lines = [
        line(1, 1, "2021-01-04 00:00:00", 1.0), line(1, 2, "2021-01-04 00:08:00", 1.0),
        (1, 3, "feed000", "EURUSD", "bid", "2021-01-04 00:01:00", None, 1.0, 1.0, 1.0, 1.0),  # unusable: no open
        line(1, 4, "2021-01-04 00:02:15", 1.0),  # unusable: off the grid
        line(2, 1, "2021-01-04 00:04:30", 1.0, side="ask"), line(2, 2, "2021-01-04 00:06:00", 1.0, side="ask"),
        line(3, 1, "2021-01-04 00:05:00", 1.0, pair="USDJPY"), line(3, 2, "2021-01-04 00:06:00", 1.0, pair="USDJPY"),
    ]
    def chunk(file_id, first, last, status, pair="EURUSD", side="bid", kind="extract"):
        return (file_id, "feed000", pair, side, "seg", utc(2021, 1, 4, 0, first), utc(2021, 1, 4, 0, last), kind, 1, status,
                utc(2021, 2, 1), "f.csv", "timestamp,open,high,low,close,volume", 1)
    files = [
        chunk(1, 0, 6, "complete"), chunk(4, 7, 9, "interrupted"), chunk(5, 7, 9, "complete", kind="correction"),
        chunk(2, 0, 9, "complete", side="ask"), chunk(3, 0, 9, "complete", pair="USDJPY"),
    ]
    land = landing(spark, lines, files)
    bars = _bars(land)
    got = causes.gap_causes(bars, land.extract_files)
    assert rows(got.where("side = 'bid' and pair = 'EURUSD'"), "cause", "minutes", "days") == [
        ("closed", 1, 1), ("feed_gap", 2, 1), ("not_extracted", 1, 1), ("quiet", 1, 1), ("unusable", 2, 1),
    ]
    filled = {(r["pair"], r["side"]): r["filled_rows"] for r in quality.dataset_composition(bars).collect() if r["filled_rows"]}
    assert {(r["pair"], r["side"]): r["n"] for r in got.groupBy("pair", "side").agg({"minutes": "sum"}).toDF("pair", "side", "n").collect()} == filled
