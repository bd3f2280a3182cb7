"""Small landing tables built from rows in a test, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from barforge.schema import TABLE_SCHEMAS
from barforge.sources.tables import Landing

UTC = dt.timezone.utc
BASE_LANDING = dt.datetime(2030, 1, 1, tzinfo=UTC)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def line(file_id, line_no, time_text, o, h=None, lo=None, c=None, v=None, pair="EURUSD", side="bid", source="feed000"):
    """One landed line; a single value fills all five columns when only ``o`` is given."""
    if h is None and lo is None and c is None and v is None:
        h = lo = c = v = o
    vals = tuple(None if x is None else float(x) for x in (o, h, lo, c, v))
    return (file_id, line_no, source, pair, side, time_text, *vals)


def landing(spark: SparkSession, lines, files=None, ranges=None, instruments=None) -> Landing:
    """A Landing from rows. By default every file id of ``lines`` gets a complete
    extract row landed ``file_id`` minutes after a fixed base, so a larger file id
    lands later."""
    if files is None:
        ids = sorted({(r[0], r[2], r[3], r[4]) for r in lines})
        files = [
            (fid, src, pair, side, "seg", utc(2021, 1, 1), utc(2021, 1, 1, 23, 59), "extract", 1, "complete",
             BASE_LANDING + dt.timedelta(minutes=fid), f"landing/{fid}.csv", "timestamp,open,high,low,close,volume", 100)
            for fid, src, pair, side in ids
        ]
    ranges = ranges or []
    instruments = instruments or [
        ("EURUSD", "EUR", "USD", "major", 0.0001, 5, True),
        ("USDJPY", "USD", "JPY", "major", 0.01, 3, True),
        ("GBPUSD", "GBP", "USD", "major", 0.0001, 5, True),
    ]
    frames = [
        spark.createDataFrame(rows, TABLE_SCHEMAS[name])
        for name, rows in (
            ("bar_extracts", lines), ("extract_files", files), ("extract_ranges", ranges), ("instruments", instruments)
        )
    ]
    return Landing(*frames)


def rows(df, *cols):
    """Collected rows as tuples, sorted."""
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
