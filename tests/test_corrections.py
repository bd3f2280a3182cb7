"""What corrections change, against separate builds before and after each of them."""

from __future__ import annotations

import datetime as dt
import random

from barforge.operators import corrections, ingest
from builders import landing, line, utc

START = dt.datetime(2021, 1, 7, 20, 0)  # a Thursday evening; the weekend lies within reach
LANDED = [None, utc(2021, 2, 1), utc(2021, 2, 2), utc(2021, 2, 3), utc(2021, 2, 3), utc(2021, 2, 4)]


def _file(file_id, pair, kind, landed_at):
    return (file_id, "feed000", pair, "bid", "seg", utc(2021, 1, 1), utc(2021, 1, 1, 23, 59), kind, 1, "complete",
            landed_at, f"{file_id}.csv", "timestamp,open,high,low,close,volume", 1)


def _build(bars: dict) -> dict:
    """The delivered rows over a dict of time to values, found by walking over the minutes."""
    out, carried, at = {}, [None] * 5, min(bars, default=None)
    while bars and at <= max(bars):
        values = bars.get(at, [None] * 5)
        carried = [old if new is None else new for old, new in zip(carried, values)]
        if at.isoweekday() <= 5:
            out[f"{at:%Y-%m-%dT%H:%M:%SZ}"] = (*carried, values[0] is None)
        at += dt.timedelta(minutes=1)
    return out


def test_impact_equals_separate_builds(spark):
    """Thirty made-up histories of a series, each with six files in mixed landing order."""
    rng = random.Random(11)
    files, lines, want = [], [], {}
    for number in range(30):
        pair, history = f"P{number:05d}", []
        for place, landed_at in enumerate(rng.sample(LANDED, 6)):
            file_id = number * 10 + place
            kind = rng.choice(["extract", "extract", "correction"])
            files.append(_file(file_id, pair, kind, landed_at))
            first, bars = rng.randrange(0, 6000, 400), {}
            for line_no in range(rng.choice([1, 3, 12])):
                second = rng.choice([0] * 12 + [30])
                at = START + dt.timedelta(minutes=first + rng.randrange(60 if number % 2 else 3000), seconds=second)
                bars[at] = [rng.choice([None, 1.0, 2.0, 3.0, 3.0]) if rng.random() < 0.5 else 2.0 for _ in range(5)]
                lines.append(line(file_id, line_no, f"{at:%Y-%m-%d %H:%M:%S}", *bars[at], pair=pair)
                             if any(v is not None for v in bars[at]) else (file_id, line_no, "feed000", pair, "bid", f"{at:%Y-%m-%d %H:%M:%S}", *bars[at]))
            history.append(((landed_at or utc(1970, 1, 1), file_id), kind, bars))
        state: dict = {}
        for (_, file_id), kind, bars in sorted(history, key=lambda h: h[0]):
            before, state = _build(state), {**state, **bars}
            if kind == "correction":
                after = _build(state)
                for at in before.keys() | after.keys():
                    if before.get(at) != after.get(at):
                        change = "insert" if at not in before else "delete" if at not in after else "update"
                        want[file_id, pair, at] = (change, *after.get(at, [None] * 6))
    land = landing(spark, lines, files)
    got = corrections.correction_impact(ingest.typed_lines(land.bar_extracts, land.extract_files, distinct=False), land.extract_files).collect()
    assert len(got) == len(want) > 1000
    assert {r["change"] for r in got} == {"insert", "delete", "update"}
    assert {(r["file_id"], r["pair"], r["timestamp"]): tuple(r)[5:] for r in got} == want


def test_a_revised_bar_changes_the_minutes_filled_from_it(spark):
    lines = [
        line(1, 1, "2021-01-08 23:58:00", 1.0), line(1, 2, "2021-01-11 00:02:00", 3.0),
        line(2, 1, "2021-01-08 23:58:00", 2.0), line(3, 1, "2021-01-08 23:58:00", 9.0),
        line(4, 1, "2021-01-11 00:02:00", 3.0),  # changes nothing
    ]
    files = [_file(1, "EURUSD", "extract", utc(2021, 2, 1)), *(_file(i, "EURUSD", "correction", utc(2021, 2, i)) for i in (2, 4)),
             _file(3, "EURUSD", "extract", utc(2021, 2, 3))]
    land = landing(spark, lines, files)
    got = corrections.correction_impact(ingest.typed_lines(land.bar_extracts, land.extract_files, distinct=False), land.extract_files).collect()
    assert sorted((r["file_id"], r["timestamp"], r["change"], r["close"], r["missing_bar"]) for r in got) == [
        (2, "2021-01-08T23:58:00Z", "update", 2.0, False), (2, "2021-01-08T23:59:00Z", "update", 2.0, True),
        (2, "2021-01-11T00:00:00Z", "update", 2.0, True), (2, "2021-01-11T00:01:00Z", "update", 2.0, True),
    ]
