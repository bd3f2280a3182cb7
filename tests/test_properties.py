"""Randomised inputs against a plain walk over the minutes of each series."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barforge.operators import clean, gaps, grid, quality
from builders import landing, line

START = dt.datetime(2021, 1, 8, 20, 0)  # a Friday evening, so weekends are crossed

value = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=1, max_value=2, allow_nan=False))
bar = st.tuples(
    st.integers(min_value=0, max_value=4000),  # minutes after START
    st.sampled_from([0, 0, 0, 0, 30]),  # a few bars off the whole minute
    st.integers(min_value=1, max_value=3),  # file id; a larger id lands later
    st.sampled_from(["AAABBB", "CCCDDD"]),
    value, value, value, value, value,
)


def brute_force(items):
    """What a build must deliver, found by walking over the minutes one by one and
    carrying the last value seen in each column."""
    landed = {}  # pair -> time -> (file id, line, values) of the copy that counts
    for number, (minute, second, file_id, pair, *values) in enumerate(items):
        at = START + dt.timedelta(minutes=minute, seconds=second)
        known = [None if v is None or math.isnan(v) else v for v in values]
        held = landed.setdefault(pair, {}).get(at)
        if held is None or held[:2] < (file_id, number):
            landed[pair][at] = (file_id, number, known)
    out = {}
    for pair, bars in landed.items():
        carried, at, minutes, filled = [None] * 5, min(bars), 0, 0
        while at <= max(bars):
            values = bars[at][2] if at in bars else [None] * 5
            carried = [old if new is None else new for old, new in zip(carried, values)]
            minutes, filled = minutes + 1, filled + (values[0] is None)
            if at.isoweekday() <= 5:
                out[(pair, f"{at.isoformat()}Z")] = (*carried, values[0] is None)
            at += dt.timedelta(minutes=1)
        out[(pair, "expected")], out[(pair, "filled")] = minutes, filled
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=1, max_size=40))
def test_build_matches_brute_force(spark, items):
    lines = []
    for i, (m, sec, fid, pair, *vals) in enumerate(items):
        ts = START + dt.timedelta(minutes=m, seconds=sec)
        lines.append(line(fid, i + 1, ts.strftime("%Y-%m-%d %H:%M:%S"), *vals, pair=pair))
    land = landing(spark, lines)
    bars = grid.materialise(clean.keyed_clean_bars(land.bar_extracts, land.extract_files))
    want = brute_force(items)
    got = {
        (r["pair"], r["timestamp"]): (r["open"], r["high"], r["low"], r["close"], r["volume"], r["missing_bar"])
        for r in grid.build_dataset(bars).collect()
    }
    assert got == {k: v for k, v in want.items() if k[1] not in ("expected", "filled")}
    for r in quality.gap_summary(bars).collect():
        assert r["expected"] == want[(r["pair"], "expected")]
        assert r["filled"] == want[(r["pair"], "filled")]
        assert r["expected"] == r["actual"] + r["filled"]
    runs = {}
    for r in gaps.gap_runs(bars).collect():
        runs[r["pair"]] = runs.get(r["pair"], 0) + r["minutes"]
    for r in quality.gap_summary(bars).collect():
        assert runs.get(r["pair"], 0) == r["filled"]
