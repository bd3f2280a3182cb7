"""Longer bars, correlations and backtests against plain loops over small made-up series."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from barforge.operators import clean, grid, research
from builders import landing, line


def _traded(land):
    return grid.traded_bars(grid.materialise(clean.keyed_clean_bars(land.bar_extracts, land.extract_files)))


def test_resampled_bars(spark):
    lines = [
        (1, 1, "feed000", "EURUSD", "bid", "2021-01-04 00:01:00", 1.0, 5.0, 0.5, None, None),  # no close or volume yet
        line(1, 2, "2021-01-04 00:06:00", 2.0, 9.0, 1.5, 3.0, 10), line(1, 3, "2021-01-04 01:59:00", 4.0, 4.5, 3.5, 4.2, 5),
        line(1, 4, "2021-01-09 12:00:00", 100.0),  # a Saturday
    ]
    got = research.resample_bars(_traded(landing(spark, lines))).collect()
    assert {(r["frame"], r["timestamp"][8:16], *tuple(r)[5:]) for r in got} == {
        ("5m", "04T00:00", 1.0, 5.0, 0.5, None, None, 1), ("5m", "04T00:05", 2.0, 9.0, 1.5, 3.0, 10.0, 1),
        ("5m", "04T01:55", 4.0, 4.5, 3.5, 4.2, 5.0, 1), ("1h", "04T00:00", 1.0, 9.0, 0.5, 3.0, 10.0, 2),
        ("1h", "04T01:00", 4.0, 4.5, 3.5, 4.2, 5.0, 1), ("1d", "04T00:00", 1.0, 9.0, 0.5, 4.2, 15.0, 3),
    }


def test_return_correlations(spark):
    rng = random.Random(4)
    closes = {p: [1 + rng.random() for _ in range(30)] for p in ("AAABBB", "CCCDDD", "EEEFFF")}
    closes["EEEFFF"] = [2.0**i for i in range(30)]  # equal returns
    closes["GGGHHH"] = closes["AAABBB"][:3]  # two returns
    start = dt.datetime(2021, 1, 4)
    lines = [line(1, i, f"{start + dt.timedelta(hours=i, minutes=7):%Y-%m-%d %H:%M:%S}", c, pair=p)
             for p, own in closes.items() for i, c in enumerate(own) if (p, i) != ("CCCDDD", 10)]
    got = {(r["pair_a"], r["pair_b"]): (r["hours"], r["correlation"]) for r in research.return_correlations(_traded(landing(spark, lines))).collect()}
    change = {p: np.diff(c) / np.array(c[:-1]) for p, c in closes.items()}
    kept = [i for i in range(29) if i not in (9, 10)]  # the returns into and out of the missing hour
    assert got.pop(("AAABBB", "CCCDDD")) == (27, pytest.approx(np.corrcoef(change["AAABBB"][kept], change["CCCDDD"][kept])[0, 1]))
    assert got == {("AAABBB", "EEEFFF"): (29, None), ("CCCDDD", "EEEFFF"): (27, None), ("AAABBB", "GGGHHH"): (2, None),
                   ("CCCDDD", "GGGHHH"): (2, None), ("EEEFFF", "GGGHHH"): (2, None)}


def _trades(bars: list[tuple], n: int) -> list[tuple]:
    """Bar by bar: (time, open, high, low, close)."""
    trades, held = [], 0
    for i in range(n, len(bars) - 1):
        top, bottom = max(b[2] for b in bars[i - n : i]), min(b[3] for b in bars[i - n : i])
        signal = (bars[i][4] > top) - (bars[i][4] < bottom)
        if signal and signal != held:
            at, price = bars[i + 1][:2]
            if trades:
                trades[-1] += (at, price)
            trades.append((at, signal, price))
            held = signal
    if trades:
        trades[-1] += (bars[-1][0], bars[-1][4])
    return trades


@pytest.mark.parametrize("n", [3, 40])
def test_breakout_trades_equal_a_plain_loop(spark, monkeypatch, n):
    monkeypatch.setattr(research, "BLOCK", 16)  # channels reach over several blocks and days
    rng, lines, want = random.Random(n), [], {}
    for pair in ("EURUSD", "USDJPY"):
        at, price, bars = dt.datetime(2021, 1, 4, 20), 100.0, []
        for i in range(400):
            at += dt.timedelta(minutes=rng.choice([1, 1, 2, 9]))
            close = price + rng.choice([-1, 1]) * rng.randrange(5)
            bar = (f"{at:%Y-%m-%dT%H:%M:%SZ}", price, max(price, close) + rng.randrange(2), min(price, close) - rng.randrange(2), close)
            bars.append(bar)
            lines.append(line(1, i, f"{at:%Y-%m-%d %H:%M:%S}", *bar[1:], 1, pair=pair))
            price = close
        want[pair] = _trades(bars, n)
    land = landing(spark, lines)
    got = research.breakout_trades(_traded(land), land.instruments, n).orderBy("entry_timestamp").collect()
    for pair, pip in (("EURUSD", 0.0001), ("USDJPY", 0.01)):
        mine = [r for r in got if r["pair"] == pair]
        assert [tuple(r)[3:8] for r in mine] == want[pair] and len(mine) > 1
        assert [r["pips"] for r in mine] == pytest.approx([t[1] * (t[4] - t[2]) / pip for t in want[pair]])
