"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import math
from barforge.operators import clean, gaps, grid
from barforge.sources.tables import load_landing
from helpers import data_dir


def test_gap_length_quantiles_within_rank_bound(spark):
    land = load_landing(spark, data_dir("sf0.01"))
    bars = grid.materialise(clean.keyed_clean_bars(land.bar_extracts, land.extract_files))
    runs = gaps.gap_runs(bars)
    exact: dict = {}
    for r in runs.select("source", "pair", "side", "minutes").collect():
        exact.setdefault((r["source"], r["pair"], r["side"]), []).append(r["minutes"])
    for r in gaps.gap_length_quantiles(runs).collect():
        values = sorted(exact[(r["source"], r["pair"], r["side"])])
        n = len(values)
        assert r["runs"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
