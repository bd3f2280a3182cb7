"""Gap runs: maximal stretches of consecutive grid points without a real bar.

Runs are derived from the real bars alone (on-grid bars with an open price):
a run lies strictly between two consecutive real bars, before the first real
bar, or after the last one. No grid is generated; the weekday minutes of a run
are counted per UTC day it touches with a higher-order ``aggregate`` inside the
row, so a long outage costs one array of days, not one row per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.times import from_micros
from barforge.operators.grid import ALIGNED_BARS_SQL, carry_scan, on_grid, weekday_points
from barforge.schema import MINUTE_US, SERIES

KEYS = list(SERIES)


def gap_runs(bars: DataFrame) -> DataFrame:
    """One row per gap run: first and last point, length in minutes, and weekday minutes."""
    og = on_grid(bars)
    real = og.where(F.col("open").isNotNull())
    after = carry_scan(real.select(*KEYS, "day", "t", "tl"), fill_cols=(), end="tl")
    inner = after.select(
        *KEYS, (F.col("t") + MINUTE_US).alias("gs"), (F.col("nt") - MINUTE_US).alias("ge")
    )
    heads = og.groupBy(*KEYS).agg(
        F.min("t0").alias("t0"), F.min("tl").alias("tl"),
        F.min(F.when(F.col("open").isNotNull(), F.col("t"))).alias("first_real"),
    )
    leading = heads.select(
        *KEYS, F.col("t0").alias("gs"),
        F.coalesce(F.col("first_real") - MINUTE_US, F.col("tl")).alias("ge"),
    )
    runs = inner.unionByName(leading).where(F.col("ge") >= F.col("gs"))
    minutes = ((F.col("ge") - F.col("gs")) / F.lit(MINUTE_US)).cast("long") + 1
    return runs.select(
        *KEYS, from_micros(F.col("gs")).alias("gap_start"), from_micros(F.col("ge")).alias("gap_end"),
        minutes.alias("minutes"), weekday_points(F.col("gs"), minutes).alias("weekday_minutes"),
    )


def longest_gaps(runs: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` longest runs per series, ties broken by the earlier start."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("minutes").desc(), F.col("gap_start").asc())
    return (
        runs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(*KEYS, "rank", "gap_start", "gap_end", "minutes")
    )


def gap_length_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Run count and approximate p50, p90, p99 of run length per series (rank error
    at most n / accuracy, computed from mergeable sketches)."""
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return runs.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        *KEYS, "runs", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


# What gap_runs returns, by gaps-and-islands over a materialised grid.
GAP_RUNS_SQL = f"""
WITH a AS (SELECT source, pair, side, epoch_us(ts) AS t, missing_bar FROM ({ALIGNED_BARS_SQL})),
m AS (SELECT *, t - 60000000 * row_number() OVER (PARTITION BY source, pair, side ORDER BY t) AS grp
      FROM a WHERE missing_bar)
SELECT source, pair, side, make_timestamptz(min(t)) AS gap_start, make_timestamptz(max(t)) AS gap_end,
       count(*) AS minutes, count(*) FILTER (WHERE isodow(make_timestamp(t)) <= 5) AS weekday_minutes
FROM m GROUP BY source, pair, side, grp
"""

# The five longest runs per series.
LONGEST_GAPS_SQL = f"""
SELECT source, pair, side, CAST(rk AS INTEGER) AS rank, gap_start, gap_end, minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY source, pair, side ORDER BY minutes DESC, gap_start) AS rk
  FROM ({GAP_RUNS_SQL})) WHERE rk <= 5
"""
