"""Calendar-year extraction ranges, and selecting bars the way a provider fetch does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.clean import CLEAN_BARS_SQL
from barforge.schema import SERIES, VALUES

KEYS = list(SERIES)


def _label(start: F.Column, end: F.Column) -> F.Column:
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit("_"), F.date_format(end, "yyyy-MM-dd"))


def year_segments(bars: DataFrame) -> DataFrame:
    """One range per UTC calendar year from the earliest to the latest bar; the first
    starts at 00:00 of the earliest bar's day and the last ends at 23:59 of the latest
    bar's day. No rows when there are no bars."""
    span = bars.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).where(F.col("lo").isNotNull())
    years = span.select("lo", "hi", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("y"))
    zero, one = F.lit(0), F.lit(1)
    jan1 = F.make_timestamp(F.col("y"), one, one, zero, zero, zero)
    dec31 = F.make_timestamp(F.col("y"), F.lit(12), F.lit(31), F.lit(23), F.lit(59), zero)
    start = F.greatest(jan1, F.date_trunc("day", F.col("lo")))
    end = F.least(dec31, F.date_trunc("day", F.col("hi")) + F.expr("INTERVAL '23:59' HOUR TO MINUTE"))
    return years.select(_label(start, end).alias("segment"), start.alias("start_ts"), end.alias("end_ts"))


def _ranges_by_year(ranges: DataFrame) -> DataFrame:
    """Each range once per calendar year it touches, so bars join on an equality key.
    The table has one row per year of the span, a bound small enough to broadcast."""
    return F.broadcast(
        ranges.select(
            "segment", "start_ts", "end_ts",
            F.explode(F.sequence(F.year("start_ts"), F.year("end_ts"))).alias("_y"),
        )
    )


def assign_segments(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Label each bar with the range holding it (start_ts <= ts < end_ts + 1 minute), else null.

    Ranges do not overlap, so each bar matches at most one; the join is a broadcast
    hash join on the year with the range test as its condition.
    """
    r = _ranges_by_year(ranges).alias("r")
    b = bars.withColumn("_y", F.year("ts")).alias("b")
    cond = (
        (F.col("b._y") == F.col("r._y"))
        & (F.col("b.ts") >= F.col("r.start_ts"))
        & (F.col("b.ts") < F.col("r.end_ts") + F.expr("INTERVAL 1 MINUTE"))
    )
    return b.join(r, cond, "left").select("b.*", F.col("r.segment").alias("segment")).drop("_y")


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Per series and segment: bars, first and last bar time (bars outside every range skipped)."""
    return segmented.where(F.col("segment").isNotNull()).groupBy(*KEYS, "segment").agg(
        F.count(F.lit(1)).alias("bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


DEFAULT_START = dt.datetime(2023, 12, 31, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)


def extract_bars(
    bars: DataFrame,
    instruments: DataFrame,
    pairs: list[str] | None = None,
    side: str = "bid",
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
) -> DataFrame:
    """Clean bars of ``pairs`` (default: the majors in ``instruments``), one offer
    side, and ``start <= ts < end + 1 minute`` (``end`` inclusive to the minute).

    Pair and side filters sit on grouping keys of the clean step, so Catalyst
    pushes them below the de-duplication and into the Parquet scan.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp") + F.expr("INTERVAL 1 MINUTE")
    sel = bars.where((F.col("side") == side) & (F.col("ts") >= lo) & (F.col("ts") < hi))
    if pairs is not None:
        sel = sel.where(F.col("pair").isin(list(pairs)))
    else:
        majors = instruments.where(F.col("is_major")).select("pair")
        sel = sel.join(F.broadcast(majors), "pair", "left_semi")
    return sel.select(*KEYS, "ts", *VALUES)


# What year_segments returns, as DuckDB SQL over the clean bars.
YEAR_SEGMENTS_SQL = f"""
WITH span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM ({CLEAN_BARS_SQL})),
y AS (SELECT lo, hi, unnest(range(year(lo)::BIGINT, year(hi)::BIGINT + 1)) AS yr FROM span WHERE lo IS NOT NULL),
b AS (
  SELECT greatest(make_timestamptz(yr, 1, 1, 0, 0, 0), date_trunc('day', lo)) AS start_ts,
         least(make_timestamptz(yr, 12, 31, 23, 59, 0), date_trunc('day', hi) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE) AS end_ts
  FROM y
)
SELECT strftime(start_ts, '%Y-%m-%d') || '_' || strftime(end_ts, '%Y-%m-%d') AS segment, start_ts, end_ts FROM b
"""

# Each clean bar with the range holding it.
ASSIGN_SEGMENTS_SQL = f"""
SELECT c.source, c.pair, c.side, c.ts, r.segment
FROM ({CLEAN_BARS_SQL}) c LEFT JOIN extract_ranges r ON c.ts >= r.start_ts AND c.ts < r.end_ts + INTERVAL 1 MINUTE
"""

# Bars per series and range, as the raw range files hold them.
EXTRACT_SEGMENTS_SQL = f"""
SELECT source, pair, side, segment, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({ASSIGN_SEGMENTS_SQL}) WHERE segment IS NOT NULL GROUP BY ALL
"""

# The default request: major pairs, bid side, 2023-12-31 00:00 to 2024-01-01 23:59 UTC.
EXTRACT_BARS_SQL = f"""
SELECT source, pair, side, ts, open, high, low, close, volume FROM ({CLEAN_BARS_SQL})
WHERE side = 'bid' AND pair IN (SELECT pair FROM instruments WHERE is_major)
  AND ts >= TIMESTAMPTZ '2023-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-02 00:00:00+00'
"""
