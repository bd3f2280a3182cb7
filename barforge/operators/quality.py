"""Quality reports over the clean bars, the full grid and the delivered dataset.

Counts of grid points and delivered rows are computed from the sparse on-grid bars
and the grid bounds, without generating the grid. Reports that need filled values
aggregate the generated points, which Spark streams
straight from ``explode`` into a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.times import day_index, floor_div, from_micros, iso_utc, is_weekday_index, micros
from barforge.operators.clean import CLEAN_BARS_SQL
from barforge.operators.ingest import LINE_KEY, PARSE_BAR_TIMES_SQL, distinct_lines, with_parsed_time
from barforge.operators.grid import (
    ALIGNED_BARS_SQL, BUILD_DATASET_SQL, expand_points, filled_points, in_series_order, on_grid, points_in_day, scanned_grid, weekday_points,
)
from barforge.schema import DAY_US, DEFAULT_NOTE, HOUR_US, MINUTE_US, SERIES, VALUES

KEYS = list(SERIES)


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _grid_counts(bars: DataFrame) -> DataFrame:
    """Per series: first and last grid point (``t0``, ``tl``), the number of points, all
    and on weekdays, and how many of each hold a real bar. No minute is generated."""
    real = F.col("open").isNotNull()
    per = on_grid(bars).groupBy(*KEYS).agg(
        F.min("t0").alias("t0"), F.min("tl").alias("tl"), _count_if(real).alias("real"),
        _count_if(real & is_weekday_index(F.col("day"))).alias("weekday_real"),
    ).withColumn("points", ((F.col("tl") - F.col("t0")) / F.lit(MINUTE_US)).cast("long") + 1)
    return per.withColumn("weekday_points", weekday_points(F.col("t0"), F.col("points")))


def gap_summary(bars: DataFrame) -> DataFrame:
    """Full-grid statistics per series, weekends included: first and last grid point,
    expected points, actual (open present) and filled (flagged) points."""
    return _grid_counts(bars).select(
        *KEYS, from_micros(F.col("t0")).alias("earliest"), from_micros(F.col("tl")).alias("latest"),
        F.col("points").alias("expected"), F.col("real").alias("actual"), (F.col("points") - F.col("real")).alias("filled"),
    )


def missing_counts(bars: DataFrame) -> DataFrame:
    """Grid points per series with and without a real bar (weekends included);
    only values that occur."""
    gs = gap_summary(bars)
    return (
        gs.select(*KEYS, F.explode(F.array(
            F.struct(F.lit(False).alias("missing_bar"), F.col("actual").alias("rows")),
            F.struct(F.lit(True).alias("missing_bar"), F.col("filled").alias("rows")),
        )).alias("m"))
        .select(*KEYS, "m.missing_bar", "m.rows")
        .where(F.col("rows") > 0)
    )


def time_bounds(bars: DataFrame) -> DataFrame:
    """Earliest and latest clean bar time per series, off-minute times included."""
    return bars.groupBy(*KEYS).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def delivered_points(bars: DataFrame) -> DataFrame:
    """Delivered rows (filled, weekdays) with the point's timestamp ``ts`` and day ``gday``."""
    return filled_points(bars, fill="forward", weekdays_only=True)


def dataset_composition(bars: DataFrame) -> DataFrame:
    """Total, real and filled delivered rows per series."""
    return _grid_counts(bars).where(F.col("weekday_points") > 0).select(
        *KEYS, F.col("weekday_points").alias("total_rows"), F.col("weekday_real").alias("real_rows"),
        (F.col("weekday_points") - F.col("weekday_real")).alias("filled_rows"),
    )


def null_audit(bars: DataFrame) -> DataFrame:
    """Empty value cells left in the delivered dataset, per series and column."""
    counts = [_count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(f"{c}_nulls") for c in VALUES]
    per = delivered_points(bars).groupBy(*KEYS).agg(*counts)
    total = sum((F.col(f"{c}_nulls") for c in VALUES[1:]), F.col(f"{VALUES[0]}_nulls"))
    return per.withColumn("total_nulls", total)


def edge_timestamps(bars: DataFrame) -> DataFrame:
    """First and last delivered timestamp text per series."""
    per = delivered_points(bars).groupBy(*KEYS).agg(F.min("ts").alias("a"), F.max("ts").alias("b"))
    return per.select(*KEYS, iso_utc(F.col("a")).alias("first_timestamp"), iso_utc(F.col("b")).alias("last_timestamp"))


def dataset_metadata(bars: DataFrame, note: str = DEFAULT_NOTE) -> DataFrame:
    """The metadata record per delivered series: coverage from/to (full-grid bounds,
    before weekends are removed), total rows, synthetic bars and the note."""
    return _grid_counts(bars).where(F.col("weekday_points") > 0).select(
        *KEYS, iso_utc(from_micros(F.col("t0"))).alias("from"), iso_utc(from_micros(F.col("tl"))).alias("to"),
        F.col("weekday_points").alias("total_rows"),
        (F.col("weekday_points") - F.col("weekday_real")).alias("missing_bars"), F.lit(note).alias("note"),
    )


def daily_coverage(bars: DataFrame) -> DataFrame:
    """Per series and UTC weekday: delivered rows, real rows and filled rows. Days come
    from the grid bounds, real rows from one count per series and day."""
    grid = on_grid(bars).groupBy(*KEYS, "day").agg(
        F.min("t0").alias("t0"), F.min("tl").alias("tl"), _count_if(F.col("open").isNotNull()).alias("real_rows")
    )
    span = grid.groupBy(*KEYS).agg(F.min("t0").alias("t0"), F.min("tl").alias("tl"))
    days = span.withColumn("day", F.explode(F.sequence(day_index(F.col("t0")), day_index(F.col("tl")))))
    points = ((F.col("tl") - F.col("t0")) / F.lit(MINUTE_US)).cast("long") + 1
    rows = days.where(is_weekday_index(F.col("day"))).select(
        *KEYS, "day", points_in_day(F.col("t0"), points, F.col("day")).alias("rows")
    )
    real = F.coalesce(F.col("real_rows"), F.lit(0).cast("long"))
    return rows.join(grid.select(*KEYS, "day", "real_rows"), [*KEYS, "day"], "left").select(
        *KEYS, F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "rows",
        real.alias("real_rows"), (F.col("rows") - real).alias("filled_rows"),
    )


def full_day_gaps(bars: DataFrame) -> DataFrame:
    """Delivered weekdays on which a series has no real bar at all."""
    return daily_coverage(bars).where(F.col("real_rows") == 0).select(*KEYS, "day", "rows")


def hourly_missing_profile(bars: DataFrame) -> DataFrame:
    """Per series and UTC hour of day, the share of delivered minutes that are synthetic."""
    hour = F.pmod(floor_div(micros(F.col("ts")), HOUR_US), F.lit(24)).cast("int")
    return (
        delivered_points(bars).withColumn("hour", hour).groupBy(*KEYS, "hour")
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("missing_bar")).alias("filled_rows"))
        .withColumn("filled_share", F.col("filled_rows") / F.col("rows"))
    )


def series_day_profile(bars: DataFrame) -> DataFrame:
    """Per series and UTC weekday (0 for Monday), the earliest and latest time of day with a
    real bar, the number of such bars and of days with one. Weekends are included, which
    shows where sessions open and close against the weekday filter."""
    real = on_grid(bars).where(F.col("open").isNotNull()).withColumn("time", F.col("t") - F.col("day") * DAY_US)
    days = real.groupBy(*KEYS, "day").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("bars"))
    clock = lambda us: F.date_format(from_micros(us), "HH:mm:ss")
    return days.groupBy(*KEYS, F.pmod(F.col("day") + 3, F.lit(7)).cast("int").alias("weekday")).agg(
        clock(F.min("first")).alias("first_time"), clock(F.max("last")).alias("last_time"),
        F.sum("bars").alias("bars"), F.count(F.lit(1)).alias("days"),
    )


def weekend_bars_dropped(bars: DataFrame) -> DataFrame:
    """Per series: grid points on a UTC Saturday or Sunday, and real bars among them."""
    pts = filled_points(bars, fill="none", weekdays_only=False)
    weekend = ~is_weekday_index(F.col("gday"))
    return pts.groupBy(*KEYS).agg(
        _count_if(weekend).alias("weekend_points"),
        _count_if(weekend & ~F.col("missing_bar")).alias("weekend_real_bars"),
    )


def filled_volume_inflation(bars: DataFrame) -> DataFrame:
    """Total delivered volume against the volume of real rows only, per series."""
    per = delivered_points(bars).groupBy(*KEYS).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume_all"),
        F.coalesce(F.sum(F.when(~F.col("missing_bar"), F.col("volume"))), F.lit(0.0)).alias("volume_real"),
    )
    return per.withColumn(
        "inflation", F.when(F.col("volume_real") != 0, F.col("volume_all") / F.col("volume_real"))
    )


def synthetic_bars(dataset: DataFrame, synthetic: bool = True) -> DataFrame:
    """Only the synthetic (or, with ``synthetic=False``, only the real) delivered rows."""
    return dataset.where(F.col("missing_bar") == F.lit(synthetic))


def preview_bars(dataset: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` delivered rows of each series. The rank filter lets Spark keep
    only ``n`` rows per series in each task before the shuffle."""
    w = Window.partitionBy(*KEYS).orderBy("timestamp")
    return dataset.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def missing_timestamps(bars: DataFrame, in_order: bool = False) -> DataFrame:
    """Every flagged grid point per series, weekends included, as ISO text. Only bars
    without an open price or before a gap are looked at."""
    scan = scanned_grid(bars).where(F.col("open").isNull() | (F.col("nt") - F.col("t") > MINUTE_US))
    pts = expand_points(in_series_order(scan) if in_order else scan, weekdays_only=False)
    return pts.where(F.col("open").isNull() | (F.col("k") > 0)).select(*KEYS, iso_utc(F.col("ts")).alias("timestamp"))


def ohlc_violations(clean: DataFrame) -> DataFrame:
    """Clean bars whose prices contradict each other, or whose volume is negative."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    priced = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    bad_price = priced & ((h < F.greatest(o, lo, c)) | (lo > F.least(o, h, c)))
    return clean.where(bad_price | (F.col("volume") < 0))


# Session times from the points of a materialised grid.
SERIES_DAY_PROFILE_SQL = f"""
SELECT source, pair, side, CAST(isodow(t) - 1 AS INTEGER) AS weekday, strftime(min(t - date_trunc('day', t) + TIMESTAMP '2000-01-01'), '%H:%M:%S') AS first_time,
       strftime(max(t - date_trunc('day', t) + TIMESTAMP '2000-01-01'), '%H:%M:%S') AS last_time, count(*) AS bars, count(DISTINCT t::DATE) AS days
FROM (SELECT source, pair, side, make_timestamp(epoch_us(ts)) AS t FROM ({ALIGNED_BARS_SQL}) WHERE NOT missing_bar) GROUP BY ALL
"""

# What gap_summary returns, from a materialised grid.
GAP_SUMMARY_SQL = f"""
SELECT source, pair, side, min(ts) AS earliest, max(ts) AS latest, count(*) AS expected,
       count(*) FILTER (WHERE NOT missing_bar) AS actual, count(*) FILTER (WHERE missing_bar) AS filled
FROM ({ALIGNED_BARS_SQL}) GROUP BY ALL
"""

# Grid points per series and flag value.
MISSING_COUNTS_SQL = f"""
SELECT source, pair, side, missing_bar, count(*) AS rows FROM ({ALIGNED_BARS_SQL}) GROUP BY ALL
"""

# Row counts of the delivered dataset.
DATASET_COMPOSITION_SQL = f"""
SELECT source, pair, side, count(*) AS total_rows, count(*) FILTER (WHERE NOT missing_bar) AS real_rows,
       count(*) FILTER (WHERE missing_bar) AS filled_rows
FROM ({BUILD_DATASET_SQL}) GROUP BY ALL
"""

# Empty cells left after the fill.
NULL_AUDIT_SQL = f"""
SELECT *, open_nulls + high_nulls + low_nulls + close_nulls + volume_nulls AS total_nulls FROM (
  SELECT source, pair, side,
         count(*) FILTER (WHERE open IS NULL OR (lower(CAST(open AS VARCHAR)) IN ('nan', '-nan'))) AS open_nulls,
         count(*) FILTER (WHERE high IS NULL OR (lower(CAST(high AS VARCHAR)) IN ('nan', '-nan'))) AS high_nulls,
         count(*) FILTER (WHERE low IS NULL OR (lower(CAST(low AS VARCHAR)) IN ('nan', '-nan'))) AS low_nulls,
         count(*) FILTER (WHERE close IS NULL OR (lower(CAST(close AS VARCHAR)) IN ('nan', '-nan'))) AS close_nulls,
         count(*) FILTER (WHERE volume IS NULL OR (lower(CAST(volume AS VARCHAR)) IN ('nan', '-nan'))) AS volume_nulls
  FROM ({BUILD_DATASET_SQL}) GROUP BY ALL)
"""

# First and last delivered timestamps.
EDGE_TIMESTAMPS_SQL = f"""
SELECT source, pair, side, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ({BUILD_DATASET_SQL}) GROUP BY ALL
"""

# Earliest and latest clean bar per series.
TIME_BOUNDS_SQL = f"""
SELECT source, pair, side, min(ts) AS first_ts, max(ts) AS last_ts FROM ({CLEAN_BARS_SQL}) GROUP BY ALL
"""

# Clean bars with contradictory prices or negative volume.
OHLC_VIOLATIONS_SQL = f"""
SELECT source, pair, side, ts, open, high, low, close, volume FROM ({CLEAN_BARS_SQL})
WHERE (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
       AND (high < greatest(open, low, close) OR low > least(open, high, close)))
   OR volume < 0
"""

# The metadata record per delivered series.
DATASET_METADATA_SQL = f"""
WITH g AS ({GAP_SUMMARY_SQL}), c AS ({DATASET_COMPOSITION_SQL})
SELECT c.source, c.pair, c.side,
       strftime(make_timestamp(epoch_us(g.earliest)), '%Y-%m-%dT%H:%M:%SZ') AS "from",
       strftime(make_timestamp(epoch_us(g.latest)), '%Y-%m-%dT%H:%M:%SZ') AS "to",
       c.total_rows, c.filled_rows AS missing_bars,
       '{DEFAULT_NOTE}' AS note
FROM c JOIN g USING (source, pair, side)
"""

_DELIVERED_TS = f"""
SELECT *, strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') AS pt FROM ({BUILD_DATASET_SQL})
"""

# Per series and UTC weekday.
DAILY_COVERAGE_SQL = f"""
SELECT source, pair, side, CAST(pt AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE NOT missing_bar) AS real_rows, count(*) FILTER (WHERE missing_bar) AS filled_rows
FROM ({_DELIVERED_TS}) GROUP BY ALL
"""

# Weekdays with no real bar.
FULL_DAY_GAPS_SQL = f"""
SELECT source, pair, side, day, rows FROM ({DAILY_COVERAGE_SQL}) WHERE real_rows = 0
"""

# Synthetic share per UTC hour of day.
HOURLY_MISSING_PROFILE_SQL = f"""
SELECT source, pair, side, CAST(hour(pt) AS INTEGER) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE missing_bar) AS filled_rows,
       (count(*) FILTER (WHERE missing_bar))::DOUBLE / count(*) AS filled_share
FROM ({_DELIVERED_TS}) GROUP BY ALL
"""

# Weekend grid points and real weekend bars.
WEEKEND_BARS_DROPPED_SQL = f"""
SELECT source, pair, side,
       count(*) FILTER (WHERE isodow(make_timestamp(epoch_us(ts))) >= 6) AS weekend_points,
       count(*) FILTER (WHERE isodow(make_timestamp(epoch_us(ts))) >= 6 AND NOT missing_bar) AS weekend_real_bars
FROM ({ALIGNED_BARS_SQL}) GROUP BY ALL
"""

# Volume inflation from filling volume forward.
FILLED_VOLUME_INFLATION_SQL = f"""
SELECT source, pair, side, volume_all, volume_real,
       CASE WHEN volume_real <> 0 THEN volume_all / volume_real END AS inflation
FROM (SELECT source, pair, side, coalesce(sum(volume), 0.0) AS volume_all,
             coalesce(sum(volume) FILTER (WHERE NOT missing_bar), 0.0) AS volume_real
      FROM ({BUILD_DATASET_SQL}) GROUP BY ALL)
"""

# Synthetic delivered rows.
SYNTHETIC_BARS_SQL = f"SELECT * FROM ({BUILD_DATASET_SQL}) WHERE missing_bar"

# First two delivered rows per series.
PREVIEW_BARS_SQL = f"""
SELECT source, pair, side, "timestamp", open, high, low, close, volume, missing_bar FROM (
  SELECT *, row_number() OVER (PARTITION BY source, pair, side ORDER BY "timestamp") AS rn
  FROM ({BUILD_DATASET_SQL})) WHERE rn <= 2
"""

# Flagged grid points as text.
MISSING_TIMESTAMPS_SQL = f"""
SELECT source, pair, side, strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%SZ') AS "timestamp"
FROM ({ALIGNED_BARS_SQL}) WHERE missing_bar
"""


def stage_counts(bar_extracts: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows of each series at every stage: raw rows, distinct readable lines, clean
    bars, grid points and delivered rows (0 where a stage has none). Each stage is
    one row per series, so the joins are small."""
    raw = bar_extracts.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("raw_rows"))
    ok = (
        distinct_lines(with_parsed_time(bar_extracts).where(F.col("status") == "ok").select(*LINE_KEY, *KEYS))
        .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("ok_lines"))
    )
    clean = bars.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("bars"))
    grid_rows = gap_summary(bars).select(*KEYS, F.col("expected").alias("grid_rows"))
    delivered = dataset_composition(bars).select(*KEYS, F.col("total_rows").alias("delivered_rows"))
    out = raw
    for part in (ok, clean, grid_rows, delivered):
        out = out.join(part, KEYS, "left")
    stages = ("raw_rows", "ok_lines", "bars", "grid_rows", "delivered_rows")
    return out.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in stages])

# Rows per series at every stage.
STAGE_COUNTS_SQL = f"""
WITH raw AS (SELECT source, pair, side, count(*) AS raw_rows FROM bar_extracts GROUP BY ALL),
ok AS (
  SELECT l.source, l.pair, l.side, count(*) AS ok_lines
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM bar_extracts) l
  JOIN ({PARSE_BAR_TIMES_SQL}) p USING (file_id, line_no) WHERE p.status = 'ok' GROUP BY ALL
), bars AS (SELECT source, pair, side, count(*) AS bars FROM ({CLEAN_BARS_SQL}) GROUP BY ALL),
g AS (SELECT source, pair, side, expected AS grid_rows FROM ({GAP_SUMMARY_SQL})),
d AS (SELECT source, pair, side, total_rows AS delivered_rows FROM ({DATASET_COMPOSITION_SQL}))
SELECT r.source, r.pair, r.side, r.raw_rows, coalesce(ok_lines, 0) AS ok_lines, coalesce(bars, 0) AS bars,
       coalesce(grid_rows, 0) AS grid_rows, coalesce(delivered_rows, 0) AS delivered_rows
FROM raw r LEFT JOIN ok USING (source, pair, side) LEFT JOIN bars USING (source, pair, side)
LEFT JOIN g USING (source, pair, side) LEFT JOIN d USING (source, pair, side)
"""

# The metadata record of each series as a JSON document.
METADATA_JSON_SQL = f"""
SELECT source, pair, side,
       json_object('pair', pair, 'from', "from", 'to', "to", 'total_rows', total_rows,
                   'missing_bars', missing_bars, 'source', source, 'note', note)::VARCHAR AS json
FROM ({DATASET_METADATA_SQL})
"""

# The human-readable gap summary of each series.
GAP_SUMMARY_TEXT_SQL = f"""
SELECT source, pair, side,
       pair || ' 1-minute ' || source || ' (UTC)' || chr(10) || chr(10) ||
       'Coverage:' || chr(10) ||
       '- From: ' || replace(replace("from", 'T', ' '), 'Z', '') || ' UTC' || chr(10) ||
       '- To  : ' || replace(replace("to", 'T', ' '), 'Z', '') || ' UTC' || chr(10) || chr(10) ||
       'Counts (Weekdays Only):' || chr(10) ||
       '- Total rows in file: ' || total_rows::VARCHAR || chr(10) ||
       '- Real bars: ' || (total_rows - missing_bars)::VARCHAR || chr(10) ||
       '- Filled bars: ' || missing_bars::VARCHAR || chr(10) || chr(10) ||
       'Notes:' || chr(10) || '- Weekends excluded.' || chr(10) ||
       '- Missing weekday minutes forward-filled.' || chr(10) || chr(10) AS summary
FROM ({DATASET_METADATA_SQL})
"""
