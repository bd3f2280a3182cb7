"""The one-minute grid, alignment, forward fill and the delivered dataset.

Plan shape (why it scales):

* The grid of a series runs from its first clean bar in steps of exactly one
  minute to the last point not after its last bar. Only clean bars whose time
  lies on that grid take part ("on-grid bars").
* Nothing is joined against a materialised grid. Each on-grid bar owns the
  grid points from itself up to the next on-grid bar, so the grid is generated
  from the sparse bars by ``explode`` in two levels (UTC day, then minute) and
  comes out already aligned and filled. Weekend days are dropped before the
  minute level when only weekdays are delivered.
* Forward fill and "next bar" are computed per (series, UTC day) chunk, so the
  ordered window never holds more than a day of one series, however busy the
  pair is. A small per-chunk summary carries the last non-null value of each
  column and the first bar time of the following chunk across chunk borders
  (a window over at most one row per series and day).
* De-duplication deals the lines out by (series, day), which these windows need too.
  The bars are stored with the windows' results and never shuffled again; only
  the few at the borders of a chunk are joined with the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.packing import pack, unpack
from barforge.functions.times import (
    ceil_div,
    day_index,
    floor_div,
    from_micros,
    is_weekday_index,
    iso_utc,
)
from barforge.operators.clean import CLEAN_BARS_SQL
from barforge.session import store_intermediate
from barforge.schema import DAY_US, MINUTE_US, SERIES, VALUES

KEYS = list(SERIES)
CHUNK = [*KEYS, "day"]
FILLS = ("forward", "none", "prior_close")


def scan_days(bars: DataFrame) -> DataFrame:
    """Clean bars with what the fill needs to know within a UTC day: ``next``, the time of
    the next bar, and ``last_<c>``, the last non-null value of each column before it
    where the bar has none (null elsewhere).

    Only bars with the same seconds and fraction count, as just one such group of a series
    can be on its grid. Which one is not known before all bars are.
    """
    w = Window.partitionBy(*CHUNK, F.pmod(F.col("t"), F.lit(MINUTE_US))).orderBy("t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last = [F.when(F.col(c).isNull(), F.last(c, ignorenulls=True).over(before)).alias(f"last_{c}") for c in VALUES]
    return bars.select("*", F.lead("t").over(w).alias("next"), *last)


def materialise(bars: DataFrame) -> DataFrame:
    """Clean bars written once as a Parquet table below the shared checkpoint folder
    (``spark.checkpoint.dir``) and read back.

    The grid steps read the bars several times. Writing them once replaces repeated parsing
    and de-duplication of the raw lines by vectorised reads of the stored bars, and
    cuts the lineage, so a lost executor costs a re-read, not a recomputation
    from the raw lines. The bars are scanned day by day on the way (``scan_days``), while they
    are dealt out by day, so they are not shuffled again for the grid.
    ``session.drop_intermediate`` deletes the tables of finished runs.
    """
    lineage = ("ts", "file_id", "line_no", "landed_at")  # the time is also in t
    scanned = scan_days(bars).drop(*lineage)
    others = [c for c in scanned.columns if c not in ("t", *VALUES)]
    stored = store_intermediate(scanned.select(*others, *pack()), "clean_bars")
    return stored.select(*others, *unpack()).withColumn("ts", from_micros(F.col("t")))


def on_grid(bars: DataFrame) -> DataFrame:
    """Clean bars that sit exactly on their series' grid, with the series' first and last bar
    ``t0`` and ``t1`` (epoch microseconds) and the last grid point ``tl``."""
    series = bars.groupBy(*KEYS).agg(F.min("t").alias("t0"), F.max("t").alias("t1")).withColumn(
        "tl", F.col("t0") + floor_div(F.col("t1") - F.col("t0"), MINUTE_US) * MINUTE_US
    )
    # One row for each series, so the bars stay where they are.
    return bars.join(F.broadcast(series), KEYS).where(F.pmod(F.col("t") - F.col("t0"), F.lit(MINUTE_US)) == 0)


def _carry(summary: DataFrame, keys: tuple[str, ...], fill_cols: tuple[str, ...]) -> DataFrame:
    """From one row per series and day (``_first``, ``_last_<c>``): the first bar time of the next
    day with bars, ``_next_first``, and the last non-null values of all days before, ``_prev_<c>``."""
    ws = Window.partitionBy(*keys).orderBy("day")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        *keys, "day", F.lead("_first").over(ws).alias("_next_first"),
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_prev_{c}") for c in fill_cols],
    )


def _day_summary(rows: DataFrame, keys: tuple[str, ...], fill_cols: tuple[str, ...]) -> DataFrame:
    """A partial aggregate shrinks the rows to one per series and day before the shuffle."""
    return rows.groupBy(*keys, "day").agg(
        F.min("t").alias("_first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("t"))).alias(f"_last_{c}") for c in fill_cols],
    )


def carry_scan(
    rows: DataFrame, fill_cols: tuple[str, ...] = VALUES, end: str | None = "tl", keys: tuple[str, ...] = SERIES
) -> DataFrame:
    """Per series ordered by ``t``: ``nt``, the time of the next row (or ``end`` plus one
    minute after the last row), and ``f_<c>``, the last non-null value of each fill
    column at this or an earlier row. ``keys`` tell series apart.

    Rows must carry the chunk key (series, day). Windows run per chunk; a per-chunk
    summary (first time, last non-null value of each column), scanned per series,
    supplies the values across chunk borders.
    """
    chunk = [*keys, "day"]
    w = Window.partitionBy(*chunk).orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        F.lead("t").over(w).alias("_nt"),
        *[F.last(c, ignorenulls=True).over(running).alias(f"_f_{c}") for c in fill_cols],
    )
    # The chunk summary comes from the rows themselves, not from the window output, so the
    # rows are shuffled only once, for the window.
    carry = _carry(_day_summary(rows, keys, fill_cols), keys, fill_cols)
    tail = [F.col(end) + F.lit(MINUTE_US)] if end else []
    out = local.join(carry, chunk).withColumn("nt", F.coalesce(F.col("_nt"), F.col("_next_first"), *tail))
    for c in fill_cols:
        out = out.withColumn(f"f_{c}", F.coalesce(F.col(f"_f_{c}"), F.col(f"_prev_{c}")))
    return out.drop("_nt", "_next_first", *[f"_{p}_{c}" for p in ("f", "prev") for c in fill_cols])


def scanned_grid(bars: DataFrame) -> DataFrame:
    """On-grid bars with their forward-filled values ``f_<c>`` and the exclusive end
    ``nt`` of the grid points they own.

    Most bars know both from their own day. Only the last bar of each day, and those before
    which a column has no value that day, are joined with what other days carry over.
    """
    rows = on_grid(bars if "next" in bars.columns else scan_days(bars))
    filled = {f"f_{c}": F.coalesce(c, f"last_{c}") for c in VALUES}
    open_ended = F.col("next").isNull()
    for c in VALUES:
        open_ended = open_ended | F.coalesce(c, f"last_{c}").isNull()
    settled = rows.where(~open_ended).withColumns({"nt": F.col("next"), **filled})
    carry = _carry(_day_summary(rows, SERIES, VALUES), SERIES, VALUES)
    border = rows.where(open_ended).join(carry, CHUNK).withColumns({
        "nt": F.coalesce("next", "_next_first", F.col("tl") + MINUTE_US),
        **{f"f_{c}": F.coalesce(f, f"_prev_{c}") for c, f in zip(VALUES, filled.values())},
    })
    return settled.unionByName(border.select(*settled.columns)).drop("next", *[f"last_{c}" for c in VALUES])


def traded_bars(bars: DataFrame) -> DataFrame:
    """The delivered rows that hold a real bar: series, ``day``, ``t`` and the values as
    delivered. They come from the bars themselves; no grid is generated."""
    scan = scanned_grid(bars).where(F.col("open").isNotNull() & is_weekday_index(F.col("day")))
    return scan.select(*CHUNK, "t", *[F.col(f"f_{c}").alias(c) for c in VALUES])


def in_series_order(scan: DataFrame) -> DataFrame:
    """Scanned bars with each series in one task and in time order, as its files are written.
    The points generated from them stay in that order, so only the bars are shuffled and
    sorted, not the filled minutes.

    Values are sent once: a bar's own are its filled ones, except where it has none.
    """
    minutes = ((F.col("nt") - F.col("t")) / F.lit(MINUTE_US)).cast("long").alias("minutes")
    absent = [F.col(c).isNull().alias(f"no_{c}") for c in VALUES]
    sent = scan.select(*KEYS, minutes, *pack("f_"), *absent).repartition(*KEYS).sortWithinPartitions(*KEYS, "minute")
    return sent.select("*", *unpack("f_")).select(
        *KEYS, "t", (F.col("t") + F.col("minutes") * MINUTE_US).alias("nt"), *[f"f_{c}" for c in VALUES],
        *[F.when(~F.col(f"no_{c}"), F.col(f"f_{c}")).alias(c) for c in VALUES],
    )


def expand_points(scan: DataFrame, weekdays_only: bool) -> DataFrame:
    """Generate the grid points each scanned bar owns: ``k`` = 0 is the bar itself,
    ``k`` > 0 are the following minutes up to ``nt`` (exclusive). Adds ``ts`` and
    ``gday`` (the point's UTC day number).

    Two levels keep generated arrays small: first the UTC days the span touches
    (weekend days dropped here when ``weekdays_only``), then the minutes of each day.
    """
    n = ((F.col("nt") - F.col("t")) / F.lit(MINUTE_US)).cast("long")
    days = scan.withColumn("_n", n).withColumn(
        "gday", F.explode(F.sequence(day_index(F.col("t")), day_index(F.col("nt") - F.lit(MINUTE_US))))
    )
    if weekdays_only:
        days = days.where(is_weekday_index(F.col("gday")))
    k_lo = F.greatest(F.lit(0).cast("long"), ceil_div(F.col("gday") * DAY_US - F.col("t"), MINUTE_US))
    k_hi = F.least(F.col("_n") - 1, floor_div((F.col("gday") + 1) * DAY_US - 1 - F.col("t"), MINUTE_US))
    points = (
        days.withColumn("_k_lo", k_lo)
        .withColumn("_k_hi", k_hi)
        .where(F.col("_k_lo") <= F.col("_k_hi"))
        .withColumn("k", F.explode(F.sequence(F.col("_k_lo"), F.col("_k_hi"))))
    )
    return points.withColumn("ts", from_micros(F.col("t") + F.col("k") * MINUTE_US)).drop(
        "_n", "_k_lo", "_k_hi"
    )


def _flag(is_bar: F.Column) -> F.Column:
    return F.when(is_bar, F.col("open").isNull()).otherwise(F.lit(True))


def time_grid(bars: DataFrame) -> DataFrame:
    """Every grid point of every series, weekends included."""
    return expand_points(scanned_grid(bars), weekdays_only=False).select(*KEYS, "ts")


def aligned_bars(bars: DataFrame) -> DataFrame:
    """One row per series and grid point, weekends included; values of the clean bar
    at that point or null; ``missing_bar`` exactly when ``open`` is null."""
    pts = expand_points(scanned_grid(bars), weekdays_only=False)
    is_bar = F.col("k") == 0
    return pts.select(
        *KEYS, "ts", *[F.when(is_bar, F.col(c)).alias(c) for c in VALUES],
        _flag(is_bar).alias("missing_bar"),
    )


def filled_points(bars: DataFrame, fill: str = "forward", weekdays_only: bool = True, in_order: bool = False) -> DataFrame:
    """Grid points with values under a fill policy, keeping ``ts`` as a timestamp.

    ``forward``: each column takes its last non-null value at this or an earlier
    point (weekends included, no distance limit). ``none``: values as aligned.
    ``prior_close``: flagged points become a flat bar at the last non-null close
    with zero volume; other points are as under ``forward``. ``in_order`` arranges the
    points for writing (``in_series_order``).
    """
    if fill not in FILLS:
        raise ValueError(f"fill must be one of {FILLS}, not {fill!r}")
    scan = scanned_grid(bars)
    pts = expand_points(in_series_order(scan) if in_order else scan, weekdays_only=weekdays_only)
    is_bar = F.col("k") == 0
    flag = _flag(is_bar)
    if fill == "forward":
        vals = [F.col(f"f_{c}").alias(c) for c in VALUES]
    elif fill == "none":
        vals = [F.when(is_bar, F.col(c)).alias(c) for c in VALUES]
    else:
        vals = [F.when(flag, F.col("f_close")).otherwise(F.col(f"f_{c}")).alias(c) for c in VALUES[:4]]
        vals.append(F.when(flag, F.lit(0.0)).otherwise(F.col("f_volume")).alias("volume"))
    return pts.select(*KEYS, "ts", "gday", *vals, flag.alias("missing_bar"))


def weekday_points(start: F.Column, n: F.Column) -> F.Column:
    """How many of the ``n`` points ``start + k`` minutes (k = 0..n-1) fall Monday to Friday (UTC)."""
    first_day = day_index(start)
    last_day = day_index(start + (n - 1) * MINUTE_US)

    def in_day(acc: F.Column, d: F.Column) -> F.Column:
        return acc + F.when(is_weekday_index(d), points_in_day(start, n, d)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(first_day, last_day), F.lit(0).cast("long"), in_day)


def points_in_day(start: F.Column, n: F.Column, day: F.Column) -> F.Column:
    """How many of the ``n`` points ``start + k`` minutes (k = 0..n-1) fall on UTC day number ``day``."""
    lo = F.greatest(F.lit(0).cast("long"), ceil_div(day * DAY_US - start, MINUTE_US))
    hi = F.least(n - 1, floor_div((day + 1) * DAY_US - 1 - start, MINUTE_US))
    return F.greatest(hi - lo + 1, F.lit(0).cast("long"))


def build_dataset(bars: DataFrame, fill: str = "forward", weekdays_only: bool = True, in_order: bool = False) -> DataFrame:
    """The delivered dataset: per series, the filled and flagged one-minute bars,
    Monday to Friday by UTC day, with the time as ``yyyy-MM-ddTHH:mm:ssZ`` text."""
    pts = filled_points(bars, fill=fill, weekdays_only=weekdays_only, in_order=in_order)
    return pts.select(*KEYS, iso_utc(F.col("ts")).alias("timestamp"), *VALUES, "missing_bar")


def aligned_bars_sql(clean_sql: str = CLEAN_BARS_SQL) -> str:
    """DuckDB SQL of the aligned grid over the clean bars of ``clean_sql``: a
    materialised grid per series, left-joined to the bars (the brute-force shape
    the Spark plan avoids)."""
    return f"""
WITH clean AS ({clean_sql}),
b AS (SELECT *, epoch_us(ts) AS t FROM clean),
bounds AS (SELECT source, pair, side, min(t) AS t0, max(t) AS t1 FROM b GROUP BY ALL),
grid AS (
  SELECT source, pair, side, t0 + 60000000 * unnest(range(0, (t1 - t0) // 60000000 + 1)) AS t FROM bounds
)
SELECT g.source, g.pair, g.side, make_timestamptz(g.t) AS ts,
       b.open, b.high, b.low, b.close, b.volume, b.open IS NULL AS missing_bar
FROM grid g LEFT JOIN b USING (source, pair, side, t)
"""


def _filled_sql(clean_sql: str) -> str:
    return f"""
WITH aligned AS ({aligned_bars_sql(clean_sql)})
SELECT source, pair, side, ts, missing_bar,
       open AS raw_open, high AS raw_high, low AS raw_low, close AS raw_close, volume AS raw_volume,
       last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM aligned
WINDOW w AS (PARTITION BY source, pair, side ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


_WEEKDAY = "isodow(make_timestamp(epoch_us(ts))) <= 5"
_TEXT_TS = "strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%SZ') AS \"timestamp\""


def build_dataset_sql(clean_sql: str = CLEAN_BARS_SQL) -> str:
    """DuckDB SQL of the delivered dataset: forward fill per column, then weekdays."""
    return f"""
SELECT source, pair, side, {_TEXT_TS}, open, high, low, close, volume, missing_bar
FROM ({_filled_sql(clean_sql)}) WHERE {_WEEKDAY}
"""


ALIGNED_BARS_SQL = aligned_bars_sql()

# What build_dataset returns.
BUILD_DATASET_SQL = build_dataset_sql()

# The dataset without the fill: aligned values, weekdays only.
BUILD_DATASET_NO_FILL_SQL = f"""
SELECT source, pair, side, {_TEXT_TS}, raw_open AS open, raw_high AS high, raw_low AS low,
       raw_close AS close, raw_volume AS volume, missing_bar
FROM ({_filled_sql(CLEAN_BARS_SQL)}) WHERE {_WEEKDAY}
"""

# Flagged minutes become flat bars at the prior close with zero volume.
BUILD_DATASET_PRIOR_CLOSE_SQL = f"""
SELECT source, pair, side, {_TEXT_TS},
       CASE WHEN missing_bar THEN close ELSE open END AS open,
       CASE WHEN missing_bar THEN close ELSE high END AS high,
       CASE WHEN missing_bar THEN close ELSE low END AS low,
       close,
       CASE WHEN missing_bar THEN 0.0 ELSE volume END AS volume, missing_bar
FROM ({_filled_sql(CLEAN_BARS_SQL)}) WHERE {_WEEKDAY}
"""

# The filled dataset with Saturday and Sunday kept.
BUILD_DATASET_WITH_WEEKENDS_SQL = f"""
SELECT source, pair, side, {_TEXT_TS}, open, high, low, close, volume, missing_bar
FROM ({_filled_sql(CLEAN_BARS_SQL)})
"""

# Every grid point of every series.
TIME_GRID_SQL = f"SELECT source, pair, side, ts FROM ({ALIGNED_BARS_SQL})"
