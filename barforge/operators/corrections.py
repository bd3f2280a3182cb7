"""What each correction file changes in the delivered dataset.

A correction is judged against the state of the data just before it landed: all files that
landed earlier, none that landed later. A timeline keeps, for each minute of a series, which
file's line counted from when to when, so the bars of any past state are a filter on it and
no state is built as a whole. Only the days around a correction's own lines are built,
before and after it: from the last bar before them that every state has in full to the
first such bar after them. Outside of these two, nothing can differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.times import day_index, floor_div, iso_utc
from barforge.operators.clean import clean_bars_sql
from barforge.operators.grid import build_dataset_sql, carry_scan, expand_points
from barforge.operators.ingest import with_time_keys
from barforge.schema import MINUTE_US, SERIES, VALUES
from barforge.session import store_intermediate

KEYS = list(SERIES)
CHANGE = [*KEYS, "correction"]


def bar_timeline(lines: DataFrame) -> DataFrame:
    """Each file's bar for each minute of a series, with ``since``, the file's place in
    landing order, and ``until``, the place of the next file that replaces the bar.

    ``lines`` are typed lines. Files are ordered by landing time, those without one first,
    then by id; of several lines of a file for one minute the last counts.
    """
    since = F.struct("landed_at", "file_id").alias("since")
    last = F.max(F.struct("line_no", *VALUES)).alias("last")
    bars = with_time_keys(lines).groupBy(*KEYS, "day", "t", since).agg(last)
    replaced = F.lead("since").over(Window.partitionBy(*KEYS, "day", "t").orderBy("since"))
    return bars.select(*KEYS, "day", "t", "since", replaced.alias("until"), *[F.col(f"last.{c}").alias(c) for c in VALUES])


def _offset(t: Column) -> Column:
    """Seconds and fraction of a time; a series' grid has those of its first bar."""
    return F.pmod(t, F.lit(MINUTE_US))


def _touched(timeline: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per correction and series: first and last bar time in the file, and the first and
    last of the series before and after it."""
    files = timeline.groupBy(*KEYS, "since").agg(F.min("t").alias("low"), F.max("t").alias("high"))
    landed = Window.partitionBy(*KEYS).orderBy("since")  # one row for each file of a series
    earlier = landed.rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumns({
        "start_before": F.min("low").over(earlier), "end_before": F.max("high").over(earlier),
    }).withColumns({
        "start_after": F.least("start_before", "low"), "end_after": F.greatest("end_before", "high"),
        "correction": F.col("since.file_id"),
    })
    return files.join(corrections.select(F.col("file_id").alias("correction")), "correction", "left_semi")


def _ranges(timeline: DataFrame, touched: DataFrame) -> DataFrame:
    """Adds ``from`` and ``to``, the nearest full bars on earlier and later days that no state
    since before the correction lacks; null where there is none."""
    full = F.lit(True)
    for c in VALUES:
        full = full & F.col(c).isNotNull()
    minutes = timeline.groupBy(*KEYS, "day", "t").agg(F.min("since").alias("known"), F.min(full).alias("full"))
    days = minutes.where("full").groupBy(*KEYS, "day", _offset(F.col("t")).alias("offset"), "known").agg(
        F.min("t").alias("first"), F.max("t").alias("last")
    )
    # A few rows for each day of a series against each of its corrections, added up at once.
    steady = (F.col("known") < F.col("since")) & (F.col("offset") == _offset(F.col("start_before"))) & (F.col("offset") == _offset(F.col("start_after")))
    near = touched.select(*CHANGE, "since", "low", "high", "start_before", "start_after").join(days, KEYS).where(steady)
    near = near.groupBy(*CHANGE).agg(
        F.max(F.when(F.col("day") < day_index(F.col("low")), F.col("last"))).alias("from"),
        F.min(F.when(F.col("day") > day_index(F.col("high")), F.col("first"))).alias("to"),
    )
    return touched.join(near, CHANGE, "left")


def correction_impact(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """The delivered rows that each correction file inserts, deletes or updates, with the
    values and flag after it (null when deleted). Minutes filled from a changed bar count,
    however far the fill carries them."""
    timeline = store_intermediate(bar_timeline(lines), "bar_timeline")
    ranges = _ranges(timeline, _touched(timeline, extract_files.where(F.col("kind") == "correction")))
    first, last = F.coalesce("from", "start_after"), F.coalesce("to", "end_after")
    days = ranges.select(
        *CHANGE, F.col("since").alias("at"), "from", "to", "start_before", "end_before", "start_after", "end_after",
        F.explode(F.sequence(day_index(first), day_index(last))).alias("day"),
    )
    bars = timeline.join(days, [*KEYS, "day"]).where(F.col("t").between(first, last))

    def state(after: bool, counts: Column) -> Column:
        name = "after" if after else "before"
        bounds = [F.col(f"{edge}_{name}").alias(edge) for edge in ("start", "end")]
        return F.when(counts, F.struct(F.lit(after).alias("after"), *bounds))

    known, replaced = F.col("since"), F.col("until")
    before = state(False, (known < F.col("at")) & (replaced.isNull() | (replaced >= F.col("at"))))
    after = state(True, (known <= F.col("at")) & (replaced.isNull() | (replaced > F.col("at"))))
    bars = bars.withColumn("state", F.explode(F.array_compact(F.array(before, after))))
    bars = bars.select(*CHANGE, "state.*", "to", "day", "t", *VALUES).where(_offset(F.col("t")) == _offset(F.col("start")))
    grid_end = F.col("start") + floor_div(F.col("end") - F.col("start"), MINUTE_US) * MINUTE_US
    scan = carry_scan(bars.withColumn("tl", grid_end), keys=(*CHANGE, "after")).where("to is null or t < to")
    missing = (F.col("k") > 0) | F.col("open").isNull()
    row = F.struct(*[F.col(f"f_{c}").alias(c) for c in VALUES], missing.alias("missing_bar"))
    both = expand_points(scan, weekdays_only=True).groupBy(*CHANGE, "ts").agg(
        F.max(F.when(~F.col("after"), row)).alias("old"), F.max(F.when(F.col("after"), row)).alias("new")
    )
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col("correction").alias("file_id"), *KEYS, iso_utc(F.col("ts")).alias("timestamp"), change.alias("change"), "new.*"
    )


def _state_sql(operator: str) -> str:
    """The dataset before (<) or at (<=) each correction, built from all lines landed by then.
    The correction's id travels in ``source``, so each state is a series of its own."""
    order = "(coalesce(f.landed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), l.file_id)"
    at = "(coalesce(c.landed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), c.file_id)"
    clean = f"""
SELECT DISTINCT ON (c.file_id, l.source, l.pair, l.side, l.ts)
       {{'correction': c.file_id, 'source': l.source}} AS source, l.pair, l.side, l.ts, l.open, l.high, l.low, l.close, l.volume
FROM all_lines l LEFT JOIN extract_files f ON f.file_id = l.file_id
JOIN extract_files c ON c.kind = 'correction' AND {order} {operator} {at}
JOIN (SELECT DISTINCT file_id, source, pair, side FROM all_lines) s
ON s.file_id = c.file_id AND s.source = l.source AND s.pair = l.pair AND s.side = l.side
ORDER BY c.file_id, l.source, l.pair, l.side, l.ts, f.landed_at DESC NULLS LAST, l.file_id DESC, l.line_no DESC
"""
    return build_dataset_sql(clean)


# Two separate builds for each correction, compared row by row.
_EVERY_LINE_SQL = clean_bars_sql().replace("PARTITION BY source, pair, side, ts", "PARTITION BY file_id, line_no")
CORRECTION_IMPACT_ROWS_SQL = f"""
WITH all_lines AS MATERIALIZED ({_EVERY_LINE_SQL}),
old AS ({_state_sql('<')}), new AS ({_state_sql('<=')})
SELECT coalesce(new.source, old.source).correction AS file_id, coalesce(new.source, old.source).source AS source, pair, side, "timestamp",
       CASE WHEN old.source IS NULL THEN 'insert' WHEN new.source IS NULL THEN 'delete' ELSE 'update' END AS change,
       new.open, new.high, new.low, new.close, new.volume, new.missing_bar
FROM old FULL JOIN new USING (source, pair, side, "timestamp")
WHERE (old.source IS NULL) <> (new.source IS NULL)
   OR (old.open, old.high, old.low, old.close, old.volume, old.missing_bar)
      IS DISTINCT FROM (new.open, new.high, new.low, new.close, new.volume, new.missing_bar)
"""
