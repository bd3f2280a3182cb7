"""Why minutes of the delivered dataset are filled: each gets the first cause that holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.times import day_index, floor_div, micros
from barforge.operators.clean import CLEAN_BARS_SQL
from barforge.operators.grid import ALIGNED_BARS_SQL, expand_points, scanned_grid
from barforge.schema import MINUTE_US, SERIES
from barforge.session import deal

KEYS = list(SERIES)


def _minute(t: F.Column) -> F.Column:
    return t - F.pmod(t, F.lit(MINUTE_US))


def extracted_chunks(extract_files: DataFrame) -> DataFrame:
    """Per series and UTC day, the chunks that complete extractions cover, as a list of
    first and last minute. A chunk over several days stands under each of them."""
    done = extract_files.where((F.col("kind") == "extract") & (F.col("status") == "complete"))
    chunk = F.struct(micros(F.col("chunk_start")).alias("first"), micros(F.col("chunk_end")).alias("last"))
    days = done.select(*KEYS, chunk.alias("chunk")).withColumn(
        "day", F.explode(F.sequence(day_index(F.col("chunk.first")), day_index(F.col("chunk.last"))))
    )
    return days.groupBy(*KEYS, "day").agg(F.collect_set("chunk").alias("chunks"))


def gap_causes(bars: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Filled minutes of each series by cause, and the days they fall on.

    Causes, the first that holds: ``unusable`` (the series has a bar in the minute, without
    an open or off its grid), ``not_extracted`` (no complete extraction covers it),
    ``closed`` (no series has a bar in it), ``feed_gap`` (another series of the pair has
    one), ``quiet`` (only other pairs have one).

    Filled minutes and bars go into one table that is shuffled by minute once. Within a
    minute, which holds at most a few rows of each series, windows tell who has a bar.
    """
    points = expand_points(scanned_grid(bars), weekdays_only=True).where((F.col("k") > 0) | F.col("open").isNull())
    filled = points.select(*KEYS, F.col("gday").alias("day"), _minute(F.col("t") + F.col("k") * MINUTE_US).alias("minute"))
    within = F.exists("chunks", lambda c: F.col("minute").between(c["first"], c["last"]))
    filled = filled.join(extracted_chunks(extract_files), [*KEYS, "day"], "left").select(
        *KEYS, "day", "minute", F.coalesce(within, F.lit(False)).alias("extracted"), F.lit(False).alias("bar")
    )
    present = bars.select(*KEYS, "day", _minute(F.col("t")).alias("minute"), F.lit(True).alias("extracted"), F.lit(True).alias("bar"))
    spans = bars.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("bars"), (F.max("t") - F.min("t")).alias("span"))
    minutes = spans.agg(F.sum(F.col("bars") + floor_div(F.col("span"), MINUTE_US))).first()[0]  # no fewer than there are rows
    rows = deal(filled.unionByName(present), minutes, "minute")
    for name, keys in (("own", KEYS), ("same_pair", ["pair"]), ("any", [])):
        rows = rows.withColumn(name, F.max("bar").over(Window.partitionBy("minute", *sorted(keys))))
    cause = (
        F.when(F.col("own"), "unusable").when(~F.col("extracted"), "not_extracted").when(~F.col("any"), "closed")
        .when(F.col("same_pair"), "feed_gap").otherwise("quiet")
    )
    days = rows.where(~F.col("bar")).groupBy(*KEYS, cause.alias("cause"), "day").agg(F.count(F.lit(1)).alias("minutes"))
    return days.groupBy(*KEYS, "cause").agg(F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("days"))


# What gap_causes returns, by looking each filled minute up in the bars and the landing log.
GAP_CAUSES_SQL = f"""
WITH g AS (SELECT source, pair, side, date_trunc('minute', make_timestamp(epoch_us(ts))) AS m FROM ({ALIGNED_BARS_SQL})
           WHERE missing_bar AND isodow(make_timestamp(epoch_us(ts))) <= 5),
b AS (SELECT DISTINCT source, pair, side, date_trunc('minute', make_timestamp(epoch_us(ts))) AS m FROM ({CLEAN_BARS_SQL})),
x AS (SELECT DISTINCT source, pair, side, make_timestamp(epoch_us(chunk_start)) AS a, make_timestamp(epoch_us(chunk_end)) AS z
      FROM extract_files WHERE kind = 'extract' AND status = 'complete')
SELECT source, pair, side, CASE
         WHEN (source, pair, side, m) IN (SELECT (source, pair, side, m) FROM b) THEN 'unusable'
         WHEN NOT EXISTS (SELECT 1 FROM x WHERE x.source = g.source AND x.pair = g.pair AND x.side = g.side AND g.m BETWEEN a AND z) THEN 'not_extracted'
         WHEN m NOT IN (SELECT m FROM b) THEN 'closed'
         WHEN (pair, m) IN (SELECT (pair, m) FROM b) THEN 'feed_gap'
         ELSE 'quiet' END AS cause,
       count(*) AS minutes, count(DISTINCT m::DATE) AS days
FROM g GROUP BY ALL
"""
