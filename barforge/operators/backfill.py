"""One dataset per pair and side out of several feeds of it.

Feeds are merged minute by minute before anything is filled, so a gap of the best feed
takes another feed's real bar where there is one, and only what all feeds lack is filled
forward. Bars are taken whole: no bar mixes the values of two feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.times import iso_utc
from barforge.operators.clean import CLEAN_BARS_SQL
from barforge.operators.grid import build_dataset_sql, expand_points, scanned_grid
from barforge.schema import MINUTE_US, SERIES, VALUES


def merge_feeds(bars: DataFrame) -> DataFrame:
    """For each pair, side and whole minute, the bar of the best feed that has one with an
    open price.

    Feeds rank by their number of such bars, most first, then by name. ``feed`` names the
    chosen one; ``source`` is blank, as the merged bars are one series. The choice is a
    ``min`` over a struct that starts with the rank, which Spark aggregates before the
    shuffle.
    """
    usable = bars.where(F.col("open").isNotNull() & (F.pmod(F.col("t"), F.lit(MINUTE_US)) == 0))
    best_first = Window.partitionBy("pair", "side").orderBy(F.desc("bars"), "source")
    ranks = usable.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("bars")).select(*SERIES, F.row_number().over(best_first).alias("rank"))
    chosen = F.min(F.struct("rank", "source", *VALUES)).alias("chosen")
    return usable.join(ranks, list(SERIES)).groupBy("pair", "side", "day", "t").agg(chosen).select(
        F.lit("").alias("source"), "pair", "side", "day", "t",
        *[F.col(f"chosen.{c}").alias(c) for c in VALUES], F.col("chosen.source").alias("feed"),
    )


def backfilled_dataset(merged: DataFrame) -> DataFrame:
    """The delivered dataset of merged bars: filled forward, Monday to Friday. ``source``
    names the feed of a real bar and is null for filled minutes."""
    real = F.col("k") == 0  # every merged bar has an open price
    return expand_points(scanned_grid(merged), weekdays_only=True).select(
        "pair", "side", iso_utc(F.col("ts")).alias("timestamp"), *[F.col(f"f_{c}").alias(c) for c in VALUES],
        (~real).alias("missing_bar"), F.when(real, F.col("feed")).alias("source"),
    )


_MERGED_SQL = f"""
WITH usable AS (SELECT * FROM ({CLEAN_BARS_SQL}) WHERE open IS NOT NULL AND epoch_us(ts) % 60000000 = 0),
bars_of AS (SELECT source, pair, side, count(*) AS bars FROM usable GROUP BY ALL)
SELECT DISTINCT ON (pair, side, ts) '' AS source, source AS feed, pair, side, ts, open, high, low, close, volume
FROM usable JOIN bars_of USING (source, pair, side) ORDER BY pair, side, ts, bars DESC, source
"""

# What backfilled_dataset returns: the dataset over the merged bars, with their feeds.
BACKFILLED_DATASET_SQL = f"""
SELECT d.pair, d.side, d."timestamp", d.open, d.high, d.low, d.close, d.volume, d.missing_bar, m.feed AS source
FROM ({build_dataset_sql(_MERGED_SQL)}) d LEFT JOIN ({_MERGED_SQL}) m
ON m.pair = d.pair AND m.side = d.side AND strftime(make_timestamp(epoch_us(m.ts)), '%Y-%m-%dT%H:%M:%SZ') = d."timestamp"
"""
