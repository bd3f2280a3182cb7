"""What research does with the delivered dataset: longer bars, correlated returns and
backtests. All of it uses real bars only, never filled minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.times import floor_div, from_micros, iso_utc
from barforge.operators.grid import BUILD_DATASET_SQL
from barforge.schema import DAY_US, HOUR_US, MINUTE_US, SERIES

KEYS = list(SERIES)
FRAMES = {"5m": 5 * MINUTE_US, "1h": HOUR_US, "1d": DAY_US}

# Rows of a series that one window of a backtest holds beside those it looks back on.
BLOCK = 4096


def _start(t: Column, length: int) -> Column:
    return t - F.pmod(t, F.lit(length))


def resample_bars(traded: DataFrame) -> DataFrame:
    """Five-minute, hourly and daily bars of each series, from ``grid.traded_bars``.

    The five-minute bars are aggregated first. Each then joins its hour and its day, with
    the times of its first and last minute, so longer bars cost a pass over a fifth of the
    rows, not over all minutes again.
    """
    def bars(rows: DataFrame, *keys: str, first: str, last: str, count: Column) -> DataFrame:
        return rows.groupBy(*KEYS, *keys).agg(
            F.min_by("open", first).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by("close", last).alias("close"), F.sum("volume").alias("volume"), count.alias("bars"),
            F.min(first).alias("first"), F.max(last).alias("last"),
        )

    short = bars(traded.withColumn("start", _start(F.col("t"), FRAMES["5m"])), "start", first="t", last="t", count=F.count(F.lit(1)))
    frames = F.array(*[F.struct(F.lit(n).alias("frame"), _start(F.col("start"), size).alias("start")) for n, size in FRAMES.items()])
    framed = short.withColumn("in", F.explode(frames)).withColumns({"frame": F.col("in.frame"), "start": F.col("in.start")})
    return bars(framed, "frame", "start", first="first", last="last", count=F.sum("bars")).select(
        *KEYS, "frame", iso_utc(from_micros(F.col("start"))).alias("timestamp"), "open", "high", "low", "close", "volume", "bars"
    )


def hourly_returns(traded: DataFrame) -> DataFrame:
    """Change of the close from one clock hour to the next; none over hours without a bar."""
    hours = traded.groupBy(*KEYS, floor_div(F.col("t"), HOUR_US).alias("hour")).agg(F.max_by("close", "t").alias("close"))
    in_order = Window.partitionBy(*KEYS).orderBy("hour")  # one row for each hour of a series
    before = F.when(F.lag("hour").over(in_order) == F.col("hour") - 1, F.lag("close").over(in_order))
    change = F.when(F.col("before") > 0, F.col("close") / F.col("before") - 1)
    return hours.withColumn("before", before).select(*KEYS, "hour", change.alias("change")).where("change is not null")


def return_correlations(traded: DataFrame) -> DataFrame:
    """Per feed, the correlation of hourly bid returns of each two pairs over common hours.

    An hour of a feed holds one return for each pair, a few dozen, which are paired up
    within the row. Deviations are sums that Spark merges, so those rows are added up before
    they are shuffled. Fewer than three common hours, or a pair that always returns the
    same, have no correlation.
    """
    returns = hourly_returns(traded.where(F.col("side") == "bid"))
    hours = returns.groupBy("source", "hour").agg(F.sort_array(F.collect_list(F.struct("pair", "change"))).alias("all"))
    rest = lambda i: F.slice("all", i + 2, F.size("all"))
    couples = F.flatten(F.transform("all", lambda a, i: F.transform(rest(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    rows = hours.select("source", F.explode(couples).alias("both")).select(
        "source", F.col("both.a.pair").alias("pair_a"), F.col("both.b.pair").alias("pair_b"),
        F.col("both.a.change").alias("a"), F.col("both.b.change").alias("b"),
    )
    moves = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return rows.groupBy("source", "pair_a", "pair_b").agg(
        F.count(F.lit(1)).alias("hours"), F.when((F.count(F.lit(1)) >= 3) & moves, correlation).alias("correlation")
    )


def _numbered(traded: DataFrame) -> DataFrame:
    """Adds ``i``, a row's place in its series from 0: its place in the day plus the rows of
    all days before."""
    days = traded.groupBy(*KEYS, "day").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*KEYS, "day", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*KEYS, "day").orderBy("t")) - 1
    return traded.withColumn("place", place).join(days, [*KEYS, "day"]).withColumn("i", F.col("before") + F.col("place"))


def _signals(traded: DataFrame, n: int) -> DataFrame:
    """Rows whose close leaves the channel of the ``n`` rows before them: ``direction``, and
    the time and open of the row after.

    Series are cut into blocks of rows. A block also holds the ``n`` rows before it and the
    one after it, so channels run on across days and no window reads a whole series.
    """
    size = max(BLOCK, n)
    own, place = floor_div(F.col("i"), size), F.pmod(F.col("i"), F.lit(size))
    blocks = F.array_compact(F.array(own, F.when(place >= size - n, own + 1), F.when(place == 0, own - 1)))
    rows = _numbered(traded).select(*KEYS, "i", "t", "open", "high", "low", "close", F.explode(blocks).alias("block"))
    in_order = Window.partitionBy(*KEYS, "block").orderBy("i")
    channel = in_order.rowsBetween(-n, -1)
    seen = rows.select(
        *KEYS, "block", "i", "close", F.max("high").over(channel).alias("top"), F.min("low").over(channel).alias("bottom"),
        F.lead("t").over(in_order).alias("entry"), F.lead("open").over(in_order).alias("entry_price"),
    ).where((F.col("block") == own) & (F.col("i") >= n) & F.col("entry").isNotNull())
    up, down = (F.coalesce(c, F.lit(False)) for c in (F.col("close") > F.col("top"), F.col("close") < F.col("bottom")))
    return seen.withColumn("direction", F.when(up & ~down, 1).when(down & ~up, -1)).where("direction is not null")


def breakout_trades(traded: DataFrame, instruments: DataFrame, n: int = 60) -> DataFrame:
    """Trades of a channel breakout: buy when a close exceeds the highest high of the ``n``
    real bars before it, sell when it falls below their lowest low, at the next bar's open.

    A position is held until the opposite signal reverses it, and the last one until the
    series' last close. Repeated signals are dropped within each block first; what is left,
    about one row for each trade, is then compared along the series.
    """
    signals = _signals(traded, n)
    for keys in ([*KEYS, "block"], KEYS):
        held = F.lag("direction").over(Window.partitionBy(*keys).orderBy("i"))
        signals = signals.withColumn("held", held).where(~F.col("direction").eqNullSafe(F.col("held")))
    last = traded.groupBy(*KEYS).agg(F.max("t").alias("end"), F.max_by("close", "t").alias("end_price"))
    in_order = Window.partitionBy(*KEYS).orderBy("i")
    trades = signals.withColumns({"exit": F.lead("entry").over(in_order), "exit_price": F.lead("entry_price").over(in_order)})
    open_at_end = F.col("exit").isNull()
    trades = trades.join(last, KEYS).withColumns({
        "exit_price": F.when(open_at_end, F.col("end_price")).otherwise(F.col("exit_price")), "exit": F.coalesce("exit", "end"),
    }).join(instruments.select("pair", "pip_size"), "pair", "left")
    pips = F.col("direction") * (F.col("exit_price") - F.col("entry_price")) / F.col("pip_size")
    return trades.select(
        *KEYS, iso_utc(from_micros(F.col("entry"))).alias("entry_timestamp"), "direction", "entry_price",
        iso_utc(from_micros(F.col("exit"))).alias("exit_timestamp"), "exit_price", pips.alias("pips"),
    )


_REAL_SQL = f"""
SELECT source, pair, side, strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') AS ts, open, high, low, close, volume
FROM ({BUILD_DATASET_SQL}) WHERE NOT missing_bar
"""

# Each frame by its own pass over the real minutes.
RESAMPLE_BARS_SQL = f"""
WITH r AS ({_REAL_SQL}),
f AS (SELECT *, unnest(['5m', '1h', '1d']) AS frame, unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS size FROM r)
SELECT source, pair, side, frame, strftime(time_bucket(size, ts, TIMESTAMP '2000-01-01'), '%Y-%m-%dT%H:%M:%SZ') AS "timestamp",
       arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, ts) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM f GROUP BY ALL
"""

# Correlations of hourly returns, by joining the hours of two pairs.
RETURN_CORRELATIONS_SQL = f"""
WITH h AS (SELECT source, pair, date_trunc('hour', ts) AS hour, arg_max_null(close, ts) AS close
           FROM ({_REAL_SQL}) WHERE side = 'bid' GROUP BY ALL),
r AS (SELECT a.source, a.pair, a.hour, a.close / b.close - 1 AS change FROM h a JOIN h b
      ON a.source = b.source AND a.pair = b.pair AND b.hour = a.hour - INTERVAL 1 HOUR AND b.close > 0 AND a.close IS NOT NULL)
SELECT a.source, a.pair AS pair_a, b.pair AS pair_b, count(*) AS hours,
       CASE WHEN count(*) >= 3 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.source = b.source AND a.hour = b.hour AND a.pair < b.pair GROUP BY ALL
"""

# Breakout trades over 60 rows, by windows over whole series.
BACKTEST_BREAKOUT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER s AS i, max(high) OVER c AS top, min(low) OVER c AS bottom,
         lead(ts) OVER s AS entry, lead(open) OVER s AS entry_price,
         last_value(ts) OVER a AS last_ts, last_value(close) OVER a AS last_close
  FROM ({_REAL_SQL})
  WINDOW s AS (PARTITION BY source, pair, side ORDER BY ts), c AS (s ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING),
         a AS (s ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
d AS (SELECT *, coalesce(close > top, false)::INTEGER - coalesce(close < bottom, false)::INTEGER AS direction FROM r
      WHERE i > 60 AND entry IS NOT NULL),
t AS (SELECT *, lag(direction) OVER s AS held FROM d WHERE direction <> 0 WINDOW s AS (PARTITION BY source, pair, side ORDER BY ts)),
e AS (SELECT *, lead(entry) OVER s AS next_entry, lead(entry_price) OVER s AS next_price FROM t
      WHERE held IS NULL OR held <> direction WINDOW s AS (PARTITION BY source, pair, side ORDER BY ts)),
x AS (SELECT *, coalesce(next_entry, last_ts) AS exit_ts, CASE WHEN next_entry IS NULL THEN last_close ELSE next_price END AS exit_price FROM e)
SELECT x.source, x.pair, x.side, strftime(entry, '%Y-%m-%dT%H:%M:%SZ') AS entry_timestamp, direction, entry_price,
       strftime(exit_ts, '%Y-%m-%dT%H:%M:%SZ') AS exit_timestamp, exit_price, direction * (exit_price - entry_price) / pip_size AS pips
FROM x LEFT JOIN instruments USING (pair)
"""
