"""Names, schemas and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# A series is one data feed's bid or ask bars for one currency pair.
SERIES: tuple[str, ...] = ("source", "pair", "side")

# The five bar values, in delivered order.
VALUES: tuple[str, ...] = ("open", "high", "low", "close", "volume")

# Columns of one delivered per-series file, in order.
DATASET_COLUMNS: tuple[str, ...] = ("timestamp", *VALUES, "missing_bar")

# The six major pairs, as the panel lays them out.
MAJORS: tuple[str, ...] = ("EURUSD", "USDJPY", "GBPUSD", "USDCHF", "AUDUSD", "USDCAD")

# Default note of the delivered metadata record.
DEFAULT_NOTE = (
    "Rolling 5-year weekday-only data (Sat/Sun excluded); "
    "missing weekday minutes forward-filled and flagged via missing_bar."
)

# Microsecond constants used for exact integer time arithmetic.
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Text form of a delivered timestamp: ISO 8601 in UTC, whole seconds.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

BAR_EXTRACTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("time_text", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in VALUES],
    ]
)

EXTRACT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("chunk_start", T.TimestampType()),
        T.StructField("chunk_end", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

EXTRACT_RANGES = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("base_ccy", T.StringType()),
        T.StructField("quote_ccy", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("pip_size", T.DoubleType()),
        T.StructField("price_decimals", T.IntegerType()),
        T.StructField("is_major", T.BooleanType()),
    ]
)

# One delivered per-series file as it is read back (series columns come from folder names).
DATASET_FILE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in VALUES],
        T.StructField("missing_bar", T.BooleanType()),
    ]
)

# The metadata record as its JSON file holds it.
METADATA_FILE = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("missing_bars", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "bar_extracts": BAR_EXTRACTS,
    "extract_files": EXTRACT_FILES,
    "extract_ranges": EXTRACT_RANGES,
    "instruments": INSTRUMENTS,
}
