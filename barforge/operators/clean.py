"""One bar per series and timestamp after merging every landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.packing import pack, unpack
from barforge.operators.ingest import PARSE_BAR_TIMES_SQL, typed_lines, with_time_keys
from barforge.schema import SERIES, VALUES
from barforge.session import deal

CLEAN_COLUMNS = (*SERIES, "ts", *VALUES, "file_id", "line_no")


def resolve_duplicates(lines: DataFrame, expected: int | None = None) -> DataFrame:
    """Keep one line per (series, ts): the one whose file landed last, then the larger
    file_id, then the larger line_no. All five values come from that one line.

    ``lines`` are typed lines (``typed_lines``), copies allowed; ``expected`` is their number,
    if known. The pick is a ``max`` over a struct ordered by (landed_at, file_id, line_no).
    Lines are shuffled by series and day, so a busy pair spreads over many tasks, and
    the grid's steps within a day need no further shuffle. Output keeps ``t`` and ``day``
    for the grid.
    """
    lineage = ["landed_at", "file_id", "line_no"]
    sent = deal(with_time_keys(lines).select(*SERIES, "day", *lineage, *pack()), expected, *SERIES, "day")
    keyed = sent.select(*SERIES, "day", *lineage, *unpack())
    pick = F.max(F.struct("landed_at", "file_id", "line_no", *VALUES)).alias("w")
    # ts is rebuilt from its exact microseconds rather than carried as a fourth key.
    return keyed.groupBy(*SERIES, "day", "t").agg(pick).select(
        *SERIES, "day", "t", F.timestamp_micros(F.col("t")).alias("ts"), *[F.col(f"w.{c}").alias(c) for c in VALUES],
        F.col("w.file_id").alias("file_id"), F.col("w.line_no").alias("line_no"),
        F.col("w.landed_at").alias("landed_at"),
    )


def keyed_clean_bars(bar_extracts: DataFrame, extract_files: DataFrame, expected: int | None = None) -> DataFrame:
    """Clean bars with their grid keys ``t`` and ``day`` (used by every downstream step).
    ``expected`` is the number of landed lines, if known."""
    return resolve_duplicates(typed_lines(bar_extracts, extract_files, distinct=False), expected)


def clean_bars(bar_extracts: DataFrame, extract_files: DataFrame) -> DataFrame:
    """The clean bar table: one row per series and ts, NaN as null, latest-landed file wins."""
    return keyed_clean_bars(bar_extracts, extract_files).select(*CLEAN_COLUMNS)


def clean_bars_sql(line_filter: str = "TRUE", bar_filter: str = "TRUE") -> str:
    """DuckDB SQL of clean bars over the readable lines that pass ``line_filter``
    (which may use ``landed_at``), keeping bars that pass ``bar_filter`` (on ``ts``).

    NaN is recognised by its text form: DuckDB may fold ``isnan`` on a Parquet
    column to false from the column statistics once a selective filter applies.
    """
    return f"""
WITH parsed AS ({PARSE_BAR_TIMES_SQL}),
lines AS (
  SELECT DISTINCT ON (file_id, line_no) * FROM bar_extracts
), ok AS (
  SELECT l.file_id, l.line_no, l.source, l.pair, l.side, p.ts,
         CASE WHEN (lower(CAST(l.open AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.open END AS open,
         CASE WHEN (lower(CAST(l.high AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.high END AS high,
         CASE WHEN (lower(CAST(l.low AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.low END AS low,
         CASE WHEN (lower(CAST(l.close AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.close END AS close,
         CASE WHEN (lower(CAST(l.volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.volume END AS volume,
         f.landed_at
  FROM lines l JOIN parsed p USING (file_id, line_no)
  LEFT JOIN extract_files f ON f.file_id = l.file_id
  WHERE p.status = 'ok' AND ({line_filter})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, pair, side, ts
                               ORDER BY landed_at DESC NULLS LAST, file_id DESC, line_no DESC) AS rn
  FROM ok
)
SELECT source, pair, side, ts, open, high, low, close, volume, file_id, line_no FROM ranked
WHERE rn = 1 AND ({bar_filter})
"""


# What clean_bars returns, as DuckDB SQL: rank the readable lines of each
# (series, ts) by landing time, file and line, and keep the first.
CLEAN_BARS_SQL = clean_bars_sql()
