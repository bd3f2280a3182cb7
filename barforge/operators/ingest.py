"""From landed raw lines to typed bar lines with lineage.

Landed rows may repeat whole (same ``file_id`` and ``line_no``, all columns
equal); every report here counts such copies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.times import day_index, micros, nan_to_null, parse_stripped, strip_ws, stripped_status
from barforge.schema import SERIES, VALUES

LINE_KEY = ("file_id", "line_no")


def distinct_lines(bar_extracts: DataFrame) -> DataFrame:
    """One row per landed line. Copies are identical, so any survivor is the same row;
    the aggregate collapses copies map-side before the shuffle."""
    return bar_extracts.dropDuplicates(list(LINE_KEY))


def with_parsed_time(lines: DataFrame) -> DataFrame:
    """Append ``ts`` (UTC timestamp or null) and ``status`` (ok, empty, bad).

    The parse is the costliest per-line step. Its results come out of a generator
    (``inline`` of a one-element array), so Catalyst cannot copy the parse into
    filters on ``ts`` or ``status`` pushed towards the scan: every line is parsed
    exactly once, after any redistribution of the input.
    """
    s = strip_ws(F.col("time_text"))
    parsed = parse_stripped(s)
    both = F.struct(parsed.alias("ts"), stripped_status(F.col("time_text"), s, parsed).alias("status"))
    return lines.select("*", F.inline(F.array(both)))


_STATUS_CODES = ("ok", "empty", "bad")


def parse_bar_times(bar_extracts: DataFrame) -> DataFrame:
    """Each distinct landed line's time text as a UTC timestamp, classed ok, empty or bad.

    Copies of a line are identical, so the lines are parsed first and the copies
    collapsed afterwards on narrow, fixed-width columns (the status as a small code),
    which Spark aggregates in a hash table before the shuffle.
    """
    parsed = with_parsed_time(bar_extracts.select(*LINE_KEY, "time_text"))
    code = F.when(F.col("status") == _STATUS_CODES[0], 0).when(F.col("status") == _STATUS_CODES[1], 1).otherwise(2)
    per_line = parsed.groupBy(*LINE_KEY).agg(F.max("ts").alias("ts"), F.max(code).alias("_code"))
    status = F.when(F.col("_code") == 0, _STATUS_CODES[0]).when(F.col("_code") == 1, _STATUS_CODES[1]).otherwise(_STATUS_CODES[2])
    return per_line.select(*LINE_KEY, "ts", status.alias("status"))


def quarantined_lines(bar_extracts: DataFrame) -> DataFrame:
    """Distinct lines whose time text is empty or unreadable, raw text kept as landed."""
    return (
        distinct_lines(with_parsed_time(bar_extracts).where(F.col("status") != "ok"))
        .select(*LINE_KEY, *SERIES, "time_text", F.col("status").alias("reason"))
    )


def typed_lines(bar_extracts: DataFrame, extract_files: DataFrame, distinct: bool = True) -> DataFrame:
    """Readable lines as typed bars with lineage: series, ts, NaN-free values,
    file_id, line_no, and the file's segment and landed_at from the landing log.

    With ``distinct=False`` copies of a line are kept; consumers that aggregate by
    line or by bar (the clean step) collapse them themselves, which saves a shuffle.
    The log join is left so a line whose file is missing from the log is kept with
    null lineage. Spark broadcasts the log when its size allows and shuffles otherwise.
    """
    ok = with_parsed_time(bar_extracts).where(F.col("status") == "ok").drop("time_text", "status")
    if distinct:
        ok = distinct_lines(ok)
    log = extract_files.select("file_id", "segment", "landed_at")
    return ok.join(log, "file_id", "left").select(
        *LINE_KEY, *SERIES, "ts", *[nan_to_null(F.col(c)).alias(c) for c in VALUES],
        "segment", "landed_at",
    )


def ingest_extracts(bar_extracts: DataFrame, extract_files: DataFrame) -> DataFrame:
    """The typed line table: one row per distinct readable line, values copied exactly."""
    return typed_lines(bar_extracts, extract_files).select(
        *LINE_KEY, *SERIES, "ts", *VALUES, "segment", "landed_at"
    )


def with_time_keys(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Append ``t`` (epoch microseconds) and ``day`` (UTC day number) of ``ts``."""
    return df.withColumn("t", micros(F.col(ts))).withColumn("day", day_index(F.col("t")))


# What parse_bar_times returns, as DuckDB SQL over the landing tables. It
# parses each accepted form with its own strptime format instead of rewriting
# the text, so it checks the Spark expression by a different route.
PARSE_BAR_TIMES_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, time_text FROM bar_extracts
), s AS (
  SELECT file_id, line_no, time_text, regexp_replace(time_text, '^\s+|\s+$', '', 'g') AS x FROM d
), p AS (
  SELECT file_id, line_no, time_text, x, CASE
    WHEN regexp_full_match(x, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
      THEN try_strptime(replace(x, 'T', ' ') || '+00:00', '%Y-%m-%d %H:%M:%S%z')
    WHEN regexp_full_match(x, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z')
      THEN try_strptime(replace(replace(x, 'T', ' '), 'Z', '+00:00'), '%Y-%m-%d %H:%M:%S%z')
    WHEN regexp_full_match(x, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
      THEN try_strptime(replace(x, 'T', ' '), '%Y-%m-%d %H:%M:%S%z')
    WHEN regexp_full_match(x, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(x || ' +00:00', '%d.%m.%Y %H:%M:%S %z')
    WHEN regexp_full_match(x, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}\.\d{3}')
      THEN try_strptime(x || ' +00:00', '%d.%m.%Y %H:%M:%S.%g %z')
    WHEN regexp_full_match(x, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2} [+-]\d{2}:\d{2}')
      THEN try_strptime(x, '%d.%m.%Y %H:%M:%S %z')
    WHEN regexp_full_match(x, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}\.\d{3} [+-]\d{2}:\d{2}')
      THEN try_strptime(x, '%d.%m.%Y %H:%M:%S.%g %z')
    WHEN regexp_full_match(x, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
      THEN try_strptime(x || ':00 +00:00', '%d/%m/%Y %H:%M:%S %z')
    WHEN regexp_full_match(x, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(x || ' +00:00', '%d/%m/%Y %H:%M:%S %z')
  END AS ts
  FROM s
)
SELECT file_id, line_no, ts,
       CASE WHEN time_text IS NULL OR x = '' THEN 'empty' WHEN ts IS NOT NULL THEN 'ok' ELSE 'bad' END AS status
FROM p
"""

# What ingest_extracts returns: readable distinct lines, NaN as null, with lineage.
INGEST_EXTRACTS_SQL = f"""
SELECT l.file_id, l.line_no, l.source, l.pair, l.side, p.ts,
       CASE WHEN (lower(CAST(l.open AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.open END AS open,
       CASE WHEN (lower(CAST(l.high AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.high END AS high,
       CASE WHEN (lower(CAST(l.low AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.low END AS low,
       CASE WHEN (lower(CAST(l.close AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.close END AS close,
       CASE WHEN (lower(CAST(l.volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.volume END AS volume,
       f.segment, f.landed_at
FROM (SELECT DISTINCT ON (file_id, line_no) * FROM bar_extracts) l
JOIN ({PARSE_BAR_TIMES_SQL}) p USING (file_id, line_no)
LEFT JOIN extract_files f ON f.file_id = l.file_id
WHERE p.status = 'ok'
"""
