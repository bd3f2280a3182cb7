"""Column expressions for bar times.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen; there is no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.schema import DAY_US, ISO_UTC_PATTERN, MINUTE_US

# Accepted written forms of a bar time, after surrounding white space is removed.
# ISO: yyyy-MM-dd, space or T, HH:mm:ss, then nothing (UTC), Z, or a +-HH:MM offset.
ISO_FORM = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"
# Day first with dots: dd.MM.yyyy HH:mm:ss, optional .SSS, optional space and +-HH:MM.
DOTTED_FORM = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2}:\d{2})(\.\d{3})?( [+-]\d{2}:\d{2})?$"
# Day first with slashes: dd/MM/yyyy HH:mm with optional :ss; always UTC.
SLASHED_FORM = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})(:\d{2})?$"

# Day-first forms rewritten to ISO order (the offset loses its leading space).
_DOTTED_TO_ISO = (r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2}:\d{2})(\.\d{3})?(?: ([+-]\d{2}:\d{2}))?$", "$3-$2-$1 $4$5$6")
_SLASHED_TO_ISO = (SLASHED_FORM, "$3-$2-$1 $4$5")

# White space removed around a time text (the characters of Java's \s).
_WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def parse_stripped(s: Column) -> Column:
    """Parse stripped time text in one of the accepted forms to a timestamp; null
    otherwise.

    Each form is recognised by its regular expression, which pins digit counts and
    the case of T and Z; day-first text is reordered to ISO; then Spark's native
    string-to-timestamp cast does the parse. The cast rejects impossible dates and
    times (31.02, 24:00), applies offsets (``12:15+02:00`` is 10:15 UTC) and keeps
    seconds and milliseconds. Text without a zone is read in the session zone,
    which the jobs pin to UTC.
    """
    return (
        F.when(s.rlike(ISO_FORM), s.try_cast("timestamp"))
        .when(s.rlike(DOTTED_FORM), F.regexp_replace(s, *_DOTTED_TO_ISO).try_cast("timestamp"))
        .when(s.rlike(SLASHED_FORM), F.regexp_replace(s, *_SLASHED_TO_ISO).try_cast("timestamp"))
    )


def stripped_status(text: Column, stripped: Column, ts: Column) -> Column:
    """'empty' for null or blank text, 'ok' when ``ts`` parsed, else 'bad'."""
    return (
        F.when(text.isNull() | (stripped == ""), F.lit("empty"))
        .when(ts.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def time_form(text: Column, status: Column) -> Column:
    """The written form of a time text: iso, iso_z, iso_offset, day_first,
    day_first_offset, slash, empty or bad (bad also covers impossible dates)."""
    s = strip_ws(text)
    iso_zone = _group(s, ISO_FORM, 3)
    return (
        F.when(status == "empty", F.lit("empty"))
        .when(status == "bad", F.lit("bad"))
        .when(s.rlike(ISO_FORM) & (iso_zone == ""), F.lit("iso"))
        .when(s.rlike(ISO_FORM) & (iso_zone == "Z"), F.lit("iso_z"))
        .when(s.rlike(ISO_FORM), F.lit("iso_offset"))
        .when(s.rlike(DOTTED_FORM) & (_group(s, DOTTED_FORM, 6) == ""), F.lit("day_first"))
        .when(s.rlike(DOTTED_FORM), F.lit("day_first_offset"))
        .when(s.rlike(SLASHED_FORM), F.lit("slash"))
        .otherwise(F.lit("bad"))
    )


def micros(ts: Column) -> Column:
    """Microseconds since the epoch, as a long."""
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    return -floor_div(-a, b)


def day_index(us: Column) -> Column:
    """UTC calendar day number (days since 1970-01-01) of a microsecond instant."""
    return floor_div(us, DAY_US)


def is_weekday_index(day: Column) -> Column:
    """True for Monday to Friday. Day 0 (1970-01-01) was a Thursday."""
    return F.pmod(day + F.lit(3), F.lit(7)) < 5


def on_minute(ts: Column) -> Column:
    """True when the instant has zero seconds and zero fraction."""
    return F.pmod(micros(ts), F.lit(MINUTE_US)) == 0


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of a timestamp (fraction dropped); needs a UTC session."""
    return F.date_format(ts, ISO_UTC_PATTERN)


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing: turn it into null so null-skipping logic sees it."""
    return F.nanvl(c, F.lit(None).cast("double"))
