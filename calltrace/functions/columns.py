"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch of the zone-free timestamps that the calls table stores (UTC wall time).
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# White space ignored at both ends of raw text: space, tab, LF, CR, form feed, vertical tab.
_BLANKS = " \t\n\r\f\u000B"
# Raw times are plain decimal epoch seconds below 10^12: digits, optionally a
# point and more digits.  Anything else (exponents, signs, NaN, text) is invalid.
_PLAIN_DECIMAL = rf"^[{_BLANKS}]*[0-9]+(\.[0-9]+)?[{_BLANKS}]*$"

MAX_VEHICLE_CHARS = 30
MAX_FUNCTION_CHARS = 40


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_text_to_micros(text: Column | str) -> Column:
    """Epoch seconds as text -> BIGINT microseconds, NULL when invalid.

    Surrounding white space is ignored.  Digits past the sixth decimal round
    half up (the decimal cast rounds half up).  Values of 10^12 seconds or more,
    such as epoch milliseconds, overflow DECIMAL(18,6) and become NULL.
    """
    text = _col(text)
    as_decimal = text.try_cast("decimal(18,6)")  # ignores white space at the ends
    return F.when(text.rlike(_PLAIN_DECIMAL), (as_decimal * F.lit(1_000_000)).cast("bigint"))


def strip_blanks(text: Column | str) -> Column:
    """Text without white space at either end (a plain trim, no regular expression)."""
    return F.trim(_col(text), F.lit(_BLANKS))


def micros_to_timestamp(us: Column | str) -> Column:
    """BIGINT epoch microseconds -> TIMESTAMP_NTZ, exact and independent of the session zone."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(EPOCH_NTZ))


def timestamp_to_micros(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ -> BIGINT epoch microseconds, reading the wall time as UTC.

    Built from the calendar parts, which a zone-free timestamp has without any
    session time zone, so daylight-saving gaps of the session zone cannot shift it.
    """
    ts = _col(ts)
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def micros_to_date(us: Column | str) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.to_date(micros_to_timestamp(us))


def micros_to_seconds(us: Column | str) -> Column:
    """Microseconds -> seconds as DECIMAL(18,5), rounded half up, with no floating point."""
    return (_col(us).cast("decimal(20,0)") * F.lit(0.000001).cast("decimal(7,6)")).cast("decimal(18,5)")


def call_duration(start_us: Column | str, end_us: Column | str) -> Column:
    """End minus start in seconds, DECIMAL(18,5); NULL when either time is NULL."""
    return micros_to_seconds(_col(end_us) - _col(start_us))


def event_delta(event: Column | str) -> Column:
    """+1 for an event that is exactly 'start', -1 for anything else, NULL included."""
    return F.when(_col(event) == "start", F.lit(1)).otherwise(F.lit(-1))


def is_end(event: Column | str) -> Column:
    """True only for an event that is exactly 'end' (NULL-safe)."""
    return F.coalesce(_col(event) == "end", F.lit(False))


def is_start(event: Column | str) -> Column:
    """True only for an event that is exactly 'start' (NULL-safe)."""
    return F.coalesce(_col(event) == "start", F.lit(False))


def day_from_key(folder: Column | str) -> Column:
    """'yyyyMMdd' folder name -> DATE; NULL unless eight digits forming a real date."""
    folder = _col(folder)
    iso = F.concat(
        F.substring(folder, 1, 4), F.lit("-"), F.substring(folder, 5, 2), F.lit("-"), F.substring(folder, 7, 2)
    )
    # A plain cast of 'yyyy-MM-dd' is much cheaper per row than a pattern-based parse.
    return F.when(folder.rlike(r"^[0-9]{8}$"), iso.try_cast("date"))


def day_key(day: Column | str) -> Column:
    """DATE -> its 'yyyyMMdd' folder name."""
    return F.date_format(_col(day), "yyyyMMdd")


def day_from_path(path: Column | str) -> Column:
    """Collection day of a file path: the first '/yyyyMMdd/' or '/name=yyyyMMdd/' folder segment."""
    return day_from_key(F.regexp_extract(_col(path), r"(?:^|/)(?:\w+=)?([0-9]{8})/", 1))


def char_length(text: Column | str) -> Column:
    """Length in Unicode characters."""
    return F.char_length(_col(text))
