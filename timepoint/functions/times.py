"""Column expressions for clock times, timestamps and date parts.

Values are computed from epoch seconds or parsed with an explicit time zone, so results are in UTC
regardless of ``spark.sql.session.timeZone``. Unparseable input returns null instead of raising.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# The maximum clock time, 99:59:59, in seconds.
MAX_CLOCK_S = 100 * HOUR_S - 1

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"\d\d:[0-5]\d:[0-5]\d"
_FRACTION_PATTERN = r"(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def clock_seconds(column: str) -> Column:
    """Parse ``HH:MM:SS`` into seconds since the start of the service date; hours may exceed 24."""
    hours, minutes, seconds = (_two_digits_sql(column, start) for start in (1, 4, 7))
    return _when_matches(
        column,
        rf"{_CLOCK_PATTERN}\z",
        f"{hours} * {HOUR_S} + {minutes} * 60 + {seconds}",
    )


def format_clock_seconds(seconds: str) -> Column:
    """Format seconds as ``HH:MM:SS``; the inverse of :func:`clock_seconds`."""
    parts = (f"{seconds} div {HOUR_S}", f"{seconds} div 60 % 60", f"{seconds} % 60")
    return F.expr(" || ':' || ".join(f"lpad(string({part}), 2, '0')" for part in parts))


def parse_date(column: str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of a string; return null if it is not a valid date."""
    return _when_matches(column, _DATE_PATTERN, f"try_cast(left({column}, 10) AS date)")


def parse_feed_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, truncating fractional seconds."""
    timestamp_sql = f"timestamp_seconds({_wall_clock_seconds_sql(column)})"
    return _when_matches(
        column, rf"{_DATE_PATTERN} {_CLOCK_PATTERN}{_FRACTION_PATTERN}\z", timestamp_sql
    )


def parse_instant(column: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``[+-]HH:MM``, truncating fractional seconds."""
    sign = f"if(substr({column}, -6, 1) = '-', -1, 1)"
    offset = f"{sign} * ({_two_digits_sql(column, -5)} * {HOUR_S} + {_two_digits_sql(column, -2)} * 60)"
    seconds = (
        f"{_wall_clock_seconds_sql(column)} - if(endswith({column}, 'Z'), 0, {offset})"
    )
    pattern = (
        rf"{_DATE_PATTERN}T{_CLOCK_PATTERN}{_FRACTION_PATTERN}{_TIMEZONE_PATTERN}\z"
    )
    return _when_matches(column, pattern, f"timestamp_seconds({seconds})")


def format_iso_timestamp(column: str) -> Column:
    """A whole-second instant as delay messages spell it: ``2024-02-29T07:15:00.000Z``."""
    clock_time = format_clock_seconds(f"pmod(unix_seconds({column}), {DAY_S})")
    return F.concat(
        utc_date(column).cast("string"), F.lit("T"), clock_time, F.lit(".000Z")
    )


def to_service_timestamp(service_date: dt.date, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after the start of the service date (midnight UTC)."""
    midnight_epoch_s = (service_date - dt.date(1970, 1, 1)).days * DAY_S
    return F.timestamp_seconds(seconds.cast("long") + midnight_epoch_s)


def to_epoch_seconds(column: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds; integer seconds pass through unchanged."""
    return (F.col(column) if isinstance(column, str) else column).cast("long")


def get_time_bucket(column: Column | str, bucket_size_s: int) -> Column:
    """Return the index of the bucket containing a time, for buckets of ``bucket_size_s``."""
    return F.floor(to_epoch_seconds(column) / bucket_size_s)


def second_of_day(column: Column | str) -> Column:
    """Return the seconds elapsed since midnight UTC."""
    return F.pmod(to_epoch_seconds(column), F.lit(DAY_S))


def utc_date(column: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(get_time_bucket(column, DAY_S).cast("int"))


def utc_hour(column: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return get_time_bucket(second_of_day(column), HOUR_S).cast("int")


def _wall_clock_seconds_sql(column: str) -> str:
    """Build SQL for epoch seconds. An NTZ cast is several times faster than per-row zone lookup."""
    wall_clock = f"try_cast(left({column}, 19) AS timestamp_ntz)"
    return f"bigint({wall_clock} - timestamp_ntz'1970-01-01')"


def _two_digits_sql(column: str, start: int) -> str:
    return f"try_cast(substr({column}, {start}, 2) AS int)"


def _when_matches(column: str, pattern: str, value_sql: str) -> Column:
    return F.expr(f"CASE WHEN {column} RLIKE r'^{pattern}' THEN {value_sql} END")
