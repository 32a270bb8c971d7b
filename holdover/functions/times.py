"""Time expressions. All of them work in UTC microseconds and ignore the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Sentinel values outside the range of any real timestamp.
EARLIEST = -(2**62)
END_OF_INPUT = 2**62

# Options for a lossless timestamp round trip through ``to_json`` and ``from_json``. The default keeps only milliseconds.
EXACT_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Accepted payload timestamp format: ISO 8601 with seconds, an optional fraction of up to six
# digits, and a required UTC offset of at most 18 hours.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))"
_PAYLOAD_TIME = rf"\A{_DATE}T{_TIME}{_OFFSET}\z"


def to_epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} names no time zone")
    return (dt - EPOCH) // timedelta(microseconds=1)


def floor_to(micros: Column, unit: int) -> Column:
    """Round ``micros`` down to a multiple of ``unit``, including for times before 1970."""
    return micros - F.pmod(micros, F.lit(unit))


def period_number(ts: Column | str, unit: int) -> Column:
    """Return the index, counted from the epoch, of the period of length ``unit`` that contains a timestamp."""
    return F.call_function("div", floor_to(F.unix_micros(ts), unit), F.lit(unit))


def period_start(ts: Column | str, unit: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or day."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), unit))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def month_number(ts: Column | str) -> Column:
    """Return the index, counted from the epoch, of the UTC month that contains a timestamp."""
    date = utc_date(ts)
    return (F.year(date) - EPOCH.year) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the start timestamp of the month with the given ``month_number``."""
    return F.timestamp_micros(
        F.unix_date(F.add_months(F.date_from_unix_date(F.lit(0)), month_index)).cast(
            "bigint"
        )
        * DAY
    )


def is_before(ts: Column | str, cutoff: datetime) -> Column:
    """Check whether a timestamp is before ``cutoff``, in a form that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(to_epoch_micros(cutoff))) > (
        F.col(ts) if isinstance(ts, str) else ts
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def sortable_column(df: DataFrame, name: str) -> Column:
    """Return a column that Python can compare: timestamps as epoch microseconds, other types unchanged."""
    return F.unix_micros(name) if dict(df.dtypes)[name] == "timestamp" else F.col(name)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add an exact number of seconds to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * SECOND)


def parse_payload_time(text: Column) -> Column:
    """Parse a payload timestamp string, returning null if it is invalid."""
    return F.when(text.rlike(_PAYLOAD_TIME), text.try_cast("timestamp"))


def offset_minutes(text: Column) -> Column:
    """Extract the UTC offset in minutes from a valid payload timestamp, positive east of UTC."""
    offset = F.when(
        F.substring(text, -3, 1) == ":", F.substring(text, -6, 6)
    ).otherwise(F.substring(text, -5, 5))
    minutes = F.substring(offset, 2, 2).cast("int") * 60 + F.substring(
        offset, -2, 2
    ).cast("int")
    return F.when(text.endswith("Z"), 0).otherwise(
        F.when(offset.startswith("-"), -1).otherwise(1) * minutes
    )
