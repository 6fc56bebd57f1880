"""Market date and time expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The market trades from Monday to Friday, 09:00 to 15:00, at UTC+7.
MARKET_ZONE = "+07:00"
OPENING_HOUR, CLOSING_HOUR = 9, 15
FRIDAY = 4

_HOUR, _DAY = 3600, 86_400
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add a duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(duration))


def interval_start(instant: Column | str, minutes: Column | int = 1) -> Column:
    """Floor a timestamp to the start of its clock-aligned interval of length ``minutes``."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(minutes) * 60))


def to_local_timestamp(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add(
        "MICROSECOND", local_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def market_date(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the timestamp's local date in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(instant, zone) / _DAY).cast("int")
    )


def in_trading_hours(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Check whether a timestamp is within trading hours, assuming no holidays or lunch break."""
    time_of_day = F.pmod(_local_seconds(instant, zone), _DAY)
    is_weekday = F.weekday(market_date(instant, zone)) <= FRIDAY
    return is_weekday & time_of_day.between(
        OPENING_HOUR * _HOUR, CLOSING_HOUR * _HOUR - 1
    )


def _local_seconds(instant: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(instant, zone))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the first day of the chart week. Weeks start on Sunday and are split at year boundaries."""
    return F.greatest(F.date_sub(day, F.dayofweek(day) - 1), F.trunc(day, "year"))


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_timestamp(text: Column, zone: str = MARKET_ZONE) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` in ``zone`` as a timestamp, returning null for other formats."""
    instant = F.concat(text, F.lit(f" {zone}")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), instant)


def parse_instant(text: Column, offsets: bool = True) -> Column:
    """Parse an ISO 8601 timestamp with seconds, returning null for other formats.

    Fractional seconds are optional and truncated to microseconds. The time zone defaults to UTC.
    If ``offsets`` is false, ``Z`` is the only zone accepted.
    """
    datetime_pattern = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?"
    zone = r"(?:Z|[+-]\d\d:\d\d)" if offsets else "Z"
    return (
        F.when(text.rlike(rf"{datetime_pattern}{zone}\z"), text)
        .when(text.rlike(rf"{datetime_pattern}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )
