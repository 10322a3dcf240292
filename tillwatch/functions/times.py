"""Timestamp parsing and time zone conversion. All results are independent of the session time zone."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag
from tillwatch.runtime import collection_literal

# Default time zone for each country, used when the caller does not provide a lookup.
COUNTRY_ZONES = {
    "FR": "Europe/Paris",
    "US": "America/New_York",
    "TR": "Europe/Istanbul",
    "PL": "Europe/Warsaw",
    "ES": "Europe/Madrid",
    "IT": "Europe/Rome",
    "RO": "Europe/Bucharest",
    "GB": "Europe/London",
    "NL": "Europe/Amsterdam",
    "DE": "Europe/Berlin",
}
NIGHT_STARTS, NIGHT_ENDS = 22, 6
MICROS_PER_SECOND = 1_000_000

_SECONDS_PER_UNIT = {"s": 1, "min": 60, "h": 3_600, "d": 86_400, "w": 604_800}
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds, assuming UTC if it has no offset. Other strings give null."""
    return (
        F.when(text.rlike(_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def as_timestamp(df: DataFrame, col_name: str) -> Column:
    """Return the column as a timestamp, parsing it from a string if necessary."""
    if dict(df.dtypes)[col_name] == "timestamp":
        return F.col(col_name)
    return parse_utc(F.col(col_name).cast("string"))


def country_timezone(country: Column, zones: Mapping[str, str]) -> Column:
    """Look up the country's time zone, defaulting to UTC for an unknown or null country."""
    lookup = collection_literal(dict(zones), "map<string,string>")
    return F.coalesce(F.try_element_at(lookup, country), F.lit("UTC"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def to_local_ntz(timestamp: Column, timezone: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in ``timezone``, accounting for daylight saving time."""
    return to_utc_ntz(F.from_utc_timestamp(timestamp, timezone))


def local_time_parts(local_ntz: Column) -> dict[str, Column]:
    """Extract date and time features from a local timestamp. Monday is day 0 of the week."""
    hour = F.hour(local_ntz)
    return {
        "local_time": F.substring_index(local_ntz.cast("string"), ".", 1),
        "year_local": F.year(local_ntz),
        "month_local": F.month(local_ntz),
        "day_local": F.dayofmonth(local_ntz),
        "hour_local": hour,
        "dayofweek_local": F.weekday(local_ntz),
        "day_name": F.date_format(local_ntz.cast("date"), "EEEE"),
        "is_night": flag((hour >= NIGHT_STARTS) | (hour < NIGHT_ENDS)),
    }


def utc_time_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of the week (Monday is 0) and month in UTC."""
    utc_ntz = to_utc_ntz(timestamp)
    return {
        "tx_hour": F.hour(utc_ntz),
        "tx_dayofweek": F.weekday(utc_ntz),
        "tx_month": F.month(utc_ntz),
    }


def window_micros(width: str) -> int:
    """Convert a window duration such as ``90min``, ``24h`` or ``7d`` to microseconds."""
    match = re.fullmatch(r"([1-9]\d*)([a-z]+)", width.lower())
    if not match or match[2] not in _SECONDS_PER_UNIT:
        raise ValueError(
            f"{width!r} is not a count followed by one of {list(_SECONDS_PER_UNIT)}"
        )
    return int(match[1]) * _SECONDS_PER_UNIT[match[2]] * MICROS_PER_SECOND
