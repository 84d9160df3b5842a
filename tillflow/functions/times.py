"""Conversions between epoch milliseconds, timestamps and local datetime strings.

Time zones are always explicit, so results do not depend on the session time zone. Fixed
offsets such as `+08:00` are applied arithmetically, which is several times faster than
looking up a named zone for each row.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    current_timestamp,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_millis,
    unix_seconds,
    when,
)

from tillflow.settings import DAY_MS, HOUR_MS, MINUTE_MS

# Inclusive bounds of years 1 to 9999, the range a datetime string can represent.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DAYS_PER_YEAR = 365


def parse_local_timestamp(text: Column, zone: str) -> Column:
    """Parse a local datetime string as a timestamp; null unless it is a valid, exact `yyyy-MM-dd HH:mm:ss`."""
    return timestamp_millis(to_epoch_ms(text, zone))


def to_epoch_ms(text: Column, zone: str) -> Column:
    """Convert a local datetime string to epoch milliseconds; null if invalid."""
    timestamp_ntz = _parse_timestamp_ntz(text)
    offset_ms = _fixed_offset_ms(zone)
    if offset_ms is None:
        timestamp_ntz = convert_timezone(lit(zone), lit("UTC"), timestamp_ntz)
        offset_ms = 0
    return (timestamp_ntz - expr(_EPOCH_SQL)).cast("bigint") * 1000 - offset_ms


def is_valid_time(text: Column) -> Column:
    """Return whether the string is a valid datetime in the exact format `yyyy-MM-dd HH:mm:ss`."""
    return _parse_timestamp_ntz(text).isNotNull()


def event_time_or_fallback(text: Column, fallback: Column, zone: str) -> Column:
    """Parse the event time, using the `fallback` timestamp if it is null or invalid."""
    return coalesce(parse_local_timestamp(text, zone), fallback)


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    return timestamp_millis(_null_if_out_of_range(epoch_ms))


def interval_from_ms(duration_ms: int) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {int(duration_ms)} MILLISECONDS")


def to_local_timestamp(epoch_ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to local time in `zone`, as a `TIMESTAMP_NTZ`."""
    offset_ms = _fixed_offset_ms(zone)
    shifted = timestamp_add(
        "MILLISECOND",
        _null_if_out_of_range(epoch_ms) + (offset_ms or 0),
        expr(_EPOCH_SQL),
    )
    return (
        convert_timezone(lit("UTC"), lit(zone), shifted)
        if offset_ms is None
        else shifted
    )


def local_date(epoch_ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to the local date in `zone`."""
    offset_ms = _fixed_offset_ms(zone)
    if offset_ms is None:
        return to_local_timestamp(epoch_ms, zone).cast("date")
    return date_from_unix_date(
        floor((_null_if_out_of_range(epoch_ms) + offset_ms) / DAY_MS).cast("int")
    )


def format_local_date(epoch_ms: Column, zone: str) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd` in `zone`."""
    return local_date(epoch_ms, zone).cast("string")


def format_time(epoch_ms: Column, zone: str) -> Column:
    """Format epoch milliseconds as local `yyyy-MM-dd HH:mm:ss`, with fractional seconds only if nonzero."""
    return to_local_timestamp(epoch_ms, zone).cast("string")


def extract_date(time_string: Column | str) -> Column:
    """Extract `yyyy-MM-dd` from a valid datetime string."""
    return substring(time_string, 1, 10)


def extract_hour(time_string: Column | str) -> Column:
    """Extract the two-digit hour from a valid datetime string."""
    return substring(time_string, 12, 2)


def floor_ms(epoch_ms: Column, window_ms: int) -> Column:
    """Round down to the start of the epoch-aligned window of size `window_ms`."""
    return epoch_ms - pmod(epoch_ms, lit(window_ms))


def processing_time_ms(clock_ms: int | None) -> Column:
    """Return processing time in epoch milliseconds: `clock_ms` if set, else the current time truncated to seconds."""
    if clock_ms is None:
        return unix_seconds(current_timestamp()) * 1000
    return lit(clock_ms).cast("bigint")


def today(clock_ms: int | None, zone: str) -> Column:
    """Return the processing date in `zone`."""
    return local_date(processing_time_ms(clock_ms), zone)


def age_years(birthday: Column, as_of: Column) -> Column:
    """Return the age on `as_of` in whole 365-day years, ignoring any time component of `birthday`."""
    birth_date = when(
        birthday.rlike(_DATE_PATTERN), extract_date(birthday).try_cast("date")
    )
    return (datediff(as_of, birth_date) / _DAYS_PER_YEAR).cast("int")


def _parse_timestamp_ntz(text: Column) -> Column:
    return when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def _null_if_out_of_range(epoch_ms: Column) -> Column:
    return when(epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), epoch_ms)


def _fixed_offset_ms(zone: str) -> int | None:
    offset_match = re.fullmatch(r"([+-])(\d\d):(\d\d)", zone)
    if offset_match is None:
        return None
    sign, hours, minutes = offset_match.groups()
    return int(f"{sign}1") * (int(hours) * HOUR_MS + int(minutes) * MINUTE_MS)
