"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and casts to ``timestamp`` all convert through the session time
zone and shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    timestamp_add,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // _MICROSECOND


def time_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in integer microseconds."""
    return call_function("div", end - start, lit(_MICROSECOND))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, time_literal(_EPOCH))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, returning null if it is invalid.

    The string must have seconds, at most six decimals, and ``Z`` or an offset of up to 18 hours.
    """
    timestamp = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ltz"
    )
    return from_epoch_micros(unix_micros(timestamp))
