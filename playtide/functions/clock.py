"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions.arithmetic import floor_div
from playtide.functions.reuse import built_once

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The only timestamp format accepted in CDC messages.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 string, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(span: timedelta) -> int:
    return span // MICROSECOND


def epoch_micros(dt: datetime) -> int:
    return to_micros(dt - _EPOCH)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal. Naive datetimes are rejected as ambiguous."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


@built_once
def shifted(time: Column | str, span: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


@built_once
def period_index(time: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_div(F.unix_micros(time), to_micros(width))


@built_once
def period_start(time: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-width period."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(width))))


@built_once
def time_steps(time: Column | str, step: timedelta, first: int, last: int) -> Column:
    """Return an array of timestamps from `first` to `last` steps after `time`, inclusive."""
    micros = F.unix_micros(time)
    return F.array(
        *(
            F.timestamp_micros(micros + to_micros(step * n))
            for n in range(first, last + 1)
        )
    )


@built_once
def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing `date`."""
    return F.date_sub(date, F.weekday(date))


def within(time: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open interval [start, end)."""
    return (F.col(time) >= timestamp_literal(start)) & (
        F.col(time) < timestamp_literal(end)
    )


def is_within_ttl(written_at: str, ttl: timedelta, as_of: datetime) -> Column:
    """Check whether an entry is within its TTL. An entry whose age equals the TTL has expired."""
    return F.col(written_at) > timestamp_literal(as_of - ttl)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


@built_once
def minute_text(time: Column | str) -> Column:
    """Format a timestamp in UTC with minute precision, e.g. 202601031705."""
    date = F.replace(utc_date(time).cast("string"), F.lit("-"))
    return F.concat(
        date, _format_time_field(time, HOUR, 24), _format_time_field(time, MINUTE, 60)
    )


@built_once
def utc_text(time: Column | str, separator: str = " ", suffix: str = "") -> Column:
    """Format a timestamp in UTC with microsecond precision, e.g. 2026-01-03 17:05:00.120000."""
    return F.concat(
        utc_date(time).cast("string"),
        F.lit(separator),
        F.concat_ws(
            ":",
            _format_time_field(time, HOUR, 24),
            _format_time_field(time, MINUTE, 60),
            _format_time_field(time, SECOND, 60),
        ),
        F.lit("."),
        _format_time_field(time, MICROSECOND, 1_000_000),
        F.lit(suffix),
    )


def _format_time_field(time: Column | str, unit: timedelta, modulus: int) -> Column:
    """Format one time-of-day field as a zero-padded string."""
    field_value = F.pmod(period_index(time, unit), F.lit(modulus))
    return F.lpad(field_value.cast("string"), len(str(modulus - 1)), "0")
