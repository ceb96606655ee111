"""UTC date and time expressions that don't depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of periods between the Unix epoch and the timestamp, rounded down."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_index(timestamp, HOUR) * HOUR)


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal, which allows predicate pushdown."""
    return F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp_ltz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole milliseconds from ``start`` to a later ``end``."""
    return F.call_function("div", micros_between(start, end), F.lit(1000))


def format_time(timestamp: Column | str) -> Column:
    """Format the timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if it is invalid."""
    matches_format = text.rlike(_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(matches_format, F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"))


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` as a date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))
