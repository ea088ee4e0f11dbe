"""Wall-clock date-time parsing and calendar parts, all without time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"

# Work shifts by start hour, first match wins (hours 7-13 morning, 14-18
# afternoon, 19-22 night, anything else, null included, "other").
SHIFTS = [(7, 13, "MAÑANA"), (14, 18, "TARDE"), (19, 22, "NOCHE")]
OTHER_SHIFT = "OTRO"

EPOCH_TEXT = "1970-01-01 00:00:00"


def parse_datetime(text: Column) -> Column:
    """Read text of exactly the form ``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz.

    Anything else (one-digit fields, hour 24, impossible dates, empty text) is
    null rather than an error, so bad rows never stop a job.
    """
    return F.when(text.rlike(DATETIME_TEXT), text.try_cast("timestamp_ntz"))


def assemble_timestamp(date_text: Column, time_text: Column) -> Column:
    """Join a date and a time text with a space and parse the result strictly."""
    return parse_datetime(F.concat(date_text, F.lit(" "), time_text))


def parse_change_time(text: Column) -> Column:
    """Read a change stamp as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight)."""
    return F.when(text.rlike(DATETIME_TEXT), text.try_cast("timestamp_ntz")).when(
        text.rlike(DATE_TEXT), text.try_cast("date").cast("timestamp_ntz")
    )


def duration_hours(start: Column, end: Column) -> Column:
    """Wall-clock difference end - start in fractional hours; may be <= 0."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(3600.0)


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, as a long."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts)


def shift_bucket(hour: Column) -> Column:
    """Named work shift of an hour of day; the first matching range wins."""
    out = None
    for lo, hi, label in SHIFTS:
        cond = hour.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(OTHER_SHIFT)
