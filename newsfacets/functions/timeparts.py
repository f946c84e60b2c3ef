"""Calendar parts of publication timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, in the order of weekday numbers 1..7.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_no(ts: Column) -> Column:
    """Weekday number 1 = Monday .. 7 = Sunday."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def weekday_name(ts: Column) -> Column:
    """English weekday name of a timestamp."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday_no(ts))


def hour_of(ts: Column) -> Column:
    """Hour 0..23."""
    return F.hour(ts).cast("int")


def day_of(ts: Column) -> Column:
    """Calendar date."""
    return F.to_date(ts)


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp without a zone, whatever the session's zone."""
    return F.substring(ts.cast("string"), 1, 19)


def hour_number(ts: Column) -> Column:
    """Hours from 1970 to the hour of a timestamp without a zone, whatever the session's zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def minute_number(ts: Column) -> Column:
    """Minutes from 1970 to the minute of a timestamp without a zone."""
    return hour_number(ts) * 60 + F.minute(ts)


def start_of_hour(number: Column) -> Column:
    """The timestamp without a zone at which the hour with this ``hour_number`` begins."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(hours=number.cast("int"))


def as_utc(ts: Column) -> Column:
    """A timestamp without a zone as a moment, read as UTC whatever the session's zone."""
    return F.make_timestamp(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.extract(F.lit("SECOND"), ts), F.lit("UTC"))
