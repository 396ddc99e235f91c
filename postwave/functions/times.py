"""Time expressions. Every instant is computed and rendered in UTC, whatever the
session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwave.config import MAX_EVENT_MILLIS

# English month abbreviations in calendar order, as used by the post date texts.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_MONTHS = "|".join(MONTH_ABBREVIATIONS)
_CLOCK = "([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
# 'EEE MMM dd HH:mm:ss +HHMM yyyy': weekday word, month, day, time, numeric offset, year.
OFFSET_DATE_PATTERN = (r"^([A-Za-z]+) (" + _MONTHS + r") ([0-9]{2}) " + _CLOCK + " "
                       r"([+-])(0[0-9]|1[0-8])([0-5][0-9]) ([0-9]{4})\z")
# 'EEE MMM dd HH:mm:ss ZONE yyyy': the same with a zone name in place of the offset.
ZONE_DATE_PATTERN = (r"^([A-Za-z]+) (" + _MONTHS + r") ([0-9]{2}) " + _CLOCK + " "
                     r"(\S+) ([0-9]{4})\z")


def event_time_from_millis(text: Column) -> Column:
    """Epoch-millisecond text to a timestamp truncated to whole seconds.

    Null unless the text is plain digits with a value no larger than the last
    representable millisecond; never raises on bad input.
    """
    millis = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    usable = millis <= F.lit(MAX_EVENT_MILLIS)
    return F.when(usable, F.timestamp_millis(millis - F.pmod(millis, F.lit(1000))))


def _month_number(abbreviation: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), abbreviation)


def _wall_time(text: Column, year_at: int) -> Column:
    """Wall-clock fields of a date text already validated against a pattern, as UTC.

    The text is 'weekday month day HH:mm:ss <offset or zone> year' with single spaces,
    so plain splits recover the fields; an impossible date (Feb 30) gives null.
    """
    parts = F.split(text, " ")
    clock = F.split(F.get(parts, 3), ":")
    return F.try_make_timestamp(
        F.get(parts, year_at).cast("int"), _month_number(F.get(parts, 1)),
        F.get(parts, 2).cast("int"), F.get(clock, 0).cast("int"), F.get(clock, 1).cast("int"),
        F.get(clock, 2).cast("int"), F.lit("UTC"))


def parse_offset_date(text: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss +HHMM yyyy' to an instant (local time minus offset).

    The weekday is not checked against the date. Other forms, zone names among them,
    give null.
    """
    ok = F.coalesce(text.rlike(OFFSET_DATE_PATTERN), F.lit(False))
    offset = F.get(F.split(text, " "), 4)
    sign = F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1)
    offset_minutes = sign * (F.substring(offset, 2, 2).cast("int") * 60
                             + F.substring(offset, 4, 2).cast("int"))
    return F.when(ok, shift_minutes(_wall_time(text, 5), -offset_minutes))


def zone_date_parts(text: Column) -> tuple[Column, Column]:
    """Split 'EEE MMM dd HH:mm:ss ZONE yyyy' into (wall time read as UTC, zone name).

    Both are null when the text has another form or names an impossible date.
    """
    ok = F.coalesce(text.rlike(ZONE_DATE_PATTERN), F.lit(False))
    wall = F.when(ok, _wall_time(text, 5))
    zone = F.when(wall.isNotNull(), F.get(F.split(text, " "), 4))
    return wall, zone


def shift_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` moved by a whole number of minutes."""
    return F.timestamp_seconds(F.unix_seconds(ts) + minutes.cast("bigint") * 60)


def floor_to_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(60)))


def utc_text(ts: Column, pattern: str) -> Column:
    """Render an instant as UTC wall-clock text with a datetime pattern.

    The CSV writer takes the zone as an option; other formatting functions go through the
    session's zone, in which some UTC wall times do not exist.
    """
    return F.when(ts.isNotNull(), F.to_csv(F.struct(ts), {"timestampFormat": pattern, "timeZone": "UTC",
                                                               "sep": "\x01"}))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
