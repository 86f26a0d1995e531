"""Date expressions. Complaint timestamps are timezone-naive, and no time zone is applied here."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_MONTH = "(?<month>[0-9]{1,2})"
_DAY = "(?<day>[0-9]{1,2})"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


class DateLayout(NamedTuple):
    """A date format, expressed as both a regex and a Spark datetime pattern."""

    regex: str
    date_format: str


# Filing date formats used by the sources. Month-first is deliberately excluded because it cannot
# be distinguished from day-first.
DATE_LAYOUTS = {
    "iso": DateLayout(rf"\A{_YEAR}-{_MONTH}-{_DAY}\z", "yyyy-M-d"),
    "iso_time": DateLayout(
        rf"\A{_YEAR}-{_MONTH}-{_DAY}[ T]{_TIME}\z", "yyyy-M-d['T'][ ]HH:mm:ss"
    ),
    "day_first": DateLayout(rf"\A{_DAY}/{_MONTH}/{_YEAR}\z", "d/M/yyyy"),
    "year_first": DateLayout(rf"\A{_YEAR}/{_MONTH}/{_DAY}\z", "yyyy/M/d"),
}
NO_LAYOUT = "none"
ISO_FORMAT = DATE_LAYOUTS["iso"].date_format


def parse_iso_date(text: Column) -> Column:
    """Parse the entire string as a yyyy-M-d date, returning null on failure."""
    return F.when(text.rlike(DATE_LAYOUTS["iso"].regex), text.try_cast("date"))


def parse_filing_time(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse a string as a `timestamp_ntz`, returning null on failure.

    `date_format` is a Spark datetime pattern without a time zone.
    """
    if date_format == ISO_FORMAT:
        return parse_iso_date(text).cast("timestamp_ntz")
    # Spark's lenient parser only supports zoned timestamps. Using UTC to parse and convert back
    # avoids shifting times that fall in a daylight-saving gap of the session time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{date_format} X"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(
        secs=F.unix_micros(instant).cast("decimal(18,0)") / 1_000_000
    )


def parse_date_any_layout(text: Column) -> Column:
    """Parse a date in any supported format into a struct of the matched `layout` and the `day`."""
    candidates = []
    for layout, (pattern, _) in DATE_LAYOUTS.items():
        day = F.regexp_replace(text, pattern, "${year}-${month}-${day}").try_cast(
            "date"
        )
        candidates.append(
            F.when(
                text.rlike(pattern) & day.isNotNull(), _parsed_date_struct(layout, day)
            )
        )
    return F.coalesce(
        *candidates, _parsed_date_struct(NO_LAYOUT, F.lit(None).cast("date"))
    )


def _parsed_date_struct(layout: str, day: Column) -> Column:
    return F.struct(F.lit(layout).alias("layout"), day.alias("day"))


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(timestamp: Column) -> Column:
    """Return a month ordinal that increases by one with each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(20,6)")
