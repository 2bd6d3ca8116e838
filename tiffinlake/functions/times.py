"""Timestamp parsing for export formats, and date arithmetic on TIMESTAMP_NTZ values."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column, isolate_codegen
from tiffinlake.functions.text import WHITESPACE_PATTERN, strip, string_array_literal

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_SHORT_MONTHS = tuple(name[:3] for name in MONTH_NAMES)
# Matches years 1678 to 2261, the range that fits downstream tools' nanosecond timestamps.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_DATE_PATTERN = rf"(?:{_YEAR_PATTERN}-\d\d-\d\d|\d\d?(?:/\d\d?/| (?:{'|'.join(_SHORT_MONTHS)}) ){_YEAR_PATTERN})"
_MINUTES_SECONDS_PATTERN = r":\d\d(?::\d\d(?:\.\d{1,6})?)?"
_TIME_OF_DAY_PATTERN = rf"[ T](?:\d\d?{_MINUTES_SECONDS_PATTERN}|(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M)"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_PADDING_PATTERN = f"{WHITESPACE_PATTERN}*+"

# Fast path: nearly all timestamps are ISO and can be cast directly; the rest are normalized first.
# The format must still be validated, because a plain cast also accepts `2026` and `10:30`.
_ISO_DATE_PATTERN = r"20\d\d-\d\d-\d\d"
_ISO_TIME_PATTERN = rf"[ T]\d\d?{_MINUTES_SECONDS_PATTERN}"

_NON_ISO_DATE_PATTERN = (
    r"^(?:(?<day1>1[3-9]|[2-9]\d)/(?<month1>\d+)/"
    r"|(?<month2>\d+)/(?<day2>\d+)/"
    r"|(?<day3>\d+) \w+ )(?<year>\d+)"
)

# Earlier than any supported timestamp, so bucket indexes are never negative.
_BUCKET_ORIGIN = "TIMESTAMP_NTZ '1601-01-01 00:00:00'"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a string as TIMESTAMP_NTZ, returning null for malformed input or invalid dates.

    Accepts `2026-01-07`, `1/7/2026` (day first only if the first number exceeds 12) and
    `07 Jan 2026`, each with an optional 24-hour or AM/PM time after a space or `T`.
    """
    text = as_column(text)
    is_iso = _matches_pattern(text, f"{_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN})?")
    is_supported = _matches_pattern(
        text,
        f"{_PADDING_PATTERN}{_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN})?{_PADDING_PATTERN}",
    )
    return isolate_codegen(
        F.when(is_iso, _parse_iso_timestamp(text)).when(
            is_supported, _parse_any_format(text)
        )
    )


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse a log timestamp like `parse_time`, also accepting a comma before fractional seconds."""
    return parse_time(F.replace(text, F.lit(","), F.lit(".")))


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a timestamp with an optional `Z` or offset suffix as a TIMESTAMP_NTZ in UTC.

    Timestamps without an offset are assumed to be in UTC.
    """
    is_iso = _matches_pattern(
        text, f"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{_UTC_OFFSET_PATTERN}"
    )
    iso_ts = _parse_iso_timestamp(F.substring(text, 1, F.octet_length(text) - 6))
    iso_offset = F.substring(text, -6, 6)

    is_supported = _matches_pattern(
        text,
        f"{_PADDING_PATTERN}{_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})?)?{_PADDING_PATTERN}",
    )
    fallback_ts = _parse_any_format(
        F.regexp_replace(text, f"Z|{_UTC_OFFSET_PATTERN}", "")
    )
    fallback_offset = F.regexp_extract(text, _UTC_OFFSET_PATTERN, 0)
    return isolate_codegen(
        F.when(is_iso, iso_ts - _parse_utc_offset(iso_offset)).when(
            is_supported, fallback_ts - _parse_utc_offset(fallback_offset)
        )
    )


def concat_date_and_time(date_col: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Concatenate a date and a time into a string that `parse_time` accepts only if both are valid."""
    return F.concat(as_column(date_col).cast("string"), F.lit("T"), strip(time_text))


def day_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.get(string_array_literal(DAY_NAMES), F.weekday(timestamp))


def calendar_parts(timestamp: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Derive the calendar columns that dashboards filter on, `<prefix>_date` to `<prefix>_dow`."""
    date_col = F.to_date(timestamp)
    return {
        f"{prefix}_date": date_col,
        f"{prefix}_year": F.year(date_col),
        f"{prefix}_month": F.month(date_col),
        f"{prefix}_month_name": F.get(
            string_array_literal(MONTH_NAMES), F.month(date_col) - 1
        ),
        f"{prefix}_week": F.weekofyear(date_col),
        f"{prefix}_hour": F.hour(timestamp),
        f"{prefix}_dow": day_name(date_col),
    }


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return seconds_between(start, end) / 3600


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    if width <= timedelta(0) or width.microseconds:
        raise ValueError(
            f"a slot must last a positive whole number of seconds, not {width}"
        )
    seconds = (as_column(timestamp) - F.expr(_BUCKET_ORIGIN)).cast("bigint")
    return F.floor(seconds / width.total_seconds())


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"^{pattern}\z"))


def _parse_iso_timestamp(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _parse_any_format(text: Column) -> Column:
    """Normalize a well-formed timestamp string to ISO format, cast it, and add 12 hours for PM."""
    month_name = F.regexp_extract(text, "[A-Z][a-z]+", 0)
    month_number = F.nullifzero(
        F.find_in_set(month_name, F.lit(",".join(_SHORT_MONTHS)))
    )
    iso_replacement = F.concat_ws(
        "",
        F.lit("${year}-${month1}${month2}"),
        month_number,
        F.lit("-${day1}${day2}${day3}"),
    )
    with_iso_date = F.regexp_replace(
        strip(text), _NON_ISO_DATE_PATTERN, iso_replacement
    )
    with_zero_based_hour = F.regexp_replace(with_iso_date, r"(?<=[ T])12(?=:.*M)", "0")
    pm_offset = F.make_dt_interval(hours=F.when(text.contains("PM"), 12).otherwise(0))
    return (
        _parse_iso_timestamp(F.btrim(with_zero_based_hour, F.lit(" APM"))) + pm_offset
    )


def _parse_utc_offset(offset: Column) -> Column:
    """Parse a UTC offset such as `+05:30` or `-08:00` as an interval; an empty string is zero."""
    hhmm = F.rpad(F.replace(offset, F.lit(":")), 5, "0").cast("int")
    return F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
