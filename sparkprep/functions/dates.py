"""Date parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.util import as_column

# Full English month name, day without padding, comma, four-digit year: 'March 5, 2020'.
LONG_DATE = "MMMM d, yyyy"
# Day, abbreviated English month, two-digit year of the 2000s: '5-Jan-16'.
SHORT_DATE = "d-MMM-yy"


def parse_date(col, fmt: str = LONG_DATE, strict: bool = False) -> Column:
    """Trim spaces and parse with ``fmt``; text that does not parse (abbreviated month, February 30) is null.

    With ``strict`` a bad value raises instead, as ``to_date`` does under ANSI mode.  A padded day ('March 05, 2020') does
    not parse as a long date.
    """
    c = F.trim(as_column(col))
    if fmt == LONG_DATE:
        c = F.regexp_replace(c, r" 0(?=[0-9],)", " -")  # Spark's own pattern would take the zero
    return F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)


def parse_short_date(col) -> Column:
    """Parse '5-Jan-16' style dates (two-digit years read as 20yy); unparsable text is null."""
    return F.try_to_date(F.trim(as_column(col)), SHORT_DATE)


MICROS_PER_DAY = 86_400_000_000


def utc_text(col) -> Column:
    """An instant as UTC wall-clock text 'yyyy-MM-dd HH:mm:ss', whatever the session time zone is.

    Built from epoch microseconds and a date, so no time-zone rule is consulted; this stays right for instants
    that fall into a daylight-saving gap of the session's zone, where formatting through the session zone
    would shift them.
    """
    micros = F.unix_micros(as_column(col))
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = (in_day / 1_000_000).cast("bigint")
    clock = F.format_string(
        "%02d:%02d:%02d", (seconds / 3600).cast("int"), F.pmod(seconds / 60, F.lit(60)).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )
    return F.when(micros.isNotNull(), F.concat(utc_date(col).cast("string"), F.lit(" "), clock))


def utc_date(col) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone is."""
    micros = F.unix_micros(as_column(col))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(col) -> Column:
    """A date as the instant of its UTC midnight (so daily windows align with calendar days in any zone)."""
    return F.timestamp_seconds(F.unix_date(as_column(col)).cast("bigint") * 86400)


def wall_micros(col) -> Column:
    """Microseconds from 1970-01-01 to a timestamp without time zone, whatever the session time zone is."""
    since = as_column(col) - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
