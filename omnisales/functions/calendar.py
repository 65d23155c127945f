"""Calendar expressions for sale times and the date dimension.

Sale times arrive as zoneless text. They are parsed strictly and without any
time zone, so the session's zone never moves an hour (a wall-clock value such
as ``2025-03-30 02:30:00`` keeps hour 2 everywhere).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted sale-time layout, yyyy-MM-dd HH:mm:ss, as a regular expression.
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_time(text: Column | str) -> Column:
    """Parse sale-time text into ``timestamp_ntz``.

    The text is trimmed of blanks and must read exactly ``yyyy-MM-dd HH:mm:ss``;
    any other layout or an impossible value (month 13, 30 February, hour 24, second 60)
    gives null. The parse never raises, whatever the session's ANSI setting.

    The text is matched only once, as a filter on the sale time parses it again for every use.
    """
    return F.regexp_extract(F.trim(_col(text)), SALE_TIME_PATTERN, 0).try_cast("timestamp_ntz")


def as_utc_instant(ntz: Column | str) -> Column:
    """Read a zoneless timestamp as a UTC wall-clock time and return the instant.

    The timestamp is used once here, as a filter computes it again for every use.
    """
    return F.concat(_col(ntz).cast("string"), F.lit("+00:00")).cast("timestamp")


def sale_date(ts: Column | str) -> Column:
    """Calendar date of a sale time."""
    return F.to_date(_col(ts))


def sale_hour(ts: Column | str) -> Column:
    """Hour of a sale time, 0-23, as a 64-bit integer."""
    return F.hour(_col(ts)).cast("long")


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("long")


def month_of(d: Column | str) -> Column:
    return F.month(_col(d)).cast("long")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. ``June``."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English day name, e.g. ``Sunday``."""
    return F.date_format(_col(d), "EEEE")


def day_of_week(d: Column | str) -> Column:
    """1 is Sunday, 7 is Saturday."""
    return F.dayofweek(_col(d)).cast("long")


def week_number(d: Column | str) -> Column:
    """Sunday-based week of the year, 0-53; days before the first Sunday are week 0.

    This is the ``%U`` week, not the ISO week that ``weekofyear`` returns.
    """
    c = _col(d)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("long")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday; false otherwise, also for a null date."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit(True)).otherwise(F.lit(False))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
