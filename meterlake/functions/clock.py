"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Trip timestamps are local times without a time zone. ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert
them to instants first, which shifts values inside a daylight saving time gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds_sql(column: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounded down.

    ``unix_timestamp`` truncates toward zero, so one second is subtracted for fractional timestamps before 1970.
    """
    return f"(unix_timestamp({column}) - if({column} < {_EPOCH} AND extract(SECOND FROM {column}) % 1 > 0, 1, 0))"


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, flooring each to a whole second first."""
    return f"({epoch_seconds_sql(end)} - {epoch_seconds_sql(start)})"


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to epoch seconds, rounded down."""
    return F.expr(epoch_seconds_sql(column))


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.expr(f"({column} - {_EPOCH}) div INTERVAL 1 MICROSECOND")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def start_of_hour(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_seconds(
        F.floor(epoch_seconds(column) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def start_of_month(year: int, month: int) -> Column:
    """Return the timestamp at the start of a month. Month 13 is January of the next year."""
    extra_years, month_of_year = divmod(month - 1, 12)
    return F.expr(
        f"TIMESTAMP_NTZ '{year + extra_years:04d}-{month_of_year + 1:02d}-01 00:00:00'"
    )


def in_months(
    column: str, year: int, first_month: int, last_month: int | None = None
) -> Column:
    """Build a timestamp range filter for a month or inclusive range of months. Supports predicate pushdown."""
    end = start_of_month(year, (first_month if last_month is None else last_month) + 1)
    return (F.col(column) >= start_of_month(year, first_month)) & (F.col(column) < end)


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive calendar months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def year_of(month_index: Column) -> Column:
    """Extract the year from a :func:`month_number`."""
    return F.floor(month_index / 12).cast("int")


def month_of(month_index: Column) -> Column:
    """Extract the month (1 to 12) from a :func:`month_number`."""
    return (F.pmod(month_index, F.lit(12)) + 1).cast("int")
