"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal. Any year is supported."""
    return F.expr(f"timestamp_micros({to_micros(timestamp - EPOCH)}L)")


def _floor_micros_sql(column: str, interval: timedelta) -> str:
    return (
        f"(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(interval)}L))"
    )


def interval_start(column: str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(column, interval)})")


def utc_date_sql(column: str) -> str:
    """Return the SQL expression for `utc_date`."""
    return f"date_from_unix_date(int({_floor_micros_sql(column, DAY)} div {to_micros(DAY)}L))"


def prunable_utc_date_sql(column: str) -> str:
    """Return an equivalent of `utc_date_sql` that supports predicate pushdown when analyzed in UTC.

    Spark rewrites a comparison on a date cast as a timestamp range, so Parquet statistics can be used to skip files.
    Both the cast and the constant-folded UTC check use the time zone at analysis time. A view keeps the time zone it
    was defined in, whereas `current_timezone()` would return the reader's.
    """
    is_utc = "date_format(timestamp_micros(0), 'VV') IN ('UTC', 'Etc/UTC', 'GMT', 'Etc/GMT', 'Z')"
    return f"if({is_utc}, date({column}), {utc_date_sql(column)})"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(utc_date_sql(column))


def timestamp_from_date(column: str, offset: timedelta = timedelta(0)) -> Column:
    """Convert a date to a timestamp at midnight UTC plus `offset`."""
    return F.expr(
        f"timestamp_micros(unix_date({column}) * {to_micros(DAY)}L + {to_micros(offset)}L)"
    )


def shift_timestamp(column: str, offset: timedelta) -> Column:
    """Add a fixed offset to a timestamp."""
    return F.expr(f"timestamp_micros(unix_micros({column}) + {to_micros(offset)}L)")


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def date_ranges_filter(
    column: str,
    days: Iterable[date],
    margin: timedelta = timedelta(0),
    max_ranges: int = 32,
) -> Column:
    """Build a predicate that matches timestamps on, or within `margin` of, the given UTC dates.

    The dates are merged into at most `max_ranges` ranges, split at the largest gaps longer than a week. The
    predicate may therefore also match dates in between, but stays short and simple enough for Parquet pushdown.
    """
    day_starts = sorted({utc_midnight(day) - EPOCH for day in days})
    if not day_starts:
        return F.lit(False)
    largest_gaps = sorted(pairwise(day_starts), key=lambda gap: gap[0] - gap[1])[
        : max_ranges - 1
    ]
    split_points = sorted(
        day for gap in largest_gaps if gap[1] - gap[0] > 7 * DAY for day in gap
    )
    bounds = [day_starts[0], *split_points, day_starts[-1]]
    predicates = (
        f"({column} >= timestamp_micros({to_micros(first - margin)}L)"
        f" AND {column} < timestamp_micros({to_micros(last + DAY + margin)}L))"
        for first, last in batched(bounds, 2)
    )
    return F.expr(" OR ".join(predicates))
