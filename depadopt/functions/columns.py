"""Column expressions: ids, version buckets, shares and run dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bucket the wide model uses for a package listed without a version.
UNKNOWN_VERSION = "(unknown)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def versioned_id(name: Column | str, version: Column | str) -> Column:
    """``name@version`` with no escaping; NULL when either part is NULL."""
    return F.concat(_col(name), F.lit("@"), _col(version))


def fill_unknown_version(version: Column | str) -> Column:
    """Bucket a missing version as ``(unknown)``, merging with the literal value."""
    return F.coalesce(_col(version), F.lit(UNKNOWN_VERSION))


def safe_share(count: Column | str, total: Column | str) -> Column:
    """``count / total`` as a double, NULL when the total is 0 or NULL."""
    return F.try_divide(_col(count).cast("double"), _col(total).cast("double"))


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def stamp_run_date(run_date: dt.date | str | None = None) -> Column:
    """The run date of a snapshot: the given day, or today's date in UTC."""
    if run_date is None:
        run_date = utc_today()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date).cast("date")


def format_run_date(c: Column | str = "run_date") -> Column:
    """Render a date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone()).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_end(ts: Column | str) -> Column:
    """Last day of the UTC calendar month of a timestamp."""
    return F.last_day(utc_date(ts))
