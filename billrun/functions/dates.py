"""Date text parsing and billing-period bounds.

The export writes dates as ``M/d/yyyy``, ``M/d/yyyy H:mm`` or ``yyyy-MM-dd``.
Each shape is recognised by a pattern and parsed with the matching format, so
the parse stays inside generated code; text of no known shape fails the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# (shape, Spark datetime format) pairs of the export's date text.
DATE_FORMATS = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, name: str = "date") -> Column:
    """Date text to ``timestamp_ntz`` (no time means midnight); bad text fails the job."""
    text = _col(c)
    expr = None
    for shape, fmt in DATE_FORMATS:
        branch = F.to_timestamp_ntz(text, F.lit(fmt))
        expr = (F.when(text.rlike(shape), branch) if expr is None
                else expr.when(text.rlike(shape), branch))
    failure = F.raise_error(F.concat(F.lit(f"unparseable {name} text: "), text))
    # Without ANSI mode an impossible date is null at first.
    return F.coalesce(expr, F.when(text.isNotNull(), failure.cast("timestamp_ntz")))


def try_parse_timestamp(c: Column | str) -> Column:
    """As :func:`parse_timestamp`, but text of no known shape and impossible dates give null."""
    text = _col(c)
    expr = None
    for shape, fmt in DATE_FORMATS:
        branch = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
        expr = (F.when(text.rlike(shape), branch) if expr is None
                else expr.when(text.rlike(shape), branch))
    return expr


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day).cast("timestamp_ntz")


def prior_month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``as_of``."""
    last = as_of.replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=1), last


def format_us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text of a date or timestamp."""
    return F.date_format(_col(c), "MM/dd/yyyy")
