"""Row filters of the billing stages, as column predicates."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from billrun.functions.dates import prior_month_bounds, ts_literal


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_trailing_window(c: Column | str, as_of: dt.date, days: int = 28) -> Column:
    """Timestamps from ``as_of - days`` at 00:00 to ``as_of`` at 00:00, both inclusive.

    A time later on the ``as_of`` day is outside, as the window closes at midnight.
    """
    return _col(c).between(ts_literal(as_of - dt.timedelta(days=days)), ts_literal(as_of))


def spans_prior_month(start: Column | str, end: Column | str, as_of: dt.date) -> Column:
    """The period is exactly the calendar month before ``as_of`` (time of day ignored)."""
    first, last = prior_month_bounds(as_of)
    return (F.to_date(_col(start)) == F.lit(first)) & (F.to_date(_col(end)) == F.lit(last))


def contains_any(c: Column | str, codes: Sequence[str]) -> Column:
    """Text contains one of ``codes`` as a case-sensitive substring; null fails.

    A longer code sharing the prefix (``P410275`` for ``P41027``) also passes.
    """
    col = _col(c)
    cond = F.lit(False)
    for code in codes:
        cond = cond | col.contains(code)
    return F.coalesce(cond, F.lit(False))


def contains_any_token(c: Column | str, codes: Sequence[str]) -> Column:
    """Text holds one of ``codes`` as a whole token: not next to a letter or digit."""
    alternation = "|".join(re.escape(code) for code in codes)
    pattern = rf"(^|[^\p{{L}}\p{{N}}])({alternation})([^\p{{L}}\p{{N}}]|$)"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def matches_keyword(c: Column | str, keyword: str) -> Column:
    """Text contains ``keyword`` ignoring letter case; null never matches."""
    return F.coalesce(F.lower(_col(c)).contains(keyword.lower()), F.lit(False))


def within_budget(total: Column | str, available: Column | str) -> Column:
    """``total <= available``; false when either side is missing."""
    return F.coalesce(_col(total) <= _col(available), F.lit(False))
