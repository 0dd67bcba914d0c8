"""Parameters of one billing run.

Everything the job used to read from the wall clock or hard-code (run date,
parent accounts, entity names, review keywords) is a field here, so a run is
reproducible and can be replayed for any month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _default_as_of() -> dt.date:
    # The run date of the August 2026 billing cycle; callers pass their own.
    return dt.date(2026, 8, 10)


@dataclass(frozen=True)
class BillingConfig:
    """Settings of a monthly billing run.

    as_of:             run date; the invoice window and the billed month derive from it.
    parents:           parent account codes in scope, matched inside ``top_level_parent``.
    window_days:       invoices dated from ``as_of - window_days`` to ``as_of``, both inclusive.
    key_width:         leading characters of a site code that identify it on PO lines.
    review_keywords:   descriptions reported for review (matched ignoring letter case).
    bill_to_entity_name, payee_entity_name: the two entity names of the upload table.
    sent_via:          send method recorded in the tracking table.
    """

    as_of: dt.date = field(default_factory=_default_as_of)
    parents: tuple[str, ...] = ("P41027", "P52210")
    window_days: int = 28
    key_width: int = 4
    review_keywords: tuple[str, ...] = ("parking lot", "quarterly sweeping")
    bill_to_entity_name: str = "Buyer Services Inc"
    payee_entity_name: str = "Facility Services Supplier LLC"
    sent_via: str = "Portal Auto Invoice"

    def with_as_of(self, as_of: dt.date) -> "BillingConfig":
        return replace(self, as_of=as_of)

    @property
    def window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_days)

    @property
    def billed_month_start(self) -> dt.date:
        """First day of the calendar month before ``as_of``."""
        return (self.as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)

    @property
    def billed_month_end(self) -> dt.date:
        """Last day of the calendar month before ``as_of``."""
        return self.as_of.replace(day=1) - dt.timedelta(days=1)


DEFAULT_CONFIG = BillingConfig()

# Run dates of the default three-month backfill (June to August 2026 runs).
BACKFILL_MONTHS = (dt.date(2026, 6, 10), dt.date(2026, 7, 10), dt.date(2026, 8, 10))

# Run dates of the default catch-up billing: the backfill's, and a second August run.
CATCH_UP_RUNS = (*BACKFILL_MONTHS, dt.date(2026, 8, 28))
