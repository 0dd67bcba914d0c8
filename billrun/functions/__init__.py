"""Column expressions of the billing job."""

from billrun.functions.dates import (
    format_us_date,
    parse_timestamp,
    prior_month_bounds,
    try_parse_timestamp,
    ts_literal,
)
from billrun.functions.money import (
    MONEY,
    extract_available,
    money_sum,
    parse_money,
    strip_edges,
    try_parse_money,
)
from billrun.functions.predicates import (
    contains_any,
    contains_any_token,
    in_trailing_window,
    matches_keyword,
    spans_prior_month,
    within_budget,
)
from billrun.functions.text import leading_site, po_from_file_name, site_key, site_po_label

__all__ = [
    "MONEY",
    "contains_any",
    "contains_any_token",
    "extract_available",
    "format_us_date",
    "in_trailing_window",
    "leading_site",
    "matches_keyword",
    "money_sum",
    "parse_money",
    "parse_timestamp",
    "po_from_file_name",
    "prior_month_bounds",
    "site_key",
    "site_po_label",
    "spans_prior_month",
    "strip_edges",
    "try_parse_money",
    "try_parse_timestamp",
    "ts_literal",
    "within_budget",
]
