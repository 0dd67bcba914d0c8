"""Reusable DataFrame operators of the billing job."""

from billrun.operators.grouping import (
    keep_first_value,
    merge_groups,
    merged_amount,
    merged_common,
    merged_text,
    summed_amount,
)
from billrun.operators.numbering import dense_sequence, row_index

__all__ = [
    "dense_sequence",
    "keep_first_value",
    "merge_groups",
    "merged_amount",
    "merged_common",
    "merged_text",
    "row_index",
    "summed_amount",
]
