"""Group operators: merge a group into one row, keep the first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.functions.money import MONEY


def merged_text(c: str) -> Column:
    """Distinct non-null values sorted by code point, joined with `` + ``; null if none.

    ``collect_set`` is aggregated partially on each map task, so a large group
    only ships its distinct values through the shuffle.
    """
    values = F.array_sort(F.collect_set(F.col(c).cast("string")))
    return F.when(F.size(values) > 0, F.array_join(values, " + "))


def merged_common(c: str) -> Column:
    """The common value when every row holds the same non-null value, else null."""
    return F.when(
        (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)
    )


def merged_amount(c: str) -> Column:
    """Amount of a merged group, as the original job combined values column by column.

    One value shared by all rows (null counting as a value) is kept as it is,
    so two invoices of 10.00 merge to 10.00; differing values are summed over
    all rows, and any null among them makes the result null.
    """
    n, filled = F.count(F.lit(1)), F.count(c)
    return (
        F.when(filled == 0, F.lit(None))
        .when((filled == n) & (F.min(c) == F.max(c)), F.min(c))
        .when(filled < n, F.lit(None))
        .otherwise(F.sum(c))
        .cast(MONEY)
    )


def summed_amount(c: str) -> Column:
    """Sum of the non-null amounts; null only when all are null."""
    return F.sum(c).cast(MONEY)


def merge_groups(
    df: DataFrame,
    keys: Sequence[str],
    text_columns: Sequence[str],
    amount_columns: Sequence[str] = (),
    common_columns: Sequence[str] = (),
    sum_amounts: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Collapse each group of ``keys`` to one row, deciding column by column.

    Text columns join their distinct values, ``common_columns`` (timestamps)
    keep a shared value, and amounts follow :func:`merged_amount` or, with
    ``sum_amounts``, :func:`summed_amount`; ``extra`` are further aggregates. One native aggregation with
    partial aggregation per map task; no Python runs per group.
    """
    amount = summed_amount if sum_amounts else merged_amount
    aggs = []
    for c in df.columns:
        if c in keys:
            continue
        if c in amount_columns:
            aggs.append(amount(c).alias(c))
        elif c in common_columns:
            aggs.append(merged_common(c).alias(c))
        elif c in text_columns:
            aggs.append(merged_text(c).alias(c))
    return df.groupBy(*keys).agg(*aggs, *extra)


def keep_first_value(key: str, order_col: str, value_col: str) -> Column:
    """Aggregate: ``value_col`` of the row with the smallest ``order_col``.

    Ties on ``order_col`` take the smallest value, so reruns are identical.
    Runs as a partial aggregation, safe for a key holding most rows.
    """
    return F.min(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))["v"]

