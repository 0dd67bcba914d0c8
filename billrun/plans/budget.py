"""Stages 2 to 4: PO balances, the budget gate and the consolidation plan.

PO lines name the site they are for in their description; a site total finds
its balance through the first four characters of its own site code, else of
its partner's. The gate compares the pooled total of a site and PO with that
balance, so a group passes or fails whole. Approved groups of more than one
row are consolidated into one invoice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.functions import (
    extract_available,
    leading_site,
    money_sum,
    po_from_file_name,
    site_key,
    site_po_label,
    within_budget,
)


def po_lines(workbook_rows: DataFrame) -> DataFrame:
    """PO lines with their PO number, the site each is for and the remaining balance.

    The first data row of every workbook is a filler row and is dropped.
    """
    return (workbook_rows.where(F.col("source_row") >= 1)
            .withColumns({
                "po": po_from_file_name("source_file"),
                "available": extract_available("item_amount"),
                "line_site": leading_site("line_description"),
            }))


def po_workbook_arrivals(eligible: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Every PO that is to be billed or has a workbook, with what was loaded for it and what is missing.

    ``missing`` is ``workbook`` where no file came, ``balance`` where no line of
    its files has a readable balance, else null.
    """
    billed = (eligible.where(F.col("po").isNotNull()).select("po", "internal_id").distinct()
              .groupBy("po").agg(F.count(F.lit(1)).alias("invoices")))
    is_line = F.col("source_row") >= 1
    per_file = workbook_rows.groupBy("source_file").agg(
        F.count_if(is_line).alias("lines"),
        F.count_if(is_line & extract_available("item_amount").isNotNull()).alias("lines_with_balance"))
    loaded = (per_file.withColumn("po", po_from_file_name("source_file")).where(F.col("po").isNotNull())
              .groupBy("po").agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
                                 F.sum("lines_with_balance").alias("lines_with_balance")))
    counts = ("invoices", "files", "lines", "lines_with_balance")
    return (billed.join(loaded, "po", "full").fillna(0, list(counts))
            .select("po", *counts, F.when(F.col("files") == 0, "workbook")
                    .when(F.col("lines_with_balance") == 0, "balance").alias("missing")))


def _line_lookup(lines: DataFrame, width: int, prefix: str, *cols: str) -> DataFrame:
    return lines.select(
        F.col("po").alias(f"{prefix}_po"),
        site_key("line_site", width).alias(f"{prefix}_key"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in cols],
    )


def site_balances(totals: DataFrame, lines: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                  by: Sequence[str] = ()) -> DataFrame:
    """Remaining balance for every site total: own PO line first, else the partner's.

    Every own match is paired with every partner match (a side without a
    match contributes one null), as the original job did; the own balance
    wins whenever it is not null, zero included. PO lines are few per PO and
    site key, so the pairing stays small.
    """
    w = cfg.key_width
    own = _line_lookup(lines, w, "_own", "available")
    partner = _line_lookup(lines, w, "_par", "available")
    t = totals.withColumn("site_key", site_key("site", w))
    with_own = t.join(own, (t["po"] == own["_own_po"]) & (t["site_key"] == own["_own_key"]), "left")
    both = with_own.join(
        partner,
        (with_own["po"] == partner["_par_po"])
        & (site_key(with_own["partner_site"], w) == partner["_par_key"]),
        "left")
    return both.select(
        *by, "site", "po", "partner_site", "site_total", "paired_total", "pooled_total",
        F.coalesce("_own_available", "_par_available").alias("available"), "site_key")


GATE_BALANCE_COLUMNS = ("balance_site", "balance_partner_site", "site_total", "paired_total",
                        "pooled_total", "available")


def budget_gate(eligible: DataFrame, balances: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                by: Sequence[str] = ()) -> DataFrame:
    """Each eligible row with every balance row of its site key and PO.

    ``within_budget`` is ``pooled_total <= available`` and false when either is
    missing. An invoice can appear more than once, even both within and over
    budget. The balance table is one row per site, PO and line pairing, far
    smaller than the invoices: adaptive execution broadcasts it when its
    measured size allows and otherwise splits a skewed site key.
    """
    b = balances.select(
        *[F.col(k).alias(f"_b_{k}") for k in by],
        F.col("site_key").alias("_b_key"), F.col("po").alias("_b_po"),
        F.col("site").alias("balance_site"), F.col("partner_site").alias("balance_partner_site"),
        "site_total", "paired_total", "pooled_total", "available")
    cond = ((site_key(eligible["site"], cfg.key_width) == b["_b_key"])
            & (eligible["po"] == b["_b_po"]))
    for k in by:
        cond = cond & (eligible[k] == b[f"_b_{k}"])
    joined = eligible.join(b, cond, "left")
    return joined.select(
        *eligible.columns, *GATE_BALANCE_COLUMNS,
        within_budget("pooled_total", "available").alias("within_budget"),
        site_po_label("site", "po").alias("site_po"))


def approved_invoices(gate: DataFrame) -> DataFrame:
    """Gate rows within budget, with their multiplicity."""
    return gate.where(F.col("within_budget"))


def budget_exceptions(gate: DataFrame) -> DataFrame:
    """Gate rows over budget or without a balance, with the reason."""
    reason = (F.when(F.col("available").isNull() | F.col("pooled_total").isNull(), "no_balance")
              .otherwise("over_budget"))
    return gate.where(~F.col("within_budget")).withColumn("reason", reason)


def consolidation_group_sizes(approved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approved rows per site and PO, largest first."""
    return (approved.groupBy(*by, "site", "po").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count")))


MEMBER_COLUMNS = ("internal_id", "site", "po", "site_po", "document_number", "subtotal",
                  "total", "partner_site")


def consolidation_members(approved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approved invoices of groups with more than one approved row, each distinct row once.

    Rows are counted per site and PO before duplicates are removed, so one
    invoice matched twice is consolidated. Counting is a partial aggregation
    and rows are de-duplicated before the join back, so a site holding most
    invoices ships only its distinct rows.
    """
    by = list(by)
    sizes = (approved.groupBy(*by, "site", "po").agg(F.count(F.lit(1)).alias("row_count"))
             .where(F.col("row_count") > 1))
    rows = approved.select(
        *by, "internal_id", "site", "po", "site_po", "document_number", "subtotal", "total",
        F.col("balance_partner_site").alias("partner_site")).distinct()
    return (rows.join(sizes, [*by, "site", "po"])
            .select(*by, *MEMBER_COLUMNS, "row_count")
            .orderBy(F.asc_nulls_last("po")))


def consolidation_totals(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total and subtotal to bill for each group that gets a consolidated invoice."""
    return members.groupBy(*by, "site", "po", "site_po").agg(
        money_sum("total").alias("total"), money_sum("subtotal").alias("subtotal"))

