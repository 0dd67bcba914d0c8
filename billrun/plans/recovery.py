"""Invoices that a billing run left unpaid: other PO lines to bill them on, later runs, and sending them again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.functions import MONEY, money_sum, site_key, site_po_label, within_budget
from billrun.plans import strict
from billrun.plans.submission import not_held_back, unexcepted_invoices
from billrun.session import stash
from billrun.sources.outputs import write_month

#: What tells one PO line from another; a null counts as a value.
PO_LINE = ("po", "po_line", "available")


def _same_line(left: DataFrame, right: DataFrame, prefix: str) -> Column:
    """Whether a row's PO line is that of a row whose columns carry ``prefix``."""
    same = F.lit(True)
    for c in PO_LINE:
        same = same & left[c].eqNullSafe(right[prefix + c])
    return same


def _prefixed(lines: DataFrame, prefix: str, *others: str) -> DataFrame:
    return lines.select(*(F.col(c).alias(prefix + c) for c in PO_LINE), *others)


def alternative_po_lines(gate: DataFrame, lines: DataFrame, commitments: DataFrame,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines of any PO for the same site that could pay a site and PO which the strict gate refused.

    A line counts with what the approved invoices leave of it (``commitments``).
    The line that the gate tested is left out. Every group is looked at by
    itself, so two groups may be offered the same money.
    """
    groups = (gate.where(~F.col("within_budget")).groupBy("site", *PO_LINE)
              .agg(F.count_distinct("internal_id").alias("invoices"),
                   F.coalesce(money_sum("total"), F.lit(0)).cast(MONEY).alias("needed")))
    distinct = lines.select(site_key("line_site", cfg.key_width).alias("_key"), *PO_LINE).distinct()
    drawn = _prefixed(commitments, "_c_", "committed")
    left = distinct.join(drawn, _same_line(distinct, drawn, "_c_"), "left").withColumn(
        "remaining", (F.col("available") - F.coalesce("committed", F.lit(0))).cast(MONEY))
    offers = _prefixed(left.where("remaining IS NOT NULL"), "other_", "_key", "remaining")
    fits = ((site_key(groups["site"], cfg.key_width) == offers["_key"]) & (offers["remaining"] >= groups["needed"])
            & ~_same_line(groups, offers, "other_"))
    return groups.join(offers, fits).select("site", "po", "invoices", "needed", "other_po", "other_po_line",
                                            "other_available", "remaining").distinct()


def catch_up_billing(raw_export: DataFrame, site_master: DataFrame, colocation: DataFrame, lines: DataFrame,
                     run_dates: Iterable[dt.date], root: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Strict budget decisions of several runs in date order, each on the PO money that earlier runs left.

    An invoice approved once takes no part in later runs. Credits give money back
    to their line. The export is read once for all runs; each run then reads its own
    rows. Approved invoices are written as ``catch_up_approved`` under each run's
    ``as_of`` below ``root``. Returns one row per run, site and PO.
    """
    dates = sorted(set(run_dates))
    scope = strict.strict_scope(raw_export, site_master, colocation, cfg, dates)
    eligible = stash(strict.eligible_invoices_strict(scope, site_master, colocation)
                     .select("as_of", "internal_id", "document_number", "site", "po", "partner_site", "total"), "catch-up")
    decided: DataFrame | None = None
    billed: DataFrame | None = None
    for as_of in dates:
        rows = eligible.where(F.col("as_of") == F.lit(as_of)).drop("as_of")
        if billed is not None:
            rows = rows.join(billed.select("internal_id").distinct(), "internal_id", "left_anti")
        balances = strict.site_balances_strict(strict.site_totals_strict(rows, colocation), lines, cfg)
        invoices = rows.groupBy("site", "po").agg(F.count_distinct("internal_id").alias("invoices"))
        balances = balances.join(invoices, ["site", "po"])
        if decided is None:
            balances = balances.withColumn("drawn", F.lit(0).cast(MONEY))
        else:
            spent = decided.where("approved").groupBy(*PO_LINE).agg(money_sum("site_total").alias("_spent"))
            spent = _prefixed(spent, "_s_", "_spent")
            balances = balances.join(spent, _same_line(balances, spent, "_s_"), "left").withColumn(
                "drawn", F.coalesce("_spent", F.lit(0)).cast(MONEY))
        run = stash(balances.select(
            F.lit(as_of).alias("as_of"), "site", "po", "po_line", "invoices", "site_total", "pooled_total", "available",
            "drawn", within_budget("pooled_total", F.col("available") - F.col("drawn")).alias("approved")), "catch-up-run")
        approved = stash(rows.join(run.where("approved").select("site", "po"), ["site", "po"], "left_semi")
                         .select("internal_id", "document_number", "site", "po", "total"), "catch-up-approved")
        write_month(approved, root, "catch_up_approved", as_of)
        decided = run if decided is None else decided.unionByName(run)
        billed = approved if billed is None else billed.unionByName(approved)
    if decided is None:
        raise ValueError("no run dates given")
    return decided


def undelivered_invoices(merged: DataFrame, eligible: DataFrame, exceptions: DataFrame, portal: DataFrame,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The source invoices behind each submitted number that the portal does not hold, with their latest amount.

    ``portal_variant`` is a number on the portal that differs only in letter case or
    in spaces around it: such an invoice did arrive and must not be sent again.
    """
    sent = (not_held_back(merged, None, cfg)
            .select("site_po", F.coalesce("consolidated_number", "document_number").alias("invoice_number"))
            .where("invoice_number IS NOT NULL"))
    missing = sent.join(portal.select("invoice_number").distinct(), "invoice_number", "left_anti")
    plain = F.lower(F.trim("invoice_number")).alias("_plain")
    variants = portal.groupBy(plain).agg(F.min("invoice_number").alias("portal_variant"))
    missing = (missing.withColumn("_plain", F.lower(F.trim("invoice_number"))).join(variants, "_plain", "left")
               .select("site_po", "invoice_number", "portal_variant"))
    # Repeated exports are reduced before the join, so one label with very many invoices stays small.
    latest = (unexcepted_invoices(eligible, exceptions).groupBy("site", "po", "internal_id")
              .agg(F.max(F.struct("exported_at", "document_number", "total")).alias("latest")))
    sources = latest.select(site_po_label("site", "po").alias("site_po"), "site", "po", "internal_id",
                            "latest.document_number", "latest.total")
    return sources.join(missing, "site_po").select(
        "invoice_number", "site", "po", "internal_id", "document_number", "total", "portal_variant")


def next_upload(submission: DataFrame, undelivered: DataFrame) -> DataFrame:
    """The rows of the upload table to send again: numbers that did not reach the portal in any form."""
    lost = undelivered.where("portal_variant IS NULL").select("invoice_number").distinct()
    return submission.join(lost, "invoice_number", "left_semi").select(submission.columns)
