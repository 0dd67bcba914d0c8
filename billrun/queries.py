"""Every query of the library as a function of (spark, tables_dir).

``tables_dir`` holds the six inputs as ``<name>.parquet``. The functions use
the default :class:`~billrun.config.BillingConfig`; pass ``cfg`` to run
another month or other parents. Queries and runs that write tables take their output
root from the session (see :func:`billrun.session.output_root`). A query whose
result is one of the month's tables writes it for ``as_of`` as well as returning it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.config import BACKFILL_MONTHS, CATCH_UP_RUNS, DEFAULT_CONFIG, BillingConfig
from billrun.plans import (
    budget, eligibility, invoices, outgoing, reconciliation, recovery, runs, strict, strict_runs,
)
from billrun.plans import submission as submission_plan
from billrun.plans.chain import BillingChain
from billrun.plans.run_log import STRICT, input_fingerprint, take_back
from billrun.session import runs_root, stash
from billrun.sources import Tables
from billrun.sources.tables import table_path
from billrun.sources.outputs import write_month, write_text_month
from billrun.streaming import fold, keep_current, read_current


# Stage 1: eligibility ---------------------------------------------------------

def invoice_export_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with declared types, money and dates parsed; every row kept."""
    return eligibility.typed_export(Tables(spark, tables_dir).invoice_export)


def eligible_invoices(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billable invoices of the billed month with site type and partner site."""
    return BillingChain(spark, tables_dir, cfg).eligible


def site_totals(spark: SparkSession, tables_dir: str,
                cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Own, paired and pooled totals per site and PO."""
    return BillingChain(spark, tables_dir, cfg).site_totals


def po_worklist(spark: SparkSession, tables_dir: str,
                cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per PO to look up, with the partner site of its first invoice."""
    return eligibility.po_worklist(BillingChain(spark, tables_dir, cfg).eligible)


def row_audit(spark: SparkSession, tables_dir: str,
              cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows entering and leaving each eligibility step."""
    t = Tables(spark, tables_dir)
    rows = eligibility.row_audit(t.invoice_export, t.site_master, t.colocation, cfg)
    return runs.store_result(rows, runs_root(spark, tables_dir), "prepare", "row_audit", cfg)


def unmatched_site_invoices(spark: SparkSession, tables_dir: str,
                            cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-scope invoices whose site is missing from the site list."""
    t = Tables(spark, tables_dir)
    return eligibility.unmatched_site_invoices(t.invoice_export, t.site_master, cfg)


def lookup_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site codes repeated in the site list or the co-location table."""
    t = Tables(spark, tables_dir)
    return eligibility.lookup_duplicates(t.site_master, t.colocation)


def colocation_pair_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each co-location link as self, mutual or one-way."""
    return eligibility.colocation_pair_kinds(Tables(spark, tables_dir).colocation)


# Stages 2 to 4: balances, gate, consolidation plan ----------------------------

def po_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO lines with PO number, line site and remaining balance."""
    return budget.po_lines(Tables(spark, tables_dir).po_workbook_rows)


def po_workbook_arrivals(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """POs with their billable invoices, workbook files and lines, and what is still missing."""
    chain = BillingChain(spark, tables_dir, cfg)
    return budget.po_workbook_arrivals(chain.eligible, chain.tables.po_workbook_rows)


def site_balances(spark: SparkSession, tables_dir: str,
                  cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Remaining balance for each site total, own line first, else the partner's."""
    return BillingChain(spark, tables_dir, cfg).site_balances


def budget_gate(spark: SparkSession, tables_dir: str,
                cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible invoices flagged by whether their group fits the PO balance."""
    return BillingChain(spark, tables_dir, cfg).gate


def approved_invoices(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gate rows within budget."""
    rows = BillingChain(spark, tables_dir, cfg).approved
    return runs.store_result(rows, runs_root(spark, tables_dir), "validate", "approved", cfg)


def budget_exceptions(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gate rows over budget or without balance, with the reason."""
    rows = BillingChain(spark, tables_dir, cfg).budget_exceptions
    return runs.store_result(rows, runs_root(spark, tables_dir), "validate", "exceptions", cfg)


def consolidation_group_sizes(spark: SparkSession, tables_dir: str,
                              cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approved rows per site and PO, largest first."""
    return budget.consolidation_group_sizes(BillingChain(spark, tables_dir, cfg).approved)


def consolidation_members(spark: SparkSession, tables_dir: str,
                          cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approved invoices of groups that get one consolidated invoice."""
    rows = BillingChain(spark, tables_dir, cfg).members
    return runs.store_result(rows, runs_root(spark, tables_dir), "validate", "consolidation_members", cfg).orderBy(
        F.asc_nulls_last("po"))


def consolidation_totals(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total and subtotal to bill per consolidated group."""
    rows = budget.consolidation_totals(BillingChain(spark, tables_dir, cfg).members)
    return runs.store_result(rows, runs_root(spark, tables_dir), "validate", "consolidation_totals", cfg)


# Stage 5: merge and upload table ----------------------------------------------

def merged_invoices(spark: SparkSession, tables_dir: str,
                    cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One merged row per site and PO, with the consolidated number."""
    rows = BillingChain(spark, tables_dir, cfg).merged
    return runs.store_result(rows, runs_root(spark, tables_dir), "submit", "merged", cfg)


def review_exceptions(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merged rows with mixed dates or a review keyword."""
    return BillingChain(spark, tables_dir, cfg).review


def submission(spark: SparkSession, tables_dir: str,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 35-column portal upload table."""
    rows = BillingChain(spark, tables_dir, cfg).submission
    return runs.store_result(rows, runs_root(spark, tables_dir), "submit", "submission", cfg).orderBy(
        F.asc_nulls_last("invoice_number"), F.desc_nulls_last("po_number"))


def exceptions_report(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budget and review exceptions of the month with stage and reason."""
    chain = BillingChain(spark, tables_dir, cfg)
    report = stash(submission_plan.exceptions_report(chain.budget_exceptions, chain.review, cfg),
                   "exceptions-report")
    for stage in ("budget", "review"):
        runs.write_exceptions_stage(report.where(F.col("stage") == stage), runs_root(spark, tables_dir),
                                    cfg.as_of, stage)
    return report


# Stage 6: tracking and reconciliation ----------------------------------------

def tracking(spark: SparkSession, tables_dir: str,
             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Source invoice to portal number pairs, with send method and date."""
    rows = BillingChain(spark, tables_dir, cfg).tracking
    return runs.store_result(rows, runs_root(spark, tables_dir), "reconcile", "tracking", cfg)


def reconcile_verdict(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether the portal holds exactly the submitted invoice numbers."""
    chain = BillingChain(spark, tables_dir, cfg)
    verdict = stash(reconciliation.reconcile_verdict(chain.submission, chain.tables.portal_invoices),
                    "verdict")
    write_text_month(reconciliation.verdict_text(verdict), runs_root(spark, tables_dir), "verdict",
                     cfg.as_of)
    return verdict


def portal_discrepancies(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoice numbers on one side only: submitted or on the portal."""
    chain = BillingChain(spark, tables_dir, cfg)
    return reconciliation.portal_discrepancies(chain.submission, chain.tables.portal_invoices)


def portal_amount_mismatches(spark: SparkSession, tables_dir: str,
                             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoices that the portal's statement books with another amount than was submitted."""
    chain = BillingChain(spark, tables_dir, cfg)
    # Numbers and amounts of the upload table do not depend on PO lines or its sequence.
    kept = submission_plan.not_held_back(chain.merged, None, cfg)
    sent = kept.select(F.coalesce("consolidated_number", "document_number").alias("invoice_number"),
                       F.coalesce("total", F.lit(0).cast(kept.schema["total"].dataType)).alias("submitted_amount"))
    sent = stash(sent.where("invoice_number is not null").distinct(), "submitted-amounts")
    return reconciliation.portal_amount_mismatches(sent, chain.tables.portal_statement)


# Single invoices --------------------------------------------------------------

def invoice_outcomes(spark: SparkSession, tables_dir: str,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far each exported invoice got in the month's billing."""
    chain = BillingChain(spark, tables_dir, cfg)
    exceptions = stash(chain.budget_exceptions.select("internal_id").distinct(), "excepted-invoices")
    return invoices.invoice_outcomes(invoice_export_typed(spark, tables_dir), chain.eligible_shared, exceptions, cfg)


def billing_deadlines(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first and last run date that can bill each invoice, or what rules all out."""
    return invoices.billing_deadlines(invoice_export_typed(spark, tables_dir), cfg)


def double_billed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that bill the same service as another invoice."""
    return invoices.double_billed_invoices(invoice_export_typed(spark, tables_dir))


def current_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest exported row of every invoice, from the export read as a stream.

    The table is kept under the runs' output root, one per state of the export's
    files; a stopped query goes on from where it was.
    """
    state = input_fingerprint(spark, tables_dir, ["invoice_export"])
    table = f"{runs_root(spark, tables_dir)}/current_invoices/{state}"
    # As a pattern the path may also name a single file.
    keep_current(spark, table_path(tables_dir, "invoice_export") + "*", table).awaitTermination()
    fold(spark, table)
    return read_current(spark, table)


# Strict semantics ------------------------------------------------------------

def eligible_invoices_strict(spark: SparkSession, tables_dir: str,
                             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible invoices with whole-token parents and singly listed sites.

    The rejected rows are written, with their reason, to the side table
    ``eligible_rejections`` of this ``as_of`` under the runs' output root.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    take_back(spark, runs_root(spark, tables_dir), "prepare", cfg, STRICT)
    write_month(chain.eligible_rejections, runs_root(spark, tables_dir),
                "eligible_rejections", cfg.as_of)
    return chain.eligible_strict


def eligible_rejections(spark: SparkSession, tables_dir: str,
                        cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scoped invoice rows that strict eligibility rejects, with the reason."""
    return BillingChain(spark, tables_dir, cfg).eligible_rejections


def site_totals_strict(spark: SparkSession, tables_dir: str,
                       cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Own and cluster-pooled totals, one row per site and PO."""
    return BillingChain(spark, tables_dir, cfg).site_totals_strict


def site_balances_strict(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One balance per site and PO from a single chosen PO line."""
    return BillingChain(spark, tables_dir, cfg).site_balances_strict


def budget_gate_strict(spark: SparkSession, tables_dir: str,
                       cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each strict eligible row once, gated on its cluster total and own balance."""
    return BillingChain(spark, tables_dir, cfg).gate_strict


def consolidation_members_strict(spark: SparkSession, tables_dir: str,
                                 cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approved invoices of groups with two or more distinct invoices.

    The strict consolidation totals per site and PO are written next to it
    as ``consolidation_totals_strict`` for this ``as_of``.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    members = stash(chain.members_strict, "members-strict")
    take_back(spark, runs_root(spark, tables_dir), "validate", cfg, STRICT)
    write_month(members, runs_root(spark, tables_dir), "consolidation_members_strict", cfg.as_of)
    write_month(strict.consolidation_totals_strict(members), runs_root(spark, tables_dir),
                "consolidation_totals_strict", cfg.as_of)
    return members


def merged_invoices_strict(spark: SparkSession, tables_dir: str,
                           cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One merged row per site and PO from strictly approved rows, money summed."""
    return BillingChain(spark, tables_dir, cfg).merged_strict


def review_exceptions_strict(spark: SparkSession, tables_dir: str,
                             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Review rows of strict merges, all held back."""
    return BillingChain(spark, tables_dir, cfg).review_strict


def submission_strict(spark: SparkSession, tables_dir: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The upload table of strict merges, one PO line per merged row."""
    return BillingChain(spark, tables_dir, cfg).submission_strict


def po_line_commitments(spark: SparkSession, tables_dir: str,
                        cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the approved invoices of all sites draw from each PO line together."""
    return strict.po_line_commitments(BillingChain(spark, tables_dir, cfg).site_balances_strict)


def po_validation_strict(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The strict validate run (after prepare, if out of date); returns the budget gate."""
    return runs.run_through(spark, tables_dir, runs_root(spark, tables_dir), "validate", cfg,
                            strict_runs.STEPS, STRICT)


def monthly_billing_run_strict(spark: SparkSession, tables_dir: str,
                               cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """All four runs under the strict rules, those out of date redone; returns the upload table."""
    return strict_runs.monthly_billing_run(spark, tables_dir, runs_root(spark, tables_dir), cfg)


# Invoices left over -----------------------------------------------------------

def alternative_po_lines(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Other PO lines with enough money for the sites and POs that the strict gate refused."""
    chain = BillingChain(spark, tables_dir, cfg)
    eligible = chain.eligible_strict_shared
    totals = strict.site_totals_strict(eligible, chain.tables.colocation)
    balances = stash(strict.site_balances_strict(totals, chain.po_lines, cfg), "balances-strict")
    return recovery.alternative_po_lines(strict.budget_gate_strict(eligible, balances), chain.po_lines,
                                         strict.po_line_commitments(balances), cfg)


def catch_up_billing(spark: SparkSession, tables_dir: str, run_dates: tuple[dt.date, ...] = CATCH_UP_RUNS,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budget decisions of several runs, each on what earlier ones left; writes the approved invoices of each."""
    chain = BillingChain(spark, tables_dir, cfg)
    t = chain.tables
    return recovery.catch_up_billing(t.invoice_export, t.site_master, t.colocation, chain.po_lines, run_dates,
                                     runs_root(spark, tables_dir), cfg)


def undelivered_invoices(spark: SparkSession, tables_dir: str,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Source invoices of submitted numbers that the portal lacks.

    The upload rows of those that did not arrive in any form are written as
    ``next_upload`` for this ``as_of`` under the runs' output root.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    exceptions = stash(chain.budget_exceptions.select("internal_id").distinct(), "excepted-invoices")
    merged = stash(submission_plan.merged_invoices(chain.eligible_shared, exceptions, chain.tables.consolidated_numbers),
                   "merged")
    lost = stash(recovery.undelivered_invoices(merged, chain.eligible_shared, exceptions, chain.tables.portal_invoices,
                                               cfg), "undelivered")
    upload = submission_plan.submission(merged, None, chain.po_lines, cfg)
    write_month(recovery.next_upload(upload, lost), runs_root(spark, tables_dir), "next_upload", cfg.as_of)
    return lost


# Monthly runs ---------------------------------------------------------------

def monthly_prepare(spark: SparkSession, tables_dir: str,
                    cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The prepare run; returns the eligible invoices it wrote."""
    return runs.run_through(spark, tables_dir, runs_root(spark, tables_dir), "prepare", cfg)


def po_validation(spark: SparkSession, tables_dir: str,
                  cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The validate run (after prepare, if not yet done); returns the budget gate."""
    return runs.run_through(spark, tables_dir, runs_root(spark, tables_dir), "validate", cfg)


def submission_build(spark: SparkSession, tables_dir: str,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The submit run (after the earlier runs, if not yet done); returns the upload table."""
    return runs.run_through(spark, tables_dir, runs_root(spark, tables_dir), "submit", cfg)


def portal_reconciliation(spark: SparkSession, tables_dir: str,
                          cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reconcile run (after the earlier runs, if not yet done); returns tracking pairs."""
    return runs.run_through(spark, tables_dir, runs_root(spark, tables_dir), "reconcile", cfg)


def monthly_billing_run(spark: SparkSession, tables_dir: str,
                        cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """All four runs in order; returns the upload table."""
    return runs.monthly_billing_run(spark, tables_dir, runs_root(spark, tables_dir), cfg)


def monthly_backfill(spark: SparkSession, tables_dir: str,
                     months: tuple[dt.date, ...] = BACKFILL_MONTHS,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligibility and the budget gate of several run dates in one job, with ``as_of``."""
    return runs.monthly_backfill(spark, tables_dir, runs_root(spark, tables_dir), months, cfg)


# Workbooks --------------------------------------------------------------------


def outgoing_files(spark: SparkSession, tables_dir: str,
                   cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deliver the month as workbooks and CSV files; describe their columns as read back."""
    return outgoing.deliver_month(spark, runs_root(spark, tables_dir), BillingChain(spark, tables_dir, cfg))
