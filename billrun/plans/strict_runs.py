"""The four monthly runs under the strict rules.

They write tables of their own beside those of the ordinary rules, named
``<table>_strict``, and keep a log of their own, so either set of rules can be
rerun for a month without touching the other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.plans import budget, eligibility, reconciliation, strict
from billrun.plans.run_log import RUNS, STRICT, Run, completed_runs, monthly_run
from billrun.session import stash
from billrun.sources import Tables
from billrun.sources.outputs import read_month, sole_writer, write_and_read, write_month, write_text_month


@monthly_run("prepare", STRICT)
def prepare(spark: SparkSession, tables_dir: str, root: str, cfg: BillingConfig) -> DataFrame:
    """Write eligible and rejected invoices, site totals and the PO worklist; return the eligible invoices."""
    t = Tables(spark, tables_dir)
    scoped = stash(strict.strict_scope(t.invoice_export, t.site_master, t.colocation, cfg), "strict-scope")
    write_month(strict.eligible_rejections(scoped), root, "eligible_rejections", cfg.as_of)
    eligible = write_and_read(strict.eligible_invoices_strict(scoped, t.site_master, t.colocation), root,
                              "eligible_strict", cfg.as_of)
    write_month(strict.site_totals_strict(eligible, t.colocation), root, "site_totals_strict", cfg.as_of)
    write_month(eligibility.po_worklist(eligible), root, "po_worklist_strict", cfg.as_of)
    return eligible


@monthly_run("validate", STRICT)
def validate(spark: SparkSession, tables_dir: str, root: str, cfg: BillingConfig) -> DataFrame:
    """Write PO lines, balances, gate, approved rows, exceptions and the consolidation plan; return the gate."""
    eligible = read_month(spark, root, "eligible_strict", cfg.as_of)
    totals = read_month(spark, root, "site_totals_strict", cfg.as_of)
    lines = write_and_read(budget.po_lines(Tables(spark, tables_dir).po_workbook_rows), root, "po_lines_strict",
                           cfg.as_of)
    balances = write_and_read(strict.site_balances_strict(totals, lines, cfg), root, "site_balances_strict", cfg.as_of)
    gate = write_and_read(strict.budget_gate_strict(eligible, balances), root, "budget_gate_strict", cfg.as_of)
    write_month(budget.approved_invoices(gate), root, "approved_strict", cfg.as_of)
    write_month(strict.budget_exceptions_strict(gate), root, "exceptions_strict", cfg.as_of)
    members = write_and_read(strict.consolidation_members_strict(gate), root, "consolidation_members_strict", cfg.as_of)
    write_month(strict.consolidation_totals_strict(members), root, "consolidation_totals_strict", cfg.as_of)
    return gate


@monthly_run("submit", STRICT)
def submit(spark: SparkSession, tables_dir: str, root: str, cfg: BillingConfig) -> DataFrame:
    """Write merged invoices, review exceptions and the upload table; return the upload table."""
    gate = read_month(spark, root, "budget_gate_strict", cfg.as_of)
    merged = write_and_read(strict.merged_invoices_strict(gate, Tables(spark, tables_dir).consolidated_numbers), root,
                            "merged_strict", cfg.as_of)
    review = write_and_read(strict.review_exceptions_strict(merged, cfg), root, "review_exceptions_strict", cfg.as_of)
    lines = read_month(spark, root, "po_lines_strict", cfg.as_of)
    return write_and_read(strict.submission_strict(merged, review, lines, cfg), root, "submission_strict", cfg.as_of)


@monthly_run("reconcile", STRICT)
def reconcile(spark: SparkSession, tables_dir: str, root: str, cfg: BillingConfig) -> DataFrame:
    """Write tracking pairs, then the verdict text; return the tracking pairs."""
    t = Tables(spark, tables_dir)
    sent = read_month(spark, root, "submission_strict", cfg.as_of)
    members = read_month(spark, root, "consolidation_members_strict", cfg.as_of)
    pairs = write_and_read(reconciliation.tracking(sent, t.consolidated_numbers, members, cfg), root,
                           "tracking_strict", cfg.as_of)
    verdict = reconciliation.reconcile_verdict(sent, t.portal_invoices)
    write_text_month(reconciliation.verdict_text(verdict), root, "verdict_strict", cfg.as_of)
    return pairs


STEPS: dict[str, Run] = {"prepare": prepare, "validate": validate, "submit": submit, "reconcile": reconcile}


def monthly_billing_run(spark: SparkSession, tables_dir: str, root: str,
                        cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring all four runs up to date, in order, and return the upload table.

    Runs that are complete for ``cfg`` and the present inputs are not repeated.
    """
    with sole_writer(root):
        done = completed_runs(spark, tables_dir, root, cfg, STRICT)
        for run in RUNS:
            if run not in done:
                STEPS[run](spark, tables_dir, root, cfg)
        return stash(read_month(spark, root, "submission_strict", cfg.as_of), "submission-strict")
