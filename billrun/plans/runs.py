"""The four monthly runs, each writing its tables under the run date.

The job stops three times for outside work (looking POs up on the portal,
creating consolidated invoices, the portal receiving them), so it is four
runs: prepare, validate, submit and reconcile. Each run reads the tables the
earlier runs wrote for the same ``as_of`` (a partition-pruned scan, which
also cuts the lineage between runs), replaces its own tables of that month
and returns its main table read back from storage.

Reruns are safe: every table is a pure function of the inputs and ``as_of``,
and a write replaces only that month's partitions, so a run stopped at any
point and started again ends with the same tables as an uninterrupted one.
Which runs are complete is kept in a log (:mod:`billrun.plans.run_log`), so a
run can first redo what its inputs or parameters have made out of date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.plans import budget, eligibility, reconciliation
from billrun.plans import submission as submit
from billrun.plans.chain import BillingChain
from billrun.plans.run_log import ORDINARY, RUNS, Run, completed_runs, monthly_run, take_back
from billrun.session import stash
from billrun.sources.outputs import (
    read_month,
    sole_writer,
    write_and_read,
    write_month,
    write_text_month,
)

def store_result(df: DataFrame, root: str, run: str, name: str,
                 cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write table ``name``, which belongs to ``run``, for ``as_of`` and return its rows.

    For a table computed on its own, outside of its run. The rows returned
    are a copy, so they stay readable when the table is written again. The run and those
    that build on it no longer count as complete, since their tables may not fit this one.
    """
    rows = stash(df, name)
    with sole_writer(root):
        take_back(df.sparkSession, root, run, cfg)
        write_month(rows, root, name, cfg.as_of)
    return rows


@monthly_run("prepare")
def monthly_prepare(spark: SparkSession, tables_dir: str, root: str,
                    cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write eligible, site_totals, po_worklist and row_audit; return eligible.

    The row audit is written first: it parses every money and date value of
    the export, so bad text fails the run before any other table is written.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    t = chain.tables
    audit = eligibility.row_audit(t.invoice_export, t.site_master, t.colocation, cfg)
    write_month(audit, root, "row_audit", cfg.as_of)
    eligible = write_and_read(chain.eligible, root, "eligible", cfg.as_of)
    write_month(eligibility.site_totals(eligible), root, "site_totals", cfg.as_of)
    write_month(eligibility.po_worklist(eligible), root, "po_worklist", cfg.as_of)
    return eligible


@monthly_run("validate")
def monthly_validate(spark: SparkSession, tables_dir: str, root: str,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write PO lines, balances, gate, approved, exceptions and the consolidation plan.

    Returns the budget gate. The gate is written once and approved rows and
    exceptions are read from it, so its joins run once.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    eligible = read_month(spark, root, "eligible", cfg.as_of)
    totals = read_month(spark, root, "site_totals", cfg.as_of)
    lines = write_and_read(chain.po_lines, root, "po_lines", cfg.as_of)
    balances = write_and_read(budget.site_balances(totals, lines, cfg), root, "site_balances",
                              cfg.as_of)
    gate = write_and_read(budget.budget_gate(eligible, balances, cfg), root, "budget_gate",
                          cfg.as_of)
    approved = write_and_read(budget.approved_invoices(gate), root, "approved", cfg.as_of)
    exceptions = write_and_read(budget.budget_exceptions(gate), root, "exceptions", cfg.as_of)
    write_exceptions_stage(submit.exceptions_report(exceptions, None, cfg), root, cfg.as_of, "budget")
    members = write_and_read(budget.consolidation_members(approved), root,
                             "consolidation_members", cfg.as_of)
    write_month(budget.consolidation_totals(members), root, "consolidation_totals", cfg.as_of)
    return gate


def write_exceptions_stage(report: DataFrame, root: str, as_of: dt.date, stage: str) -> None:
    """Replace one stage of one month in the exceptions report."""
    write_month(report, root, "exceptions_report", as_of, stage=stage)


@monthly_run("submit")
def monthly_submit(spark: SparkSession, tables_dir: str, root: str,
                   cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write merged invoices, review exceptions and the upload table; return the upload table.

    Invoices are excluded by the budget exceptions of the validate run only,
    never by review rows of an earlier submit run, so reruns are identical.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    eligible = read_month(spark, root, "eligible", cfg.as_of)
    exceptions = read_month(spark, root, "exceptions", cfg.as_of)
    lines = read_month(spark, root, "po_lines", cfg.as_of)
    merged = write_and_read(
        submit.merged_invoices(eligible, exceptions, chain.tables.consolidated_numbers),
        root, "merged", cfg.as_of)
    review = submit.review_exceptions(merged, cfg)
    write_exceptions_stage(submit.exceptions_report(None, review, cfg), root, cfg.as_of, "review")
    upload = write_and_read(submit.submission(merged, review, lines, cfg), root, "submission",
                            cfg.as_of)
    return upload


@monthly_run("reconcile")
def monthly_reconcile(spark: SparkSession, tables_dir: str, root: str,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write tracking pairs and the verdict text; return the tracking pairs.

    Tracking is written before, and regardless of, the verdict.
    """
    chain = BillingChain(spark, tables_dir, cfg)
    t = chain.tables
    sub = read_month(spark, root, "submission", cfg.as_of)
    members = read_month(spark, root, "consolidation_members", cfg.as_of)
    pairs = write_and_read(reconciliation.tracking(sub, t.consolidated_numbers, members, cfg),
                           root, "tracking", cfg.as_of)
    verdict = reconciliation.reconcile_verdict(sub, t.portal_invoices)
    write_text_month(reconciliation.verdict_text(verdict), root, "verdict", cfg.as_of)
    return pairs


STEPS: dict[str, Run] = {"prepare": monthly_prepare, "validate": monthly_validate,
                         "submit": monthly_submit, "reconcile": monthly_reconcile}


def run_through(spark: SparkSession, tables_dir: str, root: str, last: str, cfg: BillingConfig = DEFAULT_CONFIG,
                steps: dict[str, Run] = STEPS, log: str = ORDINARY) -> DataFrame:
    """Run ``last``, first running any earlier run not complete for ``cfg`` and the present inputs.

    Returns a copy of what ``last`` returns, which stays readable when a later run
    replaces the tables. ``last`` itself is always redone, which
    rewrites its tables with the same content for the same inputs.
    """
    with sole_writer(root):
        done = completed_runs(spark, tables_dir, root, cfg, log)
        for run in RUNS[:RUNS.index(last)]:
            if run not in done:
                steps[run](spark, tables_dir, root, cfg)
        return stash(steps[last](spark, tables_dir, root, cfg), last)


def monthly_billing_run(spark: SparkSession, tables_dir: str, root: str,
                        cfg: BillingConfig = DEFAULT_CONFIG, resume: bool = False) -> DataFrame:
    """Prepare, validate, submit and reconcile in order; return the upload table.

    With ``resume``, runs that are complete for ``cfg`` and the present inputs are
    skipped; without it every run is redone, which writes the same tables.
    """
    with sole_writer(root):
        done = completed_runs(spark, tables_dir, root, cfg) if resume else set()
        for run in RUNS:
            if run not in done:
                STEPS[run](spark, tables_dir, root, cfg)
        return stash(read_month(spark, root, "submission", cfg.as_of), "submission")


def monthly_backfill(spark: SparkSession, tables_dir: str, root: str, months: Sequence[dt.date],
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligibility and the budget gate for several run dates in one job.

    The export is scanned once; each row is tagged with every run date it
    qualifies for and ``as_of`` is a grouping and join key from there on, so
    months never mix. Each month's tables are written under its own
    ``as_of`` partition; the union of the gates is returned with ``as_of``. The
    months' runs no longer count as complete, as their other tables may not fit these.
    """
    with sole_writer(root):
        return stash(_backfill(spark, tables_dir, root, months, cfg), "backfill")


def _backfill(spark: SparkSession, tables_dir: str, root: str, months: Sequence[dt.date],
              cfg: BillingConfig) -> DataFrame:
    for month in months:
        take_back(spark, root, "prepare", cfg.with_as_of(month))
    t = BillingChain(spark, tables_dir, cfg).tables
    by = ["as_of"]
    eligible = write_and_read(
        eligibility.eligible_invoices(t.invoice_export, t.site_master, t.colocation, cfg,
                                      months=months), root, "eligible", months=months)
    totals = write_and_read(eligibility.site_totals(eligible, by), root, "site_totals",
                            months=months)
    lines = budget.po_lines(t.po_workbook_rows)
    balances = write_and_read(budget.site_balances(totals, lines, cfg, by), root,
                              "site_balances", months=months)
    gate = write_and_read(budget.budget_gate(eligible, balances, cfg, by), root, "budget_gate",
                          months=months)
    write_month(budget.approved_invoices(gate), root, "approved", months=months)
    write_month(budget.budget_exceptions(gate), root, "exceptions", months=months)
    return gate
