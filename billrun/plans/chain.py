"""The billing stages of one month wired together over a folder of tables.

Each property is a DataFrame. Stages read once are lazy. The eligible rows
feed the gate, the merge and the upload table several times over, so those
stages read a Parquet copy of them (written once to the session's checkpoint
folder) instead of scanning and parsing the export again for each use.
The monthly runs (:mod:`billrun.plans.runs`) write the stages as tables and
read them back, which cuts the lineage between runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.plans import budget, eligibility, reconciliation, strict, submission
from billrun.session import stash
from billrun.sources import Tables


class BillingChain:
    """Lazy stage DataFrames of one billing month (compat semantics)."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: BillingConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.cfg = cfg
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def eligible(self) -> DataFrame:
        t = self.tables
        return eligibility.eligible_invoices(t.invoice_export, t.site_master, t.colocation, self.cfg)

    @cached_property
    def eligible_shared(self) -> DataFrame:
        """The eligible rows, checkpointed once for the stages that reuse them."""
        return stash(self.eligible, "eligible")

    @cached_property
    def eligible_worklist(self) -> DataFrame:
        return eligibility.po_worklist(self.eligible)

    @cached_property
    def site_totals(self) -> DataFrame:
        return eligibility.site_totals(self.eligible)

    @cached_property
    def po_lines(self) -> DataFrame:
        return budget.po_lines(self.tables.po_workbook_rows)

    @cached_property
    def site_balances(self) -> DataFrame:
        return budget.site_balances(self.site_totals, self.po_lines, self.cfg)

    @cached_property
    def gate(self) -> DataFrame:
        totals = eligibility.site_totals(self.eligible_shared)
        balances = budget.site_balances(totals, self.po_lines, self.cfg)
        return budget.budget_gate(self.eligible_shared, balances, self.cfg)

    @cached_property
    def approved(self) -> DataFrame:
        return budget.approved_invoices(self.gate)

    @cached_property
    def budget_exceptions(self) -> DataFrame:
        return budget.budget_exceptions(self.gate)

    @cached_property
    def members(self) -> DataFrame:
        return budget.consolidation_members(self.approved)

    @cached_property
    def consolidation_totals(self) -> DataFrame:
        return budget.consolidation_totals(self.members)

    @cached_property
    def merged(self) -> DataFrame:
        return submission.merged_invoices(self.eligible_shared, self.budget_exceptions,
                                          self.tables.consolidated_numbers)

    @cached_property
    def review(self) -> DataFrame:
        return submission.review_exceptions(self.merged, self.cfg)

    @cached_property
    def submission(self) -> DataFrame:
        return submission.submission(self.merged, None, self.po_lines, self.cfg)

    @cached_property
    def tracking(self) -> DataFrame:
        return reconciliation.tracking(self.submission, self.tables.consolidated_numbers,
                                       self.members, self.cfg)

    # Strict semantics -------------------------------------------------------

    @cached_property
    def scope_strict(self) -> DataFrame:
        t = self.tables
        return strict.strict_scope(t.invoice_export, t.site_master, t.colocation, self.cfg)

    @cached_property
    def eligible_strict(self) -> DataFrame:
        return strict.eligible_invoices_strict(self.scope_strict, self.tables.site_master, self.tables.colocation)

    @cached_property
    def eligible_strict_shared(self) -> DataFrame:
        """The strict eligible rows, checkpointed once for the stages that reuse them."""
        return stash(self.eligible_strict, "eligible-strict")

    @cached_property
    def eligible_rejections(self) -> DataFrame:
        return strict.eligible_rejections(self.scope_strict)

    @cached_property
    def site_totals_strict(self) -> DataFrame:
        return strict.site_totals_strict(self.eligible_strict, self.tables.colocation)

    @cached_property
    def site_balances_strict(self) -> DataFrame:
        return strict.site_balances_strict(self.site_totals_strict, self.po_lines, self.cfg)

    @cached_property
    def gate_strict(self) -> DataFrame:
        totals = strict.site_totals_strict(self.eligible_strict_shared, self.tables.colocation)
        balances = strict.site_balances_strict(totals, self.po_lines, self.cfg)
        return strict.budget_gate_strict(self.eligible_strict_shared, balances)

    @cached_property
    def members_strict(self) -> DataFrame:
        return strict.consolidation_members_strict(self.gate_strict)

    @cached_property
    def merged_strict(self) -> DataFrame:
        return strict.merged_invoices_strict(self.gate_strict, self.tables.consolidated_numbers)

    @cached_property
    def review_strict(self) -> DataFrame:
        return strict.review_exceptions_strict(self.merged_strict, self.cfg)

    @cached_property
    def submission_strict(self) -> DataFrame:
        return strict.submission_strict(self.merged_strict, None, self.po_lines, self.cfg)
