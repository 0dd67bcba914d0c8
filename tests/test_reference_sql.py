"""Every query with reference SQL returns the same rows and columns as DuckDB."""

import pytest

from billrun import queries as q
from billrun.plans.reference_sql import reference_queries
from helpers import duck, rows_of, sql_rows

SQL = reference_queries()

QUERIES = {
    "invoice_export_typed": q.invoice_export_typed,
    "eligible_invoices": q.eligible_invoices,
    "site_totals": q.site_totals,
    "po_worklist": q.po_worklist,
    "row_audit": q.row_audit,
    "unmatched_site_invoices": q.unmatched_site_invoices,
    "lookup_duplicates": q.lookup_duplicates,
    "colocation_pair_kinds": q.colocation_pair_kinds,
    "po_lines": q.po_lines,
    "site_balances": q.site_balances,
    "budget_gate": q.budget_gate,
    "approved_invoices": q.approved_invoices,
    "budget_exceptions": q.budget_exceptions,
    "consolidation_group_sizes": q.consolidation_group_sizes,
    "consolidation_members": q.consolidation_members,
    "consolidation_totals": q.consolidation_totals,
    "merged_invoices": q.merged_invoices,
    "review_exceptions": q.review_exceptions,
    "exceptions_report": q.exceptions_report,
    "submission": q.submission,
    "tracking": q.tracking,
    "reconcile_verdict": q.reconcile_verdict,
    "portal_discrepancies": q.portal_discrepancies,
    "eligible_invoices_strict": q.eligible_invoices_strict,
    "site_totals_strict": q.site_totals_strict,
    "site_balances_strict": q.site_balances_strict,
    "budget_gate_strict": q.budget_gate_strict,
    "consolidation_members_strict": q.consolidation_members_strict,
    "merged_invoices_strict": q.merged_invoices_strict,
    "review_exceptions_strict": q.review_exceptions_strict,
    "submission_strict": q.submission_strict,
    "monthly_backfill": q.monthly_backfill,
    "po_workbook_arrivals": q.po_workbook_arrivals,
    "portal_amount_mismatches": q.portal_amount_mismatches,
    "monthly_billing_run": q.monthly_billing_run,
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", list(QUERIES))
def test_query_matches_reference_sql(spark, tables, name):
    path, con = tables
    df = QUERIES[name](spark, path)
    cols, expected = sql_rows(con, SQL[name])
    assert df.columns == cols
    assert rows_of(df) == expected


def test_ordered_outputs_are_ordered(spark, data_dir):
    path = f"{data_dir}/odd"
    sizes = [r["row_count"] for r in q.consolidation_group_sizes(spark, path).collect()]
    assert sizes == sorted(sizes, reverse=True)
    sub = q.submission(spark, path).select("invoice_number", "sequence_number").collect()
    numbers = [r["invoice_number"] for r in sub]
    assert numbers == sorted(numbers)
    seq = sorted({(r["invoice_number"], r["sequence_number"]) for r in sub})
    assert [s for _, s in seq] == list(range(1, len(seq) + 1))
