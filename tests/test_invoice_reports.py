"""Reports on single invoices and PO lines against plain Python over the same rows."""

import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from billrun import queries as q
from billrun.config import DEFAULT_CONFIG
from billrun.sources import Tables
from billrun.streaming import fold, keep_current, read_current


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def latest(spark, tables):
    rows = {}
    for row in q.invoice_export_typed(spark, tables).collect():
        if row.internal_id not in rows or row.exported_at > rows[row.internal_id].exported_at:
            rows[row.internal_id] = row
    return rows


def in_window(row, as_of):
    midnight = dt.datetime.combine(as_of, dt.time())
    return midnight - dt.timedelta(days=28) <= row.invoice_date <= midnight


def in_month(row, as_of):
    last = as_of.replace(day=1) - dt.timedelta(days=1)
    return bool(row.contract_start and row.contract_end and row.contract_start.date() == last.replace(day=1)
                and row.contract_end.date() == last)


def in_scope(row):
    return any(p in (row.top_level_parent or "") for p in DEFAULT_CONFIG.parents)


def test_outcome_is_the_furthest_point(spark, tables, latest):
    as_of, expected = DEFAULT_CONFIG.as_of, collections.defaultdict(int)
    for row in q.invoice_export_typed(spark, tables).collect():
        steps = (in_window(row, as_of), in_month(row, as_of), in_scope(row))
        expected[row.internal_id] = max(expected[row.internal_id], steps.index(False) if False in steps else 3)
    excepted = {r.internal_id for r in q.budget_exceptions(spark, tables).collect()}
    held = {r.site_po for r in q.review_exceptions(spark, tables).where("held_back").collect()}
    for row in q.eligible_invoices(spark, tables).collect():
        rank = 4 if row.internal_id in excepted else 5 if f"{row.site} - {row.po}" in held else 6
        expected[row.internal_id] = max(expected[row.internal_id], rank)
    names = ["outside_window", "other_month", "other_parent", "unknown_site", "budget_exception", "held_back", "submitted"]
    found = q.invoice_outcomes(spark, tables).collect()
    assert len(found) == len(latest) and len({r.outcome for r in found}) > 4
    for r in found:
        new = latest[r.internal_id]
        assert tuple(r) == (r.internal_id, new.document_number, new.location_number, new.customer_wo, new.total,
                            names[expected[r.internal_id]])


def test_deadlines_are_the_dates_that_pass_both_filters(spark, tables, latest):
    days = [dt.date(2026, 4, 1) + dt.timedelta(days=i) for i in range(250)]
    found = {r.internal_id: r for r in q.billing_deadlines(spark, tables).collect()}
    assert set(found) == {i for i, row in latest.items() if in_scope(row)}
    for i, r in found.items():
        fit = [day for day in days if in_window(latest[i], day) and in_month(latest[i], day)]
        assert (r.first_as_of, r.last_as_of) == ((fit[0], fit[-1]) if fit else (None, None))
        start = latest[i].contract_start
        whole = start and in_month(latest[i], (start.replace(day=1) + dt.timedelta(days=40)).date())
        assert r.obstacle == (None if fit else "invoice_date" if whole else "period")


def test_double_billing_counts_invoices_less_credits(spark, tables, latest):
    groups = collections.defaultdict(list)
    for row in latest.values():
        key = [t and t.strip().lower() for t in (row.location_number, row.customer_wo, row.description)]
        key += [d and d.date() for d in (row.contract_start, row.contract_end)]
        if row.total and None not in key:
            groups[*key, abs(row.total)].append(row)
    expected = set()
    for rows in groups.values():
        billed = [r for r in rows if r.total > 0]
        credits = len(rows) - len(billed)
        if len(billed) - credits >= 2:
            first = min(r.internal_id for r in billed)
            expected |= {(r.internal_id, r.document_number, r.location_number, r.customer_wo, r.description, r.total,
                          first, len(billed), credits) for r in billed}
    found = [tuple(r) for r in q.double_billed_invoices(spark, tables).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_commitments_add_up_to_the_approved_total(spark, tables):
    drawn = collections.defaultdict(list)
    for b in q.site_balances_strict(spark, tables).collect():
        if b.available is not None and b.pooled_total is not None and b.pooled_total <= b.available:
            drawn[b.po, b.po_line, b.available].append(b.site_total)
    found = q.po_line_commitments(spark, tables).collect()
    assert {tuple(r) for r in found} == {(*k, len(v), sum(v), k[2] - sum(v), sum(v) > k[2]) for k, v in drawn.items()}
    approved = q.budget_gate_strict(spark, tables).where("within_budget").agg(F.sum("total")).first()[0]
    assert sum(r.committed for r in found) == approved


def test_current_invoices_from_one_pass(spark, tables, latest):
    found = q.current_invoices(spark, tables)
    assert found.columns == q.invoice_export_typed(spark, tables).columns
    assert sorted(found.collect(), key=lambda r: r.internal_id) == [latest[i] for i in sorted(latest)]


def test_current_invoices_in_any_order_and_after_stops(spark, data_dir, scratch):
    export = Tables(spark, f"{data_dir}/odd").invoice_export
    expected = sorted(q.current_invoices(spark, f"{data_dir}/odd").collect(), key=lambda r: r.internal_id)
    days = sorted(r[0] for r in export.select(F.to_date("exported_at")).distinct().collect())
    middle = F.lit(days[len(days) // 2])
    folder = tempfile.mkdtemp(prefix="current-", dir=scratch)
    source, table = f"{folder}/incoming", f"{folder}/table"
    newer, older = export.where(F.to_date("exported_at") >= middle), export.where(F.to_date("exported_at") < middle)
    for step, rows in enumerate((newer, older, newer)):  # later exports first, and one that arrives twice
        rows.repartition(3).write.mode("append").parquet(source)
        keep_current(spark, source, table, max_files_per_trigger=1, fold_every=4).awaitTermination()
        if step == 1:
            assert sorted(read_current(spark, table).collect(), key=lambda r: r.internal_id) == expected
            # As after a stop between a batch and its commit: the last batch is done again.
            commits = f"{table}/_progress/commits"
            last = max((int(n) for n in os.listdir(commits) if n.isdigit()))
            for name in (str(last), f".{last}.crc"):
                os.rename(f"{commits}/{name}", f"{folder}/uncommitted{name}")
    fold(spark, table)
    assert sorted(read_current(spark, table).collect(), key=lambda r: r.internal_id) == expected

    # Made up for the test: an old row whose total is not an amount.
    export.orderBy("exported_at").limit(1).withColumn("total", F.lit("twelve")).write.mode("append").parquet(source)
    with pytest.raises(PySparkException):
        keep_current(spark, source, table).awaitTermination()
