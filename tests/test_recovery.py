"""Leftover invoices against plain Python over the rows of the stages before."""

import collections

import pytest

from billrun import queries as q
from billrun.config import CATCH_UP_RUNS, DEFAULT_CONFIG
from billrun.session import runs_root
from billrun.sources import Tables
from billrun.sources.outputs import read_month


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def line_of(row):
    return row.po, row.po_line, row.available


def test_alternatives_have_enough_money_left(spark, tables):
    refused = collections.defaultdict(list)
    for row in q.budget_gate_strict(spark, tables).collect():
        if not row.within_budget:
            refused[row.site, row.po].append(row)
    committed = {line_of(r): r.committed for r in q.po_line_commitments(spark, tables).collect()}
    lines = q.po_lines(spark, tables).collect()
    expected = set()
    for (site, po), rows in refused.items():
        needed = sum(r.total for r in rows if r.total is not None)
        for line in lines:
            if site and line.line_site is not None and line.line_site[:4] == site[:4] and line.available is not None:
                remaining = line.available - committed.get(line_of(line), 0)
                if line_of(line) != (po, rows[0].po_line, rows[0].available) and remaining >= needed:
                    expected.add((site, po, len({r.internal_id for r in rows}), needed, *line_of(line), remaining))
    found = [tuple(r) for r in q.alternative_po_lines(spark, tables).collect()]
    assert found and len(found) == len(set(found)) and set(found) == expected


def plain_decisions(rows, mutual, lines, drawn):
    """One run over invoice rows in plain Python: site and PO to line, totals, drawn money and decision."""
    totals, pools, partner = collections.Counter(), collections.Counter(), {}
    for r in rows:
        if r.site is not None and r.po is not None:
            totals[r.site, r.po] += r.total
            partner[r.site] = r.partner_site
    cluster = {s: min(s, p) if (s, p) in mutual else p for s, p in partner.items()}
    for (site, po), total in totals.items():
        pools[cluster[site], po] += total
    result = {}
    for (site, po), total in totals.items():
        line, money = None, None
        for code in (site, partner[site]):
            own = [x for x in lines if x.po == po and x.line_site is not None and x.line_site[:4] == code[:4]]
            own.sort(key=lambda x: (x.po_line is None, x.po_line or 0, x.available is None, -(x.available or 0)))
            if money is None:
                line, money = (own[0].po_line, own[0].available) if own else (None, None)
        pooled, before = pools[cluster[site], po], drawn[po, line, money]
        result[site, po] = (line, total, pooled, money, before, money is not None and pooled <= money - before)
    return result


def test_catch_up_runs_spend_each_balance_once(spark, tables):
    links = {(r.site, r.colocated) for r in Tables(spark, tables).colocation.collect()}
    mutual = {(a, b) for a, b in links if (b, a) in links}
    lines = q.po_lines(spark, tables).collect()
    drawn, billed, expected, written = collections.Counter(), set(), set(), {}
    for as_of in CATCH_UP_RUNS:
        rows = q.eligible_invoices_strict(spark, tables, DEFAULT_CONFIG.with_as_of(as_of)).collect()
        rows = [r for r in rows if r.internal_id not in billed]
        decided = plain_decisions(rows, mutual, lines, drawn)
        ids = collections.defaultdict(set)
        for r in rows:
            ids[r.site, r.po].add(r.internal_id)
        for (site, po), (line, total, pooled, money, before, approved) in decided.items():
            expected.add((as_of, site, po, line, len(ids[site, po]), total, pooled, money, before, approved))
            if approved:
                drawn[po, line, money] += total
        written[as_of] = {i for key, found in ids.items() if key in decided and decided[key][-1] for i in found}
        billed |= written[as_of]
    found = q.catch_up_billing(spark, tables, tuple(reversed(CATCH_UP_RUNS))).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.drawn for r in found) and sum(map(len, written.values())) == len(billed)
    for as_of, ids in written.items():
        rows = read_month(spark, runs_root(spark, tables), "catch_up_approved", as_of)
        assert {r.internal_id for r in rows.collect()} == ids


def test_undelivered_numbers_lead_back_to_their_invoices(spark, tables):
    lost = {r.invoice_number for r in q.portal_discrepancies(spark, tables).where("side = 'not_on_portal'").collect()}
    held = {r.site_po for r in q.review_exceptions(spark, tables).where("held_back").collect()}
    excepted = {r.internal_id for r in q.budget_exceptions(spark, tables).collect()}
    variants = {}
    for r in Tables(spark, tables).portal_invoices.where("invoice_number IS NOT NULL").collect():
        plain = r.invoice_number.strip(" ").lower()
        variants[plain] = min(r.invoice_number, variants.get(plain, r.invoice_number))
    sources = collections.defaultdict(dict)
    for r in sorted(q.eligible_invoices(spark, tables).collect(), key=lambda r: r.exported_at):
        if r.internal_id not in excepted and r.site is not None and r.po is not None:
            sources[f"{r.site} - {r.po}"][r.site, r.po, r.internal_id] = (r.document_number, r.total)
    expected = set()
    for r in q.merged_invoices(spark, tables).collect():
        number = r.consolidated_number or r.document_number
        if r.site_po not in held and number in lost:
            expected |= {(number, *key, *value, variants.get(number.strip(" ").lower()))
                         for key, value in sources[r.site_po].items()}
    found = q.undelivered_invoices(spark, tables).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.invoice_number for r in found} == lost
    again = read_month(spark, runs_root(spark, tables), "next_upload", DEFAULT_CONFIG.as_of)
    assert again.columns == q.submission(spark, tables).columns
    assert {r.invoice_number for r in again.collect()} == {r.invoice_number for r in found if r.portal_variant is None}
