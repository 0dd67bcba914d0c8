"""Reference SQL (DuckDB dialect) stating what each query returns.

These statements are an independent second statement of the job, used by the
tests to check the Spark plans row for row. They run over the six inputs
registered as views under their table names. Parameters come from a
:class:`~billrun.config.BillingConfig`.
"""

from __future__ import annotations

import datetime as dt

from billrun.config import BACKFILL_MONTHS, DEFAULT_CONFIG, BillingConfig


def _money(c: str) -> str:
    bare = f"replace(replace(trim({c}), '$', ''), ',', '')"
    return (f"CAST(CASE WHEN strpos({bare}, '(') > 0 "
            f"THEN '-' || replace(replace({bare}, '(', ''), ')', '') ELSE {bare} END AS DECIMAL(18,2))")


def _ts(c: str) -> str:
    t = f"trim({c})"
    return (f"coalesce(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%m/%d/%Y %H:%M'), "
            f"try_strptime({t}, '%Y-%m-%d'))")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


_TYPED_CTE = f"""
typed AS (
  SELECT internal_id, document_number,
    {_ts('invoice_date')} AS invoice_date,
    {_ts('contract_start')} AS contract_start,
    {_ts('contract_end')} AS contract_end,
    {_money('subtotal')} AS subtotal,
    {_money('tax_amount')} AS tax_amount,
    {_money('total')} AS total,
    top_level_parent, location_number, customer_billing_group, customer_wo,
    description, memo, exported_at
  FROM invoice_export
)"""


def _scope_sql(cfg: BillingConfig) -> str:
    start = cfg.as_of - dt.timedelta(days=cfg.window_days)
    parents = " OR ".join(f"contains(top_level_parent, '{p}')" for p in cfg.parents)
    return f"""
windowed AS (
  SELECT * FROM typed
  WHERE invoice_date BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{cfg.as_of} 00:00:00'
),
monthly AS (
  SELECT * FROM windowed
  WHERE CAST(contract_start AS DATE) = DATE '{cfg.billed_month_start}'
    AND CAST(contract_end AS DATE) = DATE '{cfg.billed_month_end}'
),
scoped AS (SELECT * FROM monthly WHERE coalesce({parents}, false)),
sited AS (
  SELECT s.*, sm.site_type FROM scoped s JOIN site_master sm ON s.location_number = sm.site_code
),
eligible AS (
  SELECT s.internal_id, s.document_number, s.invoice_date, s.contract_start, s.contract_end,
    s.subtotal, s.tax_amount, s.total, s.top_level_parent, s.location_number AS site,
    coalesce(s.customer_billing_group, s.site_type) AS billing_group, s.customer_wo AS po,
    s.description, s.memo, s.exported_at, s.site_type,
    coalesce(c.colocated, s.location_number) AS partner_site
  FROM sited s LEFT JOIN colocation c ON s.location_number = c.site
)"""


_TOTALS_CTE = """
total_groups AS (
  SELECT site, po, partner_site, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS site_total
  FROM eligible WHERE site IS NOT NULL AND po IS NOT NULL GROUP BY site, po, partner_site
),
site_totals AS (
  SELECT l.site, l.po, l.partner_site, l.site_total, r.site AS paired_site,
    r.site_total AS paired_total,
    CAST(CASE WHEN l.partner_site <> l.site AND r.site_total IS NOT NULL
         THEN l.site_total + r.site_total ELSE l.site_total END AS DECIMAL(18,2)) AS pooled_total
  FROM total_groups l LEFT JOIN total_groups r ON r.partner_site = l.site AND r.po = l.po
)"""

_PO_LINES_CTE = f"""
lines AS (
  SELECT *, regexp_replace(source_file, '\\.xlsx$', '') AS po,
    CAST(replace(nullif(regexp_extract(item_amount,
      'Available: \\$(\\d{{1,3}}(?:,\\d{{3}})*(?:\\.\\d+)?)', 1), ''), ',', '') AS DECIMAL(18,2))
      AS available,
    {_strip("split_part(" + _strip("split_part(line_description, '-', 1)") + ", ' ', 1)")}
      AS line_site
  FROM po_workbook_rows WHERE source_row >= 1
)"""


def _budget_sql(cfg: BillingConfig) -> str:
    w = cfg.key_width
    return f"""
site_balances AS (
  SELECT t.site, t.po, t.partner_site, t.site_total, t.paired_total, t.pooled_total,
    coalesce(o.available, p.available) AS available, substring(t.site, 1, {w}) AS site_key
  FROM site_totals t
  LEFT JOIN lines o ON o.po = t.po AND substring(o.line_site, 1, {w}) = substring(t.site, 1, {w})
  LEFT JOIN lines p ON p.po = t.po
    AND substring(p.line_site, 1, {w}) = substring(t.partner_site, 1, {w})
),
gate AS (
  SELECT e.*, b.site AS balance_site, b.partner_site AS balance_partner_site, b.site_total,
    b.paired_total, b.pooled_total, b.available,
    coalesce(b.pooled_total <= b.available, false) AS within_budget,
    e.site || ' - ' || e.po AS site_po
  FROM eligible e LEFT JOIN site_balances b
    ON b.site_key = substring(e.site, 1, {w}) AND b.po = e.po
),
approved AS (SELECT * FROM gate WHERE within_budget),
budget_exceptions AS (
  SELECT *, CASE WHEN available IS NULL OR pooled_total IS NULL THEN 'no_balance'
                 ELSE 'over_budget' END AS reason
  FROM gate WHERE NOT within_budget
),
group_sizes AS (SELECT site, po, count(*) AS row_count FROM approved GROUP BY site, po),
members AS (
  SELECT DISTINCT a.internal_id, a.site, a.po, a.site_po, a.document_number, a.subtotal, a.total,
    a.balance_partner_site AS partner_site, g.row_count
  FROM approved a JOIN group_sizes g ON a.site = g.site AND a.po = g.po
  WHERE g.row_count > 1
),
consolidation_totals AS (
  SELECT site, po, site_po, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total,
    CAST(coalesce(sum(subtotal), 0) AS DECIMAL(18,2)) AS subtotal
  FROM members GROUP BY site, po, site_po
)"""


def _text(c: str) -> str:
    return f"string_agg(DISTINCT CAST({c} AS VARCHAR), ' + ' ORDER BY CAST({c} AS VARCHAR)) AS {c}"


def _amount(c: str, always_sum: bool) -> str:
    if always_sum:
        return f"CAST(sum({c}) AS DECIMAL(18,2)) AS {c}"
    return (f"CAST(CASE WHEN count({c}) = 0 THEN NULL "
            f"WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) "
            f"WHEN count({c}) < count(*) THEN NULL ELSE sum({c}) END AS DECIMAL(18,2)) AS {c}")


def _common(c: str) -> str:
    return f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}"


def merge_sql(source: str, name: str, always_sum: bool = False) -> str:
    """CTEs labelling ``source`` rows, attaching consolidated numbers and merging per label."""
    return f"""
{name}_cons AS (
  SELECT DISTINCT site_po, consolidated_number FROM consolidated_numbers
  WHERE site_po IS NOT NULL AND consolidated_number IS NOT NULL
),
{name}_rows AS (
  SELECT k.*, c.consolidated_number
  FROM (SELECT *, site || ' - ' || po AS site_po FROM {source}) k
  LEFT JOIN {name}_cons c ON k.site_po = c.site_po
  WHERE k.site_po IS NOT NULL
),
{name} AS (
  SELECT site_po, {_text('internal_id')}, {_text('document_number')},
    {_common('invoice_date')}, {_common('contract_start')}, {_common('contract_end')},
    {_amount('subtotal', always_sum)}, {_amount('tax_amount', always_sum)},
    {_amount('total', always_sum)},
    {_text('top_level_parent')}, {_text('site')}, {_text('billing_group')}, {_text('po')},
    {_text('description')}, {_text('memo')}, {_text('site_type')}, {_text('partner_site')},
    {_text('consolidated_number')}
  FROM {name}_rows GROUP BY site_po
)"""


def review_sql(source: str, name: str, cfg: BillingConfig, all_held: bool = False) -> str:
    held_kw = "true" if all_held else "false"
    parts = [f"SELECT m.*, 'mixed_dates' AS reason, true AS held_back FROM {source} m "
             "WHERE invoice_date IS NULL OR contract_start IS NULL OR contract_end IS NULL"]
    for k in cfg.review_keywords:
        parts.append(f"SELECT m.*, '{k}' AS reason, {held_kw} AS held_back FROM {source} m "
                     f"WHERE contains(lower(description), '{k.lower()}')")
    if all_held:
        parts.append(f"SELECT m.*, 'no_consolidated_number' AS reason, true AS held_back "
                     f"FROM {source} m WHERE consolidated_number IS NULL "
                     f"AND contains(document_number, ' + ')")
    return f"\n{name} AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


def _tax_percent(tax: str, sub: str) -> str:
    """100 * tax / subtotal rounded half-even to cents, in exact integer arithmetic."""
    n = f"(CAST(round({tax} * 100) AS HUGEINT) * 10000)"
    d = f"CAST(round({sub} * 100) AS HUGEINT)"
    a, b = f"abs({n})", f"abs({d})"
    q = f"({a} // {b})"
    r = f"({a} % {b})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {b} THEN 1 WHEN 2 * {r} = {b} THEN {q} % 2 ELSE 0 END)"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE "
            f"CAST(CAST(sign({n}) * sign({d}) * {rounded} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END")


def upload_sql(source: str, cfg: BillingConfig) -> str:
    """Final SELECT of the upload table over rows carrying ``po_line_number``."""
    desc = ("site || ' ' || description || ' ' || strftime(contract_start, '%m/%d') || '-' || "
            "strftime(contract_end, '%m/%d')")
    blank = "CAST(NULL AS VARCHAR)"
    return f"""
SELECT CAST(dense_rank() OVER (ORDER BY invoice_number) AS BIGINT) AS sequence_number,
  invoice_number, {desc} AS invoice_description,
  strftime(invoice_date, '%m/%d/%Y') AS invoice_date,
  strftime(contract_start, '%m/%d/%Y') AS service_period_start_date,
  strftime(contract_end, '%m/%d/%Y') AS service_period_end_date,
  {blank} AS date_of_supply, 'USD' AS invoice_currency,
  nullif(CAST(total AS DECIMAL(18,2)), 0) AS invoice_amount,
  '{cfg.bill_to_entity_name}' AS bill_to_entity_name, 'US' AS bill_to_country_code,
  'US' AS ship_to_country_code, 'US' AS payee_country_code,
  '{cfg.payee_entity_name}' AS payee_entity_name, 'Standard' AS invoice_type,
  {blank} AS reference_invoice_number, 'ITEM' AS line_type, 'item_code' AS line_category,
  po AS po_number, {desc} AS line_description,
  nullif(CAST(po_line_number AS INTEGER), 0) AS po_line_number,
  {blank} AS vendor_part_number, CAST(1 AS INTEGER) AS invoiced_quantity,
  'EACH' AS unit_of_measure,
  nullif(CAST(subtotal AS DECIMAL(18,2)), 0) AS unit_price,
  nullif(CAST(subtotal AS DECIMAL(18,2)), 0) AS line_net_amount,
  nullif({_tax_percent('tax_amount', 'subtotal')}, 0) AS line_tax_percentage,
  nullif(CAST(tax_amount AS DECIMAL(18,2)), 0) AS line_tax_amount,
  CASE WHEN tax_amount = 0 THEN 'NO' ELSE 'YES' END AS is_tax_applicable,
  {blank} AS first_attachment_name, {blank} AS first_attachment_description,
  {blank} AS second_attachment_name, {blank} AS second_attachment_description,
  {blank} AS third_attachment_name, {blank} AS third_attachment_description
FROM (SELECT *, coalesce(consolidated_number, document_number) AS invoice_number FROM {source})
WHERE invoice_number IS NOT NULL
ORDER BY invoice_number, po_number DESC"""


def _submission_cte(cfg: BillingConfig) -> str:
    w = cfg.key_width
    return f"""
merged_kept AS (
  SELECT * FROM merged WHERE site_po NOT IN (SELECT site_po FROM review WHERE held_back)
),
merged_lines AS (
  SELECT k.*, coalesce(o.po_line, p.po_line) AS po_line_number
  FROM merged_kept k
  LEFT JOIN lines o ON o.po = k.po AND substring(o.line_site, 1, {w}) = substring(k.site, 1, {w})
  LEFT JOIN lines p ON p.po = k.po
    AND substring(p.line_site, 1, {w}) = substring(k.partner_site, 1, {w})
),
submission AS ({upload_sql('merged_lines', cfg)}
)"""


def _compat_ctes(cfg: BillingConfig) -> str:
    kept = """
kept AS (
  SELECT * FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM budget_exceptions x WHERE x.internal_id = e.internal_id)
)"""
    return ",".join([
        _TYPED_CTE, _scope_sql(cfg), _TOTALS_CTE, _PO_LINES_CTE, _budget_sql(cfg), kept,
        merge_sql("kept", "merged"), review_sql("merged", "review", cfg), _submission_cte(cfg),
    ])


def _with(cfg: BillingConfig, final: str) -> str:
    return "WITH " + _compat_ctes(cfg) + "\n" + final


def _strict_ctes(cfg: BillingConfig) -> str:
    w = cfg.key_width
    alternation = "|".join(cfg.parents)
    token = f"'(^|[^\\p{{L}}\\p{{N}}])({alternation})([^\\p{{L}}\\p{{N}}]|$)'"
    eligible_strict = f"""
strict_scoped AS (
  SELECT * FROM monthly WHERE coalesce(regexp_matches(top_level_parent, {token}), false)
),
sm_n AS (SELECT site_code, count(*) AS n FROM site_master WHERE site_code IS NOT NULL GROUP BY 1),
co_n AS (SELECT site, count(*) AS n FROM colocation WHERE site IS NOT NULL GROUP BY 1),
strict_kept AS (
  SELECT s.* FROM strict_scoped s
  WHERE (SELECT n FROM sm_n WHERE sm_n.site_code = s.location_number) = 1
    AND coalesce((SELECT n FROM co_n WHERE co_n.site = s.location_number), 0) <= 1
),
eligible_strict AS (
  SELECT s.internal_id, s.document_number, s.invoice_date, s.contract_start, s.contract_end,
    s.subtotal, s.tax_amount, s.total, s.top_level_parent, s.location_number AS site,
    coalesce(s.customer_billing_group, sm.site_type) AS billing_group, s.customer_wo AS po,
    s.description, s.memo, s.exported_at, sm.site_type,
    coalesce(c.colocated, s.location_number) AS partner_site
  FROM strict_kept s JOIN site_master sm ON s.location_number = sm.site_code
  LEFT JOIN colocation c ON s.location_number = c.site
),
st_groups AS (
  SELECT site, po, partner_site, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS site_total
  FROM eligible_strict WHERE site IS NOT NULL AND po IS NOT NULL GROUP BY site, po, partner_site
),
st_cluster AS (
  SELECT g.*, CASE WHEN EXISTS (
      SELECT 1 FROM colocation a JOIN colocation b ON a.site = b.colocated AND a.colocated = b.site
      WHERE a.site = g.site AND a.colocated = g.partner_site)
    THEN least(g.site, g.partner_site) ELSE g.partner_site END AS cluster
  FROM st_groups g
),
site_totals_strict AS (
  SELECT site, po, partner_site, cluster, site_total,
    CAST(sum(site_total) OVER (PARTITION BY cluster, po) AS DECIMAL(18,2)) AS pooled_total
  FROM st_cluster
),
ranked_lines AS (
  SELECT po, substring(line_site, 1, {w}) AS k, po_line, available,
    row_number() OVER (PARTITION BY po, substring(line_site, 1, {w})
                       ORDER BY po_line ASC NULLS LAST, available DESC NULLS LAST) AS rn
  FROM lines
),
best_lines AS (SELECT * FROM ranked_lines WHERE rn = 1),
site_balances_strict AS (
  SELECT t.*, CASE WHEN o.available IS NOT NULL THEN o.po_line ELSE p.po_line END AS po_line,
    coalesce(o.available, p.available) AS available
  FROM site_totals_strict t
  LEFT JOIN best_lines o ON o.po = t.po AND o.k = substring(t.site, 1, {w})
  LEFT JOIN best_lines p ON p.po = t.po AND p.k = substring(t.partner_site, 1, {w})
),
gate_strict AS (
  SELECT e.*, b.cluster, b.pooled_total, b.po_line, b.available,
    coalesce(b.pooled_total <= b.available, false) AS within_budget,
    e.site || ' - ' || e.po AS site_po
  FROM eligible_strict e LEFT JOIN site_balances_strict b ON b.site = e.site AND b.po = e.po
),
ms_counts AS (
  SELECT site, po, count(DISTINCT internal_id) AS invoice_count
  FROM gate_strict WHERE within_budget GROUP BY site, po
),
members_strict AS (
  SELECT DISTINCT a.internal_id, a.site, a.po, a.site_po, a.document_number, a.subtotal,
    a.total, a.partner_site, c.invoice_count
  FROM gate_strict a JOIN ms_counts c ON a.site = c.site AND a.po = c.po
  WHERE a.within_budget AND c.invoice_count > 1
)"""
    submission_strict = f"""
ms_kept AS (
  SELECT * FROM merged_strict
  WHERE site_po NOT IN (SELECT site_po FROM review_strict WHERE held_back)
),
ms_lines AS (
  SELECT k.*, coalesce(o.po_line, p.po_line) AS po_line_number
  FROM ms_kept k
  LEFT JOIN best_lines o ON o.po = k.po AND o.k = substring(k.site, 1, {w})
  LEFT JOIN best_lines p ON p.po = k.po AND p.k = substring(k.partner_site, 1, {w})
),
submission_strict AS ({upload_sql('ms_lines', cfg)}
)"""
    approved = "(SELECT * EXCLUDE (site_po) FROM gate_strict WHERE within_budget)"
    return ",".join([eligible_strict, merge_sql(approved, "merged_strict", always_sum=True),
                     review_sql("merged_strict", "review_strict", cfg, all_held=True),
                     submission_strict])


def _with_strict(cfg: BillingConfig, final: str) -> str:
    return "WITH " + _compat_ctes(cfg) + "," + _strict_ctes(cfg) + "\n" + final


def backfill_sql(months: tuple[dt.date, ...], cfg: BillingConfig = DEFAULT_CONFIG) -> str:
    """The budget gate of each run date computed alone, with ``as_of``, as one union."""
    parts = [f"SELECT * FROM ({_with(cfg.with_as_of(m), f'SELECT DATE {chr(39)}{m}{chr(39)} AS as_of, * FROM gate')})"
             for m in months]
    return "\nUNION ALL\n".join(parts)


ELIGIBLE_COLUMNS_SQL = ("internal_id, document_number, invoice_date, contract_start, contract_end, "
                        "subtotal, tax_amount, total, top_level_parent, site, billing_group, po, "
                        "description, memo, exported_at, site_type, partner_site")


def row_audit_sql(cfg: BillingConfig) -> str:
    return _with(cfg, """
SELECT * FROM (VALUES
  (1, 'read', (SELECT count(*) FROM invoice_export), (SELECT count(*) FROM invoice_export)),
  (2, 'invoice_date_window', (SELECT count(*) FROM invoice_export), (SELECT count(*) FROM windowed)),
  (3, 'contract_month', (SELECT count(*) FROM windowed), (SELECT count(*) FROM monthly)),
  (4, 'parent', (SELECT count(*) FROM monthly), (SELECT count(*) FROM scoped)),
  (5, 'site_master', (SELECT count(*) FROM scoped), (SELECT count(*) FROM sited)),
  (6, 'colocation', (SELECT count(*) FROM sited), (SELECT count(*) FROM eligible))
) t(step_order, step, rows_in, rows_out)""")


def reference_queries(cfg: BillingConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries whose result SQL can state."""
    sent = cfg.as_of.strftime("%m/%d/%Y")
    alignment = """
SELECT coalesce(a.n, b.n) AS invoice_number, a.n IS NOT NULL AS in_a, b.n IS NOT NULL AS in_b
FROM (SELECT DISTINCT invoice_number AS n FROM submission WHERE invoice_number IS NOT NULL) a
FULL JOIN (SELECT DISTINCT invoice_number AS n FROM portal_invoices
           WHERE invoice_number IS NOT NULL) b ON a.n = b.n"""
    report = f"""
SELECT DATE '{cfg.as_of}' AS as_of, 'budget' AS stage, reason, true AS held_back,
  CAST(internal_id AS VARCHAR) AS internal_ids, document_number, site, po, site_po, total
FROM budget_exceptions
UNION ALL
SELECT DATE '{cfg.as_of}', 'review', reason, held_back, internal_id, document_number, site, po,
  site_po, total
FROM review"""
    return {
        "invoice_export_typed": "WITH " + _TYPED_CTE + "\nSELECT * FROM typed",
        "eligible_invoices": _with(cfg, f"SELECT {ELIGIBLE_COLUMNS_SQL} FROM eligible"),
        "site_totals": _with(cfg, "SELECT * FROM site_totals"),
        "po_worklist": _with(cfg, """
SELECT CAST(NULL AS VARCHAR) AS item, min({'i': internal_id, 'p': partner_site}).p AS partner_site,
  po, CAST(NULL AS VARCHAR) AS quarter_po, CAST(NULL AS VARCHAR) AS po_line,
  CAST(NULL AS VARCHAR) AS po_available_amount, CAST(NULL AS VARCHAR) AS description,
  CAST(NULL AS VARCHAR) AS line_description
FROM eligible GROUP BY po"""),
        "row_audit": row_audit_sql(cfg),
        "unmatched_site_invoices": _with(cfg, """
SELECT internal_id, document_number, location_number, customer_wo AS po, total FROM scoped s
WHERE NOT EXISTS (SELECT 1 FROM site_master sm WHERE sm.site_code = s.location_number)"""),
        "lookup_duplicates": """
WITH sm AS (
  SELECT site_code, count(*) AS n FROM site_master WHERE site_code IS NOT NULL
  GROUP BY site_code, site_type, site_name, region, state, status, go_live_date
), co AS (
  SELECT site, count(*) AS n FROM colocation WHERE site IS NOT NULL GROUP BY site, colocated
)
SELECT 'site_master' AS source, site_code AS site, CAST(sum(n) AS BIGINT) AS copies,
  count(*) AS distinct_rows FROM sm GROUP BY site_code HAVING sum(n) >= 2
UNION ALL
SELECT 'colocation', site, CAST(sum(n) AS BIGINT), count(*) FROM co GROUP BY site HAVING sum(n) >= 2""",
        "colocation_pair_kinds": """
WITH pairs AS (SELECT DISTINCT site, colocated FROM colocation WHERE colocated IS NOT NULL)
SELECT p.site, p.colocated,
  CASE WHEN p.site = p.colocated THEN 'self'
       WHEN EXISTS (SELECT 1 FROM pairs r WHERE r.site = p.colocated AND r.colocated = p.site)
       THEN 'mutual' ELSE 'one_way' END AS kind,
  (SELECT count(*) FROM pairs x WHERE x.site = p.site) AS partners
FROM pairs p""",
        "po_lines": "WITH " + _PO_LINES_CTE + "\nSELECT * FROM lines",
        "portal_amount_mismatches": _with(cfg, f""",
sent AS (SELECT DISTINCT invoice_number, coalesce(invoice_amount, 0) AS submitted_amount FROM submission),
booked AS (
  SELECT DISTINCT invoice_number, TRY_{_money("invoice_amount")} AS portal_amount FROM portal_statement
)
SELECT invoice_number, submitted_amount, portal_amount, portal_amount - submitted_amount AS difference
FROM booked b JOIN sent USING (invoice_number)
WHERE portal_amount IS NULL OR NOT EXISTS (SELECT 1 FROM sent s
  WHERE s.invoice_number = b.invoice_number AND s.submitted_amount = b.portal_amount)"""),
        "po_workbook_arrivals": _with(cfg, """,
pos AS (
  SELECT po FROM eligible UNION
  SELECT regexp_replace(source_file, '\\.xlsx$', '') FROM po_workbook_rows
),
counted AS (
  SELECT po,
    (SELECT count(DISTINCT internal_id) FROM eligible e WHERE e.po = p.po) AS invoices,
    (SELECT count(DISTINCT source_file) FROM po_workbook_rows r
     WHERE regexp_replace(r.source_file, '\\.xlsx$', '') = p.po) AS files,
    (SELECT count(*) FROM lines l WHERE l.po = p.po) AS lines,
    (SELECT count(l.available) FROM lines l WHERE l.po = p.po) AS lines_with_balance
  FROM pos p WHERE po IS NOT NULL
)
SELECT *, CASE WHEN files = 0 THEN 'workbook' WHEN lines_with_balance = 0 THEN 'balance' END AS missing
FROM counted"""),
        "site_balances": _with(cfg, "SELECT * FROM site_balances"),
        "budget_gate": _with(cfg, "SELECT * FROM gate"),
        "approved_invoices": _with(cfg, "SELECT * FROM approved"),
        "budget_exceptions": _with(cfg, "SELECT * FROM budget_exceptions"),
        "consolidation_group_sizes": _with(cfg, "SELECT * FROM group_sizes ORDER BY row_count DESC"),
        "consolidation_members": _with(cfg, "SELECT * FROM members ORDER BY po"),
        "consolidation_totals": _with(cfg, "SELECT * FROM consolidation_totals"),
        "merged_invoices": _with(cfg, "SELECT * FROM merged"),
        "review_exceptions": _with(cfg, "SELECT * FROM review"),
        "exceptions_report": _with(cfg, report),
        "submission": _with(cfg, "SELECT * FROM submission"),
        "tracking": _with(cfg, f"""
SELECT DISTINCT coalesce(m.document_number, s.invoice_number) AS source_number,
  '{cfg.sent_via}' AS sent_via, '{sent}' AS sent_date, s.invoice_number AS portal_number
FROM submission s
LEFT JOIN consolidated_numbers c ON c.consolidated_number = s.invoice_number
LEFT JOIN members m ON m.site_po = c.site_po"""),
        "reconcile_verdict": _with(cfg, f"""
SELECT count(*) FILTER (WHERE NOT in_a OR NOT in_b) = 0 AS invoices_match FROM ({alignment})"""),
        "eligible_invoices_strict": _with_strict(
            cfg, f"SELECT {ELIGIBLE_COLUMNS_SQL} FROM eligible_strict"),
        "site_totals_strict": _with_strict(cfg, "SELECT * FROM site_totals_strict"),
        "site_balances_strict": _with_strict(cfg, "SELECT * FROM site_balances_strict"),
        "budget_gate_strict": _with_strict(cfg, "SELECT * FROM gate_strict"),
        "consolidation_members_strict": _with_strict(cfg, "SELECT * FROM members_strict"),
        "merged_invoices_strict": _with_strict(cfg, "SELECT * FROM merged_strict"),
        "review_exceptions_strict": _with_strict(cfg, "SELECT * FROM review_strict"),
        "submission_strict": _with_strict(cfg, "SELECT * FROM submission_strict"),
        "monthly_prepare": _with(cfg, f"SELECT {ELIGIBLE_COLUMNS_SQL} FROM eligible"),
        "eligible_invoices_stream": _with(cfg, f"SELECT {ELIGIBLE_COLUMNS_SQL} FROM eligible"),
        "po_validation": _with(cfg, "SELECT * FROM gate"),
        "submission_build": _with(cfg, "SELECT * FROM submission"),
        "monthly_billing_run": _with(cfg, "SELECT * FROM submission"),
        "portal_reconciliation": _with(cfg, f"""
SELECT DISTINCT coalesce(m.document_number, s.invoice_number) AS source_number,
  '{cfg.sent_via}' AS sent_via, '{sent}' AS sent_date, s.invoice_number AS portal_number
FROM submission s
LEFT JOIN consolidated_numbers c ON c.consolidated_number = s.invoice_number
LEFT JOIN members m ON m.site_po = c.site_po"""),
        "monthly_backfill": backfill_sql(BACKFILL_MONTHS, cfg),
        "portal_discrepancies": _with(cfg, f"""
SELECT invoice_number, CASE WHEN in_a THEN 'not_on_portal' ELSE 'not_submitted' END AS side
FROM ({alignment}) WHERE NOT in_a OR NOT in_b"""),
    }


# The statement of each query for the default run (as_of 2026-08-10), by query name.
_DEFAULT_SQL = reference_queries()
INVOICE_EXPORT_TYPED_SQL = _DEFAULT_SQL["invoice_export_typed"]
ELIGIBLE_INVOICES_SQL = _DEFAULT_SQL["eligible_invoices"]
SITE_TOTALS_SQL = _DEFAULT_SQL["site_totals"]
PO_WORKLIST_SQL = _DEFAULT_SQL["po_worklist"]
ROW_AUDIT_SQL = _DEFAULT_SQL["row_audit"]
UNMATCHED_SITE_INVOICES_SQL = _DEFAULT_SQL["unmatched_site_invoices"]
LOOKUP_DUPLICATES_SQL = _DEFAULT_SQL["lookup_duplicates"]
COLOCATION_PAIR_KINDS_SQL = _DEFAULT_SQL["colocation_pair_kinds"]
PO_LINES_SQL = _DEFAULT_SQL["po_lines"]
SITE_BALANCES_SQL = _DEFAULT_SQL["site_balances"]
BUDGET_GATE_SQL = _DEFAULT_SQL["budget_gate"]
APPROVED_INVOICES_SQL = _DEFAULT_SQL["approved_invoices"]
BUDGET_EXCEPTIONS_SQL = _DEFAULT_SQL["budget_exceptions"]
CONSOLIDATION_GROUP_SIZES_SQL = _DEFAULT_SQL["consolidation_group_sizes"]
CONSOLIDATION_MEMBERS_SQL = _DEFAULT_SQL["consolidation_members"]
CONSOLIDATION_TOTALS_SQL = _DEFAULT_SQL["consolidation_totals"]
MERGED_INVOICES_SQL = _DEFAULT_SQL["merged_invoices"]
REVIEW_EXCEPTIONS_SQL = _DEFAULT_SQL["review_exceptions"]
EXCEPTIONS_REPORT_SQL = _DEFAULT_SQL["exceptions_report"]
SUBMISSION_SQL = _DEFAULT_SQL["submission"]
TRACKING_SQL = _DEFAULT_SQL["tracking"]
RECONCILE_VERDICT_SQL = _DEFAULT_SQL["reconcile_verdict"]
ELIGIBLE_INVOICES_STRICT_SQL = _DEFAULT_SQL["eligible_invoices_strict"]
SITE_TOTALS_STRICT_SQL = _DEFAULT_SQL["site_totals_strict"]
SITE_BALANCES_STRICT_SQL = _DEFAULT_SQL["site_balances_strict"]
BUDGET_GATE_STRICT_SQL = _DEFAULT_SQL["budget_gate_strict"]
CONSOLIDATION_MEMBERS_STRICT_SQL = _DEFAULT_SQL["consolidation_members_strict"]
MERGED_INVOICES_STRICT_SQL = _DEFAULT_SQL["merged_invoices_strict"]
REVIEW_EXCEPTIONS_STRICT_SQL = _DEFAULT_SQL["review_exceptions_strict"]
SUBMISSION_STRICT_SQL = _DEFAULT_SQL["submission_strict"]
MONTHLY_PREPARE_SQL = _DEFAULT_SQL["monthly_prepare"]
ELIGIBLE_INVOICES_STREAM_SQL = _DEFAULT_SQL["eligible_invoices_stream"]
PO_VALIDATION_SQL = _DEFAULT_SQL["po_validation"]
SUBMISSION_BUILD_SQL = _DEFAULT_SQL["submission_build"]
MONTHLY_BILLING_RUN_SQL = _DEFAULT_SQL["monthly_billing_run"]
PORTAL_RECONCILIATION_SQL = _DEFAULT_SQL["portal_reconciliation"]
MONTHLY_BACKFILL_SQL = _DEFAULT_SQL["monthly_backfill"]
PORTAL_DISCREPANCIES_SQL = _DEFAULT_SQL["portal_discrepancies"]
PO_WORKBOOK_ARRIVALS_SQL = _DEFAULT_SQL["po_workbook_arrivals"]
PORTAL_AMOUNT_MISMATCHES_SQL = _DEFAULT_SQL["portal_amount_mismatches"]
