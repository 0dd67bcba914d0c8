"""Stage 1: which invoices are billable this month, and what they total.

The export is typed, scoped to the billed month and parent accounts, joined
to the buyer's site list and given each site's co-located partner. The same
plan serves one month or a backfill of several: with ``months`` each row is
tagged with every run date it qualifies for (one scan, no cross join) and
``as_of`` becomes an extra grouping key downstream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.config import BillingConfig
from billrun.functions import (
    MONEY,
    contains_any,
    contains_any_token,
    money_sum,
    parse_money,
    parse_timestamp,
)
from billrun.operators import keep_first_value

MONEY_COLUMNS = ("subtotal", "tax_amount", "total")
DATE_COLUMNS = ("invoice_date", "contract_start", "contract_end")

ELIGIBLE_COLUMNS = (
    "internal_id", "document_number", "invoice_date", "contract_start", "contract_end",
    "subtotal", "tax_amount", "total", "top_level_parent", "site", "billing_group", "po",
    "description", "memo", "exported_at", "site_type", "partner_site",
)


def typed_export(raw: DataFrame) -> DataFrame:
    """The export with money as ``decimal(18,2)`` and dates as ``timestamp_ntz``.

    Every row is kept, repeats included. Text that does not parse fails the job.
    """
    return raw.withColumns(
        {**{c: parse_money(c) for c in MONEY_COLUMNS},
         **{c: parse_timestamp(c, c) for c in DATE_COLUMNS}}
    )


def scope_filters(as_of: Column, cfg: BillingConfig, strict: bool = False) -> tuple[Column, Column, Column]:
    """The filters on invoice date, contract month and parent for a run date given as a date column."""
    start = F.date_sub(as_of, cfg.window_days).cast("timestamp_ntz")
    month_start = F.add_months(F.trunc(as_of, "month"), -1)
    month_end = F.date_sub(F.trunc(as_of, "month"), 1)
    parent = (contains_any_token if strict else contains_any)("top_level_parent", cfg.parents)
    return (F.col("invoice_date").between(start, as_of.cast("timestamp_ntz")),
            (F.to_date("contract_start") == month_start) & (F.to_date("contract_end") == month_end), parent)


def _scope(as_of: Column, cfg: BillingConfig, strict: bool) -> Column:
    window, month, parent = scope_filters(as_of, cfg, strict)
    return window & month & parent


def latest_invoices(typed: DataFrame) -> DataFrame:
    """One row per ``internal_id``: the one exported last, with all of its columns as they are.

    Rows equal in both are copies. The comparison reads every column, so bad
    text fails the job in older rows too, and it is combined before the shuffle.
    """
    others = [c for c in typed.columns if c not in ("internal_id", "exported_at")]
    latest = typed.groupBy("internal_id").agg(F.max(F.struct("exported_at", *others)).alias("latest"))
    return latest.select("internal_id", "latest.*").select(typed.columns)


def scoped_invoices(typed: DataFrame, cfg: BillingConfig,
                    months: Sequence[dt.date] | None = None, strict: bool = False) -> DataFrame:
    """Typed invoices passing the date window, contract month and parent filters.

    With ``months``, rows carry ``as_of`` and appear once per run date they
    qualify for; the run dates are a short literal list, filtered per row.
    """
    if not months:
        return typed.where(_scope(F.lit(cfg.as_of), cfg, strict))
    dates = F.array(*[F.lit(m) for m in months])
    tagged = typed.withColumn(
        "_as_of", F.filter(dates, lambda d: F.coalesce(_scope(d, cfg, strict), F.lit(False)))
    )
    return (tagged.where(F.size("_as_of") > 0)
            .select(F.explode("_as_of").alias("as_of"), *typed.columns))


def site_lookup(site_master: DataFrame, colocation: DataFrame) -> DataFrame:
    """Each row of the site list with each co-located partner of its site, or none.

    The code is returned as a computed value: Spark then shuffles this small
    table once more for the next join, and only between two shuffles does it split a hot key.
    """
    partners = colocation.select(F.col("site").alias("site_code"), F.col("colocated").alias("_co_partner"))
    return (site_master.select("site_code", "site_type").join(partners, "site_code", "left")
            .withColumn("site_code", F.concat("site_code", F.lit(""))))


def attach_sites(scoped: DataFrame, site_master: DataFrame, colocation: DataFrame) -> DataFrame:
    """Keep invoices of listed sites, with the site's type and its co-located partner (one hop).

    A site listed n times in either lookup yields n rows, as in the original
    job. The two lookups are small and joined first, so invoices are joined once:
    by broadcast if the measured size allows, else by a sort-merge join in which
    adaptive execution splits a site that holds very many invoices.
    """
    extra = ["as_of"] if "as_of" in scoped.columns else []
    sites = site_lookup(site_master, colocation)
    partners = scoped.join(sites, scoped["location_number"] == sites["site_code"])
    return partners.select(
        *extra,
        "internal_id", "document_number", "invoice_date", "contract_start", "contract_end",
        "subtotal", "tax_amount", "total", "top_level_parent",
        F.col("location_number").alias("site"),
        F.coalesce("customer_billing_group", "site_type").alias("billing_group"),
        F.col("customer_wo").alias("po"),
        "description", "memo", "exported_at", "site_type",
        F.coalesce("_co_partner", "location_number").alias("partner_site"),
    )


def eligible_invoices(raw_export: DataFrame, site_master: DataFrame, colocation: DataFrame,
                      cfg: BillingConfig, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Billable invoices of the month before ``as_of`` with site type and partner site."""
    return attach_sites(scoped_invoices(typed_export(raw_export), cfg, months),
                        site_master, colocation)


def site_totals(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Own, paired and pooled totals per site and PO.

    Totals are summed per (site, po, partner_site); each group is paired with
    every group whose partner site is this site on the same PO, itself
    included. The paired total is added only when the site has a partner, so
    two sites naming each other pool both ways while a one-way link pools
    neither, and the target of a one-way link gets two rows.
    """
    by = list(by)
    groups = (eligible.where(F.col("site").isNotNull() & F.col("po").isNotNull())
              .groupBy(*by, "site", "po", "partner_site")
              .agg(money_sum("total").alias("site_total")))
    right = groups.select(
        *[F.col(k).alias(f"_r_{k}") for k in by],
        F.col("site").alias("paired_site"), F.col("po").alias("_r_po"),
        F.col("partner_site").alias("_r_partner"), F.col("site_total").alias("paired_total"),
    )
    cond = (groups["site"] == right["_r_partner"]) & (groups["po"] == right["_r_po"])
    for k in by:
        cond = cond & (groups[k] == right[f"_r_{k}"])
    paired = groups.join(right, cond, "left")
    pooled = F.when(
        (F.col("partner_site") != F.col("site")) & F.col("paired_total").isNotNull(),
        F.col("site_total") + F.col("paired_total"),
    ).otherwise(F.col("site_total")).cast(MONEY)
    return paired.select(*by, "site", "po", "partner_site", "site_total", "paired_site",
                         "paired_total", pooled.alias("pooled_total"))


WORKLIST_COLUMNS = ("item", "partner_site", "po", "quarter_po", "po_line",
                    "po_available_amount", "description", "line_description")


def po_worklist(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per PO (null is one PO) with the partner site of its first invoice.

    The remaining columns are blank, to be filled from the buyer's portal.
    """
    first = eligible.groupBy(*by, "po").agg(
        keep_first_value("po", "internal_id", "partner_site").alias("partner_site"))
    blank = F.lit(None).cast("string")
    return first.select(
        *by,
        blank.alias("item"), "partner_site", "po", blank.alias("quarter_po"),
        blank.alias("po_line"), blank.alias("po_available_amount"),
        blank.alias("description"), blank.alias("line_description"),
    )


AUDIT_STEPS = ("read", "invoice_date_window", "contract_month", "parent",
               "site_master", "colocation")


def row_audit(raw_export: DataFrame, site_master: DataFrame, colocation: DataFrame,
              cfg: BillingConfig) -> DataFrame:
    """Rows entering and leaving each step of the eligibility job.

    One scan: the export is reduced to counts per site and filter outcome,
    and the join steps multiply those counts by how often each site appears
    in the lookups, so no invoice row is joined. The read step counts rows
    whose text parsed, which forces every money and date value to be parsed:
    a bad value fails this step.
    """
    typed = raw_export.select(
        "location_number", "top_level_parent",
        *[parse_money(c).alias(c) for c in MONEY_COLUMNS],
        *[parse_timestamp(c, c).alias(c) for c in DATE_COLUMNS],
        *[F.col(c).isNull().alias(f"_{c}_blank") for c in MONEY_COLUMNS + DATE_COLUMNS],
    )
    in_window, in_month, parent = (F.coalesce(f, F.lit(False)) for f in scope_filters(F.lit(cfg.as_of), cfg))
    parsed = F.lit(True)
    for c in MONEY_COLUMNS + DATE_COLUMNS:
        parsed = parsed & (F.col(c).isNotNull() | F.col(f"_{c}_blank"))
    per_site = (typed.select(
        "location_number",
        parsed.alias("_parsed"), in_window.alias("_w"),
        (in_window & in_month).alias("_m"), (in_window & in_month & parent).alias("_p"))
        .groupBy("location_number")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_parsed").alias("n_parsed"),
             F.count_if("_w").alias("n_w"), F.count_if("_m").alias("n_m"),
             F.count_if("_p").alias("n_p")))
    sm = site_master.groupBy("site_code").agg(F.count(F.lit(1)).alias("sm_n"))
    co = colocation.groupBy(F.col("site").alias("_co_site")).agg(F.count(F.lit(1)).alias("co_n"))
    joined = (per_site
              .join(sm, per_site["location_number"] == sm["site_code"], "left")
              .join(co, per_site["location_number"] == co["_co_site"], "left"))
    sm_n = F.coalesce("sm_n", F.lit(0))
    co_n = F.greatest(F.coalesce("co_n", F.lit(0)), F.lit(1))
    totals = joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("c0"),
        F.coalesce(F.sum("n_parsed"), F.lit(0)).alias("c1"),
        F.coalesce(F.sum("n_w"), F.lit(0)).alias("c2"),
        F.coalesce(F.sum("n_m"), F.lit(0)).alias("c3"),
        F.coalesce(F.sum("n_p"), F.lit(0)).alias("c4"),
        F.coalesce(F.sum(F.col("n_p") * sm_n), F.lit(0)).alias("c5"),
        F.coalesce(F.sum(F.col("n_p") * sm_n * co_n), F.lit(0)).alias("c6"),
    )
    steps = [
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"),
                 F.col(f"c{i}").cast("bigint").alias("rows_in"),
                 F.col(f"c{i + 1}").cast("bigint").alias("rows_out"))
        for i, name in enumerate(AUDIT_STEPS)
    ]
    return totals.select(F.inline(F.array(*steps)))


def unmatched_site_invoices(raw_export: DataFrame, site_master: DataFrame,
                            cfg: BillingConfig) -> DataFrame:
    """In-scope invoices whose site code is not in the site list (exact text)."""
    scoped = scoped_invoices(typed_export(raw_export), cfg)
    sites = site_master.select("site_code").where(F.col("site_code").isNotNull()).distinct()
    missing = scoped.join(sites, scoped["location_number"] == sites["site_code"], "left_anti")
    return missing.select("internal_id", "document_number", "location_number",
                          F.col("customer_wo").alias("po"), "total")


def lookup_duplicates(site_master: DataFrame, colocation: DataFrame) -> DataFrame:
    """Site codes listed more than once in the site list or the co-location table.

    ``copies`` counts the rows holding the code and ``distinct_rows`` the
    distinct whole rows among them (null is a value). Two aggregations with
    partial aggregation; a code repeated many times stays cheap.
    """
    def dupes(df: DataFrame, key: str, source: str) -> DataFrame:
        per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("_n"))
        return (per_row.groupBy(key)
                .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("copies") >= 2)
                .select(F.lit(source).alias("source"), F.col(key).alias("site"),
                        F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    return dupes(site_master, "site_code", "site_master").unionByName(
        dupes(colocation, "site", "colocation"))


def colocation_pair_kinds(colocation: DataFrame) -> DataFrame:
    """Each distinct co-location link as ``self``, ``mutual`` or ``one_way``.

    ``partners`` is how many distinct partners the site lists; more than one
    means the table contradicts itself for that site.
    """
    pairs = (colocation.where(F.col("colocated").isNotNull())
             .select("site", "colocated").distinct())
    reverse = pairs.select(F.col("colocated").alias("site"), F.col("site").alias("colocated"),
                           F.lit(True).alias("_reverse"))
    partners = pairs.groupBy("site").agg(F.count(F.lit(1)).alias("partners"))
    kind = (F.when(F.col("site") == F.col("colocated"), "self")
            .when(F.col("_reverse"), "mutual").otherwise("one_way"))
    return (pairs.join(reverse, ["site", "colocated"], "left").join(partners, "site")
            .select("site", "colocated", kind.alias("kind"),
                    F.col("partners").cast("bigint")))

