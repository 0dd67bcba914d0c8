"""Strict billing: the corrections of the ambiguous rules of the original job.

* A parent code matches only as a whole token.
* Sites listed more than once in the site list or the co-location table are
  rejected (to a side table with the reason) instead of multiplying invoices.
* Totals pool over the co-location cluster: the smaller code of a mutual
  pair, else the partner site, so a one-way link S to H pools S into H.
* A site and PO takes its balance from exactly one PO line (the lowest line
  of its own key, else of its partner's) and is gated on its full site code,
  so every invoice row is gated once.
* Consolidation counts distinct invoices, merged money is always summed, and
  every review exception is held back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.functions import MONEY, money_sum, site_key, site_po_label, within_budget
from billrun.plans import eligibility
from billrun.plans.submission import (
    held_back_labels,
    label_and_merge,
    review_exceptions_all_held,
    upload_table,
    without_any_review,
)


def _single_listed(df: DataFrame, key: str) -> DataFrame:
    """Keys held by exactly one row of ``df`` (a partial aggregation per key)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows")))


def strict_scope(raw_export: DataFrame, site_master: DataFrame, colocation: DataFrame,
                 cfg: BillingConfig = DEFAULT_CONFIG, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Scoped export rows (whole-token parent) with how often their site is listed.

    With ``months``, rows carry ``as_of`` and appear once per run date they qualify for.

    ``_sm_rows`` and ``_co_rows`` count the rows of the site list and the
    co-location table holding the row's site code (0 when absent).
    """
    scoped = eligibility.scoped_invoices(eligibility.typed_export(raw_export), cfg, months, strict=True)
    sm = _single_listed(site_master, "site_code").withColumnRenamed("_rows", "_sm_rows")
    co = (_single_listed(colocation, "site").withColumnRenamed("site", "_co_key")
          .withColumnRenamed("_rows", "_co_rows"))
    counted = (scoped.join(sm, scoped["location_number"] == sm["site_code"], "left")
               .join(co, scoped["location_number"] == co["_co_key"], "left"))
    return counted.withColumns({"_sm_rows": F.coalesce("_sm_rows", F.lit(0)),
                                "_co_rows": F.coalesce("_co_rows", F.lit(0))}
                               ).drop("site_code", "_co_key")


def eligible_rejections(scoped: DataFrame) -> DataFrame:
    """Rows of :func:`strict_scope` rejected because their site is listed more than once, with the reason."""
    reasons = F.filter(F.array(
        F.when(F.col("_sm_rows") > 1, F.lit("site_master_repeated")),
        F.when(F.col("_co_rows") > 1, F.lit("colocation_repeated"))), lambda r: r.isNotNull())
    return (scoped.withColumn("reason", F.array_join(reasons, ", "))
            .where(F.col("reason") != "")
            .select("internal_id", "document_number", "location_number",
                    F.col("customer_wo").alias("po"), "total", "reason",
                    F.col("_sm_rows").cast("bigint").alias("site_master_rows"),
                    F.col("_co_rows").cast("bigint").alias("colocation_rows")))


def eligible_invoices_strict(scoped: DataFrame, site_master: DataFrame, colocation: DataFrame) -> DataFrame:
    """Eligible invoices with a whole-token parent and sites listed at most once.

    ``scoped`` are the rows of :func:`strict_scope`. Each returned row appears exactly as often as in the export. The joins
    are to lookups restricted to singly listed sites, so they cannot add rows.
    """
    kept = scoped.where((F.col("_sm_rows") == 1) & (F.col("_co_rows") <= 1))
    return eligibility.attach_sites(kept.drop("_sm_rows", "_co_rows"), site_master, colocation)


def _mutual_pairs(colocation: DataFrame) -> DataFrame:
    """Distinct (site, partner) links whose reverse link is also listed."""
    links = (colocation.where(F.col("colocated").isNotNull())
             .select("site", "colocated").distinct())
    back = links.select(F.col("colocated").alias("site"), F.col("site").alias("colocated"))
    return links.join(back, ["site", "colocated"], "left_semi")


def site_totals_strict(eligible: DataFrame, colocation: DataFrame) -> DataFrame:
    """One row per site and PO: own total and the total pooled over its cluster.

    The cluster is the smaller code of a mutual pair, else the partner site.
    Invoices are first summed per site and PO (a partial aggregation), so
    only the small per-site table is windowed by cluster.
    """
    groups = (eligible.where(F.col("site").isNotNull() & F.col("po").isNotNull())
              .groupBy("site", "po", "partner_site")
              .agg(money_sum("total").alias("site_total")))
    mutual = _mutual_pairs(colocation).select(
        F.col("site").alias("_m_site"), F.col("colocated").alias("_m_partner"),
        F.lit(True).alias("_mutual"))
    tagged = groups.join(mutual, (groups["site"] == mutual["_m_site"])
                         & (groups["partner_site"] == mutual["_m_partner"]), "left")
    cluster = (F.when(F.col("_mutual"), F.least("site", "partner_site"))
               .otherwise(F.col("partner_site")))
    with_cluster = tagged.select("site", "po", "partner_site", cluster.alias("cluster"),
                                 "site_total")
    pooled = with_cluster.groupBy("cluster", "po").agg(
        money_sum("site_total").alias("pooled_total"))
    return (with_cluster.join(pooled, ["cluster", "po"], "left")
            .select("site", "po", "partner_site", "cluster", "site_total",
                    F.col("pooled_total").cast(MONEY)))


def lowest_lines(lines: DataFrame, width: int) -> DataFrame:
    """The chosen PO line per PO and site key: lowest line (null last), then larger balance."""
    order = F.struct(F.col("po_line").isNull(), F.col("po_line"),
                     F.col("available").isNull(), -F.col("available"))
    return (lines.withColumn("_key", site_key("line_site", width))
            .groupBy("po", "_key")
            .agg(F.min_by(F.struct("po_line", "available"), order).alias("_line"))
            .select("po", "_key", F.col("_line.po_line").alias("po_line"),
                    F.col("_line.available").alias("available")))


def _chosen(rows: DataFrame, lines: DataFrame, width: int) -> DataFrame:
    best = lowest_lines(lines, width)
    own = best.select(F.col("po").alias("_o_po"), F.col("_key").alias("_o_key"),
                      F.col("po_line").alias("_own_line"),
                      F.col("available").alias("_own_available"))
    par = best.select(F.col("po").alias("_p_po"), F.col("_key").alias("_p_key"),
                      F.col("po_line").alias("_par_line"),
                      F.col("available").alias("_par_available"))
    j = rows.join(own, (rows["po"] == own["_o_po"])
                  & (site_key(rows["site"], width) == own["_o_key"]), "left")
    return j.join(par, (j["po"] == par["_p_po"])
                  & (site_key(j["partner_site"], width) == par["_p_key"]), "left")


def site_balances_strict(totals: DataFrame, lines: DataFrame,
                         cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One balance per site and PO, from the own key's chosen line, else the partner's.

    ``po_line`` is the line whose balance was taken: the own line when its
    balance is not null, else the partner's.
    """
    j = _chosen(totals, lines, cfg.key_width)
    own_gives = F.col("_own_available").isNotNull()
    return j.select(
        *totals.columns,
        F.when(own_gives, F.col("_own_line")).otherwise(F.col("_par_line")).alias("po_line"),
        F.coalesce("_own_available", "_par_available").alias("available"))


def budget_gate_strict(eligible: DataFrame, balances: DataFrame) -> DataFrame:
    """Each strict eligible row once, gated on its own site's balance and cluster total."""
    b = balances.select(F.col("site").alias("_b_site"), F.col("po").alias("_b_po"),
                        "cluster", "pooled_total", "po_line", "available")
    j = eligible.join(b, (eligible["site"] == b["_b_site"]) & (eligible["po"] == b["_b_po"]),
                      "left")
    return j.select(*eligible.columns, "cluster", "pooled_total", "po_line", "available",
                    within_budget("pooled_total", "available").alias("within_budget"),
                    site_po_label("site", "po").alias("site_po"))


STRICT_MEMBER_COLUMNS = ("internal_id", "site", "po", "site_po", "document_number", "subtotal",
                         "total", "partner_site")


def budget_exceptions_strict(gate: DataFrame) -> DataFrame:
    """Gate rows over budget or without a balance or total, with the reason; approved rows are all others."""
    reason = F.when(F.col("available").isNull() | F.col("pooled_total").isNull(), "no_balance").otherwise("over_budget")
    return gate.where(~F.col("within_budget")).withColumn("reason", reason)


def po_line_commitments(balances: DataFrame) -> DataFrame:
    """What the sites that pass the gate draw from each PO line together.

    ``balances`` are strict balances, one row per site and PO. The gate judges each
    group by itself, so sites that share a line can each fit while together they do
    not; ``overcommitted`` marks such lines. Each site counts with its own total once.
    """
    passed = balances.where(within_budget("pooled_total", "available"))
    drawn = passed.groupBy("po", "po_line", "available").agg(
        F.count("*").alias("sites"), money_sum("site_total").alias("committed"))
    return drawn.select("po", "po_line", "available", "sites", "committed",
                        (F.col("available") - F.col("committed")).cast(MONEY).alias("remaining"),
                        (F.col("committed") > F.col("available")).alias("overcommitted"))


def consolidation_members_strict(gate: DataFrame) -> DataFrame:
    """Approved invoices of site-and-PO groups holding two or more distinct invoices.

    Distinct invoices are counted by first reducing to distinct
    (site, po, internal_id), which shuffles on all three and so spreads a
    large site over many tasks, then counting per site and PO.
    """
    approved = gate.where(F.col("within_budget"))
    counts = (approved.select("site", "po", "internal_id").distinct()
              .groupBy("site", "po").agg(F.count(F.lit(1)).alias("invoice_count"))
              .where(F.col("invoice_count") > 1))
    rows = approved.select(*STRICT_MEMBER_COLUMNS).distinct()
    return rows.join(counts, ["site", "po"]).select(*STRICT_MEMBER_COLUMNS, "invoice_count")


def consolidation_totals_strict(members: DataFrame) -> DataFrame:
    """Total and subtotal per site and PO of the strict consolidation members."""
    return members.groupBy("site", "po", "site_po").agg(
        money_sum("total").alias("total"), money_sum("subtotal").alias("subtotal"))


def merged_invoices_strict(gate: DataFrame, consolidated: DataFrame) -> DataFrame:
    """One merged row per site and PO from strictly approved rows, money always summed."""
    return label_and_merge(gate.where(F.col("within_budget")), consolidated, sum_amounts=True)


def review_exceptions_strict(merged: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Review rows of strict merges; every reason holds the group back."""
    return review_exceptions_all_held(merged, cfg)


def submission_strict(merged: DataFrame, review: DataFrame | None, lines: DataFrame,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The upload table from strict merges: one PO line per merged row, review rows held back.

    The PO line is the chosen own line when one exists, else the partner's.
    Without ``review`` the review rule is applied to each merged row directly.
    """
    kept = (merged.join(held_back_labels(review), "site_po", "left_anti") if review is not None
            else without_any_review(merged, cfg))
    j = _chosen(kept, lines, cfg.key_width)
    rows = j.withColumn("po_line_number", F.coalesce("_own_line", "_par_line"))
    return upload_table(rows, cfg)
