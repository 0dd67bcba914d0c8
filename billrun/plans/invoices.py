"""Reports on single invoices of the export: where each one stands, and which should not be billed as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.functions import MONEY, contains_any, site_po_label, strip_edges
from billrun.operators import merge_groups
from billrun.plans.eligibility import latest_invoices, scope_filters
from billrun.plans.submission import MERGED_DATES, mixed_dates, unexcepted_invoices

#: How far an invoice can get, in order.
OUTCOMES = ("outside_window", "other_month", "other_parent", "unknown_site", "budget_exception", "held_back",
            "submitted")


def invoice_outcomes(typed: DataFrame, eligible: DataFrame, exceptions: DataFrame,
                     cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per exported invoice with the furthest point that any of its rows reached.

    ``eligible`` and ``exceptions`` are the month's eligible rows and budget
    exceptions, stored ones as both are read several times. Every source gives
    each invoice a rank in ``OUTCOMES``; one aggregation takes the highest,
    together with the invoice's latest exported values.
    """
    window, month, parent = (F.coalesce(f, F.lit(False)) for f in scope_filters(F.lit(cfg.as_of), cfg))
    passed = F.when(window & month & parent, 3).when(window & month, 2).when(window, 1).otherwise(0)
    shown = F.struct("exported_at", "document_number", F.col("location_number").alias("site"),
                     F.col("customer_wo").alias("po"), "total")
    exported = typed.select("internal_id", passed.alias("rank"), shown.alias("latest"))

    sent = unexcepted_invoices(eligible, exceptions).withColumn("site_po", site_po_label("site", "po"))
    groups = merge_groups(sent.select("site_po", *MERGED_DATES), ["site_po"], (), (), MERGED_DATES)
    held = groups.select("site_po", mixed_dates().alias("held"))
    ranks = (exceptions.select("internal_id", F.lit(4).alias("rank"))
             .unionByName(sent.join(held, "site_po").select("internal_id", F.when(F.col("held"), 5).otherwise(6).alias("rank"))))
    best = (exported.unionByName(ranks, allowMissingColumns=True)
            .groupBy("internal_id").agg(F.max("rank").alias("rank"), F.max("latest").alias("latest")))
    outcome = F.element_at(F.array(*map(F.lit, OUTCOMES)), F.col("rank") + 1)
    return best.select("internal_id", "latest.document_number", "latest.site", "latest.po", "latest.total",
                       outcome.alias("outcome"))


def billing_deadlines(typed: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first and last run date that can bill each invoice of the parents in scope.

    A run bills contracts of the month before it, so its date lies in the month
    after the contract, and from the invoice's date to ``window_days`` after it.
    The invoice's time of day counts: after midnight, the next day is the first.
    Without a possible date ``obstacle`` names what rules all out: the ``period``
    of the contract, or the ``invoice_date``.
    """
    latest = latest_invoices(typed).where(contains_any("top_level_parent", cfg.parents))
    start, end, day = F.to_date("contract_start"), F.to_date("contract_end"), F.to_date("invoice_date")
    whole_month = F.coalesce((start == F.trunc(start, "month")) & (end == F.last_day(start)), F.lit(False))
    due = F.add_months(start, 1)
    timed = F.col("invoice_date") > day.cast("timestamp_ntz")
    first = F.greatest(due, F.when(timed, F.date_add(day, 1)).otherwise(day))
    last = F.least(F.last_day(due), F.date_add(day, cfg.window_days))
    possible = whole_month & F.coalesce(first <= last, F.lit(False))
    return latest.select(
        "internal_id", "document_number", F.col("location_number").alias("site"), F.col("customer_wo").alias("po"),
        "total", F.when(possible, first).alias("first_as_of"), F.when(possible, last).alias("last_as_of"),
        F.when(~whole_month, "period").when(~possible, "invoice_date").alias("obstacle"))


def double_billed_invoices(typed: DataFrame) -> DataFrame:
    """Invoices that bill a service which another invoice bills as well, and no credit takes back.

    A service is a site, PO, description, contract period and amount; letter
    case and spaces around texts do not matter. Groups are counted first and
    joined back, so one with very many invoices is combined before any shuffle.
    """
    texts = ("location_number", "customer_wo", "description")
    service = [F.lower(strip_edges(F.col(c))).alias(f"_{c}") for c in texts]
    service += [F.to_date(c).alias(f"_{c}") for c in ("contract_start", "contract_end")]
    service.append(F.abs("total").alias("_amount"))
    keys = [*(f"_{c}" for c in (*texts, "contract_start", "contract_end")), "_amount"]
    rows = latest_invoices(typed).select("internal_id", "document_number", *texts, "total", *service)
    rows = rows.where(F.col("total") != 0).na.drop(subset=keys)
    billed = F.col("total") > 0
    groups = (rows.groupBy(*keys)
              .agg(F.min(F.when(billed, F.col("internal_id"))).alias("first_internal_id"),
                   F.count_if(billed).alias("invoices"), F.count_if(~billed).alias("credits"))
              .where(F.col("invoices") - F.col("credits") >= 2))
    return rows.where(billed).join(groups, keys).select(
        "internal_id", "document_number", F.col("location_number").alias("site"), F.col("customer_wo").alias("po"),
        "description", F.col("total").cast(MONEY), "first_internal_id", "invoices", "credits")
