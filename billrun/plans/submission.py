"""Stage 5: merge invoices per site and PO and build the portal upload table.

Invoices that are not budget exceptions are labelled ``SITE - PO``, given the
consolidated invoice number filed under that label, and merged into one row
per label. Merged rows with mixed dates are held back for review; keyword
rows are reported but still submitted. Each remaining row becomes a line of
the 35-column upload table, with the PO line found by site key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.functions import MONEY, format_us_date, matches_keyword, site_key, site_po_label
from billrun.operators import dense_sequence, merge_groups, merged_text

MERGED_COLUMNS = (
    "site_po", "internal_id", "document_number", "invoice_date", "contract_start",
    "contract_end", "subtotal", "tax_amount", "total", "top_level_parent", "site",
    "billing_group", "po", "description", "memo", "site_type", "partner_site",
    "consolidated_number",
)
MERGED_TEXT = ("internal_id", "document_number", "top_level_parent", "site", "billing_group",
               "po", "description", "memo", "site_type", "partner_site", "consolidated_number")
MERGED_AMOUNTS = ("subtotal", "tax_amount", "total")
MERGED_DATES = ("invoice_date", "contract_start", "contract_end")


def clean_consolidated_numbers(consolidated: DataFrame) -> DataFrame:
    """Complete rows of the consolidated-number file, each (label, number) once."""
    return consolidated.select("site_po", "consolidated_number").na.drop().distinct()


def label_and_merge(invoices: DataFrame, consolidated: DataFrame, sum_amounts: bool = False) -> DataFrame:
    """Merge the rows of each ``SITE - PO`` label and attach the label's consolidated numbers.

    Rows are reduced per label before any join, on the map side as far as
    possible, so a label with very many invoices never fills one task. A label
    filed under n numbers counts its rows n times where amounts are added, as
    joining first would.
    """
    labelled = (invoices.withColumn("site_po", site_po_label("site", "po")).where(F.col("site_po").isNotNull())
                .select(*(c for c in MERGED_COLUMNS if c != "consolidated_number")))
    added = [F.lit(sum_amounts).alias(f"_{c}_added") if sum_amounts else
             F.coalesce(F.min(c) != F.max(c), F.lit(False)).alias(f"_{c}_added") for c in MERGED_AMOUNTS]
    merged = merge_groups(labelled, ["site_po"], MERGED_TEXT, MERGED_AMOUNTS, MERGED_DATES, sum_amounts=sum_amounts,
                          extra=added)
    numbers = clean_consolidated_numbers(consolidated).groupBy("site_po").agg(
        merged_text("consolidated_number").alias("consolidated_number"), F.count("*").alias("_numbers"))
    times = {c: F.when(F.col(f"_{c}_added") & (F.col("_numbers") > 1), F.col(c) * F.col("_numbers"))
             .otherwise(F.col(c)).cast(MONEY) for c in MERGED_AMOUNTS}
    return merged.join(numbers, "site_po", "left").withColumns(times).select(*MERGED_COLUMNS)


def unexcepted_invoices(eligible: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Eligible rows of invoices that are not among the budget exceptions."""
    ids = exceptions.select(F.col("internal_id").alias("_x_id")).distinct()
    return eligible.join(ids, eligible["internal_id"].eqNullSafe(ids["_x_id"]), "left_anti")


def merged_invoices(eligible: DataFrame, exceptions: DataFrame, consolidated: DataFrame) -> DataFrame:
    """One merged row per site and PO from eligible invoices that are not budget exceptions.

    The exclusion reads budget exceptions only, never rows reported by an
    earlier submit run, so a rerun merges the same invoices.
    """
    return label_and_merge(unexcepted_invoices(eligible, exceptions), consolidated)


def mixed_dates() -> Column:
    """Whether a merged row's invoices differ in a date, which holds the row back."""
    return F.col("invoice_date").isNull() | F.col("contract_start").isNull() | F.col("contract_end").isNull()


def _review_reasons(cfg: BillingConfig, extra: list[Column] | None = None) -> Column:
    reasons = [F.when(mixed_dates(), F.lit("mixed_dates"))]
    reasons += [F.when(matches_keyword("description", k), F.lit(k)) for k in cfg.review_keywords]
    reasons += extra or []
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def review_exceptions(merged: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merged rows to report: mixed dates (held back) and keyword descriptions (still submitted).

    One merged row gives one output row per reason that applies.
    """
    return (merged.withColumn("reason", F.explode(_review_reasons(cfg)))
            .withColumn("held_back", F.col("reason") == "mixed_dates"))


def _unconsolidated() -> Column:
    return F.when(
        F.col("consolidated_number").isNull()
        & F.coalesce(F.col("document_number").contains(" + "), F.lit(False)),
        F.lit("no_consolidated_number"))


def review_exceptions_all_held(merged: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Review rows where every reason holds the group back, including merged
    groups that join several invoice numbers but found no consolidated number."""
    return (merged.withColumn("reason", F.explode(_review_reasons(cfg, [_unconsolidated()])))
            .withColumn("held_back", F.lit(True)))


def without_any_review(merged: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merged rows with no review reason at all, held-back keyword rows included."""
    return merged.where(F.size(_review_reasons(cfg, [_unconsolidated()])) == 0)


REPORT_COLUMNS = ("as_of", "stage", "reason", "held_back", "internal_ids", "document_number",
                  "site", "po", "site_po", "total")


def exceptions_report(budget_exc: DataFrame | None, review: DataFrame | None,
                      cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budget and review exceptions of one month in one table, with stage and reason."""
    parts = []
    as_of = F.lit(cfg.as_of).alias("as_of")
    if budget_exc is not None:
        parts.append(budget_exc.select(
            as_of, F.lit("budget").alias("stage"), "reason", F.lit(True).alias("held_back"),
            F.col("internal_id").cast("string").alias("internal_ids"), "document_number",
            "site", "po", "site_po", "total"))
    if review is not None:
        parts.append(review.select(
            as_of, F.lit("review").alias("stage"), "reason", "held_back",
            F.col("internal_id").alias("internal_ids"), "document_number",
            "site", "po", "site_po", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lines_by_key(lines: DataFrame, width: int, prefix: str) -> DataFrame:
    return lines.select(F.col("po").alias(f"{prefix}_po"),
                        site_key("line_site", width).alias(f"{prefix}_key"),
                        F.col("po_line").alias(f"{prefix}_line"))


def with_po_line_numbers(rows: DataFrame, lines: DataFrame, width: int) -> DataFrame:
    """PO line number by the site's key, else the partner's; every pairing of
    own and partner lines gives a row, as in the original job."""
    own = _lines_by_key(lines, width, "_own")
    par = _lines_by_key(lines, width, "_par")
    j = rows.join(own, (rows["po"] == own["_own_po"])
                  & (site_key(rows["site"], width) == own["_own_key"]), "left")
    j = j.join(par, (j["po"] == par["_par_po"])
               & (site_key(j["partner_site"], width) == par["_par_key"]), "left")
    return j.withColumn("po_line_number", F.coalesce("_own_line", "_par_line"))


SUBMISSION_COLUMNS = (
    "sequence_number", "invoice_number", "invoice_description", "invoice_date",
    "service_period_start_date", "service_period_end_date", "date_of_supply",
    "invoice_currency", "invoice_amount", "bill_to_entity_name", "bill_to_country_code",
    "ship_to_country_code", "payee_country_code", "payee_entity_name", "invoice_type",
    "reference_invoice_number", "line_type", "line_category", "po_number", "line_description",
    "po_line_number", "vendor_part_number", "invoiced_quantity", "unit_of_measure",
    "unit_price", "line_net_amount", "line_tax_percentage", "line_tax_amount",
    "is_tax_applicable", "first_attachment_name", "first_attachment_description",
    "second_attachment_name", "second_attachment_description", "third_attachment_name",
    "third_attachment_description",
)
_SUBMISSION_TYPES = {"sequence_number": LongType(), "invoice_amount": MONEY,
                     "po_line_number": IntegerType(), "invoiced_quantity": IntegerType(),
                     "unit_price": MONEY, "line_net_amount": MONEY,
                     "line_tax_percentage": MONEY, "line_tax_amount": MONEY}
SUBMISSION_SCHEMA = StructType([StructField(c, _SUBMISSION_TYPES.get(c, StringType()), True)
                                for c in SUBMISSION_COLUMNS])
"""Declared schema of the upload table."""

NUMERIC_SUBMISSION = ("sequence_number", "invoice_amount", "po_line_number", "invoiced_quantity",
                      "unit_price", "line_net_amount", "line_tax_percentage", "line_tax_amount")


def tax_percent(tax: Column, subtotal: Column) -> Column:
    """``100 * tax / subtotal`` rounded half-even to cents; null on a zero subtotal."""
    return F.bround(F.try_divide(tax * F.lit(100), subtotal), 2).cast(MONEY)


def upload_table(rows: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The portal upload table from merged rows carrying ``po_line_number``.

    Rows without an invoice number are dropped, lines are numbered by the dense
    rank of their invoice number, and every numeric zero becomes blank.
    """
    blank = F.lit(None).cast("string")
    description = F.concat(
        F.col("site"), F.lit(" "), F.col("description"), F.lit(" "),
        F.date_format("contract_start", "MM/dd"), F.lit("-"), F.date_format("contract_end", "MM/dd"))
    numbered = rows.withColumn(
        "invoice_number", F.coalesce("consolidated_number", "document_number")
    ).where(F.col("invoice_number").isNotNull())
    numbered = dense_sequence(numbered, "invoice_number", "sequence_number")
    table = numbered.select(
        F.col("sequence_number").cast("bigint"),
        "invoice_number",
        description.alias("invoice_description"),
        format_us_date("invoice_date").alias("invoice_date"),
        format_us_date("contract_start").alias("service_period_start_date"),
        format_us_date("contract_end").alias("service_period_end_date"),
        blank.alias("date_of_supply"),
        F.lit("USD").alias("invoice_currency"),
        F.col("total").cast(MONEY).alias("invoice_amount"),
        F.lit(cfg.bill_to_entity_name).alias("bill_to_entity_name"),
        F.lit("US").alias("bill_to_country_code"),
        F.lit("US").alias("ship_to_country_code"),
        F.lit("US").alias("payee_country_code"),
        F.lit(cfg.payee_entity_name).alias("payee_entity_name"),
        F.lit("Standard").alias("invoice_type"),
        blank.alias("reference_invoice_number"),
        F.lit("ITEM").alias("line_type"),
        F.lit("item_code").alias("line_category"),
        F.col("po").alias("po_number"),
        description.alias("line_description"),
        F.col("po_line_number").cast("int"),
        blank.alias("vendor_part_number"),
        F.lit(1).cast("int").alias("invoiced_quantity"),
        F.lit("EACH").alias("unit_of_measure"),
        F.col("subtotal").cast(MONEY).alias("unit_price"),
        F.col("subtotal").cast(MONEY).alias("line_net_amount"),
        tax_percent(F.col("tax_amount"), F.col("subtotal")).alias("line_tax_percentage"),
        F.bround("tax_amount", 2).cast(MONEY).alias("line_tax_amount"),
        F.when(F.col("tax_amount") == 0, "NO").otherwise("YES").alias("is_tax_applicable"),
        *[blank.alias(c) for c in SUBMISSION_COLUMNS[-6:]],
    )
    zero_blank = {c: F.nullif(F.col(c), F.lit(0).cast(table.schema[c].dataType))
                  for c in NUMERIC_SUBMISSION}
    return (table.withColumns(zero_blank).select(*SUBMISSION_COLUMNS)
            .orderBy(F.asc_nulls_last("invoice_number"), F.desc_nulls_last("po_number")))


def held_back_labels(review: DataFrame) -> DataFrame:
    return review.where(F.col("held_back")).select("site_po").distinct()


def not_held_back(merged: DataFrame, review: DataFrame | None,
                  cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merged rows whose label is not held back for review.

    With ``review`` (for instance a stored review table) its held-back labels
    are removed. Without it the review rule is applied to each merged row
    directly, which is the same since a row's reasons depend only on that
    row, and saves computing the merge twice.
    """
    if review is not None:
        return merged.join(held_back_labels(review), "site_po", "left_anti")
    return merged.where(~F.array_contains(_review_reasons(cfg), "mixed_dates"))


def submission(merged: DataFrame, review: DataFrame | None, lines: DataFrame,
               cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The upload table: merged rows not held back, one line per PO line pairing."""
    kept = not_held_back(merged, review, cfg)
    return upload_table(with_po_line_numbers(kept, lines, cfg.key_width), cfg)
