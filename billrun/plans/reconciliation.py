"""Stage 6: which source invoice went out under which number, and did all arrive.

Tracking maps each submitted (portal) number back to its source invoices
through the consolidated-number file and the consolidation members; the
verdict compares the submitted numbers with the portal's copy as sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.functions import MONEY, try_parse_money
from billrun.operators import set_alignment, sets_equal


def tracking(submission: DataFrame, consolidated: DataFrame, members: DataFrame,
             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (source number, portal number) pairs with send method and date.

    The consolidated-number file is used as delivered (repeats and nulls
    included); a consolidated number lists each of its members and an
    unconsolidated invoice maps to itself.
    """
    s = submission.select("invoice_number")
    c = consolidated.select(F.col("site_po").alias("_c_label"),
                            F.col("consolidated_number").alias("_c_number"))
    m = members.select(F.col("site_po").alias("_m_label"),
                       F.col("document_number").alias("_m_document"))
    j = (s.join(c, s["invoice_number"] == c["_c_number"], "left")
         .join(m, F.col("_c_label") == m["_m_label"], "left"))
    return j.select(
        F.coalesce("_m_document", "invoice_number").alias("source_number"),
        F.lit(cfg.sent_via).alias("sent_via"),
        F.lit(cfg.as_of.strftime("%m/%d/%Y")).alias("sent_date"),
        F.col("invoice_number").alias("portal_number"),
    ).distinct()


def _alignment(submission: DataFrame, portal: DataFrame) -> DataFrame:
    return set_alignment(submission, portal, "invoice_number", "invoice_number", "invoice_number")


def reconcile_verdict(submission: DataFrame, portal: DataFrame) -> DataFrame:
    """One row: whether the portal holds exactly the submitted invoice numbers (exact text)."""
    return sets_equal(_alignment(submission, portal), "invoices_match")


def verdict_text(verdict: DataFrame) -> DataFrame:
    """The verdict as the text ``True`` or ``False``, in a column named ``value``."""
    return verdict.select(
        F.when(F.col("invoices_match"), "True").otherwise("False").alias("value"))


def portal_discrepancies(submission: DataFrame, portal: DataFrame) -> DataFrame:
    """Numbers submitted but not on the portal, and numbers on the portal not submitted."""
    a = _alignment(submission, portal)
    return a.where(~F.col("in_left") | ~F.col("in_right")).select(
        "invoice_number",
        F.when(F.col("in_left"), "not_on_portal").otherwise("not_submitted").alias("side"))


def portal_amount_mismatches(submitted: DataFrame, statement: DataFrame) -> DataFrame:
    """Amounts the portal booked for a submitted number that was sent with no such amount.

    ``submitted`` has the distinct ``invoice_number, submitted_amount`` and is read
    twice. Each booked amount that differs is paired with every submitted amount of its
    number; one that cannot be read always differs.
    """
    booked = statement.select("invoice_number", try_parse_money("invoice_amount").alias("portal_amount")).distinct()
    sent = submitted.withColumnRenamed("submitted_amount", "portal_amount")
    return (booked.join(sent, ["invoice_number", "portal_amount"], "left_anti").join(submitted, "invoice_number")
            .select("invoice_number", "submitted_amount", "portal_amount",
                    (F.col("portal_amount") - F.col("submitted_amount")).cast(MONEY).alias("difference")))
