"""Deliver a billing month as the files that the portal, the ERP and the consolidation tool take in.

Every delivery gets a folder of its own, and a small table names the current
one. It changes only after all files are written, so a run that fails leaves
the earlier delivery in place, and a smaller one shows no file of a larger.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from billrun.operators import row_index
from billrun.plans.chain import BillingChain
from billrun.session import posix_path, stash
from billrun.sources.outputs import read_month, write_month
from billrun.sources.tables import read_csv_table, write_csv_table
from billrun.sources.workbooks import export_workbooks, read_workbooks
from billrun.sources.xlsx import workbook_bytes

# The headers that the receiving systems expect, in the order of the columns.
OUTGOING_HEADERS = {
    "po_worklist": (
        "Item", "Location Number", "Customer WO#", "DPE Master.Current Quarter PO.2", "PO Line", "PO Available Amount",
        "Description", "Line Description"),
    "site_balances": (
        "", "Location Number", "Customer WO#", "replaced_colocated_site", "Site_Total", "Colocated_Total", "Total_sum",
        "Available Amount", "sitekey"),
    "consolidation_totals": ("Site Code", "Customer WO#", "Site - WO#", "Total", "Subtotal"),
    "submission": (
        "Sequence Number", "Invoice Number", "Invoice Description", "Invoice Date", "Service Period Start Date",
        "Service Period End Date", "Date of Supply", "Invoice Currency", "Invoice Amount", "Bill to Entity Name",
        "Bill To Address Country/Region Code", "Ship To Address Country/Region Code",
        "Payee Address Country/Region Code", "Payee Entity Name", "Invoice Type", "Reference Invoice Number",
        "Line Type", "Line Category", "PO Number", "Line Description", "PO Line Number", "Vendor Part Number",
        "Invoiced Quantity", "Unit of Measure", "Unit Price", "Line Net Amount", "Line Tax Percentage",
        "Line Tax Amount", "Is Tax Applicable", "First Attachment Name", "First Attachment Description",
        "Second Attachment Name", "Second Attachment Description", "Third Attachment Name",
        "Third Attachment Description"),
    "tracking": ("NetSuite Invoice Number", "Invoice Sent", "Invoice Sent Date", "Portal Invoice Number"),
}
CSV_FILES = ("site_balances", "tracking")
_NO_HEADER = "_c0"  # how a CSV column without a header is read


def write_deliverable(df: DataFrame, folder: str, name: str, order_by: list[str]) -> None:
    """Write one deliverable into the new folder ``<folder>/<name>``, with a file of headers even if it has no rows."""
    headers = OUTGOING_HEADERS[name]
    if name in CSV_FILES:
        write_csv_table(df.toDF(*headers), f"{folder}/{name}")
        return
    written = stash(export_workbooks(df, f"{folder}/{name}", order_by, prefix=name, headers=headers), f"outgoing-{name}")
    if written.where("rows > 0").isEmpty():
        with open(posix_path(f"{folder}/{name}/{name}-empty.xlsx"), "wb") as fh:
            fh.write(workbook_bytes(headers, []))


def read_deliverable(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A deliverable's files as text columns ``c1, c2, ...`` in the order of its headers."""
    columns = [f"c{i}" for i in range(1, len(OUTGOING_HEADERS[name]) + 1)]
    by_header = {header or _NO_HEADER: column for header, column in zip(OUTGOING_HEADERS[name], columns)}
    if name in CSV_FILES:
        schema = StructType([StructField(c, StringType()) for c in columns])
        return read_csv_table(spark, f"{folder}/{name}", schema, by_header, multi_line=True,
                              check_headers=False)
    rows = read_workbooks(spark, f"{folder}/{name}", columns, headers=by_header)
    failed = F.raise_error(F.concat("source_file", F.lit(": "), "error"))
    return rows.where(F.when(F.col("error").isNotNull(), failed.cast("boolean")).otherwise(True)).select(*columns)


def current_delivery(spark: SparkSession, root: str, as_of: dt.date) -> str:
    """Folder of the month's current files, one sub-folder per deliverable."""
    return read_month(spark, root, "outgoing_delivery", as_of).first()["folder"]


def deliver_month(spark: SparkSession, root: str, chain: BillingChain) -> DataFrame:
    """Write the month's five deliverables under ``root`` and describe the files as read back.

    Returns ``deliverable, position, header, rows, filled``: for each column how many rows
    the deliverable's files have, and how many of its values are neither null nor empty.
    """
    as_of = chain.cfg.as_of
    folder = f"{root}/outgoing/as_of={as_of.isoformat()}/{uuid.uuid4().hex}"
    balances = ["site", "po", "partner_site"]
    write_deliverable(chain.eligible_worklist, folder, "po_worklist", ["po"])
    write_deliverable(row_index(chain.site_balances, balances), folder, "site_balances", balances)
    write_deliverable(chain.consolidation_totals, folder, "consolidation_totals", ["site", "po"])
    submission = stash(chain.submission, "outgoing-upload")
    write_deliverable(submission, folder, "submission", ["invoice_number", "po_number"])
    write_deliverable(chain.tracking, folder, "tracking", [])
    write_month(spark.range(1).select(F.lit(folder).alias("folder")), root, "outgoing_delivery", as_of)

    described = None
    for name, headers in OUTGOING_HEADERS.items():
        rows = read_deliverable(spark, folder, name)
        counts = rows.agg(F.count("*").alias("rows"), *(F.count_if(F.col(c) != "").alias(c) for c in rows.columns))
        part = counts.select(F.lit(name).alias("deliverable"), "rows", F.posexplode(F.array(*(
            F.struct(F.lit(header).alias("header"), F.col(c).alias("filled")) for header, c in zip(headers, rows.columns)))))
        part = part.select("deliverable", (F.col("pos") + 1).alias("position"), "col.header", "rows", "col.filled")
        described = part if described is None else described.unionByName(part)
    return described
