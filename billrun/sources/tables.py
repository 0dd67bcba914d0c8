"""Declared schemas of the job's inputs and readers for a folder of tables.

Inputs are read with their declared schema, never inferred, so codes keep
their leading zeros and a drifted file fails loudly at the scan.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

INVOICE_EXPORT = _schema(
    ("internal_id", LongType()), ("document_number", S), ("invoice_date", S),
    ("contract_start", S), ("contract_end", S), ("subtotal", S), ("tax_amount", S),
    ("total", S), ("top_level_parent", S), ("location_number", S),
    ("customer_billing_group", S), ("customer_wo", S), ("description", S), ("memo", S),
    ("exported_at", TimestampType()),
)

SITE_MASTER = _schema(
    ("site_code", S), ("site_type", S), ("site_name", S), ("region", S), ("state", S),
    ("status", S), ("go_live_date", DateType()),
)

COLOCATION = _schema(("site", S), ("colocated", S))

PO_WORKBOOK_ROWS = _schema(
    ("source_file", S), ("source_row", IntegerType()), ("po_line", IntegerType()),
    ("line_description", S), ("invoice_qty", S), ("unit", S), ("price_per_unit", S),
    ("item_amount", S), ("do_not_apply_tax", S), ("action", S),
)

CONSOLIDATED_NUMBERS = _schema(("site_po", S), ("consolidated_number", S))

PORTAL_INVOICES = _schema(
    ("invoice_number", S), ("po_number", S), ("invoice_amount", S), ("status", S),
    ("received_at", TimestampType()),
)

PORTAL_STATEMENT = _schema(("invoice_number", S), ("po_number", S), ("invoice_amount", S))

SCHEMAS = {
    "invoice_export": INVOICE_EXPORT,
    "site_master": SITE_MASTER,
    "colocation": COLOCATION,
    "po_workbook_rows": PO_WORKBOOK_ROWS,
    "consolidated_numbers": CONSOLIDATED_NUMBERS,
    "portal_invoices": PORTAL_INVOICES,
    "portal_statement": PORTAL_STATEMENT,
}


# Headers of the delivered files, where they are not the column's own name in capitals or with spaces.
HEADERS = {
    "invoice_export": {
        "Internal ID": "internal_id", "Document Number": "document_number", "Date": "invoice_date",
        "Contract Start": "contract_start", "Contract End": "contract_end", "Subtotal": "subtotal",
        "Tax Amount": "tax_amount", "Total": "total", "Top Level Parent": "top_level_parent",
        "Location Number": "location_number", "Customer Billing Group": "customer_billing_group",
        "Customer WO#": "customer_wo", "Description": "description",
    },
    "site_master": {"Site Code": "site_code", "Site Type": "site_type"},
    "colocation": {"Site": "site", "Colocated": "colocated"},
    "po_workbook_rows": {
        "PO Line #": "po_line", "Description": "line_description", "Invoice Qty (?)": "invoice_qty", "Unit (?)": "unit",
        "Price/Unit": "price_per_unit", "Item Amount": "item_amount", "Do not apply tax (?)": "do_not_apply_tax",
        "Action": "action",
    },
    "consolidated_numbers": {"Site - WO#": "site_po", "Consolidated INV#": "consolidated_number"},
    "portal_invoices": {"Invoice Number": "invoice_number"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the inputs of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def invoice_export(self) -> DataFrame:
        return self._read("invoice_export")

    @property
    def site_master(self) -> DataFrame:
        return self._read("site_master")

    @property
    def colocation(self) -> DataFrame:
        return self._read("colocation")

    @property
    def po_workbook_rows(self) -> DataFrame:
        return self._read("po_workbook_rows")

    @property
    def consolidated_numbers(self) -> DataFrame:
        return self._read("consolidated_numbers")

    @property
    def portal_invoices(self) -> DataFrame:
        return self._read("portal_invoices")

    @property
    def portal_statement(self) -> DataFrame:
        return self._read("portal_statement")


# Read in place of an empty cell without quotes, to tell it from quoted empty text.
_NO_VALUE = "\x00no value\x00"

# Timestamps in CSV files: ISO date and time with fraction and zone offset.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_files(spark: SparkSession, folder: str, schema: StructType, header_map: dict[str, str] | None = None,
                   glob: str = "*.csv") -> DataFrame:
    """The CSV files of ``folder`` as one table, columns found by header in every file.

    Adds ``source_file``, the file each row came from. Values may hold line
    breaks. Files with equal headers are read together, so the plan grows with
    the number of different headers only; each header is read from its file's first lines.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path")
    by_header: dict[tuple, list[str]] = {}
    for row in files.orderBy("path").collect():  # names of the delivered files
        first = spark.read.option("escape", '"').csv(row["path"]).head()
        if first is not None:
            by_header.setdefault(tuple(first), []).append(row["path"])
    if not by_header:
        raise FileNotFoundError(f"no {glob} file with a header in {folder}")
    parts = [read_csv_table(spark, paths, schema, header_map, multi_line=True, with_file=True)
             for paths in by_header.values()]
    return functools.reduce(DataFrame.unionByName, parts)


def read_csv_table(spark: SparkSession, path: str | list[str], schema: StructType,
                   header_map: dict[str, str] | None = None, multi_line: bool = False,
                   null_tokens: tuple[str, ...] = (), with_file: bool = False,
                   check_headers: bool = True) -> DataFrame:
    """Read a CSV export with a header into ``schema``, matching columns by name.

    Every column is read as text, renamed through ``header_map`` (header text
    to column name) and cast by name, so a reordered or widened file still
    loads and codes keep their leading zeros. An empty cell is null, and empty text if quoted. Cells equal to one of
    ``null_tokens`` become null. The files of one folder must share one header:
    a file whose columns stand in another order fails the job; :func:`read_csv_files` takes any. ``multi_line``
    allows quoted line breaks but stops Spark from splitting a file, so it is off by default. ``with_file`` adds
    ``source_file``, the name of each row's file. A column without a header is called ``_c`` and its 0-based place,
    and needs ``check_headers`` off.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False)
           .option("enforceSchema", not check_headers).option("nullValue", _NO_VALUE)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("timestampFormat", TIMESTAMP_TEXT).csv(path))
    renamed = raw.withColumnsRenamed(header_map or {})
    cols = [F.col("_metadata.file_name").alias("source_file")] if with_file else []
    for field in schema.fields:
        if field.name in renamed.columns:
            c = F.col(field.name)
            if null_tokens:
                c = F.when(~c.isin(*null_tokens), c)
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, quoting as the reader expects."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_TEXT).csv(path))
