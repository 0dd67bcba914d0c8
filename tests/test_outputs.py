"""How the tables of a month are stored."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from billrun.sources.outputs import read_month, write_month


def _bytes(folder: str) -> int:
    return sum(file.stat().st_size for file in pathlib.Path(folder).rglob("*.parquet"))


def test_rows_in_no_order_are_stored_in_little_space(spark, scratch):
    month = dt.date(2026, 8, 10)
    # Made up for the test: invoices in no order, as a join leaves them.
    rows = spark.range(0, 40_000, 1, 2).select(
        F.concat(F.lit("INV-2026-"), F.hash("id").cast("string")).alias("document_number"),
        F.concat(F.lit("Monthly service at site "), F.pmod(F.hash("id"), F.lit(9_000)).cast("string")).alias("description"))
    write_month(rows, f"{scratch}/stored", "invoices", month)
    rows.write.parquet(f"{scratch}/plain", compression="snappy")
    assert _bytes(f"{scratch}/stored/invoices") < 0.85 * _bytes(f"{scratch}/plain")
    assert read_month(spark, f"{scratch}/stored", "invoices", month).exceptAll(rows).isEmpty()
