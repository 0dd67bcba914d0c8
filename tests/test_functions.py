"""Column expressions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from billrun.functions import (
    contains_any,
    contains_any_token,
    extract_available,
    in_trailing_window,
    leading_site,
    matches_keyword,
    parse_money,
    parse_timestamp,
    site_key,
    site_po_label,
    spans_prior_month,
    try_parse_timestamp,
    within_budget,
)
from billrun.plans.submission import tax_percent

TEXT = StructType([StructField("v", StringType())])


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], TEXT)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_money_accounting_text(spark):
    values = ["($1,234.50)", "-$5", " $10.00 ", "1,234.50", "\t$7 ", None, "0", "(0.00)"]
    assert one_col(spark, values, parse_money("v")) == [
        Decimal("-1234.50"), Decimal("-5.00"), Decimal("10.00"), Decimal("1234.50"),
        Decimal("7.00"), None, Decimal("0.00"), Decimal("0.00")]


def test_parse_money_rounds_to_cents(spark):
    assert one_col(spark, ["1.005", "2.004"], parse_money("v")) == [Decimal("1.01"),
                                                                    Decimal("2.00")]


def test_parse_money_fails_on_bad_text(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["$12.00", "twelve"], parse_money("v"))


def test_bad_text_fails_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert one_col(spark, ["($1.50)", None], parse_money("v")) == [Decimal("-1.50"), None]
        for text, expr in (("twelve", parse_money("v")), ("2/30/2026", parse_timestamp("v"))):
            with pytest.raises(PySparkException):
                one_col(spark, [text], expr)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_timestamp_formats(spark):
    values = ["7/1/2026", "07/31/2026 23:59", "2026-07-15", None]
    assert one_col(spark, values, parse_timestamp("v")) == [
        dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 31, 23, 59), dt.datetime(2026, 7, 15),
        None]


def test_parse_timestamp_fails_and_try_parse_gives_null(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["2026/07/01"], parse_timestamp("v"))
    with pytest.raises(PySparkException):
        one_col(spark, [" 8/9/2026 "], parse_timestamp("v"))
    assert one_col(spark, ["2/30/2026"], try_parse_timestamp("v")) == [None]
    assert one_col(spark, ["2026/07/01", "7/2/2026"], try_parse_timestamp("v")) == [
        None, dt.datetime(2026, 7, 2)]


def test_extract_available(spark):
    values = ["Available: $1,234.50", "Available: $12345.67", "Available: -$5.00",
              "Available: $7", "Available: $0.00", "no amount", None, "x Available: $2,000 y"]
    assert one_col(spark, values, extract_available("v")) == [
        Decimal("1234.50"), Decimal("123.00"), None, Decimal("7.00"), Decimal("0.00"), None,
        None, Decimal("2000.00")]


def test_leading_site(spark):
    values = ["ABC1 - Janitorial Services", "ABC1\t-\tJanitorial", "ABC1  North-wing cleaning",
              "All Sites - Supplies", "-x", "ABC1", None]
    assert one_col(spark, values, leading_site("v")) == [
        "ABC1", "ABC1", "ABC1", "All", "", "ABC1", None]


def test_site_key_and_label(spark):
    assert one_col(spark, ["ABC1X", "ab", None], site_key("v")) == ["ABC1", "ab", None]
    df = spark.createDataFrame([("A1", "9"), (None, "9"), ("A1", None)], "s string, p string")
    assert [r[0] for r in df.select(site_po_label("s", "p")).collect()] == ["A1 - 9", None, None]


def test_parent_match_substring_and_token(spark):
    values = ["P41027 Northwind", "P410275 Cascade Retail", "P52210-Legacy Harbor", "p41027 x",
              None, "XP41027"]
    assert one_col(spark, values, contains_any("v", ["P41027", "P52210"])) == [
        True, True, True, False, False, True]
    assert one_col(spark, values, contains_any_token("v", ["P41027", "P52210"])) == [
        True, False, True, False, False, False]


def test_keyword_ignores_case_and_null(spark):
    assert one_col(spark, ["PARKING LOT sweep", "Parking", None],
                   matches_keyword("v", "parking lot")) == [True, False, False]


def test_within_budget_null_is_false(spark):
    df = spark.createDataFrame([(Decimal("5.00"), Decimal("5.00")), (None, Decimal("1.00")),
                                (Decimal("6.00"), Decimal("5.00")), (Decimal("1.00"), None)],
                               "t decimal(18,2), a decimal(18,2)")
    assert [r[0] for r in df.select(within_budget("t", "a")).collect()] == [
        True, False, False, False]


def test_trailing_window_and_prior_month(spark):
    as_of = dt.date(2026, 8, 10)
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 13), dt.datetime(2026, 7, 1, 8, 0), dt.datetime(2026, 7, 31)),
         (dt.datetime(2026, 7, 12, 23, 59), dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 30)),
         (dt.datetime(2026, 8, 10), dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 31)),
         (dt.datetime(2026, 8, 10, 0, 1), None, dt.datetime(2026, 7, 31))],
        "d timestamp_ntz, s timestamp_ntz, e timestamp_ntz")
    got = df.select(in_trailing_window("d", as_of), spans_prior_month("s", "e", as_of)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (True, False),
                                       (False, None)]


def test_tax_percent_half_even_and_zero_subtotal(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("0.01"), Decimal("8.00")),
                                (Decimal("5.00"), Decimal("0.00")), (None, Decimal("3.00"))],
                               "t decimal(18,2), s decimal(18,2)")
    got = [r[0] for r in df.select(tax_percent(F.col("t"), F.col("s"))).collect()]
    assert got == [Decimal("12.50"), Decimal("0.12"), None, None]


def test_csv_round_trip_by_name(spark, data_dir, scratch):
    import tempfile

    from billrun.sources import Tables, read_csv_table, write_csv_table
    from billrun.sources.tables import INVOICE_EXPORT

    export = Tables(spark, f"{data_dir}/odd").invoice_export
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    # Columns reversed in the file: the reader matches them by name.
    write_csv_table(export.select(*reversed(export.columns)), f"{folder}/export")
    back = read_csv_table(spark, f"{folder}/export", INVOICE_EXPORT, multi_line=True)
    assert back.columns == export.columns
    assert back.exceptAll(export).count() == 0 and export.exceptAll(back).count() == 0


def test_csv_files_with_columns_in_another_order_fail(spark, scratch):
    import tempfile

    from billrun.sources import read_csv_table, write_csv_table

    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    sites = spark.createDataFrame([("AAA1", "BBB1")], "site string, colocated string").coalesce(1)
    write_csv_table(sites, f"{folder}/in/a")
    write_csv_table(sites.select("colocated", "site"), f"{folder}/in/b")
    with pytest.raises((PySparkException, Py4JJavaError), match="header does not conform"):
        read_csv_table(spark, f"{folder}/in/*", sites.schema).collect()
