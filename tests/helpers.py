"""Comparison of Spark results with DuckDB results as multisets of normalised rows."""

import datetime as dt
import decimal

import duckdb

INPUT_TABLES = ("invoice_export", "site_master", "colocation", "po_workbook_rows",
                "consolidated_numbers", "portal_invoices", "portal_statement")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple("" if x is None else "~" + x for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql):
    res = con.sql(sql)
    cols = res.columns
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)
