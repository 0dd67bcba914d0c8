"""Delivered files: date cells, texts that sheets and CSV files strain, differing headers, broken workbooks.

All values are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from billrun.sources.tables import COLOCATION, read_csv_files, write_csv_table

TEXTS = ["\r\n two\nlines\r", " \t ", "", "_x000D_", "\x01\x1f￿", "a" * 40_000, "é😀" * 20_000, '"quoted", and \\', "007"]


def write(path, content):
    with open(path, "wb") as fh:
        fh.write(content)


def test_csv_files_with_different_headers(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    df = spark.createDataFrame([(t, None) for t in TEXTS] + [(None, t) for t in TEXTS], COLOCATION)
    write_csv_table(df.withColumnsRenamed({"site": "Site"}), f"{folder}/one")
    write_csv_table(df.select("colocated", "site"), f"{folder}/two")
    loaded = read_csv_files(spark, f"{folder}/*", COLOCATION, {"Site": "site"})
    assert loaded.select("source_file").distinct().count() > 1
    both, loaded = df.union(df), loaded.drop("source_file")
    assert loaded.exceptAll(both).isEmpty() and both.exceptAll(loaded).isEmpty()
