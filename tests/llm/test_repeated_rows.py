"""Rows given twice, columns with clashing names and empty tables. Personal data and secrets are made up for the tests."""

import re

from billrun.llm import privacy, secret_scan

SCHEMA = "doc_id long, text string, _edits string, found string"
TEXT = "Write to ann@example.org or 10.0.0.7; password = hunter22 and token: abcdef99, ann@example.org again."
ROWS = [(1, TEXT, "a", "x"), (1, TEXT, "a", "x"), (2, None, "b", "x"), (3, "nothing here", "c", "x"), (4, TEXT, "d", "x")]


def test_a_repeated_row_is_masked_like_a_single_one(spark):
    masked = privacy.sanitise(spark.createDataFrame(ROWS, SCHEMA))
    assert masked.columns == ["doc_id", "text", "_edits", "found"]
    clean = TEXT.replace("ann@example.org", "<email>").replace("10.0.0.7", "<ip>")
    assert sorted(masked.collect(), key=str) == sorted(
        [(i, text and text.replace(TEXT, clean), e, f) for i, text, e, f in ROWS], key=str)


def test_a_repeated_row_has_the_spans_of_one(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = privacy.private_spans_by_document(docs).collect()
    emails = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer("ann@example.org", TEXT))
    assert len(found) == 5 and [r.n_email for r in found if r.doc_id in (1, 4)] == [2, 2, 2]
    assert all(set(emails.split(",")) < set(r.spans.split(",")) for r in found if r.doc_id in (1, 4))
    secrets = secret_scan.scan_secrets(docs).collect()
    assert len(secrets) == 5 and len({r.spans for r in secrets if r.doc_id in (1, 4)}) == 1
    assert {r.doc_id: r.n_assign for r in secrets} == {1: 2, 2: 0, 3: 0, 4: 2}


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert privacy.sanitise(none).isEmpty() and secret_scan.scan_secrets(none).isEmpty()
