"""Secret scans over all versions of many files, each distinct content once.

A blob is a content, addressed by its SHA-256. The ledger holds what a version
of the rules found in a blob, with an empty list where it found nothing. A scan
reads only contents that the ledger lacks for the current rules, and joins the
ledger back to every path that holds them. Everything runs in built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.llm.spans import find_spans, span_list
from billrun.session import stash

#: Change the version with the rules: contents are then scanned again.
RULES_VERSION = "1"
KINDS = ["assign", "access", "hex"]
_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
_MIN_VALUE = 6


def content_address(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_blobs(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for the contents of ``doc_id, text`` that ``ledger`` lacks under the current rules.

    Returns ``blob, rules, findings``, the findings as an array of ``kind, start,
    end``. One document of each new content is read.
    """
    blobs = stash(documents.select("doc_id", content_address(F.col("text")).alias("blob")), "blobs")
    first = blobs.groupBy("blob").agg(F.min("doc_id").alias("first"))
    if ledger is not None:
        first = first.join(ledger.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    # The few documents to leave out are a smaller table than those to read.
    known = stash(blobs.join(first, (blobs.blob == first.blob) & (blobs.doc_id == first["first"]), "left_anti")
                  .select("doc_id"), "known-documents")
    texts = documents.select("doc_id", "text").where("text is not null").join(known, "doc_id", "left_anti")
    value = F.when(F.col("kind") != "assign", True).otherwise(
        F.length(F.regexp_extract("found", _VALUE, 1)) >= _MIN_VALUE)
    found = (find_spans(texts, "doc_id", _RULES).where(value)
             .groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("findings")))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (first.join(found, F.col("first") == F.col("doc_id"), "left")
            .select("blob", F.lit(RULES_VERSION).alias("rules"), F.coalesce("findings", empty).alias("findings")))


def findings_by_document(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the ledger holds for each document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    Documents whose content the ledger lacks, or holds without findings, have none.
    """
    count = [F.count(F.when(F.col("kind") == kind, True)).alias(f"n_{kind}") for kind in KINDS]
    # Scans that ran at the same time may both have filed a blob.
    listed = (ledger.where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0)).dropDuplicates(["blob"])
              .select("blob", F.explode("findings").alias("f")).select("blob", "f.*")
              .groupBy("blob").agg(*count, span_list(KINDS).alias("spans")))
    spans = F.coalesce("spans", F.lit(""))
    return (documents.select("doc_id", content_address(F.col("text")).alias("blob")).join(listed, "blob", "left")
            .select("doc_id", *(F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in KINDS),
                    F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")))


def scan_secrets(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Secrets in every whole text, reading each new content once; see :func:`findings_by_document`.

    A null text is empty and has none; a repeated row gets the result of one. Positions are code points, end exclusive.
    """
    new = stash(scan_new_blobs(documents, ledger), "ledger")
    return findings_by_document(documents, new if ledger is None else ledger.unionByName(new))


def scan_into_ledger(documents: DataFrame, folder: str) -> DataFrame:
    """Like :func:`scan_secrets`, with a ledger kept in ``folder`` from one scan to the next.

    Only contents that no earlier scan filed under the current rules are read. The
    folder is made by the first scan and lies where driver and executors share
    it. New rows are filed by one job, so a scan that fails files none.
    """
    spark = documents.sparkSession
    schema = "blob string, rules string, findings array<struct<kind:string,start:bigint,end:bigint>>"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    known = spark.read.schema(schema).parquet(folder)
    scan_new_blobs(documents, known).write.mode("append").parquet(folder)
    return findings_by_document(documents, spark.read.schema(schema).parquet(folder))
