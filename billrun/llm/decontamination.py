"""Benchmark decontamination: find test passages inside training texts.

The normalised n-grams of all benchmark items form a hash set that every task
receives; each task slides a window over the words of its documents, looks the
window's hash up, verifies a hit word by word, and marks the words it covers.
A document counts as contaminated when at least a given share of its words lie
in such windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.llm.words import Words, slices, split_words

WINDOW = 13
#: A hit word in this many words makes a document contaminated.
MIN_SHARE = 20
#: Characters of benchmark text that one broadcast hash set is built from; larger benchmarks are scanned in blocks.
BLOCK_CHARACTERS = 16_000_000

_SCHEMA = "doc_id long, content string, n_words long, hits binary, items array<string>"
_BITS = 22


class WindowSet:
    """Hash set of the windows of benchmark items, with the items' words to verify a hit.

    Windows are kept as arrays: hash, place and item, sorted by hash.
    """

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int = WINDOW):
        self.item_ids = item_ids
        self.words = split_words(pa.array(texts, pa.string()), alphanumeric=True)
        self.by_length: dict[int, tuple[np.ndarray, ...]] = {}
        first = self.words.first
        lengths = np.minimum(np.diff(first), window)
        for k in map(int, np.unique(lengths[lengths > 0])):
            items = np.flatnonzero(lengths == k)
            n = first[items + 1] - first[items] - k + 1
            at = np.arange(n.sum()) + np.repeat(first[items] - np.cumsum(n) + n, n)
            hashes, item = self.words.shingles(k)[at], np.repeat(items, n)
            order = np.lexsort((item, hashes))
            hashes, at, item = hashes[order], at[order], item[order]
            # Rows that repeat the words of the row before; within an item they are left out.
            same = np.zeros(len(at), dtype=bool)
            for row in np.flatnonzero(hashes[1:] == hashes[:-1]) + 1:
                same[row] = self._phrase(at[row], k) == self._phrase(at[row - 1], k)
            kept = np.ones(len(at), dtype=bool)
            kept[1:] = ~same[1:] | (item[1:] != item[:-1])
            bitmap = np.zeros(1 << _BITS, dtype=bool)
            bitmap[hashes >> np.uint64(64 - _BITS)] = True
            self.by_length[k] = (bitmap, hashes[kept], at[kept].astype(np.int32), item[kept].astype(np.int32), same[kept])
        self.words.hashes = self.words.hashes[:0]

    def _phrase(self, at: int, k: int) -> bytes:
        return self.words.phrase(at, at + k)

    def scan(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, first word, words, item) of every verified window, in text order per length."""
        for k, (bitmap, hashes, places, items, same) in self.by_length.items():
            grams = words.shingles(k)
            at = np.flatnonzero(bitmap[grams >> np.uint64(64 - _BITS)])
            lo = np.searchsorted(hashes, grams[at], side="left")
            hi = np.searchsorted(hashes, grams[at], side="right")
            text = np.searchsorted(words.first, at, side="right") - 1
            real = (hi > lo) & (at + k <= words.first[text + 1])
            for p, t, a, b in zip(at[real], text[real], lo[real], hi[real]):
                phrase, equal = words.phrase(p, p + k), False
                for row in range(a, b):
                    if row == a or not same[row]:
                        equal = self._phrase(places[row], k) == phrase
                    if equal:
                        yield int(t), int(p), k, int(items[row])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    """The benchmark's items, at most ``BLOCK_CHARACTERS`` of text at a time (a longer item comes alone)."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if row[1] is None:
            continue
        if ids and size + len(row[1]) > BLOCK_CHARACTERS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield ids, texts


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document covered by benchmark windows, and the items they come from.

    Returns ``doc_id, n_words, hits, items``: ``hits`` is a bit per word (packed,
    first word in the highest bit; null when no word is hit) and ``items`` the
    distinct item ids. A null or empty text has no words; items without words
    match nothing; a repeated document row gives a row each.
    """
    spark = documents.sparkSession
    source = documents.select("doc_id", "text", F.sha2("text", 256).alias("content"))
    parts = []
    for ids, texts in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(WindowSet(ids, texts, window))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words = split_words(batch.column("text"), alphanumeric=True)
                hit = np.zeros(len(words.hashes), dtype=bool)
                items: dict[int, set[int]] = {}
                for text, at, k, item in shared.value.scan(words):
                    hit[at:at + k] = True
                    items.setdefault(text, set()).add(item)
                names = shared.value.item_ids
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(pa.int64()), batch.column("content"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array([np.packbits(hit[words.first[t]:words.first[t + 1]]).tobytes() if t in items else None
                              for t in range(batch.num_rows)], pa.binary()),
                    pa.array([sorted(names[i] for i in items.get(t, ())) for t in range(batch.num_rows)],
                             pa.list_(pa.string())),
                ], names=["doc_id", "content", "n_words", "hits", "items"])

        parts.append(source.mapInArrow(scan, _SCHEMA))
    return (parts[0] if len(parts) == 1 else _merge(parts)).drop("content")


def _merge(parts: list[DataFrame]) -> DataFrame:
    """One row per document row from the scans of several benchmark blocks.

    Equal rows have equal scans, so they are merged once and then repeated.
    """
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    def union_bits(masks: list[bytes]) -> bytes | None:
        out = None
        for mask in masks:
            bits = np.frombuffer(mask, dtype=np.uint8)
            out = bits if out is None else out | bits
        return None if out is None else out.tobytes()

    merged = rows.groupBy("doc_id", "content").agg(
        F.max("n_words").alias("n_words"), F.collect_set("hits").alias("masks"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.count("*") / len(parts)).cast("int").alias("copies"))
    return (merged.withColumn("hits", F.udf(union_bits, "binary")("masks"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "content", "n_words", "hits", "items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The verdict per document: hit words, items, and whether the document is contaminated.

    Columns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; a
    document is contaminated when it has hit words and they are at least one
    word in ``MIN_SHARE``.
    """
    found = find_benchmark_words(documents, benchmark, window)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [int.from_bytes(h, "big").bit_count() if h else 0 for h in batch.column("hits").to_pylist()]
            items = batch.column("items").to_pylist()
            total = batch.column("n_words").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()),
                pa.array([len(set(i)) for i in items], pa.int64()),
                pa.array([hashlib.sha256(",".join(sorted(set(i))).encode()).hexdigest() for i in items], pa.string()),
                pa.array([h > 0 and MIN_SHARE * h >= n for h, n in zip(hits, total)], pa.bool_()),
            ], names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return found.mapInArrow(digest, "doc_id long, n_words long, n_hit long, n_items long, "
                                    "items_sha256 string, contaminated boolean")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents, with their columns, that are not contaminated; rows with a null id are kept out of the scan's join and stay."""
    bad = contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(bad, "doc_id", "left_anti")
