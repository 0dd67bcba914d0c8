"""Presence of hashed character and word n-grams in whole texts, and bounded training samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.llm.words import Words, text_bytes

_K = np.uint64(0x9E3779B97F4A7C15)


def character_grams(column: pa.Array, sizes: Sequence[int], bits: int) -> np.ndarray:
    """A row per text and a column per hash of ``bits`` bits: whether a run of so many bytes occurs."""
    data, offsets = text_bytes(column)
    n = len(data)
    out = np.zeros((len(column), 1 << bits), dtype=bool)
    flat, text = out.reshape(-1), np.repeat(np.arange(len(column)), np.diff(offsets))
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = data
    runs = np.ndarray((n,), dtype="<u8", buffer=padded, strides=(1,))
    for size in sizes:
        if n < size:
            continue
        inside = text[size - 1:] == text[:n - size + 1]
        with np.errstate(over="ignore"):
            hashed = ((runs[:n - size + 1] & np.uint64((1 << 8 * size) - 1)) + np.uint64(size)) * _K
        at = (hashed >> np.uint64(64 - bits)).astype(np.int64)
        flat[((text[:n - size + 1] << bits) + at)[inside]] = True
    return out


def word_grams(words: Words, bits: int) -> np.ndarray:
    """A row per text and a column per hash: whether a word with that hash occurs."""
    texts = len(words.first) - 1
    out = np.zeros((texts, 1 << bits), dtype=bool)
    text = np.repeat(np.arange(texts), np.diff(words.first))
    out.reshape(-1)[(text << bits) + (words.hashes >> np.uint64(64 - bits)).astype(np.int64)] = True
    return out


def unit_rows(present: np.ndarray) -> np.ndarray:
    """Presence rows scaled to length 1; empty rows stay 0."""
    out = present.astype(np.float32)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def sample_by_class(rows: DataFrame, label: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all where there are fewer, chosen by a hash of ``doc_id``.

    The sample bounds what a model is fitted on, whatever the input's size. Adds
    ``class`` and ``class_rows``, the rows that the class has. Rows without a class are left out.
    """
    rows = rows.withColumn("class", label).where("class is not null")
    counts = rows.groupBy("class").agg(F.count("*").alias("class_rows"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(counts), "class").where(chance * F.col("class_rows") < per_class)
