"""Importance resampling: draw the documents that look most like a target collection.

Single words and pairs of neighbouring words are hashed to buckets. A bucket's
gain tells how much more frequent it is in the target than in the documents;
a document's weight is the mean gain of its features. Noise of a fixed seed is
added, so that taking the highest scores draws without replacement in
proportion to the weights.

The scores are ranked by a distributed radix sort. Each pass deals the rows by
one digit of their key: rows are counted per block and digit, offsets summed
over these counts tell where each digit of each block begins, and a row's new
place is its offset plus its rank in the block. No pass needs a global sort,
and no task holds more than a block of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billrun.llm.checksums import extend_crc32
from billrun.llm.words import Words, slices, split_words
from billrun.session import stash

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Bits of the sort key that one pass deals by, and of a row's place within its block.
DIGIT_BITS = 12
BLOCK_BITS = 20
_SIGN = -(1 << 63)


def _buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, and of all pairs of neighbours (those across two texts are meaningless)."""
    single = extend_crc32(np.zeros(len(words.starts), dtype=np.uint32), words.data, words.starts, words.ends)
    n = max(len(single) - 1, 0)
    blank = np.frombuffer(b" ", dtype=np.uint8)
    spaced = extend_crc32(single[:n], blank, np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64))
    pairs = extend_crc32(spaced, words.data, words.starts[1:], words.ends[1:])
    return (single % np.uint32(buckets)).astype(np.int64), (pairs % np.uint32(buckets)).astype(np.int64)


def _pair_ends(words: Words) -> np.ndarray:
    """For each text the place after its last pair of words, at least that of its first word."""
    return np.maximum(words.first[1:] - 1, words.first[:-1])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket; each task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            words = split_words(batch.column("text"), alphanumeric=True)
            single, pairs = _buckets(words, buckets)
            inside = np.ones(len(pairs) + 1, dtype=bool)
            inside[words.first[1:][words.first[1:] > 0] - 1] = False  # a text's last word begins no pair
            total += np.bincount(single, minlength=buckets) + np.bincount(pairs[inside[:-1]], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's share in the target and in the documents, smoothed by one."""
    size, s_all, t_all = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def weigh(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document: the floored mean gain of its features, 0 without any."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), alphanumeric=True)
            single, pairs = (np.concatenate(([0], np.cumsum(shared.value[b]))) for b in _buckets(words, len(gain)))
            lo, hi, last = words.first[:-1], words.first[1:], _pair_ends(words)
            features = hi - lo + last - lo
            top = len(pairs) - 1
            total = single[hi] - single[lo] + pairs[np.minimum(last, top)] - pairs[np.minimum(lo, top)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(hi - lo), pa.array(features),
                 pa.array(total // np.maximum(features, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Whole thousandths of Gumbel noise, fixed by ``seed`` and ``doc_id``."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Digits of the keys that differ between rows, the last key's lowest digit first.

    Keys count as unsigned numbers. Above the highest bit in which the smallest and
    largest value of a key differ all its values are equal, so no pass is spent there.
    """
    flipped = {key: F.col(key).bitwiseXOR(F.lit(_SIGN)) for key in keys}
    ends = rows.agg(*(f(key).alias(f"{f.__name__}_{key}") for key in keys for f in (F.min, F.max))).first()
    digits = []
    for key in reversed(keys):
        if ends[f"min_{key}"] is None:
            continue
        bits = ((ends[f"min_{key}"] ^ ends[f"max_{key}"]) & (1 << 64) - 1).bit_length()
        digits += [F.shiftrightunsigned(flipped[key], at).bitwiseAND((1 << DIGIT_BITS) - 1)
                   for at in range(0, bits, DIGIT_BITS)]
    return digits


def radix_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place``: each row's position, from 0, in ascending order of the integer columns ``keys``.

    Rows of equal keys get places of their own. Keys have no nulls.
    """
    rows = stash(rows.withColumn("place", F.monotonically_increasing_id()), "radix-start")
    # The first pass makes the places gapless, so there is at least one.
    for turn, digit in enumerate(_digits(rows, keys) or [F.lit(0).cast("long")]):
        dealt = rows.withColumns({"_block": F.shiftright("place", BLOCK_BITS), "_digit": digit})
        counts = stash(dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_rows")), "radix-counts")
        # One row for each value of a digit, at most 2 ** DIGIT_BITS.
        smaller = counts.groupBy("_digit").agg(F.sum("_rows").alias("_all")).select(
            "_digit", (F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all")).alias("_smaller"))
        blocks = Window.partitionBy("_digit").orderBy("_block")
        offsets = (counts.join(F.broadcast(smaller), "_digit")
                   .select("_digit", "_block", (F.col("_smaller") + F.sum("_rows").over(blocks) - F.col("_rows"))
                           .alias("_offset")))
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
        rows = stash(dealt.withColumn("_rank", within).join(offsets, ["_digit", "_block"])
                     .withColumn("place", F.col("_offset") + F.col("_rank")).select(rows.columns), f"radix-{turn}")
    return rows


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those most like ``target`` most likely.

    Returns ``doc_id, n_features, weight, score, rank`` for every document; ``rank``
    counts the drawn ones from 1 by falling score, then rising ``doc_id``, and is
    null for all others. Words are runs of ASCII letters in lower case, digits and
    non-ASCII characters. A null text has no words; its weight is 0. A repeated row
    counts and is drawn as a row of its own; a null ``doc_id`` comes last among
    equal scores. An empty target gives all buckets their smoothed share.
    """
    gain = gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = stash(weigh(documents, gain).withColumn("score", F.col("weight") + noise(seed)), "scores")
    fit = scored.where(F.col("n_words") >= min_words)
    drawn = fit.count() * percent // 100
    placed = radix_places(fit.withColumns({"_falling": F.bitwise_not("score"),
                                           "_id": F.coalesce("doc_id", F.lit((1 << 63) - 1))}), ["_falling", "_id"])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    out = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*out, rank).unionByName(
        scored.where(F.col("n_words") < min_words).select(*out, F.lit(None).cast("long").alias("rank")))
