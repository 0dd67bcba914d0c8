"""Quality rules: fixed measures of a text and a logistic regression on its hashed words and characters.

The regression learns from labelled documents which texts are poor and which
are toxic; a sigmoid fitted on labelled texts that it has not seen turns its
values into probabilities, which are held against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.llm.grams import character_grams, sample_by_class, word_grams
from billrun.llm.words import Words, slices, split_words, text_bytes

#: A text fails with fewer words, or when more than this percentage of its words stand in repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Probability from which a text is poor.
POOR_THRESHOLD = 0.5
#: Probability from which a text is toxic. A toxic text that stays costs more than a clean one that goes: of labelled
#: texts kept from training, this rejects 92 % of the toxic ones and 4 % of the clean ones (0.5: 77 % and 0.6 %).
TOXIC_THRESHOLD = 0.15
#: Labelled texts that the model is fitted on, for each combination of labels.
TRAINING_TEXTS = 600
BITS = 13
_SIZES = (3, 4)
_RIDGE = 0.02
#: Bytes of packed presence bits that training expands at once.
_BLOCK = 256

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that stand in a window of words found twice or more there."""
    windows, texts = words.shingles(WINDOW), len(words.first) - 1
    if not len(windows):
        return np.zeros(texts, dtype=np.int64)
    text = np.repeat(np.arange(texts), np.diff(words.first))
    whole = text[WINDOW - 1:] == text[:len(windows)]
    order = np.lexsort((windows, text[:len(windows)]))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    same &= whole[order][1:] & whole[order][:-1]
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    covered[:len(windows)] += again
    covered[WINDOW:WINDOW + len(windows)] -= again
    return _per_text(np.cumsum(covered)[:-1] > 0, words.first)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measures(column: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The fixed measures of each text."""
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    in_word = np.cumsum(edges)[:-1] > 0
    n_words, repeated = np.diff(words.first), _repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": _per_text(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.int64),
        "n_repeat_words": repeated,
        "base_failed": (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words),
    }


def _features(column: pa.Array) -> np.ndarray:
    """Presence of hashed character runs, as written, and of hashed words, in lower case."""
    return np.concatenate((character_grams(column, _SIZES, BITS), word_grams(split_words(column, True), BITS)), axis=1)


def _scaled(present: np.ndarray) -> np.ndarray:
    out, half = present.astype(np.float32), present.shape[1] // 2
    for part in (out[:, :half], out[:, half:]):
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1))
    return out


def _scaled_blocks(packed: np.ndarray) -> Iterator[np.ndarray]:
    """The columns of ``_scaled`` rows given as packed bits, some at a time, so that never all are in memory."""
    half = packed.shape[1] // 2
    for part in (packed[:, :half], packed[:, half:]):
        length = np.sqrt(np.maximum(np.bitwise_count(part).sum(axis=1, keepdims=True), 1)).astype(np.float32)
        for at in range(0, half, _BLOCK):
            yield np.unpackbits(part[:, at:at + _BLOCK], axis=1) / length


@dataclass
class Regression:
    """Weights per feature and the sigmoid that calibrates their sum."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (rows @ self.weights) + self.shift, -50, 50)))


def _newton(rows: np.ndarray, wanted: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Coefficients of a weighted logistic regression with a ridge penalty."""
    found = np.zeros(rows.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -50, 50)))
        slope = rows.T @ (weight * (p - wanted)) + ridge * found
        bend = rows.T @ (rows * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]) + ridge * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found -= step
        if np.abs(step).max() < 1e-6:
            break
    return found


def _fit(packed: np.ndarray, alike: np.ndarray, wanted: np.ndarray, share: np.ndarray) -> Regression:
    """Fit on three quarters of the rows, calibrate on the rest.

    ``packed`` holds the presence bits of each row, ``alike`` the products of all pairs of rows,
    ``share`` how many documents a row stands for.
    """
    if len(set(wanted)) < 2:
        # One class teaches no difference: everything is what all rows are.
        return Regression(np.zeros(8 * packed.shape[1], np.float32), 1.0, 50.0 if len(wanted) and wanted[0] else -50.0)
    test = np.arange(len(packed)) % 4 == 3
    weight = np.where(wanted, 0.5 / max(wanted[~test].sum(), 1), 0.5 / max((~wanted[~test]).sum(), 1))
    # The solution is a sum of rows, so their products are all that the fit needs.
    values, vectors = np.linalg.eigh(alike[np.ix_(~test, ~test)])
    keep = values > 1e-6 * values.max()
    basis = vectors[:, keep] / np.sqrt(values[keep])
    inner = np.column_stack((alike[np.ix_(~test, ~test)] @ basis, np.ones((~test).sum())))
    by_row = np.zeros(len(packed))
    by_row[~test] = basis @ _newton(inner, wanted[~test], weight[~test], _RIDGE / len(packed))[:-1]
    weights = np.concatenate([by_row.astype(np.float32) @ block for block in _scaled_blocks(packed)])
    sums = alike @ by_row
    if len(set(wanted[test])) == 2:
        sums, labels, shares = sums[test], wanted[test], share[test]
    else:
        labels, shares = wanted, share
    slope, shift = _newton(np.column_stack((sums, np.ones(len(sums)))), labels, shares / shares.sum(), 1e-6)
    return Regression(weights, float(slope), float(shift))


def _fit_both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The regressions for poor and for toxic texts, in this order, from all encoded rows; none without rows."""
    batches = list(batches)
    rows = pa.Table.from_batches(batches).to_pandas() if batches else None
    if rows is None or rows.empty:
        return
    rows = rows.sort_values("doc_id", ignore_index=True)
    rows = rows.iloc[np.argsort(rows.doc_id.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    packed = np.frombuffer(b"".join(rows.bits), dtype=np.uint8).reshape(len(rows), -1)
    share = (rows.class_rows / rows.groupby(["quality", "toxic"]).bits.transform("size")).to_numpy()
    alike = np.zeros((len(rows), len(rows)))
    for block in _scaled_blocks(packed):
        alike += block @ block.T
    models = [_fit(packed, alike, wanted.to_numpy(), share) for wanted in (rows.quality == 0, rows.toxic == 1)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([m.weights.astype(np.float32).tobytes() for m in models], pa.binary()),
         pa.array([m.slope for m in models]), pa.array([m.shift for m in models])], names=["weights", "slope", "shift"])


def train(documents: DataFrame, labels: DataFrame) -> tuple[Regression, Regression]:
    """Regressions for poor and for toxic texts, from ``labels`` (``doc_id, quality, toxic``).

    Fitted on at most about ``TRAINING_TEXTS`` documents for each combination of labels.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.packbits(_features(batch.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([b.tobytes() for b in bits], pa.binary())],
                                             names=["doc_id", "quality", "toxic", "class_rows", "bits"])

    combined = F.when(F.col("quality").isNotNull(), F.concat_ws("/", F.col("quality"), F.coalesce("toxic", F.lit(0))))
    sample = sample_by_class(labels.select("doc_id", "quality", "toxic"), combined, TRAINING_TEXTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    encoded = (texts.select("doc_id", F.col("quality").cast("long"),
                            F.coalesce("toxic", F.lit(0)).cast("long").alias("toxic"), "class_rows", "text")
               .mapInArrow(encode, "doc_id long, quality long, toxic long, class_rows long, bits binary"))
    # One task fits both on the bounded sample, which takes more memory than the driver should need.
    found = encoded.repartition(1).mapInArrow(_fit_both, "weights binary, slope double, shift double").collect()
    if not found:
        blank = Regression(np.zeros(2 << BITS, np.float32), 1.0, -50.0)
        return blank, blank
    poor, toxic = (Regression(np.frombuffer(row.weights, np.float32), row.slope, row.shift) for row in found)
    return poor, toxic


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every whole text.

    Returns ``doc_id``, the measures, ``base_failed``, ``kept``, and the
    probabilities ``poor`` and ``toxic``. A document is kept if it passes the
    fixed rules and both probabilities stay below their thresholds. Null and empty texts have no
    words and fail. Without labels only the fixed rules decide.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = batch.column("text")
            found = measures(column, split_words(column, alphanumeric=False, fold=False))
            rows = _scaled(_features(column))
            poor, toxic = (model.probability(rows).astype(np.float64) for model in shared.value)
            found["kept"] = ~found["base_failed"] & (poor < POOR_THRESHOLD) & (toxic < TOXIC_THRESHOLD)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()),
                                              *(pa.array(v) for v in found.values()), pa.array(poor), pa.array(toxic)],
                                             names=["doc_id", *found, "poor", "toxic"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, poor double, toxic double")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass the quality rules, with their columns."""
    return documents.join(judge(documents, labels).where("not kept").select("doc_id"), "doc_id", "left_anti")
