"""Language identification with string kernels.

Two texts are as similar as the share of short byte strings that they have in
common (a blended-spectrum presence kernel). A few landmark texts of each
language span the kernel's space (the Nystroem method), and one ridge regression
per language against the rest is solved there. The kernel is linear in a text's
presence vector, so landmarks and regression fold into one weight per string
and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.llm.grams import character_grams, sample_by_class, unit_rows
from billrun.llm.words import slices

UNKNOWN = "und"
SIZES = (1, 2, 3, 4)
BITS = 13
#: Labelled texts that the model is fitted on, and landmarks among them, for each language.
TRAINING_TEXTS = 300
LANDMARKS = 40
_RIDGE = 1e-2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _presence(column: pa.Array) -> np.ndarray:
    return character_grams(column, SIZES, BITS)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their weights per hashed string, from ``doc_id, text, lang``.

    Fitted on at most about ``TRAINING_TEXTS`` texts of each language. Rows
    without text or language teach nothing.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.packbits(_presence(batch.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array([b.tobytes() for b in bits])],
                                             names=["class", "bits"])

    sample = sample_by_class(labelled.where("text is not null"), F.col("lang"), TRAINING_TEXTS)
    rows = sample.select("class", "text").mapInArrow(encode, "class string, bits binary").toArrow()
    names = np.array(rows.column("class").to_pylist(), dtype=object)
    languages = sorted(set(names))
    if not languages:
        return [], np.zeros((1 << BITS, 0), dtype=np.float32)
    packed = np.frombuffer(b"".join(rows.column("bits").to_pylist()), dtype=np.uint8).reshape(len(names), -1)
    order = np.lexsort((*packed.T[:8], names.astype(str)))
    names, texts = names[order], unit_rows(np.unpackbits(packed[order], axis=1))
    marks = texts[np.concatenate([np.flatnonzero(names == lang)[:LANDMARKS] for lang in languages])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    project = marks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    known = texts @ project
    wanted = (names[:, None] == np.array(languages, dtype=object)[None, :]).astype(np.float64)
    # Languages with few texts count as much as others.
    weight = (1 / wanted.sum(axis=0)) @ wanted.T
    solved = np.linalg.solve(known.T @ (known * weight[:, None]) + _RIDGE * np.eye(known.shape[1]) / len(names),
                             known.T @ (wanted * weight[:, None]))
    return languages, (project @ solved).astype(np.float32)


def _has_letter(column: pa.Array) -> np.ndarray:
    found = pa.compute.match_substring_regex(column, r"\p{L}")
    return pa.compute.fill_null(found, False).to_numpy(zero_copy_only=False)


def predict(documents: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score``: the best language of each whole text and its regression value, cut to 0 to 1.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast((languages, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        for batch in slices(batches):
            known = _has_letter(batch.column("text")) & bool(names)
            values = unit_rows(_presence(batch.column("text"))) @ matrix if names else np.zeros((batch.num_rows, 1))
            best = values.argmax(axis=1)
            top = np.where(known, np.clip(values.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()), pa.array(top)],
                names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language from its text, learning from three quarters of the labelled ones.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    languages, weights = train(documents.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    return predict(documents, languages, weights).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                         "lang_pred", "score")
