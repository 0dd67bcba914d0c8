"""Packing of documents into training sequences of a fixed length.

Tokenised documents are cut into full sequences and one remainder each. The
remainders are packed by minimum bin slack: each window takes the longest
remainder left and fills the rest of the sequence as closely as possible with
a subset-sum over the multiset of remaining lengths, held as bits of one
integer and walked back to the count of each length. Windows are filled per
partition, so packing needs one shuffle of piece lengths and no text moves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from billrun.llm.word_bpe import WordBpe
from billrun.llm.words import slices

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Pieces that are packed together; bounds a task's memory, not the input.
BLOCK_PIECES = 100_000
#: Text encoded at once: the more, the more often its words repeat.
SLICE_BYTES = 8_000_000

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_encoders: dict[str, WordBpe] = {}


def encoder(tokenizer_file: str) -> WordBpe:
    """The encoder of this Python process for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordBpe(tokenizer_file)
    return _encoders[tokenizer_file]


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, its end token included."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer_file)
        for batch in slices(batches, limit=SLICE_BYTES):
            rows = []
            ids, offsets = model.encode(batch.column("text"))
            for doc, lo, hi in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                text, total = ids[lo:hi].tobytes() + end, int(hi - lo) + 1
                rows += [(doc, at, min(capacity, total - at), zlib.crc32(text[4 * at:4 * (at + capacity)]), total)
                         for at in range(0, total, capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECE)


def fill_windows(lengths: np.ndarray, capacity: int = CAPACITY) -> Iterator[list[int]]:
    """Deal piece lengths to windows; yields the positions in ``lengths`` of each window's pieces.

    Equal lengths are taken in the order given. Every position comes out once.
    """
    order = np.argsort(lengths, kind="stable")[::-1]
    waiting: dict[int, list[int]] = {}
    for position in order:
        waiting.setdefault(int(lengths[position]), []).append(int(position))
    while waiting:
        longest = next(iter(waiting))
        free = capacity - longest
        taken = [longest]
        # reach[i]: sums that the first i offers can make, as bits. An offer is a number of pieces
        # of one length, in powers of two, so that few offers stand for any count.
        reach, offers = [1], []
        goal = 1 << free
        for length, pieces in waiting.items():
            left = min(len(pieces) - (length == longest), free // length)
            many = 1
            while left > 0 and not reach[-1] & goal:
                many = min(many, left)
                offers.append((length, many))
                reach.append((reach[-1] | reach[-1] << length * many) & (2 * goal - 1))
                left -= many
                many *= 2
            if reach[-1] & goal:
                break
        total = reach[-1].bit_length() - 1
        for i in range(len(offers), 0, -1):
            if not reach[i - 1] >> total & 1:
                length, many = offers[i - 1]
                taken += [length] * many
                total -= length * many
        window = []
        for length in taken:
            window.append(waiting[length].pop())
            if not waiting[length]:
                del waiting[length]
        yield window


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and its offset there.

    Adds ``sequence_id`` (unique over the result) and ``offset``; the pieces of
    a sequence lie without gaps from 0 and fill at most ``capacity`` tokens.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        used = 0

        def packed(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal used
            table = pa.Table.from_batches(block).combine_chunks()
            lengths = table.column("length").to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for window in fill_windows(lengths, capacity):
                sequence[window] = base + used
                offset[window] = np.concatenate(([0], np.cumsum(lengths[window])[:-1]))
                used += 1
            return table.append_column("sequence_id", pa.array(sequence)).append_column(
                "offset", pa.array(offset)).to_batches()[0]

        block, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                block.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK_PIECES:
                yield packed(block)
                block, rows = [], 0
        if block:
            yield packed(block)

    placed = pieces.repartition("doc_id", "start").sortWithinPartitions("doc_id", "start")
    return placed.mapInArrow(assign, _PIECE + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. A null or empty text is a document of one end token;
    repeated rows are packed once each; no document gives no row.
    """
    return pack(cut_documents(documents, tokenizer_file, capacity), capacity)
