"""Words spelled almost alike, found by composing automata.

The vocabulary is an acceptor: a minimised automaton that reads exactly its
words. Composing it with a transducer that makes one edit and with the acceptor
again gives an automaton whose paths are the pairs of words one edit apart.

The composition is split by where its paths begin. One edit leaves two thirds
of a word as they are, so words are grouped by two of their three parts, which
lead to one state of the acceptor, and each group is composed from there on over
the third part alone. Groups hold words that differ in a third of their letters
only, so they stay small however large the vocabulary is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.llm.checksums import extend_crc32
from billrun.llm.words import slices, text_bytes
from billrun.session import stash

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word's usual form occurs at least this many times as often.
FORM_FACTOR = 10
#: One run of letters in so many loses a letter, chosen by a checksum; 0 keeps all as they are.
THIN_EVERY = 31
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, and each letter run's first and last byte and text.

    Letters are ASCII letters, put in lower case, and U+00C0 to U+00FF, which
    are the byte C3 and one byte more.
    """
    data, offsets = text_bytes(column)
    n = len(data)
    letter = _LETTER[data] | (data == 0xC3)
    letter[1:] |= data[:-1] == 0xC3
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins, stops = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1] | edge[1:n]
    stops[:-1] &= ~letter[1:] | edge[1:n]
    starts = np.flatnonzero(begins)
    return _FOLD[data], starts, np.flatnonzero(stops) + 1, np.searchsorted(offsets, starts, side="right") - 1


def _words(batch: pa.RecordBatch, min_letters: int, thin_every: int) -> pa.Array:
    """The words of a batch that are long enough, repeats included."""
    data, starts, ends, text = _runs(batch.column("text"))
    twins = np.concatenate(([0], np.cumsum(data == 0xC3)))
    letters = ends - starts - (twins[ends] - twins[starts])
    long = letters >= min_letters
    starts, ends, text, letters = starts[long], ends[long], text[long], letters[long]
    changed = []
    if thin_every:
        ids = [b"" if i is None else b"%d" % i for i in batch.column("doc_id").to_pylist()]
        crc = np.array([zlib.crc32(i + b":") for i in ids], dtype=np.uint32)[text]
        crc = extend_crc32(crc, data, starts, ends)
        thinned = crc % np.uint32(thin_every) == 0
        for s, e, at in zip(starts[thinned], ends[thinned], (crc[thinned] % letters[thinned]).tolist()):
            run = data[s:e].tobytes().decode()
            if len(run) > min_letters:
                changed.append(run[:at] + run[at + 1:])
        starts, ends = starts[~thinned], ends[~thinned]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    kept = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    whole = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    return pa.concat_arrays([whole, pa.array(changed, pa.large_string())])


def vocabulary(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
               thin_every: int = THIN_EVERY) -> DataFrame:
    """``word, n``: the words of all documents and how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pc.value_counts(_words(batch, min_letters, thin_every))
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")],
                                             names=["word", "n"])

    return (documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def acceptor(words: Sequence[str]) -> tuple[list[dict[str, int]], list[bool], int]:
    """The smallest automaton that reads exactly ``words``, which are sorted and distinct.

    Returns each state's moves by letter, whether it is final, and the first state.
    """
    moves: list[dict[str, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]  # states of the latest word, still open

    def close(depth: int, word: str) -> None:
        """Settle the states behind ``depth``; those that read the same endings become one."""
        while len(path) > depth + 1:
            to, ends = path.pop()
            key = (ends[0], *to.items())
            if key not in known:
                known[key] = len(moves)
                moves.append(to)
                final.append(ends[0])
            path[-1][0][word[len(path) - 1]] = known[key]

    last = ""
    for word in words:
        shared = 0
        while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
            shared += 1
        close(shared, last)
        path.extend(({}, [False]) for _ in range(len(word) - shared))
        path[-1][1][0] = True
        last = word
    close(0, last)
    moves.append(path[0][0])
    final.append(path[0][1][0])
    return moves, final, len(moves) - 1


def one_edit_pairs(words: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Each pair of sorted distinct ``words`` that differ by one inserted, deleted or replaced letter, once.

    Walks the acceptor composed with a one-edit transducer and itself. Until the
    edit both sides are in one state. A pair comes as (smaller letter's word,
    other) for a replaced letter and as (longer, shorter) for a deleted one.
    """
    moves, final, first = acceptor(words)

    def spell(letters: tuple | None) -> str:
        out = []
        while letters:
            letters, letter = letters
            out.append(letter)
        return "".join(reversed(out))

    # States of both sides, whether the edit was made, the letters read so far, and for a deleted letter itself.
    open_: list[tuple] = [(first, first, False, None, None, "")]
    while open_:
        p, q, edited, u, v, deleted = open_.pop()
        if edited:
            if final[p] and final[q]:
                yield spell(u), spell(v)
            shorter, other = moves[p], moves[q]
            if len(shorter) > len(other):
                shorter, other = other, shorter
            for letter in shorter:
                # A letter deleted from a run of equal ones is the last of the run.
                if letter in other and letter != deleted:
                    open_.append((moves[p][letter], moves[q][letter], True, (u, letter), (v, letter), ""))
            continue
        letters = sorted(moves[p])
        for i, letter in enumerate(letters):
            to = moves[p][letter]
            open_.append((to, to, False, (u, letter), (v, letter), ""))
            open_.append((to, p, True, (u, letter), v, letter))
            open_ += [(to, moves[p][b], True, (u, letter), (v, b), "") for b in letters[i + 1:]]


def _groups(words: DataFrame) -> DataFrame:
    """Words by length and two of their parts: ``size, part, before, after, members``.

    ``size`` is the length of the third part in the shorter word of a pair; ``members`` hold
    the parts that are so long or one letter longer. Groups without a pair are left out.
    """
    def row(shorter: int, part: int) -> Column:
        """The word as the shorter (0) or longer (1) one of a pair, with ``part`` open to the edit."""
        length = F.length("word") - shorter
        cuts = [F.lit(0), F.floor(length / 3), F.floor(2 * length / 3), length]
        at, size = cuts[part].cast("int"), (cuts[part + 1] - cuts[part]).cast("int")
        return F.struct(length.alias("length"), F.lit(part).alias("part"), size.alias("size"),
                        F.substring("word", F.lit(1), at).alias("before"),
                        F.substring("word", at + size + shorter + 1, F.length("word")).alias("after"),
                        F.substring("word", at + 1, size + shorter).alias("middle"))

    rows = words.select("n", F.explode(F.array(*(row(s, p) for s in (0, 1) for p in range(3)))).alias("at")).select("n", "at.*")
    return (rows.groupBy("length", "part", "size", "before", "after")
            .agg(F.collect_list(F.struct("middle", "n")).alias("members"), F.min(F.length("middle")).alias("least"))
            .where((F.size("members") > 1) & (F.col("least") == F.col("size")))
            .select("size", "before", "after", "members"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each word with each word that is one edit away, both ways round."""
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            members = batch.column("members")
            inner = members.flatten()
            middles, counts = inner.field("middle").to_pylist(), inner.field("n").to_pylist()
            ends = np.cumsum(pc.list_value_length(members).to_numpy()).tolist()
            lo = 0
            for size, before, after, hi in zip(batch.column("size").to_pylist(), batch.column("before").to_pylist(),
                                               batch.column("after").to_pylist(), ends):
                group = dict(zip(middles[lo:hi], counts[lo:hi]))
                lo = hi
                for a, b in one_edit_pairs(sorted(group)):
                    if min(len(a), len(b)) > size:
                        continue  # found where both are the shorter word
                    if after and len(a) > len(b) and a[:-1] == b:
                        continue  # found as the next part's first letter
                    u, v = before + a + after, before + b + after
                    out += [(u, group[a], v, group[b]), (v, group[b], u, group[a])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], kind) for i, kind in enumerate(
                    (pa.string(), pa.int64(), pa.string(), pa.int64()))], names=["word", "n", "near", "near_n"])

    return _groups(words).mapInArrow(compose, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from word to word ends. Counts rise tenfold a step, so chains are short."""
    steps = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stash(roots.join(steps, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")),
                      "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      factor: int = FORM_FACTOR, thin_every: int = THIN_EVERY) -> DataFrame:
    """The documents' vocabulary, each word with its usual form if it is spelled almost like a far commoner word.

    Returns ``word, form, root, n, n_near, form_n``. Words are runs of ASCII
    letters, in lower case, and of U+00C0 to U+00FF, of at least ``min_letters``
    letters that occur ``min_count`` times. ``n_near`` counts the words one edit
    away; ``form`` is the commonest of them (ties: the smallest), if it occurs
    ``factor`` times as often; ``root`` follows forms to the last. By
    ``thin_every`` some runs lose a letter first, as typing errors do. Null texts
    have no words, a null ``doc_id`` counts as empty text, repeated rows count
    each time, and no documents give no rows.
    """
    words = stash(vocabulary(documents, min_letters, min_count, thin_every), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= factor * F.col("n")
    near = stash(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                             F.when(usual, -F.col("best.n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null").select("word", "form"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
