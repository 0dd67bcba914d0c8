"""Groups of documents whose SimHash fingerprints differ in a few bits only.

Sorted fingerprints are the leaves of a binary trie, and every node of the trie
is a run of them. Pairs of nodes are walked down together: each level splits
both nodes, adds up the bits in which the two paths differ, and drops the pair
once these exceed the limit. Nodes whose fingerprints are already in one group
need no comparison, so a dense cluster costs little more than its size.

To spread the walk over tasks, fingerprints are cut into seven parts. Two that
differ in at most four bits agree in at least three whole parts; for each choice
of three, these parts are moved to the top of the trie, where such a pair stays
in one node. These top nodes are dealt to tasks. One that holds very many
fingerprints is first walked down some levels, and its pairs of nodes are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.llm.components import connected_components
from billrun.llm.words import slices, split_words
from billrun.session import stash

SHINGLE_WORDS = 4
MAX_DIFFERENT_BITS = 4
HASH_SEED = 42
#: Fingerprints of one top node from which it is dealt as pairs of nodes this many levels further down.
HOT_ROWS = 1_000_000
HOT_LEVELS = 8
#: Pairs of nodes that are walked down at once, and hashes whose bits are counted at once.
WALK_PAIRS = 500_000
COUNTED = 100_000
_PARTS = [(0, 10), (10, 9), (19, 9), (28, 9), (37, 9), (46, 9), (55, 9)]  # first bit and length


def simhashes(texts: pa.Array, k: int = SHINGLE_WORDS) -> np.ndarray:
    """For each text the bits that are set in over half the hashes of its ``k``-word shingles, repeats included.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case, joined by one space. Fewer than ``k`` words are one shingle; a text
    without words, or null, gives 0. The hash is XXH64.
    """
    words = split_words(texts, alphanumeric=False)
    size = words.ends - words.starts
    begins = np.concatenate(([0], np.cumsum(size + 1)))  # every word is followed by one space
    joined = np.full(begins[-1], 32, dtype=np.uint8)
    inside = np.ones(begins[-1], dtype=bool)
    inside[begins[1:] - 1] = False
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    joined[inside] = words.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    out = np.zeros(len(texts), dtype=np.uint64)
    for i, (lo, hi) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        last = max(hi - k + 1, lo + 1) if hi > lo else lo
        counts = np.zeros(64, dtype=np.int64)
        for at in range(lo, last, COUNTED):
            stop = min(at + COUNTED, last)
            ranges = zip(begins[at:stop].tolist(), (begins[np.minimum(np.arange(at, stop) + k, hi)] - 1).tolist())
            hashes = np.fromiter((digest(text[s:e], HASH_SEED) for s, e in ranges), dtype="<u8", count=stop - at)
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
            counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * counts > last - lo, bitorder="little").view("<u8")[0]
    return out


def _settle(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking places ``a`` and ``b``: each place gets the smallest label of its group."""
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels
        labels = labels.copy()
        for side in (a, b):
            np.minimum.at(labels, before[side], low)
            np.minimum.at(labels, side, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def link_within(prints: np.ndarray, tops: np.ndarray, limit: int) -> np.ndarray:
    """For each fingerprint the first one of its group, where groups never leave a top node.

    ``prints`` are sorted within each top node, whose first places are ``tops``.
    """
    n = len(prints)
    labels = np.arange(n)
    near = np.bitwise_count(prints[1:] ^ prints[:-1]) <= limit
    near[tops[1:] - 1] = False
    at = np.flatnonzero(near)
    labels = _settle(labels, at, at + 1)
    # Nodes hold one group only if no label changes inside them.
    changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
    found: list[np.ndarray] = []

    def walk(nodes: np.ndarray, level: int) -> None:
        """Walk pairs of nodes down: rows of first and last place of both, and their differing bits."""
        while len(nodes):
            a, a_end, b, b_end, differ = nodes.T
            one_group = ((changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b])
                         & (labels[a] == labels[b]))
            leaves = (a_end - a == 1) & (b_end - b == 1)
            x, y = a[leaves & ~one_group], b[leaves & ~one_group]
            linked = np.bitwise_count(prints[x] ^ prints[y]) <= limit
            found.append(np.column_stack((x[linked], y[linked])))
            nodes = nodes[~(one_group | leaves)]
            if level < 0 or not len(nodes):
                return
            if len(nodes) > WALK_PAIRS:
                for lo in range(0, len(nodes), WALK_PAIRS):
                    walk(nodes[lo:lo + WALK_PAIRS], level)
                return
            a, a_end, b, b_end, differ = nodes.T
            ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(level)) & np.uint64(1)))).astype(np.int64)
            a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
            same = a == b
            nodes = np.concatenate((
                np.column_stack((a, a_mid, b, b_mid, differ)), np.column_stack((a_mid, a_end, b_mid, b_end, differ)),
                np.column_stack((a, a_mid, b_mid, b_end, differ + 1)),
                np.column_stack((a_mid, a_end, b, b_mid, differ + 1))[~same]))
            nodes = nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (nodes[:, 4] <= limit)]
            level -= 1

    apart = prints[1:] ^ prints[:-1]
    apart[tops[1:] - 1] = 0
    ends = np.append(tops[1:], n)
    # Above the highest bit that differs within a node there is nothing to split.
    walk(np.column_stack((tops, ends, tops, ends, np.zeros_like(tops))), int(apart.max(initial=0)).bit_length() - 1)
    pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
    return _settle(labels, pairs[:, 0], pairs[:, 1])


def _tries(prints: DataFrame) -> DataFrame:
    """A row per fingerprint and choice of three parts: these as ``top``, and all bits with them moved up."""
    def piece(part: int) -> Column:
        at, size = _PARTS[part]
        return F.shiftrightunsigned("print", at).bitwiseAND((1 << size) - 1)

    made = []
    for number, chosen in enumerate(combinations(range(len(_PARTS)), 3)):
        order, moved = [*chosen, *(p for p in range(len(_PARTS)) if p not in chosen)], None
        for part in order:
            moved = piece(part) if moved is None else F.shiftleft(moved, _PARTS[part][1]).bitwiseOR(piece(part))
            if part == chosen[-1]:
                top = F.shiftleft(moved, 6).bitwiseOR(F.lit(number).cast("long"))
        made.append(F.struct(top.alias("top"), moved.alias("moved")))
    return prints.select("doc_id", F.explode(F.array(*made)).alias("trie")).select("doc_id", "trie.*")


def _split_hot(tries: DataFrame, limit: int, hot_rows: int) -> DataFrame:
    """Add ``part``: 0, or for top nodes of very many fingerprints the pair of lower nodes it is compared in."""
    hot = tries.groupBy("top").count().where(F.col("count") > hot_rows).select("top", F.lit(True).alias("hot"))
    low_bits = 64 - 28 - HOT_LEVELS  # at most 28 bits lie above the levels that are walked here
    node = F.shiftrightunsigned("moved", low_bits).bitwiseAND((1 << HOT_LEVELS) - 1)
    masks = F.array(*(F.lit(m).cast("long") for m in range(1 << HOT_LEVELS) if m.bit_count() <= limit))
    other = F.transform(masks, lambda mask: F.col("node").bitwiseXOR(mask))
    pair = F.transform(other, lambda o: F.shiftleft(F.least("node", o), HOT_LEVELS).bitwiseOR(F.greatest("node", o)) + 1)
    none = F.array(F.lit(0).cast("long"))
    return (tries.join(F.broadcast(hot), "top", "left").withColumn("node", node)
            .withColumn("part", F.explode(F.when(F.col("hot"), pair).otherwise(none))).select("top", "part", "moved", "doc_id"))


def _links(tries: DataFrame, limit: int) -> DataFrame:
    """``a, b``: each document that is linked within a top node, with the smallest one of its group there."""
    def link(rows: pa.Table) -> pa.RecordBatch:
        top, part, doc = (rows.column(c).to_numpy() for c in ("top", "part", "doc_id"))
        new = np.concatenate(([True], (top[1:] != top[:-1]) | (part[1:] != part[:-1])))
        size = np.diff(np.append(np.flatnonzero(new), len(top)))
        several = np.repeat(size > 1, size)
        doc, new = doc[several], new[several]
        if not len(doc):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names=["a", "b"])
        # Sorted as signed numbers; unsigned order is needed, and the sign is the same within a node.
        labels = link_within(rows.column("moved").to_numpy().view(np.uint64)[several], np.flatnonzero(new), limit)
        smallest = np.full(len(doc), np.iinfo(np.int64).max)
        np.minimum.at(smallest, labels, doc)
        a, b = doc, smallest[labels]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            top, part = rows.column("top").to_numpy(), rows.column("part").to_numpy()
            last = int(np.flatnonzero(np.append(True, (top[1:] != top[:-1]) | (part[1:] != part[:-1])))[-1])
            waiting = rows.slice(last)
            if last:
                yield link(rows.slice(0, last))
        if waiting is not None:
            yield link(waiting)

    return (tries.repartition("top", "part").sortWithinPartitions("top", "part", "moved")
            .mapInArrow(run, "a long, b long").distinct())


def fingerprint_groups(documents: DataFrame, k: int = SHINGLE_WORDS, limit: int = MAX_DIFFERENT_BITS,
                       hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every document's fingerprint and the smallest document id that links reach from it.

    Returns ``doc_id, fingerprint, component_id``. Fingerprints that differ in at
    most ``limit`` bits (up to 4) are linked; see :func:`simhashes`. Texts without
    words, null ones included, all have fingerprint 0. Repeated rows stay and get equal results.
    """
    if not 0 <= limit <= 4:
        raise ValueError("three equal parts of seven are certain for at most 4 differing bits")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = simhashes(batch.column("text"), k).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(prints)],
                                             names=["doc_id", "print"])

    marked = stash(documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, print long"), "fingerprints")
    firsts = stash(marked.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    tries = _split_hot(_tries(firsts.where("doc_id is not null")), limit, hot_rows)
    found = connected_components(stash(_links(tries, limit), "fingerprint-links"))
    groups = (firsts.join(found, firsts["doc_id"] == found["node"], "left")
              .select("print", F.coalesce("component", "doc_id").alias("component_id")))
    return marked.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
