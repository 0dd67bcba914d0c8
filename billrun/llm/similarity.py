"""Near-duplicate join: all documents whose word shingles overlap by a Jaccard share.

A document is the set of hashes of its k-word shingles. Two sets that overlap
enough must share one of the first few shingles of each in any fixed order, so
documents are listed under those only. Shingles that many documents repeat
come last in that order, which keeps the lists of common passages short.

Documents that meet in a list and are of fitting size are compared by bitmaps
of their hashed shingles, whose bit counts bound the overlap from above. Pairs
that pass are tiled, one document against several others, and their sorted
shingles are intersected exactly.

A group of copies is never compared pair by pair. Each document is first
compared with one that it shares many lists with, a few times over, then with
the one whose bitmap is closest among those of other components, until this joins
hardly any more. Only pairs that are still open then are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.llm.components import connected_components
from billrun.llm.groups import whole_groups
from billrun.llm.words import Words, slices, split_words
from billrun.session import stash

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
#: Repeats within one scan partition from which a shingle may be called common. Only the order of
#: shingles depends on it and on the next: any order finds every link.
COMMON_IN_PARTITION = 2
MAX_COMMON = 500_000
#: Times that each document is compared with one it shares many lists with, before bitmaps are.
STAR_ROUNDS = 1
#: Part of the closest pairs that must link for another turn; below it, all pairs still open are compared.
JOINING_SHARE = 0.05
#: Shingle hashes that a task holds at once to count repeats.
COUNTED_AT_ONCE = 700_000
#: Parts that a tile's documents may be dealt to, each with a copy of the one they are compared with.
TILE_PARTS = 64
#: Documents of a list that are compared at once; longer lists are cut into tiles, and each tile meets each.
TILE_ROWS = 512
_SHORT_WORDS = 8
#: Rows of two numbers that a join may broadcast; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000
_SIGN = np.uint64(1 << 63)


def _set(words: Words, text: int, shingles: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a text of fewer words is one shingle."""
    lo, hi = int(words.first[text]), int(words.first[text + 1])
    if lo == hi:
        return np.zeros(0, dtype=np.uint64)
    if hi - lo < k:
        short = Words(words.data, words.text_offsets, words.starts[lo:hi], words.ends[lo:hi], words.hashes[lo:hi],
                      words.first[:0])
        return short.shingles(hi - lo)
    return np.unique(shingles[lo:hi - k + 1])


def _sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), alphanumeric=False)
        shingles = words.shingles(k)
        yield batch, [_set(words, t, shingles, k) for t in range(batch.num_rows)]


def _fingerprint(found: np.ndarray) -> int:
    """One number for a set: equal sets have equal ones. Never 0."""
    with np.errstate(over="ignore"):
        mixed = found * np.uint64(0x9E3779B97F4A7C15)
        total = int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64)) ^ len(found) * 0x632BE59BD9B4E019
    return (total & (1 << 64) - 1) - (1 << 63) or 1


def common_shingles(documents: DataFrame, k: int) -> np.ndarray:
    """Hashes of the most repeated shingles, sorted; at most ``MAX_COMMON``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for _, sets in _sets(batches, k):
            seen += sets
            held += sum(map(len, sets))
            if held > COUNTED_AT_ONCE:
                yield tally(seen)
                seen, held = [], 0
        if seen:
            yield tally(seen)

    def tally(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= COMMON_IN_PARTITION
        return pa.RecordBatch.from_arrays([pa.array((values[often] ^ _SIGN).view(np.int64)),
                                           pa.array(counts[often].astype(np.int64))], names=["shingle", "n"])

    rows = (documents.select("text").mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON)
            .select("shingle").toArrow().column(0).to_numpy())
    return np.sort(rows.view(np.uint64) ^ _SIGN)


def _lists(documents: DataFrame, common: np.ndarray, k: int, threshold: Fraction) -> DataFrame:
    """A row per document and shingle it is listed under: ``key, size, rest, node``.

    ``node`` stands for equal sets; ``rest`` is how many of its shingles come from this one on.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for _, sets in _sets(batches, k):
            keys, sizes, rests, nodes = [], [], [], []
            for node, found in {_fingerprint(f): f for f in sets if len(f)}.items():
                n = len(found)
                if len(order):
                    at = np.searchsorted(order, found)
                    often = order[np.minimum(at, len(order) - 1)] == found
                    ranked = np.concatenate((found[~often], found[often]))
                else:
                    ranked = found
                first = ranked[:n - -(-threshold.numerator * n // threshold.denominator) + 1]
                keys.append(first)
                sizes.append(np.full(len(first), n))
                rests.append(n - np.arange(len(first)))
                nodes.append(np.full(len(first), node))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.concatenate(keys) ^ _SIGN).view(np.int64)),
                     pa.array(np.concatenate(sizes).astype(np.int32)),
                     pa.array(np.concatenate(rests).astype(np.int32)), pa.array(np.concatenate(nodes))],
                    names=["key", "size", "rest", "node"])

    return documents.select("text").mapInArrow(emit, "key long, size int, rest int, node long")


def _bitmap(found: np.ndarray) -> bytes:
    """Parity of the shingles hashed to each bit, with two to four bits for a shingle.

    Two sets differ in at least as many shingles as their bitmaps in bits.
    """
    bits = max(8, 1 << (2 * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _may_link(left: bytes, right: bytes, total: int, threshold: Fraction) -> bool:
    """Whether bit counts allow two sets of ``total`` shingles together to overlap enough."""
    if len(left) > len(right):
        left, right = right, left
    a, b, bits = int.from_bytes(left, "little"), int.from_bytes(right, "little"), 8 * len(right)
    while bits > 8 * len(left):  # halves of a longer bitmap add up to the shorter one
        bits //= 2
        b = (b >> bits) ^ (b & (1 << bits) - 1)
    differ = (a ^ b).bit_count()
    return threshold.denominator * (total - differ) >= threshold.numerator * (total + differ)


def _promising(pairs: DataFrame, signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs ``a, b`` whose bitmaps allow a link."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_may_link(x, y, n, threshold) for n, x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (signatures.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bitmap").alias(f"bits_{c}"))
            for c in "ab")
    return (pairs.join(a, "a").join(b, "b").select("a", "b", F.expr("n_a + n_b"), "bits_a", "bits_b")
            .mapInArrow(bound, "a long, b long"))


def _linked(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Whether two sorted sets overlap by ``threshold`` of their union."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return threshold.denominator * both >= threshold.numerator * (len(left) + len(right) - both)


def _if_small(df: DataFrame) -> DataFrame:
    """A stored table of two or three numbers a row, to be broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _verify(pairs: DataFrame, signatures: DataFrame, documents: DataFrame, k: int, threshold: Fraction) -> DataFrame:
    """The pairs ``a, b`` of nodes that overlap enough, stored.

    Shingles are rebuilt from one document of each node that bitmaps leave over.
    Pairs are tiled by ``a``; a tile with very many documents is dealt to ``TILE_PARTS`` parts.
    """
    pairs = stash(_promising(pairs, signatures, threshold), "promising-pairs")
    part = F.pmod(F.xxhash64("b"), F.lit(TILE_PARTS)).cast("int")
    heads = pairs.select("a", part.alias("part"), F.col("a").alias("node"), F.lit(0).alias("role")).distinct()
    tiles = stash(heads.union(pairs.select("a", part, "b", F.lit(1))), "tiles")
    wanted = stash(signatures.select("node", "doc_id").join(_if_small(tiles.select("node")), "node", "left_semi"), "wanted")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, k):
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"])

    sets = (documents.select("doc_id", "text").join(_if_small(wanted), "doc_id").select("node", "text")
            .mapInArrow(rebuild, "node long, shingles binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            links = []
            for a, role, node, shingles in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column("shingles")):
                found = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)  # in place, not copied
                if role == 0:
                    left = found
                elif _linked(left, found, threshold):
                    links.append((a, node))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    return stash(sets.join(_if_small(tiles), "node").repartition("a", "part").sortWithinPartitions("a", "part", "role")
                 .select("a", "role", "node", "shingles").mapInArrow(compare, "a long, b long"), "links")


def _open_lists(met: DataFrame, links: DataFrame) -> DataFrame:
    """Lists whose documents are in several components under ``links``, with each one's ``component``."""
    placed = (met.join(_if_small(connected_components(links)), "node", "left")
              .select("key", "size", "rest", "node", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    return stash(placed.join(mixed.select("key"), "key", "left_semi"), "open-lists")


def _partners(lists: DataFrame, turn: int) -> DataFrame:
    """For each listed node ``b`` one node ``a`` of another component, which it meets in many lists.

    Each list offers two of its components, others in each turn.
    """
    offer = F.struct(F.xxhash64("component", F.lit(turn)).alias("draw"), "component",
                     F.xxhash64("node", F.lit(turn)).alias("any"), "node")
    offers = lists.groupBy("key").agg(F.min(offer).alias("lo"), F.max(offer).alias("hi"))
    partner = F.when(F.col("lo.component") != F.col("component"), F.col("lo.node")).otherwise(F.col("hi.node"))
    return (lists.join(offers, "key").select("node", partner.alias("partner")).groupBy("node", "partner").count()
            .groupBy("node").agg(F.max(F.struct("count", "partner")).alias("best"))
            .select(F.col("best.partner").alias("a"), F.col("node").alias("b")))


def _shorten(bitmap: bytes) -> bytes:
    """A bitmap folded to at most ``_SHORT_WORDS`` words of 64 bits."""
    words = np.frombuffer(bitmap, dtype=np.uint8)
    if len(words) <= 8 * _SHORT_WORDS:
        return bitmap
    return np.bitwise_xor.reduce(words.reshape(-1, 8 * _SHORT_WORDS), axis=0).tobytes()


def _within_lists(lists: DataFrame, short_bitmaps: DataFrame, threshold: Fraction, closest: bool) -> DataFrame:
    """Pairs ``a, b`` of a list and of different components that sizes and short bitmaps allow to link.

    With ``closest``, each node ``b`` comes only with the one node ``a`` of the tile whose bitmap
    differs least, with that share as ``apart``, and with the list's ``key``: no more rows than were listed.
    """
    num, den = threshold.numerator, threshold.denominator
    types = [("size", np.int64), ("rest", np.int64), ("node", np.int64), ("component", np.int64)]

    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size, rest, node, component = (rows.column(name).to_numpy().astype(kind) for name, kind in types)
        side = rows.column("side").to_numpy()
        # Halves of a longer bitmap add up to the shorter one.
        maps = rows.column("bitmap").to_pylist()
        length = min(8 * _SHORT_WORDS, *(len(m) for m in maps))
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint8).reshape(-1, length), axis=0) for m in maps])
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        i, j = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
        total, small, large = size[i] + size[j], np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
        # The first shingle that two linked sets share leaves enough of both for the overlap they need.
        fit = ((component[i] != component[j]) & ((side[i] != 0) | (node[i] < node[j])) & (den * small >= num * large)
               & ((num + den) * np.minimum(rest[i], rest[j]) >= num * total))
        i, j, total = i[fit], j[fit], total[fit]
        differ = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
        fit = den * (total - differ) >= num * (total + differ)
        return node[i[fit]], node[j[fit]], differ[fit] / total[fit]

    def nearest(rows: pa.Table) -> tuple[np.ndarray, ...]:
        i, j, apart = compare(rows)
        a, b, apart = np.concatenate((j, i)), np.concatenate((i, j)), np.concatenate((apart, apart))
        order = np.lexsort((apart, b))
        order = order[np.diff(b[order], prepend=b[order[:1]] - 1) != 0]
        return np.full(len(order), rows.column("key")[0].as_py()), a[order], b[order], apart[order]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["key", "x", "y"]):
            if closest:
                columns = [np.concatenate(c) for c in zip(*map(nearest, group))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "a", "b", "apart"])
                continue
            found = [np.column_stack(compare(rows)[:2]) for rows in group]
            both = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    tiles = lists.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    # A row goes to its own tile (side 0), and as left or right side to those of its tile with each other one.
    placed = (lists.join(tiles, "key").withColumn("tile", tile)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("key", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"),
                      F.expr("CASE WHEN tile = other THEN 0 WHEN tile < other THEN 1 ELSE 2 END").alias("side"),
                      "size", "rest", "node", "component"))
    tiled = (placed.join(short_bitmaps, "node")
             .repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
             .select("key", "x", "y", "side", "size", "rest", "node", "component", "bitmap"))
    if closest:
        return tiled.mapInArrow(pairs, "key long, a long, b long, apart double")
    return tiled.mapInArrow(pairs, "a long, b long").distinct()


def _join_closest(lists: DataFrame, links: DataFrame, short_bitmaps: DataFrame, signatures: DataFrame,
                  documents: DataFrame, k: int, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """Compare each node with the closest one of another component until that joins few components.

    Returns all links so far and the lists that may hold more. A list in which
    bitmaps allow no link is not looked at again, so later turns are short.
    """
    while True:
        offers = stash(_within_lists(lists, short_bitmaps, threshold, closest=True), "closest")
        lists = lists.join(offers.select("key").distinct(), "key", "left_semi")
        best = offers.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best")).select("best.a", "b")
        joined = _verify(best, signatures, documents, k, threshold)
        links = links.unionByName(joined)
        lists = _open_lists(lists.drop("component"), links)
        if joined.count() <= JOINING_SHARE * best.count():
            return links, lists


def near_duplicates(documents: DataFrame, k: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD) -> DataFrame:
    """The component of every document under links of ``threshold`` shingle overlap.

    Returns ``doc_id, n_shingles, component_id``: the size of its shingle set and
    the smallest document id that links reach from it. Words are runs of
    anything but ASCII white space, ASCII letters in lower case. A null or
    empty text has no shingles and no links. Document ids are unique integers.
    """
    spark = documents.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, k):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([_bitmap(s) if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "node", "bitmap"])

    sized = stash(documents.select("doc_id", "text")
                  .mapInArrow(measure, "doc_id long, n_shingles long, node long, bitmap binary"), "shingle-sets")
    members = sized.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    signatures = stash(sized.join(members, ["node", "doc_id"]), "signatures")

    lists = _lists(documents, common_shingles(documents, k), k, threshold)
    shared = (lists.groupBy("key").agg(F.count("*").alias("rows"))
             .where("rows > 1").select("key"))
    met = stash(lists.join(shared, "key").distinct(), "shingle-lists")

    links = spark.createDataFrame([], "a long, b long")
    lists = _open_lists(met, links)
    for turn in range(STAR_ROUNDS):
        links = links.unionByName(_verify(_partners(lists, turn), signatures, documents, k, threshold))
        lists = _open_lists(lists.drop("component"), links)
    short = F.udf(_shorten, "binary", useArrow=False)
    short_bitmaps = stash(signatures.select("node", short("bitmap").alias("bitmap")), "short-bitmaps")
    links, lists = _join_closest(lists, links, short_bitmaps, signatures, documents, k, threshold)
    pairs = _within_lists(lists, short_bitmaps, threshold, closest=False)
    found = connected_components(links.unionByName(_verify(pairs, signatures, documents, k, threshold)))

    by_node = sized.drop("bitmap").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = (by_node.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return (by_node.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """Documents without near duplicates: of each component the one with the smallest id stays."""
    copies = near_duplicates(documents).where("doc_id != component_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti")
