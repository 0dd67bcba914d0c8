"""Fingerprint groups, importance resampling and spelling variants against plain versions.

All texts are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from billrun.llm import fingerprints, resampling, spelling

SCHEMA = "doc_id long, text string, top string, place string, n string, word string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common = ["".join(rng.choices("abcdeé", k=rng.randint(5, 9))) for _ in range(60)]
    texts = [None, "", "  \n", "One", "Ünïcode ÀÉÎ漢字 x÷y", "z" * 3000, "aaaaaaaaab aaaaaaaab " * 300]
    for _ in range(60):
        words = rng.choices(common, k=rng.randint(3, 120))
        texts.append(" ".join(words))
        if rng.random() < 0.5:  # a near copy
            words[rng.randrange(len(words))] = "Changed"
            texts.append("\t".join(words))
    return [*enumerate(texts), (10**12, texts[9]), (-5, texts[10]), (12, texts[12]), (None, texts[20])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The further columns have names that are used inside the operators; row 12 is there twice.
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], SCHEMA)


def plain_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("hot_rows", [fingerprints.HOT_ROWS, 1])
def test_fingerprint_groups_equal_all_pairs(docs, rows, hot_rows):
    found = fingerprints.fingerprint_groups(docs, hot_rows=hot_rows).collect()
    assert len(found) == len(rows)
    known = [(i, plain_simhash(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in known}
    for _ in range(len(known)):
        before = dict(group)
        for (a, x), (b, y) in itertools.combinations(known, 2):
            if (x ^ y).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    expected = {i: (f"{x:016x}", group[i]) for i, x in known}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == expected


def test_walk_finds_all_links_between_close_fingerprints():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(400)],
                     dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 20, 400)] ^ flips)
    labels = fingerprints.link_within(prints, np.array([0]), 4)
    expected = np.arange(len(prints))
    for _ in range(len(prints)):
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
        settled = np.where(near, expected[None, :], len(prints)).min(axis=1)
        if (settled == expected).all():
            break
        expected = settled
    assert labels.tolist() == expected.tolist()


def test_resampling_draws_the_highest_scores(spark, docs, rows):
    target = spark.createDataFrame([("a", rows[9][1]), ("b", None)], "item_id string, text string")
    found = resampling.resample(docs, target, percent=30).collect()
    assert len(found) == len(rows)

    def features(text):
        words = WORDS.findall(lower(text))
        return len(words), [zlib.crc32(f.encode()) % 10000
                            for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    held = [(i, *features(t)) for i, t in rows]
    s, t = collections.Counter(b for _, _, f in held for b in f), collections.Counter(features(rows[9][1])[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in s}
    expected = []
    for i, n, f in held:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append([n, i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in expected if r[0] >= 20), key=lambda r: (-r[4], math.inf if r[1] is None else r[1]))
    for rank, row in enumerate(fit[:len(fit) * 30 // 100]):
        row[5] = rank + 1
    assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(r[1:])) for r in expected)


def test_radix_places_sort_any_whole_numbers(spark):
    rng = random.Random(2)
    values = [(rng.choice([-1, 1]) * rng.getrandbits(rng.randint(0, 63)), rng.randint(-3, 3)) for _ in range(300)]
    values += values[:20]
    placed = resampling.radix_places(spark.createDataFrame(values, "a long, b long").repartition(5), ["b", "a"]).collect()
    assert sorted(r.place for r in placed) == list(range(len(values)))
    assert [(r.b, r.a) for r in sorted(placed, key=lambda r: r.place)] == sorted((b, a) for a, b in values)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_composed_automata_accept_each_pair_one_edit_apart_once():
    rng = random.Random(1)
    for _ in range(200):
        words = sorted({"".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(rng.randint(1, 25))})
        found = sorted(tuple(sorted(pair)) for pair in spelling.one_edit_pairs(words))
        assert found == [p for p in itertools.combinations(words, 2) if one_edit(*p)]
        moves, final, first = spelling.acceptor(words)
        assert len({(f, *m.items()) for m, f in zip(moves, final)}) == len(moves)


def test_spelling_variants_equal_plain_comparison(docs, rows):
    counts = collections.Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert len(found) == len(kept) > 20 and any(form.values())


def test_no_documents_give_no_rows(spark):
    none, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert fingerprints.fingerprint_groups(none).isEmpty()
    assert resampling.resample(none, target).isEmpty()
    assert spelling.spelling_variants(none).isEmpty()
