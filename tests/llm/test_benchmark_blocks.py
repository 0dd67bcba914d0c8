"""A benchmark scanned in several blocks gives the rows that one block gives."""

import random

from billrun.llm import decontamination


def test_blocks_do_not_change_results(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    items = [(f"i{i}", " ".join(rng.choices(words, k=rng.choice([1, 5, 13, 40])))) for i in range(20)]
    # Made up for the test: empty items, one word over and over, and one text under two ids.
    items += [("none", None), ("empty", ""), ("same", "again " * 60), ("twin", items[3][1]), ("twin2", items[3][1])]
    docs = [(i, " ".join(rng.choices(words, k=50)) + " " + (items[i % len(items)][1] or "") + " again" * (i % 20))
            for i in range(40)]
    docs += [docs[3], docs[3], (7, "another text under a known id"), (50, None), (50, None), (50, ""), (None, docs[3][1])]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found():
        return sorted(map(str, decontamination.contamination(documents, benchmark).collect()))

    whole = found()
    assert len(whole) == len(docs) and any("contaminated=True" in row for row in whole)
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 400)
    assert found() == whole


def test_a_window_set_is_a_small_multiple_of_its_text():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(200)) for _ in range(1000)]
    found = decontamination.WindowSet([str(i) for i in range(len(texts))], texts)
    arrays = [a for rows in found.by_length.values() for a in rows[1:]]
    arrays += [found.words.data, found.words.starts, found.words.ends, found.words.hashes]
    assert sum(a.nbytes for a in arrays) < 10 * sum(map(len, texts))
