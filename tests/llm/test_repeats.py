import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from costpanel.llm.repeats import pack, possible_repeats, remove_repeats, unpack
from costpanel.llm.words import gram_sets, split_words


def brute_force(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        bad = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        yield len(w), len(bad), " ".join(x for i, x in enumerate(w) if i not in bad)


def test_equals_brute_force(rows):
    draw = random.Random(5)
    word = lambda: draw.choice(["é", "a", "b", "the", "x y", "日本", "zz."]) + str(draw.randrange(400))
    passage = [[word() for _ in range(draw.randrange(20, 90))] for _ in range(12)]
    texts = [None, "", " \t", "one", "a " * 500, "b " * 36, "c " * 35, "x" * 5000]
    for _ in range(150):
        parts = [draw.choice(passage) if draw.random() < 0.3 else [word() for _ in range(draw.randrange(60))] for _ in range(4)]
        texts.append(draw.choice([" ", "\n", " \r\n "]).join(w for p in parts for w in p) + draw.choice(["", " "]))
    texts += [texts[-1], texts[-2] + " more"]
    docs = rows([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r.doc_id: r for r in remove_repeats(docs, cells=1 << 22).collect()}
    assert len(got) == len(texts)
    for i, (n, gone, kept) in enumerate(brute_force(texts, 35)):
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (n, gone, kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table_and_repeated_rows(rows):
    schema = "doc_id long, text string"
    assert remove_repeats(rows([], schema), cells=1 << 21).collect() == []
    text = " ".join(map(str, range(40)))
    got = remove_repeats(rows([(1, text), (1, text), (1, "another"), (None, "1 2")], schema), cells=1 << 21).collect()
    assert sorted((r.n_words, r.n_removed) for r in got) == [(1, 0), (2, 0), (40, 40), (40, 40)]


def test_packing_and_sets():
    cells = np.sort(np.random.default_rng(1).integers(0, 1 << 21, 3000))
    cells[5] = cells[4]
    assert (unpack(pack(cells)) == cells).all()
    words = split_words(pa.array(["a b c a b", None, "c a b", " a  b c d"]))
    assert [len(s) for s in gram_sets(words, 2)] == [3, 0, 2, 3]
    assert [len(s) for s in gram_sets(words, 4)] == [2, 0, 1, 1]


def test_large_batches_take_little_memory():
    draw = random.Random(3)
    texts = [" ".join(str(draw.randrange(10**6)) for _ in range(300)) for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    found = sum(len(at) for _, _, at in possible_repeats(iter([batch]), 35, np.full((2, 1 << 18), 255, np.uint8)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == 4000 * (300 - 34)
    assert peak < 150e6
