import random

import numpy as np

from costpanel.llm.decontamination import align, find_leaks, without_leaks


def plain_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment_equals_plain_recursion():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a, b = (rng.integers(0, 6, rng.integers(1, 20)) for _ in range(2))
        score, start, end = align(a, b)
        assert score == plain_score(a, b)
        assert score == plain_score(a, b[start:end])


def test_edited_copies_are_found_and_others_left(rows):
    draw = random.Random(8)
    word = lambda: draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else f"w{draw.randrange(9000)}"
    items = [(i, " ".join(word() for _ in range(draw.randrange(15, 60)))) for i in range(30)]
    items += [(100, ""), (101, None), (102, "Xyzzy, plugh!"), (None, "no id here at all")]
    docs, want = [], set()
    for i in range(300):
        body = [word() for _ in range(draw.randrange(10, 400))]
        if i % 3 == 0:
            item, text = items[draw.randrange(30)]
            copy = [w.upper() + "," for w in text.split()]
            for _ in range(len(copy) // 8):
                copy[draw.randrange(len(copy))] = draw.choice(["", "changed", "two words"])
            at = draw.randrange(len(body))
            body[at:at] = copy
            want.add((i, item))
        docs.append((i, " ".join(body), 7))
    docs += [(900, None, 7), (901, "", 7), (902, "say XYZZY plugh", 7), (903, items[0][1], 7), (903, items[0][1], 7)]
    table, asked = rows(docs, "doc_id long, text string, leaks int"), rows(items, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in find_leaks(table, asked).collect()]
    assert sorted(got) == sorted([*want, (902, 102), (903, 0), (903, 0)])
    small = [(r.doc_id, r.item_id) for r in find_leaks(table, asked, block_bytes=2000).collect()]
    assert sorted(small) == sorted(got)
    for block_bytes in (1 << 20, 2000):
        clean = without_leaks(table, asked, block_bytes=block_bytes)
        assert clean.columns == table.columns
        assert sorted(r.doc_id for r in clean.collect()) == sorted({d[0] for d in docs} - {d for d, _ in got})


def test_items_without_id_are_found(rows):
    docs = rows([(1, "they ask which river runs through the old town today"), (2, "nothing of the kind is said here")], "doc_id long, text string")
    items = rows([(None, "Which river runs through the old town?"), (5, "an item that no document holds")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.score) for r in find_leaks(docs, items).collect()] == [(1, None, 1.0)]
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [2]


def test_empty_tables(rows):
    docs, items = rows([(1, "a b c d e")], "doc_id long, text string"), rows([], "item_id long, text string")
    assert find_leaks(docs, items).collect() == []
    assert without_leaks(docs, items).collect() == docs.collect()
    assert find_leaks(docs.limit(0), rows([(1, "a b c d e")], "item_id long, text string")).collect() == []
