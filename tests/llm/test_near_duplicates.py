import random

from costpanel.llm.components import connected_components
from costpanel.llm.near_duplicates import near_duplicates, one_of_each, shortest_prefix


def classes_by_all_pairs(texts):
    grams = []
    for t in texts:
        w = (t or "").split()
        grams.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(grams):
        for j in range(i):
            if a and len(a & grams[j]) >= 0.8 * len(a | grams[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_classes_equal_all_pairs(rows):
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(5000)}"
    texts = [None, "", " ", "one", "one", "one two", "a b c d e", "a b c d e f", None]
    shared = [word() for _ in range(40)]
    for group in range(12):
        base = [word() for _ in range(draw.randrange(60, 200))] + shared
        for _ in range(draw.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = rows([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].class_id for i in range(len(texts))] == classes_by_all_pairs(texts)
    assert got[0].links == 0 and max(r.links for r in got.values()) > 1


def test_links_count_all_similar_texts(rows, monkeypatch):
    monkeypatch.setattr("costpanel.llm.near_duplicates.TILE", 30)  # so that the large class takes several tiles
    draw = random.Random(4)
    texts = ["alone here"]
    for copies in (100, 3, 2):
        base = [f"w{draw.randrange(5000)}" for _ in range(120)]
        for _ in range(copies):
            copy = base[: draw.randrange(85, 121)]  # so that some texts of a class are unlike
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(5000)}"
            texts.append(" ".join(copy))
    different = {t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts}
    want = {t: sum(t != u and len(a & b) >= 0.8 * len(a | b) for u, b in different.items()) for t, a in different.items()}
    got = near_duplicates(rows(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert max(want.values()) > 30 and [r.links for r in sorted(got)] == [want[t] for t in texts]


def test_one_row_of_each_class_stays(rows):
    long = " ".join(f"w{i}" for i in range(80))
    data = [
        (3, long, "a"), (5, long + " end", "b"), (9, long, "c"),  # one class
        (5, "another text under the same id", "d"),
        (7, "a row that is there twice", "e"), (7, "a row that is there twice", "e"),
        (None, "no id", "f"), (None, "no id either but an equal text with one", "g"), (8, "no id either but an equal text with one", "h"),
        (1, None, "i"), (2, None, "j"), (4, " ", "k"),
    ]
    got = one_of_each(rows(data, "doc_id long, text string, node string"))
    assert got.columns == ["doc_id", "text", "node"]
    assert sorted(r.node for r in got.collect()) == ["a", "d", "e", "f", "h", "i", "j", "k"]


def test_components(rows):
    draw = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(40)] + [(500, 500), (201, 200)]
    draw.shuffle(edges)
    got = {r.node: r.root for r in connected_components(rows(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)} | {200: 200, 201: 200}


def test_empty_table_and_depth(rows):
    assert near_duplicates(rows([], "doc_id long, text string")).collect() == []
    assert shortest_prefix(0.8, 0.999) == 7
