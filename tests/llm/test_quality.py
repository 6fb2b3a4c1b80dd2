import random

from costpanel.llm.quality import score_quality, train_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, good int"


def corpus(n=900):
    """Made-up documents: shouting ones and rude ones are bad."""
    draw = random.Random(3)
    for i in range(n):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(20, 120))]
        bad = i % 4 == 0
        if i % 8 == 0:
            words = [w.upper() + "!!" for w in words]
        elif bad:
            words[draw.randrange(len(words))] = "Dreadful,"
        yield (i, " ".join(words), draw.choice(["en", "de"]), "shady" if bad and i % 3 else "fine", len(words), 1), int(not bad)


def test_held_out_accuracy(rows):
    data = list(corpus())
    docs = rows([d for d, _ in data], SCHEMA)
    labels = rows([(d[0], g if i % 5 else 1, int(not g and not i % 5)) for i, (d, g) in enumerate(data[:500])], "doc_id long, quality int, toxic int")
    model = train_quality(docs, labels)
    got = {r.row.doc_id: r.good for r in score_quality(docs, model).collect()}
    held = [(got[d[0]] >= 0.5) == bool(g) for d, g in data[500:]]
    assert sum(held) / len(held) > 0.95
    again = score_quality(docs, train_quality(docs.repartition(5), labels)).collect()
    assert sum((r.good >= 0.5) == (got[r.row.doc_id] >= 0.5) for r in again) >= 0.99 * len(data)


def test_nulls_and_missing_labels(rows):
    odd = rows([(1, None, None, None, None, 1), (1, "", "en", "x", 0, 1), (None, "a b", "en", "x", 3, 1)], SCHEMA)
    model = train_quality(rows([d for d, _ in corpus(200)], SCHEMA), rows([(d[0], g, None) for d, g in corpus(200)], "doc_id long, quality int, toxic int"))
    assert all(0 <= r.good <= 1 for r in score_quality(odd, model).collect())
    assert train_quality(odd, rows([], "doc_id long, quality int, toxic int")) is None
    assert [r.good for r in score_quality(odd, None).collect()] == [None] * 3
    assert score_quality(odd.limit(0), model).collect() == []
    assert train_quality(odd.limit(0), rows([(1, 1, 0)], "doc_id long, quality int, toxic int")) is None
