import math

import numpy as np

from costpanel.llm.vector_search import exact_top_k


def test_equals_brute_force(rows):
    rng = np.random.default_rng(3)
    data = [(i, [float(np.float32(x)) for x in rng.normal(size=6)]) for i in range(300)]
    same = data[5][1]
    data += [(1000 + i, same) for i in range(40)]
    data += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, [1e17] * 6), (2005, [1.0, 2.0])]
    table = rows([(*d, "x") for d in data], "vec_id long, embedding array<double>, score string")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in data if v and all(x is not None and math.isfinite(x) for x in v)}
    got = {}
    for r in exact_top_k(table, table.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        assert sorted(got[q]) == [(n + 1, i, min(-s, (1 << 63) - 1)) for n, (s, i) in enumerate(scores)]


def test_few_and_no_candidates(rows):
    schema = "vec_id long, embedding array<float>"
    two = rows([(0, [1.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in exact_top_k(two, two.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    none = rows([], schema)
    assert exact_top_k(none, none).collect() == []


def test_repeated_ids(rows):
    data = [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [0.5, 3.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0])]
    table = rows(data, "vec_id long, embedding array<double>")
    got = exact_top_k(table, table.where("vec_id = 50")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 2, 131072), (2, 2, 131072), (3, 1, 65536)]
