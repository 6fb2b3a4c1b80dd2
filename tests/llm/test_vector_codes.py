"""Vector codes against a plain nearest-entry search and plain k-means on whole numbers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from costpanel.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<double>, label string, code string"


def plain(data, parts=8, entries=16, steps=6, levels=4096):
    """The same codes with Python's whole numbers, every vector compared with every entry."""
    kept = [(i, [math.floor(levels * x) for x in v], label) for i, v, label in data if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda x: (x[0] is None, x[0], x[1]))
    size = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * size : (p + 1) * size]) for p in range(parts)]
    vectors = [cut(v) for _, v, _ in kept]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((far(v[p], e), n) for n, e in enumerate(books[p])) for p in range(parts)] for v in vectors]
    for _ in range(steps):
        groups = defaultdict(list)
        for v, found in zip(vectors, assign()):
            for p, (_, n) in enumerate(found):
                groups[p, n].append(v[p])
        for (p, n), some in groups.items():
            books[p][n] = tuple(sum(x) // len(some) for x in zip(*some))
    found, by_label = assign(), defaultdict(int)
    errors = [sum(d for d, _ in f) for f in found]
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{n:02x}" for _, n in f), e, by_label[label], digest) for (i, _, label), f, e in zip(kept, found, errors)]


def test_search_finds_the_nearest_entry_with_ties():
    rng = np.random.default_rng(1)
    for spread in (2, 5, 1000):
        entries, points = rng.integers(-spread, spread, (16, 3)), rng.integers(-spread, spread, (500, 3))
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        held, best = nearest_entries(points, entries)
        assert (held == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()


def test_equals_plain_k_means(rows):
    rng = np.random.default_rng(2)
    data = [(i, rng.normal(size=16).tolist(), "abc"[i % 3] if i % 7 else None) for i in range(300)]
    data += [(1000 + i, data[5][1], "a") for i in range(200)]  # one vector very often
    data += [(7, data[7][1], "b"), (None, data[9][1], "b")]  # a repeated row, and one without id
    odd = [(2000, None, "a"), (2001, [1.0, None] * 8, "a"), (2002, [math.nan] * 16, "a"), (2003, [math.inf] * 16, None)]
    table = rows([(*d, "x") for d in data + odd], SCHEMA)
    got = [tuple(r) for r in compress_vectors(table).collect()]
    by = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=by) == sorted(plain(data + odd), key=by)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_vectors(rows, n):
    data = [(i, [float(i)] * 8, None) for i in range(n)]
    got = sorted(tuple(r) for r in compress_vectors(rows([(*d, None) for d in data], SCHEMA)).collect())
    assert got == (sorted(plain(data)) if n else [])


def test_other_lengths_and_huge_numbers(rows):
    data = [(1, [1.0] * 8, "a"), (2, [1.0] * 9, "a"), (3, [1e17] * 8, "a"), (4, [-1e300] * 8, "a"), (5, [], "a")]
    got = {r.vec_id: r for r in compress_vectors(rows([(*d, None) for d in data], SCHEMA)).collect()}
    assert set(got) == {1, 3, 4} and all(r.error >= 0 for r in got.values())
