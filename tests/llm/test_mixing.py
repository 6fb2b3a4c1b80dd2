import re
from collections import defaultdict

import pytest

from costpanel.llm.mixing import mix_sources, water_fill


def by_rounds(sizes, weights, total, limit):
    """Clamp and share the excess again until nothing is above its limit."""
    target, open_ = {}, {s for s in sizes if weights[s] > 0}
    while open_:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > limit * sizes[s]}
        if not over:
            return target | share
        target |= {s: limit * sizes[s] for s in over}
        open_ -= over
    return target


@pytest.mark.parametrize("total", [0, 10, 100, 5000, 10_000])
def test_water_fill_equals_repeated_clamping(rows, total):
    data = [("a", 10, 3.0), ("b", 500, 1.0), ("c", 0, 2.0), ("d", 60, 9.0), (None, 800, 0.5)]
    got = {r.source: r.target for r in water_fill(rows(data, "source string, source_size long, weight double"), total, 2).collect()}
    want = by_rounds({s: n for s, n, _ in data}, {s: w for s, _, w in data}, total, 2)
    assert got == pytest.approx(want)


def test_mix_reaches_targets_and_agrees(rows):
    data = [(i, ["hot", "hot", "b", None, "Z"][i % 5], "w " * (i % 40) + " ") for i in range(600)]
    data += [(700, "tiny", "one two"), (701, "none", None), (702, "none", ""), (5, "hot", "again")]
    docs = rows([(*d, 1) for d in data], "doc_id long, source string, text string, taken int")
    got = mix_sources(docs).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(7)).collect())
    assert len(got) == len(data)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {(d, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))): s for d, s, t in data}
    for r in got:
        s = source[r.doc_id, r.size]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 2 * r.size
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = by_rounds(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 1


def test_empty_table(rows):
    assert mix_sources(rows([], "doc_id long, source string, text string")).collect() == []
