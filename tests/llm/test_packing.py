"""Packing against exhaustive search for few items, and against encoding whole texts."""

import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costpanel.llm.bin_completion import best_fit, bins, complete_bins, least_bins
from costpanel.llm.packing import pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths, capacity):
    """The least number of bins, by trying every place of every item."""

    @lru_cache(None)
    def go(left, rooms):
        if not left:
            return 0
        head, rest = left[0], left[1:]
        found = [go(rest, tuple(sorted((*rooms[:i], r - head, *rooms[i + 1 :])))) for i, r in enumerate(rooms) if r >= head and r not in rooms[:i]]
        return min([*found, 1 + go(rest, tuple(sorted((*rooms, capacity - head))))])

    return go(tuple(sorted(lengths, reverse=True)), ())


@settings(max_examples=150, deadline=None)
@given(st.integers(5, 25).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=9))))
def test_few_items_need_the_least_bins(case):
    capacity, lengths = case
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    best = fewest(lengths, capacity)
    for plan in (complete_bins(counts), best_fit(counts)):
        got = np.zeros(capacity + 1, np.int64)
        for filling, n in plan:
            assert sum(length * times for length, times in filling) <= capacity
            for length, times in filling:
                got[length] += times * n
        assert (got == counts).all()
    assert least_bins(counts) <= best == bins(complete_bins(counts))


def test_many_items_come_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(0).integers(300, 2600, 20_000), minlength=4097)
    plan = complete_bins(counts)
    assert bins(plan) <= bins(best_fit(counts)) and bins(plan) <= 1.01 * least_bins(counts)


TEXTS = [
    "", None, " ", "one", "It's DON'T they're we'LL 'tis x's!'s",
    "J̌ é É Ḱa A≠b ,́c", "Naïve café, été; ×a÷b «quote» 12ab34,5.6",
    "tabs\tand\r\nlines\x0b\x0cand hard blanks　x", "<|endoftext|>a<|startoftext|> B", "<|EndOfText|>b |C|", "中文 \U0001f600\U0001f600 ΑΣ İIı",
    "Word, word. " * 3000, "x" * 9000, "a1" * 5000, "\x00\x01 \x7f", "one", "one",
]


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_pieces_hold_all_ids_once_without_gaps(rows, texts):
    data = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    got = pack_documents(rows(data, "doc_id long, text string, length string, block int"), PATH).collect()
    tokenizer, want = Tokenizer.from_file(PATH), []
    for i, text, *_ in data:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, at in enumerate(range(0, len(ids), 4096)):
            want.append((i, n, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())))
    by = lambda r: (r[0] or -1, *r[1:])
    assert sorted([tuple(r)[:5] for r in got], key=by) == sorted(want, key=by)
    filled: dict = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 for n in filled.values())
    counts = np.bincount([w[3] for w in want], minlength=4097)
    assert len(filled) == bins(complete_bins(counts))
