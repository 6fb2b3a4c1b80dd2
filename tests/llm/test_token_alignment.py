"""Token alignment against encoding whole texts and comparing every two tokens of a group."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costpanel.llm.token_alignment import align_tokens, byte_values

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "one", "  two  spaces ", "It's naïve, isn't it? é́ \t tab\nline\r\n",
    "<s> </s> <unk> <0x41> <|endoftext|>", "a ▁ b", "▁", "中文 \U0001f600\U0001f600 ñandú", "=" * 700 + " " * 90 + "ab" * 50,
    "\x00 \x01\x7f nul", "un mot , deux mots. 3.14 12345 x=y+z", "hard space　wide", *["same text, many times"] * 40,
    "Word word's wordy " * 300, "one", "#" * 33,
]


def plain(data):
    """All measures by the definition: whole texts, every two tokens."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens, value = True, byte_values()
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    texts, counts = [], Counter()
    for i, text in data:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        ends, raw = [], []
        for ids, bytes_of in ((a, lambda i: bytes(value[c] for c in first.id_to_token(i))), (b, piece)):
            joined = [bytes_of(i) for i in ids]
            raw.append(b"".join(joined))
            ends.append([sum(map(len, joined[: n + 1])) for n in range(len(joined))])
        if not text or {*raw} != {(" " + text).encode()}:
            texts.append((i, [], [], []))
            continue
        shared, groups, at, to = sorted({*ends[0]} & {*ends[1]}), [], 0, 0
        for end in shared:
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[at:x], b[to:y]))
            at, to = x, y
        texts.append((i, a, b, groups))
        counts.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for i, a, b, groups in texts:
        links = [counts[x, y] == most[x] for g in groups for x in g[0] for y in g[1]]
        total = sum(counts[x, y] for g in groups for x in g[0] for y in g[1])
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield i, len(a), len(b), len(groups), len(links), sum(links), total, hashlib.sha256(written.encode()).hexdigest() if a else ""


@pytest.mark.parametrize("block_words", [300_000, 5])
def test_equals_the_definition(rows, block_words):
    data = [(i if i else None, t) for i, t in enumerate(TEXTS)]
    data.append(data[5])  # a repeated row
    got = align_tokens(rows([(*d, "x", 1) for d in data], "doc_id long, text string, text_key string, n_docs int"), *PATHS, block_words)
    by = lambda r: (r[0] or -1, *r[1:])
    assert sorted((tuple(r) for r in got.collect()), key=by) == sorted(plain(data), key=by)


def test_empty_table(rows):
    assert align_tokens(rows([], "doc_id long, text string"), *PATHS).collect() == []
