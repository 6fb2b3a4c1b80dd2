import hashlib
import random
import re

import pytest

from costpanel.llm.personal_data import extra_spans, find_personal_data, luhn, pattern_spans, trained_field

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                yield kind, *m.span()


def test_patterns_equal_plain_expressions():
    draw = random.Random(2)  # made-up fragments, put together at random
    parts = ["a@b.c", "x", "@", ".", "1", "255.0.0.1", "4111 1111 1111 1111", "-", " ", "+49 (30) 5550", "é", "+", "12", "%", "@m.n", "256", "\n", "(", "٣"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 14)))
        assert pattern_spans(text) == list(plain_spans(text)), text


@pytest.mark.parametrize(
    ("text", "want"),  # made-up people and numbers, none of them in the training sentences
    [
        ("you may phone (718) 555-0166 at any time", [("phone", "(718) 555-0166")]),
        ("ask bob at widgets dot com for it", [("email", "bob at widgets dot com")]),
        (
            "call (303) 555-0121 (504) 555-0137 (602) 555-0154 (713) 555-0162 (808) 555-0176 today",
            [("phone", x) for x in ("(303) 555-0121", "(504) 555-0137", "(602) 555-0154", "(713) 555-0162", "(808) 555-0176")],
        ),
        ("on 2019-03-04 we sold 2,345,678 of them", []),
        ("it stood at the dot", []),
    ],
)
def test_field_finds_unusual_spellings(text, want):
    assert [(k, text[a:b]) for k, a, b in extra_spans(text, pattern_spans(text), trained_field())] == want


def test_table(rows):
    long = "(" * 50_000 + "7" * 50_000 + " a@b.de" + "a" * 50_000
    data = [(1, "é mail joe@example.com"), (2, None), (3, ""), (4, long), (4, long)]
    got = sorted(find_personal_data(rows([(*d, 1) for d in data], "doc_id long, text string, spans int")).collect())
    assert [r.n_email for r in got] == [1, 0, 0, 1, 1]
    assert got[0].spans == "email:7:22" and got[0].base_sha256 == hashlib.sha256(b"email:7:22").hexdigest()
    assert got[1].spans == "" and got[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_personal_data(rows([], "doc_id long, text string")).collect() == []
