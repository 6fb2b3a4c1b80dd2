"""Personal data in text: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and international phone numbers as
usually written. People also write ``joe at example dot com`` or leave out a phone number's plus sign.
For those, a text is cut to the regions that hold many digits or a spelled-out address. There, a
semi-Markov random field scores whole candidate spans, and a dynamic programme over spans of bounded
length picks boundaries and kinds together. Spans found by the patterns always stay.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind, then start; matches that fail their check are dropped."""
    found, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 60 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(DIGITS.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# ---- candidate regions and their tokens

TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
NUMERIC = re.compile(r"[0-9(+][0-9()./+ -]*")
SPELLED = re.compile(r"[\[({<] ?at ?[\])}>]|\bdot\b", re.IGNORECASE)
REACH = 64  # characters kept on either side of what marks a region
LONGEST = 24  # tokens of a span


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that may hold an unusual spelling, merged where they overlap."""
    marks = [m.span() for m in NUMERIC.finditer(text) if len(DIGITS.findall(text, *m.span())) >= 7]
    marks += [m.span() for m in SPELLED.finditer(text)]
    start = end = -1
    for a, b in sorted(marks):
        a, b = max(0, a - REACH), min(len(text), b + REACH)
        if a > end:
            if end > 0:
                yield start, end
            start = a
        end = max(end, b)
    if end > 0:
        yield start, end


def features(tokens: list[str], i: int, j: int) -> list[str]:
    """Facts about the span ``tokens[i:j]`` as a whole; none if it can't be personal data."""
    span = tokens[i:j]
    if not (span[-1].isalnum() and (span[0].isalnum() or span[0] in "+(")):
        return []
    numbers = [t for t in span if t[0] in "0123456789"]
    words = [t.lower() for t in span if t[0].isalpha()]
    marks = "".join(sorted({t for t in span if not t.isalnum()}))
    before = tokens[i - 1].lower() if i else ""
    after = tokens[j] if j < len(tokens) else ""
    edge = ["tied left"] if before in {*"-/.:=#_", "+"} or before.isdigit() else []
    edge += ["tied right"] if after in {*"-/:=_%"} or after.isdigit() else []
    if "at" in words[1:-1] or "@" in span[1:-1]:
        at = next(k for k, t in enumerate(span) if k and t.lower() in ("at", "@"))
        host = [t.lower() for t in span[at + 1 :] if t not in "[](){}<>"]
        dots = [k for k, t in enumerate(host) if t in ("dot", ".")]
        local = [t for t in span[:at] if t not in "[](){}<>"]
        regular = dots and len(host) == 2 * len(dots) + 1 and dots == list(range(1, len(host), 2))
        return ["address", f"address regular {bool(regular)}", f"address local {min(len(local), 3)}", f"address spelled {'dot' in host}", *edge]
    digits = sum(map(len, numbers))
    if words or digits < 7:
        return []
    if marks.strip("().+-/ "):
        return []
    groups = "-".join(str(min(len(t), 5)) for t in numbers[:6])
    facts = [f"digits {digits}", f"groups {groups}", f"marks {marks}", f"after {before}" if before.isalpha() else "after none"]
    return facts + [f"luhn {15 < digits < 20 and luhn(''.join(numbers))}", *edge]


class SpanField:
    """A semi-Markov random field over the tokens of a region: single tokens outside, or whole spans."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def candidates(self, tokens: list[str], j: int) -> list[tuple[int, list[str]]]:
        """Spans that end at ``j``: start and facts."""
        return [(i, facts) for i in range(max(0, j - LONGEST), j) if (facts := features(tokens, i, j))]

    def score(self, kind: str, facts: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in facts) + self.weights.get((kind, "bias"), -2.0)

    def best(self, tokens: list[str]) -> list[tuple[str, int, int]]:
        """The segmentation with the highest score."""
        top, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            value, step = top[j - 1], None
            for i, facts in self.candidates(tokens, j):
                for kind in KINDS:
                    if (v := top[i] + self.score(kind, facts)) > value:
                        value, step = v, (kind, i, j)
            top.append(value)
            back.append(step)
        out, j = [], len(tokens)
        while j > 0:
            if back[j]:
                out.append(back[j])
            j = back[j][1] if back[j] else j - 1
        return out[::-1]

    def learn(self, tokens: list[str], gold: set[tuple[str, int, int]], rate: float) -> None:
        """One gradient step of the conditional likelihood, by forward and backward sums over segmentations."""
        n = len(tokens)
        scored = [(i, j, k, facts, self.score(k, facts)) for j in range(1, n + 1) for i, facts in self.candidates(tokens, j) for k in KINDS]
        by_end, by_start = defaultdict(list), defaultdict(list)
        for s in scored:
            by_end[s[1]].append(s)
            by_start[s[0]].append(s)
        add = lambda values: (m := max(values)) + math.log(sum(math.exp(v - m) for v in values))
        forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            forward[j] = add([forward[j - 1], *(forward[s[0]] + s[4] for s in by_end[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = add([backward[i + 1], *(backward[s[1]] + s[4] for s in by_start[i])])
        for i, j, kind, facts, value in scored:
            wrong = ((kind, i, j) in gold) - math.exp(forward[i] + value + backward[j] - forward[n])
            if abs(wrong) > 1e-4:
                for f in (*facts, "bias"):
                    old = self.weights.get((kind, f), -2.0 if f == "bias" else 0.0)
                    self.weights[kind, f] = old + rate * (wrong - 1e-3 * old)


def lessons() -> Iterator[tuple[str, str | None, str]]:
    """Training sentences as (text, kind, the span in it); every name and number is made up.

    The unusual spellings are what the patterns miss; the rest are numbers that are no personal data.
    """
    left, right = ("call", "the", "phone", "reach me", "on", "tel", "is", "write"), ("today", ".", ", please", "and more", "")
    numbers = ("873 555 4781", "(212) 555-0143", "415-555-0199", "1 (646) 555-0188", "030 5550 1234", "0171 555 0172", "20 7946 0958", "001 305 555 0110", "555.201.0147")
    cards = ("4111 1111 1111 1111", "4111.1111.1111.1111", "5500/0000/0000/0004", "6011.0000.0000.0004")
    people = ("joe at example dot com", "ana . lopez at mail dot example dot org", "kim42 (at) example (dot) net", "li [at] example.com", "max_w at example dot co dot uk", "info (at) shop.example.org")
    plain = ("2024-05-06 12:30", "1,234,567 units", "12/05/2023 - 14/05/2023", "9780306406157", "order 20231105123", "1234567890123", "3.14159265", "2001-2009", "version 10.12.2024", "look at the dot com", "a dot on the page at noon", "100 200 300 400", "id 5-1029384-7", "1999 2000 2001 2002", "4111 1111 1111 1112")
    for n, (a, b) in enumerate((a, b) for a in left for b in right):
        for kind, some in (("phone", numbers), ("card", cards), ("email", people), (None, plain)):
            for k, what in enumerate(some):
                if (n + k) % 3 == 0:
                    yield f"{a} {what} {b}", kind, what


@lru_cache(maxsize=1)
def trained_field(rounds: int = 6) -> SpanField:
    """The field fitted to :func:`lessons`; the same on every run."""
    field, data = SpanField(), []
    for text, kind, what in lessons():
        at = text.index(what)
        marks = [m.span() for m in TOKEN.finditer(text)]
        inside = [k for k, (a, b) in enumerate(marks) if at <= a and b <= at + len(what)]
        data.append(([text[a:b] for a, b in marks], {(kind, inside[0], inside[-1] + 1)} if kind else set()))
    for r in range(rounds):
        for tokens, gold in data:
            field.learn(tokens, gold, 0.3 / (1 + r))
    return field


def extra_spans(text: str, found: list[Span], field: SpanField) -> list[Span]:
    """Spans that the field finds and that touch none of the given ones."""
    out = []
    for start, end in regions(text):
        marks = [m.span() for m in TOKEN.finditer(text, start, end)]
        taken = [s for s in found if s[1] < end and s[2] > start]
        run: list[tuple[int, int]] = []
        for mark in [*marks, None]:
            if mark and not any(a < mark[1] and b > mark[0] for _, a, b in taken):
                run.append(mark)
            elif run:
                out += [(kind, run[i][0], run[j - 1][1]) for kind, i, j in field.best([text[a:b] for a, b in run])]
                run = []
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: doc_id, counts per kind, a digest of the patterns' spans, all spans.

    ``docs`` needs doc_id and text. n_email, n_ip, n_card and n_phone count what the patterns find, and
    base_sha256 is the digest of those spans; ``spans`` also holds what the random field adds. Each is a
    list of kind:start:end. A NULL or empty text has none; repeated rows each give a row.
    """
    weights = docs.sparkSession.sparkContext.broadcast(trained_field().weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SpanField(weights.value)
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = pattern_spans(text)
                counts.append([sum(s[0] == kind for s in base) for kind in KINDS])
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                spans.append(_joined(base + extra_spans(text, base, field)))
            columns = [batch.column("doc_id"), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(4)), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)
