import hashlib
import io

import pytest

from costpanel.llm.warc import CorruptArchive, archive_pages, choose_revisits, page_record, read_records


def test_pages_survive_archiving(spark, rows):
    # made-up pages; the long ones repeat
    long, odd = "<p>é</p>" * 200, "x\r\n\r\ny" * 300
    pages = [(1, "http://a/ b\n", long), (2, None, long), (9, "http://c", long), (3, "http://d", odd), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "")]
    got = {r.page_id: r for r in archive_pages(spark, rows([(*p, "clash") for p in pages], "page_id long, url string, html string, refers_to string")).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if page_id in (1, 2) else ("response", None))


class Slow(io.BytesIO):
    """Gives a few bytes at a time, as a network does."""

    def read(self, n=-1):
        return super().read(min(n, 7))


def test_reader_takes_members_one_by_one():
    data = b"".join(page_record(i, "http://x", b"p" * i, "2024-01-01T00:00:00Z") for i in range(30))
    assert [len(r.http()[1]) for r in read_records(Slow(data))] == list(range(30))
    assert list(read_records(io.BytesIO(b""))) == []


def test_damage_is_found():
    import gzip

    good = page_record(1, "http://x", b"payload", "2024-01-01T00:00:00Z")
    for bad in (good[:-9], gzip.compress(gzip.decompress(good).replace(b"payload", b"pAyload")), gzip.compress(gzip.decompress(good)[:-3]), b"text"):
        with pytest.raises(CorruptArchive):
            list(read_records(io.BytesIO(bad)))


def test_empty_table(spark, rows):
    assert archive_pages(spark, rows([], "page_id long, url string, html string")).collect() == []


def test_revisits_among_many_copies_and_small_pages(rows, tmp_path):
    same, other = "x" * 1200, "y" * 1000
    data = [(i, None, same) for i in range(300)] + [(300 + i, None, other) for i in range(2)] + [(400 + i, None, "short") for i in range(300)]
    got = {r.page_id: r.refers_to for r in choose_revisits(rows(data, "page_id long, url string, html string")).collect()}
    assert got == {i: 299 if i < 299 else 301 if i == 300 else None for i, _, _ in data}
