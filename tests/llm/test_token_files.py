import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costpanel.llm.token_files import CorruptRecord, encode_documents, read_record, read_token_files, write_token_files

TEXTS = [
    "plain words, and more  words \n\n next\tline ",
    None,
    "",
    " ",
    "mañana é è x   y <|endoftext|> z a<|endoftext|>b  ",
    "'s don't 12 34 　 日本 語 🙂 🙂 end",
    "long " * 30_000,
    "plain words, and more  words \n\n next\tline ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_equals_plain_encoding(spark, rows, vocabulary):
    data = [(i - 2, t, "clash") for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in encode_documents(spark, rows(data, "doc_id long, text string, n_tokens string"), vocabulary).collect()}
    plain, start = Tokenizer.from_file(vocabulary), 0
    for doc_id, text, _ in data:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_shuffled_read_and_damage(spark, rows, vocabulary, tmp_path):
    files = write_token_files(rows([(1, "one two"), (2, "three")], "doc_id long, text string", 1), open(vocabulary).read(), str(tmp_path / "t"))
    row = files.collect()[0]
    index = np.fromfile(row.index_path, "<i8").reshape(-1, 3)
    decode = Tokenizer.from_file(vocabulary).decode
    assert decode(read_record(row.data_path, int(index[-1][1]))[:-1]) in ("one two", "three")
    raw = bytearray(open(row.data_path, "rb").read())
    raw[-6] ^= 1
    open(row.data_path, "wb").write(raw)
    with pytest.raises(Exception, match=CorruptRecord.__name__):
        read_token_files(files).collect()


def test_empty_table(spark, rows, vocabulary):
    assert encode_documents(spark, rows([], "doc_id long, text string"), vocabulary).collect() == []
