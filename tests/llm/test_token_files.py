import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.id_coder import BLOCK, decode_ids, encode_ids
from tessera.llm.token_files import _word_ids, _words, document_token_files, read_token_ids, write_token_ids

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(FILE)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 60_000), max_size=400), st.integers(1, 40))
def test_ids_survive_the_coder(ids, times):
    ids = np.array(ids * times, dtype=np.int64)
    assert (decode_ids(encode_ids(ids)) == ids).all()


def test_blocks_decode_alone_and_damage_is_found():
    ids = np.random.default_rng(2).zipf(1.2, 3 * BLOCK + 17) % 50_000
    coded = encode_ids(ids)
    assert len(coded) < 4 * len(ids)
    for block in range(4):
        assert (decode_ids(coded, block) == ids[block * BLOCK:(block + 1) * BLOCK]).all()
    with pytest.raises(ValueError):
        decode_ids(coded[:-400] + bytes(4) + coded[-396:])


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("abZÉßéñ'stlm ,.;:!?#$%*<|>\u0301\u0345Σσς²½\x1c\x85\u3000\u0958\ufb1d２İ"), max_size=30))
def test_words_have_the_ids_that_the_tokenizer_gives_the_text(text):
    got = b"".join(_word_ids(FILE)[w] for w in _words(text))
    assert list(np.frombuffer(got, "<u4")) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_files_keep_order_and_odd_rows(spark, tmp_path):
    rows = [(5, "one two", 1), (None, "null key", 2), (3, None, 3), (3, "", 4), (7, "É <|endoftext|>x  y\x1cz " * 3, 5), (5, "one two", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    write_token_ids(docs, str(tmp_path / "ids"), FILE, 2)
    got = read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 3, 3, 5, 5, 7]
    assert list(np.frombuffer(got[-1].ids, "<u4")) == TOKENIZER.encode(rows[4][1], add_special_tokens=False).ids + [2]
    assert [r.start for r in got] == list(np.cumsum([0] + [r.n_tokens for r in got])[:-1])
    write_token_ids(docs.limit(0), str(tmp_path / "none"), FILE, 2)
    assert read_token_ids(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_documents_match_the_tokenizer(spark, data_root, size):
    base = os.path.join(data_root, size)
    start = 0
    got = {r.doc_id: r for r in document_token_files(spark, base).collect()}
    for r in spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect():
        ids = TOKENIZER.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert tuple(got[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
