"""Byte-level BPE ids against the tiktoken library, and round trips."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm.byte_pairs import Encoder, decode, decode_ids, encode, read_ranks, round_trips
from paylens.llm.recall import Recall

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  a ", "a\n\n b\tc\r\n", "don't 've''ll 'x", "'", " 's", "漢字😀1²", "\x00\x85　x", "x" * 3000, " " * 999 + "a", "ab" * 2000, "=" * 77]
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with the ranks")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(FILE)


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.ids, special_tokens={})


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(st.text(max_size=40) | st.text(alphabet="strevmld' \n1é!　", max_size=40), max_size=5))
def test_ids_equal_the_library(ranks, library, texts):
    ids, ends = Encoder(ranks).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert decode_ids(ids, ends, ranks).to_pylist() == [text.encode() for text in texts]


def test_odd_and_long_texts(ranks, library):
    texts = [None, *ODD, None]
    ids, ends = Encoder(ranks).encode(pa.array(texts))
    assert ids.to_pylist() == [None if t is None else library.encode_ordinary(t) for t in texts]
    assert decode_ids(ids, ends, ranks).to_pylist() == [None if t is None else t.encode() for t in texts]
    for text, row, places in zip(texts, ids.to_pylist(), ends.to_pylist()):
        if text:  # each id's place in the text holds its own bytes
            starts = [0, *places[:-1]]
            assert [text.encode()[a:b] for a, b in zip(starts, places)] == [library.decode_single_token_bytes(i) for i in row]


def test_tables_keep_other_columns(spark, ranks):
    docs = spark.createDataFrame([(1, "it's a a", 7), (1, "it's a a", 7), (None, None, None), (3, "", 1)], "doc_id long, text string, ends int")
    coded = encode(docs, ranks)
    assert coded.columns == ["doc_id", "text", "ids", "ends"]
    assert all(row["decoded"] == (None if row["text"] is None else row["text"].encode()) for row in decode(coded, ranks).collect())
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_digests(spark, ranks, library):
    docs = spark.createDataFrame(list(enumerate([None, *ODD])), "doc_id long, text string")
    for row in round_trips(docs, ranks).collect():
        text = [None, *ODD][row["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_memory_of_words_is_bounded():
    recall = Recall(20_000)
    asked = []

    def code(new):
        asked.extend(new)
        return [(word, np.int32(len(word)).tobytes()) for word in new]

    for block in range(50):
        words = ["common", *(f"{block}-{i}" * 3 for i in range(30)), "x" * 5000]
        ids, starts = recall.ids(words, code)
        assert ids.tolist() == [len(word) for word in words] and starts.tolist() == list(range(33))
        assert sum(map(len, recall.recent)) + sum(map(len, recall.older)) < 20_000
    assert asked.count("common") == 1
