"""SentencePiece ids against the library, a search over all segmentations, and round trips."""

import gc
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm.pieces import Encoder, Vocabulary, decode, decode_ids, encode, encode_words, merges_pieces, read_vocabulary, token_rows

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
ODD = [None, "", " ", "  a ", "a\n\n b\tc\r\n", "ﬁ ① 漢字😀", "\x00", "x" * 300, "=" * 77, "don't " * 2000, "<s></s><0x0A>", "اَلْعَرَبِيَّةُ"]


@pytest.fixture(scope="module")
def model():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(MODEL)


@needs_model
@settings(deadline=None, max_examples=300)
@given(text=st.text(max_size=60) | st.text(alphabet="thein gos\n▁é1", max_size=60))
def test_ids_equal_the_library(model, vocabulary, text):
    texts = [None, text, "", text + " a"]
    found = Encoder(vocabulary).encode(pa.array(texts))
    assert found.to_pylist() == [None if t is None else model.encode(t) for t in texts]
    decoded = [None if t is None else t.replace("▁", " ") for t in texts]
    assert decode_ids(found, vocabulary).to_pylist() == decoded


@needs_model
def test_rows_round_trip(spark, model, vocabulary):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, ODD[4]])], "doc_id long, text string, ids string")
    found = decode(encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r["decoded"] for r in found] == [*ODD, ODD[4]]
    assert [r["ids"] for r in found] == [None if t is None else model.encode(t) for t in [*ODD, ODD[4]]]
    assert {r["exact"] for r in token_rows(docs, vocabulary).collect()} == {True}
    assert encode(docs.limit(0), vocabulary).count() == 0


@settings(deadline=None, max_examples=100)
@given(words=st.sets(st.text(alphabet="abcz", min_size=1, max_size=7), min_size=1, max_size=12))
def test_unigram_words_take_the_best_of_all_segmentations(words):
    scores = {"a": -2.5, "b": -2.25, "c": -3.5, "ab": -3.125, "bc": -4.0, "abc": -5.0625, "ca": -4.75, "cab": -5.5}
    vocabulary = Vocabulary({p: i for i, p in enumerate(scores)}, scores, [], 99, merges=False)

    def best(word):
        if not word:
            return 0.0, []
        cuts = [(scores.get(word[:k], vocabulary.unknown_score if k == 1 else None), k) for k in range(1, len(word) + 1)]
        rest = [(score + best(word[k:])[0], [word[:k], *best(word[k:])[1]]) for score, k in cuts if score is not None]
        return max(rest)

    spelled = {i: p for p, i in vocabulary.ids.items()}
    for word, ids in encode_words(words, vocabulary).items():
        pieces = [spelled.get(i) for i in ids]
        assert sum(scores.get(p, vocabulary.unknown_score) for p in pieces) == pytest.approx(best(word)[0])


@needs_model
def test_texts_without_spaces_are_not_remembered(vocabulary):
    # made-up lines, each one long word
    encoder = Encoder(vocabulary, recall_bytes=100_000)
    for block in range(20):
        encoder.encode(pa.array([f"漢字{block}かな{line}" * 400 for line in range(20)] + [f"wort{block}{line}" for line in range(500)]))
        held = encoder.recall.recent | encoder.recall.older
        assert sum(len(word) + len(ids) for word, ids in held.items()) < 100_000
        assert max(map(len, held)) <= 200


def test_kind_of_model_comes_from_the_file():
    assert merges_pieces(bytes([0x12, 2, 0x18, 2])) and not merges_pieces(bytes([0x12, 2, 0x18, 1])) and not merges_pieces(b"")
    with pytest.raises(ValueError):
        merges_pieces(bytes([0x12, 2, 0x18, 4]))


def test_workers_let_go_of_the_encoder_when_other_work_comes(spark):
    def encoders(batches):
        gc.collect()
        held = sum(type(thing).__name__ == "Encoder" for thing in gc.get_objects())
        for _ in batches:
            yield pa.record_batch({"held": [held]})

    docs = spark.createDataFrame([(k, "a b") for k in range(8)], "doc_id long, text string")
    vocabulary = Vocabulary({"▁a": 0, "▁b": 1}, {"▁a": -1.0, "▁b": -2.0}, [], 99, merges=False)
    assert {tuple(row["ids"]) for row in token_rows(docs, vocabulary).collect()} == {(0, 1)}
    assert {row["held"] for row in docs.mapInArrow(encoders, "held long").collect()} == {0}
