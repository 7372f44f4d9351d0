"""Words as arrays against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import words
from paylens.llm.words import LETTERS_AND_DIGITS, NOT_SPACE, slices, split_words, text_blocks

TEXTS = st.lists(st.none() | st.text(alphabet="aB é\n\t\x0b\x00-1漢", max_size=30), max_size=8)


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(0, 2))
def test_words_equal_the_pattern(texts, skip):
    for table, pattern, lower in ((NOT_SPACE, r"[^\x20\x09-\x0D]+", False), (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)):
        got = split_words(pa.array(texts, pa.string()).slice(skip), table, lower)
        want = [re.findall(pattern, (t or "").lower() if lower else t or "") for t in texts[skip:]]
        found = [bytes(got.data[a:b]).decode() for a, b in zip(got.start, got.end)]
        assert found == [w for t in want for w in t]
        assert got.counts.tolist() == [len(t) for t in want]
        assert len(set(got.hashes.tolist())) == len(set(found))


def test_hash_depends_on_the_word_alone(monkeypatch):
    text = " ".join(["ab", "b" * 3000, "cab", "ab", "b" * 3000, "b" * 2999])
    whole = split_words(pa.array([text]), NOT_SPACE).hashes
    long = split_words(pa.array(["x " * words._PIECE + text]), NOT_SPACE).hashes[-6:]
    assert whole.tolist() == long.tolist()
    assert whole[0] == whole[3] and whole[1] == whole[4] and len(set(whole.tolist())) == 4


def test_windows_stay_inside_a_text():
    got = split_words(pa.array(["a b c", "a b", None, "c a b c"]), NOT_SPACE)
    starts, hashes = got.windows(3)
    assert starts.tolist() == [0, 5, 6]
    assert hashes[0] == hashes[2] != hashes[1]


def test_blocks_keep_every_row():
    batch = pa.record_batch({"text": ["a" * 5, None, "b" * 50, "", "c" * 5, "d"]})
    blocks = list(text_blocks(iter([batch, batch.slice(0, 0)]), "text", 10))
    assert [b.num_rows for b in blocks] == [2, 1, 3]
    assert pa.Table.from_batches(blocks).equals(pa.Table.from_batches([batch]))
    assert np.all([b.num_rows > 0 for b in blocks])


def test_slices_keep_all_rows_in_order():
    batch = pa.record_batch({"n": np.arange(10_000)})
    parts = list(slices(batch, 8_000))
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
    assert len(parts) == 10 and not list(slices(batch.slice(0, 0)))
