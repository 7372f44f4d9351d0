"""Remove passages that an earlier document already has, word for word.

Hashing every window of every document would shuffle more than the text itself. Instead,
only windows at the positions of a difference cover are hashed: for any two places there is
a shift below the period that brings both onto the cover, so two equal passages share an
anchor that lies at the same distance from their starts. Where an anchor has a second
document, the full windows around it are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.holders import HOLDERS, block_holders, shared_keys
from paylens.llm.storage import store
from paylens.llm.words import NOT_SPACE, Words, split_words, text_blocks

#: Words that must repeat for a passage to count.
WINDOW = 13
PERIOD = 7
#: Every difference modulo PERIOD is one between two of these.
COVER = (0, 1, 3)
_SECOND_BASE = 0xA0761D6478BD642F


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the anchors: short windows at cover positions of each text."""
    length = window - PERIOD + 1
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(place))
    starts = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= length))
    return starts, words.hash_windows(starts, length)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document `doc_id`, `n_words`, `n_removed` and the `kept` words joined by one space.

    A word goes if it lies in a window of `window` words that also starts in a document with a
    smaller id. Windows are judged on the texts as given. A null or empty text has no words.
    Rows that repeat an id are one document's: they don't lose what they share with each
    other. Rows without an id stay whole, and nothing is removed on their account.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, _ in _blocks(batches):
            starts, hashes = anchors(words, window)
            yield block_holders(hashes, np.zeros_like(hashes), ids[words.texts[starts]])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, shared in _blocks(batches):
            at, hashes = anchors(words, window)
            near = np.zeros(len(words.hashes) + 1, np.int64)  # how many shared anchors start before each word
            near[at[np.isin(hashes, shared)] + 1] = 1
            near = np.cumsum(near)
            starts = words.window_starts(window)
            starts = starts[near[starts + PERIOD] > near[starts]]
            yield block_holders(
                words.hash_windows(starts, window), words.hash_windows(starts, window, _SECOND_BASE), ids[words.texts[starts]]
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"), NOT_SPACE)
            starts, hashes = words.windows(window)
            owner, gone = words.texts[starts], block.column("keys")
            rows = np.repeat(np.arange(len(gone)), gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            hit = starts[_pairs_in(owner, hashes, rows, gone.flatten().to_numpy(zero_copy_only=False).view(np.uint64))]
            edges = np.bincount(hit, minlength=len(words.hashes) + 1) - np.bincount(hit + window, minlength=len(words.hashes) + 1)
            stays = np.cumsum(edges)[:-1] == 0
            kept = []
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                pieces = (block.column("text")[row].as_py() or "").encode().split()  # at the same ASCII spaces
                kept.append(b" ".join(pieces if stays[a:b].all() else [p for p, s in zip(pieces, stays[a:b].tolist()) if s]).decode())
            removed = np.bincount(words.texts[~stays], minlength=len(block))
            yield pa.record_batch(
                [block.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    # what each step finds is stored, so that its shuffle can go before the next one begins
    shared = store(shared_keys(rows.mapInArrow(find_anchors, HOLDERS), later_only=False), "shared-anchors")
    near = rows.join(shared, rows["doc_id"] == shared["doc"], "left").select("doc_id", "text", "keys")
    repeated = store(shared_keys(near.mapInArrow(find_windows, HOLDERS), later_only=True), "repeated-windows")
    judged = rows.join(repeated, rows["doc_id"] == repeated["doc"], "left").select("doc_id", "text", "keys")
    return judged.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words, np.ndarray | None]]:
    """Ids and words of the documents with an id, and the keys that came with them."""
    for block in text_blocks(batches, "text"):
        block = block.filter(block.column("doc_id").is_valid())
        keys = block.column("keys").flatten().to_numpy(zero_copy_only=False).view(np.uint64) if "keys" in block.schema.names else None
        yield block.column("doc_id").to_numpy(zero_copy_only=False), split_words(block.column("text"), NOT_SPACE), keys


def _pairs_in(owner: np.ndarray, hashes: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which (owner, hash) pairs are among (row, key)."""
    pair = np.dtype([("row", np.int64), ("key", np.uint64)])
    known, asked = np.empty(len(rows), pair), np.empty(len(owner), pair)
    known["row"], known["key"], asked["row"], asked["key"] = rows, keys, owner, hashes
    maybe = np.isin(hashes, keys)
    found = np.zeros(len(owner), bool)
    found[maybe] = np.isin(asked[maybe], known)
    return found
