"""Find benchmark passages that occur word for word in training documents.

Each block of documents is a shard with its own suffix array over words. Every suffix of
every benchmark item is binary-searched in it, which gives the places where the item's
text occurs; neighbouring places join into the longest match. Items are few and small, so
they travel to the documents: the documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import store
from paylens.llm.words import LETTERS_AND_DIGITS, split_words, text_blocks

WINDOW = 10
#: Text of a shard; its suffix array takes some thirty times as much memory.
BLOCK_BYTES = 2 << 20
#: Benchmark text that one pass over the documents holds in memory.
ITEM_BYTES = 64 << 20

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
    ]
)


@dataclass
class Suffixes:
    """Test suffixes, cut to the window length: word numbers, first word, how many, and their item."""

    vocabulary: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]


def item_suffixes(items: pa.Table, window: int) -> Suffixes:
    """Every suffix of at least `window` words of each item, or the whole of a shorter item."""
    words = split_words(items.column("text").combine_chunks(), LETTERS_AND_DIGITS, lower=True)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    item = words.texts
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(item))
    whole = np.repeat(words.first[:-1], words.counts) == np.arange(len(item))
    starts = np.flatnonzero((left >= window) | whole)
    length = np.minimum(left[starts], window)
    return Suffixes(
        vocabulary, _word_rows(numbers + 1, starts, length, window), starts, length, item[starts], items.column("item_id").to_pylist()
    )


def _word_rows(numbers: np.ndarray, starts: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """The first words from each start as one row of big-endian numbers, 0 beyond `length`."""
    rows = np.zeros((len(starts), window), ">u4")
    for k in range(window):
        there = length > k
        rows[there, k] = numbers[starts[there] + k]
    return rows


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort like the rows."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel()


def find_matches(texts: pa.Array, test: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then text, item, and first word and length of each longest match.

    The suffix array leaves out suffixes that begin with fewer known words than the
    shortest test suffix has, since no test suffix can be found there.
    """
    words = split_words(texts, LETTERS_AND_DIGITS, lower=True)
    none = np.zeros(0, np.int64)
    if not len(test.length) or not len(words.hashes):
        return words.counts, none, none, np.zeros((0, 2), np.int64)
    window = test.words.shape[1]
    at = np.minimum(np.searchsorted(test.vocabulary, words.hashes), len(test.vocabulary) - 1)
    numbers = np.where(test.vocabulary[at] == words.hashes, at + 1, 0)
    here = np.arange(len(numbers))
    stops = np.where(numbers == 0, here, len(numbers))
    known = np.minimum(np.minimum.accumulate(stops[::-1])[::-1], np.repeat(words.first[1:], words.counts)) - here
    suffixes = np.flatnonzero(known >= test.length.min())
    keys = _sortable(_word_rows(numbers, suffixes, np.minimum(known[suffixes], window), window))
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]

    beyond = test.words.copy()
    beyond[np.arange(window) >= test.length[:, None]] = 0xFFFFFFFF
    low = np.searchsorted(keys, _sortable(test.words), side="left")
    high = np.searchsorted(keys, _sortable(beyond), side="right")
    found = np.repeat(np.arange(len(low)), high - low)
    place = suffixes[np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]]
    if not len(found):
        return words.counts, none, none, np.zeros((0, 2), np.int64)

    # the next suffix of an item found one word further on makes the match one word longer
    item, end, shift = test.item[found], place + test.length[found], place - test.start[found]
    text = np.searchsorted(words.first, place, side="right") - 1
    order = np.lexsort((place, shift, item, text))
    text, item, place, end, shift = text[order], item[order], place[order], end[order], shift[order]
    opens = np.ones(len(place), bool)
    opens[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] > place[:-1] + 1)
    begins = np.flatnonzero(opens)
    span = np.stack([place[begins] - words.first[text[begins]], np.maximum.reduceat(end, begins) - place[begins]], axis=1)
    return words.counts, text[begins], item[begins], span


def item_blocks(benchmark: DataFrame, item_bytes: int = ITEM_BYTES) -> Iterator[pa.Table]:
    """The benchmark in tables of about `item_bytes`, so that each fits a worker's memory."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // item_bytes + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, item_bytes: int = ITEM_BYTES
) -> DataFrame:
    """Each document row with a struct `overlap`: `n_words` and the `matches` with benchmark items.

    A match names the item, the first matching word and the number of words, counted in the
    document. Matches have at least `window` words; an item with fewer words must occur
    whole. Words are runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z in lower case.

    Null and empty texts have no words and no matches, and so have empty benchmarks. Repeated
    documents each get their matches. Items with a null id count as matches without a name.
    A column of `docs` called `overlap` is replaced.
    """
    kept = docs.drop("overlap")
    overlap = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])
    schema = T.StructType([*kept.schema.fields, T.StructField("overlap", overlap)])
    found = kept.withColumn("overlap", F.lit(None).cast(overlap))
    for number, items in enumerate(item_blocks(benchmark, item_bytes)):
        if number:  # so that no worker holds two blocks of items
            found = store(found, "benchmark-matches")
        found = found.mapInArrow(_matcher(item_suffixes(items, window), text), schema)
    return found


def _matcher(test: Suffixes, text: str):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            counts, owner, item, span = find_matches(block.column(text), test)
            earlier = block.column("overlap").field("matches")
            rows = [[] for _ in range(len(block))] if earlier.null_count == len(block) else earlier.to_pylist()
            for row, number, (start, length) in zip(owner.tolist(), item.tolist(), span.tolist()):
                rows[row].append({"item_id": test.item_ids[number], "start": start, "length": length})
            kind = block.schema.field("overlap").type
            overlap = pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(rows, kind.field("matches").type)], fields=list(kind)
            )
            yield block.set_column(block.schema.get_field_index("overlap"), block.schema.field("overlap"), overlap)

    return match


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark match, with the columns they came with."""
    found = benchmark_matches(docs, benchmark, text, window)
    return found.where(F.size("overlap.matches") == 0).select(*[F.col(f"`{c}`") for c in docs.columns if c != "overlap"])


def contamination_report(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document: words, words inside a match, and the items that match, from `benchmark_matches`."""
    matches, items = F.col("overlap.matches"), F.array_sort(F.array_distinct(F.filter("overlap.matches.item_id", F.isnotnull)))
    # matches in order of their first word; each adds the words that none before it covers
    in_order = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    covered = F.aggregate(
        in_order,
        nothing,
        lambda got, m: F.struct(
            (got["n"] + F.greatest(m["end"] - F.greatest(m["start"], got["to"]), F.lit(0))).alias("n"),
            F.greatest(got["to"], m["end"]).alias("to"),
        ),
        lambda got: got["n"],
    )
    return found.select(
        F.col(doc_id).alias("doc_id"),
        F.col("overlap.n_words").alias("n_words"),
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size(matches) > 0).alias("contaminated"),
    )
