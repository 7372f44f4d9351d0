"""Byte-level BPE encoding and decoding of whole texts, without regular expressions.

A text is first cut into slices (a word with the space before it, a number, a run of signs or
of white space) and each slice is merged alone. Where slices start depends on what came
before, so each character is read as a function from the state before it to the state after
it. Such functions compose, and composing is associative: all characters of a block are
scanned at once, as array operations over code points.

Ids equal those of the tiktoken library with the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.recall import Recall, spread
from paylens.llm.words import text_blocks

#: Text that is encoded at once.
BLOCK_BYTES = 2 << 20
#: What a worker may remember of slices it has merged.
RECALL_BYTES = 96 << 20
#: Characters that one row of a scan covers.
_ROW = 1024

# What a character is. A blank before something else is a SPACE (U+0020, which joins what
# follows) or a LAST blank; an apostrophe may open a contraction of one or two more letters.
LETTER, NUMBER, OTHER, BLANK, SPACE, LAST, SHORT, LONG = range(8)
# What a slice is so far, or how much of it is still to come.
DONE, LETTERS, NUMBERS, OTHERS, BLANKS, PREFIX, ONE_MORE, TWO_MORE = range(8)

_OPENS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS, SPACE: PREFIX, LAST: DONE, SHORT: ONE_MORE, LONG: TWO_MORE}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _step(state: int, character: int) -> tuple[int, bool]:
    """The state after a character, and whether the character opens a slice."""
    if state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    run = OTHERS if character in (SHORT, LONG) else _OPENS[character]
    if state == PREFIX or (state == run and run in (LETTERS, NUMBERS, OTHERS, BLANKS)):
        return run, False
    return _OPENS[character], True


def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The function of each character, how any two compose, and what each makes of a state.

    Characters 8 to 15 are the same ones at the start of a text, where no earlier state counts.
    """
    plain = [tuple(_step(state, character)[0] for state in range(8)) for character in range(8)]
    characters = plain + [(function[DONE],) * 8 for function in plain]
    functions = list(dict.fromkeys(characters))
    known = set(functions)
    for first in functions:  # grows while it is read
        for then in characters:
            both = tuple(then[state] for state in first)
            if both not in known:
                known.add(both)
                functions.append(both)
    place = {function: i for i, function in enumerate(functions)}
    compose = [[place[tuple(then[state] for state in first)] for then in functions] for first in functions]
    return np.array([place[c] for c in characters], np.uint16), np.array(compose, np.uint16), np.array(functions, np.uint8)


_FUNCTION, _COMPOSE, _APPLY = _functions()
_STARTS = np.array([[_step(state, character)[1] for character in range(8)] + [True] * 8 for state in range(8)])


def states_before(characters: np.ndarray) -> np.ndarray:
    """The state before each character: the composed functions of all earlier ones."""
    rows = -(-len(characters) // _ROW)
    grid = np.zeros(rows * _ROW, np.uint16)
    grid[: len(characters)] = _FUNCTION[characters]
    grid = np.ascontiguousarray(grid.reshape(rows, _ROW).T)
    for k in range(1, _ROW):  # within all rows at once
        grid[k] = _COMPOSE[grid[k - 1], grid[k]]
    entered = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        entered[row] = _APPLY[grid[-1, row - 1], entered[row - 1]]
    before = np.empty((rows, _ROW), np.uint8)
    before[:, 0] = entered
    before[:, 1:] = _APPLY[grid[:-1], entered].T
    return before.ravel()[: len(characters)]


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes and the byte at which each starts."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[starts].astype(np.uint32)
    for least, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        wide = np.flatnonzero((points >= least) & (data[starts] >= least) & (data[starts] < least + (0x20 >> (more - 1))))
        value = points[wide] & bits
        for k in range(1, more + 1):
            value = value << 6 | (data[starts[wide] + k] & 0x3F)
        points[wide] = value
    return points, starts


def slice_starts(points: np.ndarray, first: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Which characters open a slice; `first` has the places where non-empty texts start."""
    if not len(points):
        return np.zeros(0, bool)
    characters = kinds[points]
    opens = np.zeros(len(points) + 2, bool)
    opens[first] = opens[len(points) :] = True
    follows = np.append(points, [0, 0]).astype(np.uint32)
    blank = characters == BLANK
    at = np.flatnonzero(blank[:-1] & ~blank[1:] & ~opens[1 : len(points)])
    characters[at] = np.where(points[at] == 0x20, SPACE, LAST)
    at = np.flatnonzero(points == 0x27)
    one, two, inside = follows[at + 1], follows[at + 2], ~opens[at + 1]
    for letters in _CONTRACTIONS:
        fits = inside & (one == ord(letters[0]))
        if len(letters) == 2:
            fits &= ~opens[at + 2] & (two == ord(letters[1]))
        characters[at[fits]] = SHORT if len(letters) == 1 else LONG
    before = states_before(np.where(opens[: len(points)], characters + 8, characters))
    return _STARTS[before, characters] | opens[: len(points)]


def character_kinds() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space or something else.

    Asked of tiktoken's own patterns, so that both follow one version of Unicode.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        bytewise = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(bytewise.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


@dataclass
class Ranks:
    """Byte strings by rank, which is their id, and the kind of every code point."""

    ids: dict[bytes, int]
    kinds: np.ndarray

    @cached_property
    def spelling(self) -> pa.Array:
        """The bytes of each id; an id between them that stands for nothing is empty."""
        spelled = {i: piece for piece, i in self.ids.items()}
        return pa.array([spelled.get(i, b"") for i in range(max(spelled, default=-1) + 1)], pa.large_binary())

    def merged(self, piece: bytes) -> bytes:
        """Packed ids of a slice: neighbours of the lowest joint rank merge first, the leftmost of equals."""
        whole = self.ids.get(piece)
        if whole is not None:
            return array("i", [whole]).tobytes()
        parts = self._merge_long(piece) if len(piece) > 64 else self._merge_short(piece)
        return array("i", [self.ids[part] for part in parts]).tobytes()

    def _merge_short(self, piece: bytes) -> list[bytes]:
        rank, never = self.ids.get, len(self.ids) << 1
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < never:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """The same with a heap, so that a slice of a million bytes takes no quadratic time."""
        rank, n = self.ids.get, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # by start of a part: its end, the start of the part before
        heap = [(found, i, i + 2) for i in range(n - 1) if (found := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, to = heapq.heappop(heap)
            middle = end[at]
            if not middle or middle >= n or end[middle] != to:
                continue  # one of the two has merged with another
            end[at], end[middle] = to, 0
            if to < n:
                before[to] = at
                if (found := rank(piece[at : end[to]])) is not None:
                    heapq.heappush(heap, (found, at, end[to]))
            if at and (found := rank(piece[before[at] : to])) is not None:
                heapq.heappush(heap, (found, before[at], to))
        parts, at = [], 0
        while at < n:
            parts.append(piece[at : end[at]])
            at = end[at]
        return parts


def read_ranks(path: str) -> Ranks:
    """Ranks from a file with a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return Ranks({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}, character_kinds())


class Encoder:
    def __init__(self, ranks: Ranks, recall_bytes: int = RECALL_BYTES):
        self.ranks = ranks
        self.recall = Recall(recall_bytes)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of each text, and the byte at which each id's bytes end in it; null for a null text."""
        filled = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        points, at = code_points(data)
        first = np.searchsorted(at, bounds[:-1][np.diff(bounds) > 0])
        starts = at[slice_starts(points, first, self.ranks.kinds)]
        limits = pa.py_buffer(np.append(starts, len(data)))
        slices = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, limits, pa.py_buffer(data)]).dictionary_encode()
        ids, begins = self.recall.ids(slices.dictionary.to_pylist(), lambda new: ((piece, self.ranks.merged(piece)) for piece in new))
        ids, ends = spread(ids, begins, slices.indices.to_numpy())
        rows = pa.array(ends[np.searchsorted(starts, bounds)], pa.int32())
        spelled = np.diff(np.frombuffer(self.ranks.spelling.buffers()[1], np.int64))[ids]
        within = np.cumsum(spelled) - np.repeat(bounds[:-1], np.diff(rows.to_numpy()))
        return tuple(pa.ListArray.from_arrays(rows, pa.array(values, pa.int32()), mask=texts.is_null()) for values in (ids, within))


def decode_ids(ids: pa.Array, ends: pa.Array, ranks: Ranks) -> pa.Array:
    """The bytes of each row of ids; `ends` says where a row's last id ends, and so where rows part."""
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    last = np.cumsum(lengths)[lengths > 0] - 1
    sizes = np.zeros(len(ids) + 1, np.int64)
    sizes[1:][lengths > 0] = ends.flatten().to_numpy(zero_copy_only=False)[last]
    spelled = ranks.spelling.take(ids.flatten())
    begins = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset] if len(spelled) else 0
    rows = pa.py_buffer(np.cumsum(sizes) + begins)
    missing = pa.array(ids.is_valid()).buffers()[1] if ids.null_count else None
    data = spelled.buffers()[2] if len(spelled) else pa.py_buffer(b"")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [missing, rows, data])


def _shared(docs: DataFrame, ranks: Ranks) -> Callable[[], Encoder]:
    """Gives a task its worker's encoder, which remembers the words of earlier tasks.

    It goes with the broadcast that brought it: a worker drops both when its next task needs neither.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))
    return lambda: shared.value


def encode(docs: DataFrame, ranks: Ranks, text: str = "text") -> DataFrame:
    """The documents with `ids` and `ends`, where in the text's UTF-8 bytes each id's own bytes end.

    A null text has null ids and an empty one has none. Rows are taken one by one, so repeated
    ones each get their ids. Columns of `docs` named `ids` or `ends` are replaced.
    """
    others = docs.drop("ids", "ends")
    integers = T.ArrayType(T.IntegerType())
    schema = T.StructType([*others.schema.fields, T.StructField("ids", integers), T.StructField("ends", integers)])
    encoder_here = _shared(docs, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_here()
        for block in text_blocks(batches, text, BLOCK_BYTES):
            yield pa.record_batch([*block.columns, *encoder.encode(block.column(text))], names=[*block.schema.names, "ids", "ends"])

    return others.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: Ranks, name: str = "decoded") -> DataFrame:
    """Rows of `encode` with the bytes of their ids in column `name`; null ids stay null."""
    others = encoded.drop(name)
    schema = T.StructType([*others.schema.fields, T.StructField(name, T.BinaryType())])
    encoder_here = _shared(encoded, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = encoder_here().ranks
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                decoded = decode_ids(part.column("ids"), part.column("ends"), ranks).cast(pa.binary())
                yield pa.record_batch([*part.columns, decoded], names=[*part.schema.names, name])

    return others.mapInArrow(run, schema)


def round_trips(docs: DataFrame, ranks: Ranks, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its number of ids and digests of the ids, as little-endian 32-bit integers, and of what they decode to.

    Encodes and decodes in one go, so ids never leave the worker. A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    encoder_here = _shared(docs, ranks)
    schema = T.StructType(
        [rows.schema["doc_id"], T.StructField("n_tokens", T.LongType())]
        + [T.StructField(name, T.StringType()) for name in ("ids_sha256", "decoded_sha256")]
    )

    def digests(bounds: np.ndarray, data) -> list[str]:
        view = memoryview(data)
        return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_here()
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids, ends = encoder.encode(block.column("text"))
            decoded = decode_ids(ids, ends, encoder.ranks)
            places = ids.offsets.to_numpy().astype(np.int64)
            packed = np.ascontiguousarray(ids.values.to_numpy(), "<i4").view(np.uint8)
            columns = [
                block.column("doc_id"),
                pa.array(np.diff(places), pa.int64()),
                pa.array(digests(places * 4, packed), pa.string()),
                pa.array(digests(np.frombuffer(decoded.buffers()[1], np.int64)[: len(decoded) + 1], decoded.buffers()[2]), pa.string()),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
