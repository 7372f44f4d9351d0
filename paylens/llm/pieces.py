"""SentencePiece encoding and decoding of whole texts.

A text becomes marked words: each space is a mark that opens the next word, and no piece
reaches from one word into the next. The distinct words of a block are sorted, so that words
with the same beginning follow one another like the branches of a trie walked depth first.
The forward pass of the Viterbi search keeps, for each character position, the best score
and the last piece; a word goes on from where it parts from the word before it.

A unigram vocabulary takes the segmentation with the largest sum of scores. A merge (BPE)
vocabulary allows a piece to follow another only if merging would leave the two apart, which
one segmentation of every prefix satisfies: the one that merging makes.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.recall import Recall, spread
from paylens.llm.words import text_blocks

MARK = "▁"
#: Text that a block holds as separate words.
BLOCK_BYTES = 2 << 20
#: What a worker may remember of words it has encoded.
RECALL_BYTES = 64 << 20
#: Pairs of pieces, and beginnings of pieces with a next character, that a worker remembers.
#: None is longer than a piece, so each takes a few hundred bytes at most.
KNOWN_PAIRS, KNOWN_ENDINGS = 200_000, 60_000
#: What an unknown character costs in a unigram vocabulary, below the least score.
UNKNOWN = 10.0


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; `byte_ids` stand for the bytes of unknown characters."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    silent: frozenset[int] = frozenset()
    apart: dict[str, dict[str, bool]] = field(default_factory=dict, repr=False)
    pairs: int = field(default=0, repr=False)
    reached: dict[str, tuple[str, list[tuple[int, str, float, dict[str, bool]]]]] = field(default_factory=dict, repr=False)

    @cached_property
    def beginnings(self) -> frozenset[str]:
        """Every beginning of a piece, the pieces included."""
        return frozenset(piece[:k] for piece in self.ids for k in range(1, len(piece) + 1))

    @cached_property
    def lines_apart(self) -> bool:
        """Whether no piece joins a line break to other characters."""
        return not any("\n" in piece and len(piece) > 1 for piece in self.ids)

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN

    @cached_property
    def spelling(self) -> pa.Array:
        """By id, the UTF-8 bytes that it stands for; an unknown character is lost."""
        spelled = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        last = max([self.unknown_id, *self.silent, *spelled])
        return pa.array([spelled.get(i, b"") for i in range(last + 1)], pa.large_binary())

    def reach(self, text: str) -> tuple[str, list[tuple[int, str, float, dict[str, bool]]]]:
        """The longest end of the text that a piece could still go on from, and the pieces that end with the text.

        Pieces come with their lengths, scores and what is known of pieces before them, the longest
        first; a character that is none counts as unknown.
        """
        if len(self.reached) > KNOWN_ENDINGS:
            self.reached.clear()
        ending = text
        while len(ending) > 1 and ending not in self.beginnings:
            ending = ending[1:]
        pieces = [p for p in (ending[k:] for k in range(len(ending))) if p in self.scores]
        if not pieces or len(pieces[-1]) > 1:
            pieces.append(text[-1])
        fitting = [(len(p), p, self.scores.get(p, self.unknown_score), self.apart.setdefault(p, {})) for p in pieces]
        self.reached[text] = ending, fitting
        return ending, fitting

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends in these two pieces."""
        if self.pairs > KNOWN_PAIRS:
            self.apart.clear()
            self.reached.clear()  # holds parts of the other
            self.pairs = 0
        known = self.apart.setdefault(right, {})
        if left not in known:
            known[left] = self.merged(left + right) == [left, right]
            self.pairs += 1
        return known[left]

    def merged(self, text: str) -> list[str]:
        """Characters merged pair by pair, the best-scored piece first, the leftmost of equals."""
        least, score = float("-inf"), self.scores.get
        parts = list(text)
        pairs = [score(a + b, least) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > least:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], least)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], least)
        return parts

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown_id]


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol buffer: numbers, and the bytes of texts and inner messages."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            found[tag >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            found[tag >> 3] = message[at : at + size]
            at += size
    return found


def merges_pieces(model: bytes) -> bool:
    """Whether a serialized model encodes by merging; other kinds than that and unigram are refused."""
    trainer, kind = 2, 3  # field numbers of the training settings and, in them, of the kind of model
    found = _fields(_fields(model).get(trainer, b"")).get(kind, 1)
    if found not in (1, 2):  # unigram, BPE
        raise ValueError("the model splits texts into whole words or single characters")
    return found == 2


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model that keeps text as it is but for a leading space.

    A model that rewrites characters or drops spaces is refused: its texts could not be decoded.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = " ﬁ  ①\tA "
    if model.normalize(probe) != MARK + probe.replace(" ", MARK):
        raise ValueError(f"{model_file} rewrites texts before it encodes them")
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if crossing := [p for p in scores if MARK in p.lstrip(MARK)]:
        raise ValueError(f"{model_file} has pieces that reach over a space, such as {crossing[0]!r}")
    return Vocabulary(
        ids={model.id_to_piece(i): i for i in plain},
        scores=scores,
        byte_ids=[i for i in every if model.is_byte(i)],
        unknown_id=model.unk_id(),
        merges=merges_pieces(model.serialized_model_proto()),
        silent=frozenset(i for i in every if model.is_control(i)),
    )


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, list[int]]:
    """Ids of each distinct marked word."""
    reached, merges, ids = vocabulary.reached, vocabulary.merges, vocabulary.ids
    best, last, longest = [0.0], [""], [""]
    coded, before = {}, ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], last[shared + 1 :], longest[shared + 1 :]
        ending = longest[-1]
        for end, character in enumerate(word[shared:], shared + 1):
            ending += character
            ending, fitting = reached[ending] if ending in reached else vocabulary.reach(ending)
            longest.append(ending)
            if merges:  # only one piece can end here, whatever its score
                for size, piece, _, known in fitting:
                    if size == end:
                        break
                    left = last[end - size]
                    if known[left] if left in known else vocabulary.stay_apart(left, piece):
                        break
                last.append(piece)
                continue
            top, chosen = float("-inf"), ""
            for size, piece, score, _ in fitting:
                if best[end - size] + score > top:
                    top, chosen = best[end - size] + score, piece
            best.append(top)
            last.append(chosen)
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        pieces.reverse()
        try:
            coded[word] = [ids[piece] for piece in pieces]
        except KeyError:
            coded[word] = [i for piece in pieces for i in vocabulary.piece_ids(piece)]
        before = word
    return coded


class Encoder:
    """Encodes blocks of texts and remembers the words it has seen.

    The words of a block are one Arrow array over the text's own bytes, so that only distinct
    words become Python objects.
    """

    def __init__(self, vocabulary: Vocabulary, recall_bytes: int = RECALL_BYTES):
        self.vocabulary = vocabulary
        self.recall = Recall(recall_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; a null text stays null and an empty one has none."""
        words, first = self._marked_words(texts)
        words = words.dictionary_encode()
        distinct = pc.replace_substring(words.dictionary, " ", MARK).to_pylist()
        ids, ends = spread(*self.recall.ids(distinct, self._code), words.indices.to_numpy())
        return pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids, pa.int32()), mask=texts.is_null())

    def _code(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        return ((word, array("i", ids).tobytes()) for word, ids in encode_words(words, self.vocabulary).items())

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All marked words of the texts in order, and the index of each text's first one, then the end.

        A word is a run of marks with what follows it; a line break is a word of its own unless
        a longer piece holds one.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        spaced = pc.replace_substring(texts, MARK, " ")
        nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, spaced, nothing))
        _, offsets, data = spaced.buffers()
        bounds = np.frombuffer(offsets, np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        mark = data == 0x20
        opens = mark.copy()
        opens[1:] &= ~mark[:-1]
        if self.vocabulary.lines_apart:
            line = data == 0x0A
            opens |= line
            opens[1:] |= line[:-1]
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        ends = pa.py_buffer(np.append(starts, len(data)))
        words = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data))
        return words, np.searchsorted(starts, bounds)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of each row of ids; bytes that are no UTF-8 become U+FFFD, control ids nothing."""
    pieces = vocabulary.spelling.take(ids.flatten())
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(_starts(pieces)[ends]), pieces.buffers()[2]]
    )
    try:
        texts = spelled.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([row.decode(errors="replace") for row in spelled.to_pylist()], pa.large_string())
    texts = pc.replace_substring(texts, MARK, " ")
    texts = pc.replace_substring_regex(texts, r"\A ", "").cast(pa.string())
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)


def _starts(pieces: pa.Array) -> np.ndarray:
    """Byte positions at which the values of a large binary array start, then the end."""
    return np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]


def _shared(docs: DataFrame, vocabulary: Vocabulary) -> Callable[[], Encoder]:
    """Gives a task its worker's encoder, which remembers the words of earlier tasks.

    It goes with the broadcast that brought it: a worker drops both when its next task needs neither.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    return lambda: shared.value


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "ids") -> DataFrame:
    """The documents with their ids in column `name`, which replaces a column of that name."""
    others = docs.drop(name)
    schema = T.StructType([*others.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))])
    encoder_here = _shared(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_here()
        for block in text_blocks(batches, text, BLOCK_BYTES):
            yield pa.record_batch([*block.columns, encoder.encode(block.column(text))], names=[*block.schema.names, name])

    return others.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """The rows with the text of their ids in column `name`.

    Decoding gives back the encoded text, but for the character U+2581, which becomes a space.
    """
    others = encoded.drop(name)
    schema = T.StructType([*others.schema.fields, T.StructField(name, T.StringType())])
    encoder_here = _shared(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder_here().vocabulary
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.record_batch([*part.columns, decode_ids(part.column(ids), vocabulary)], names=[*part.schema.names, name])

    return others.mapInArrow(run, schema)


def token_rows(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document its ids, their number, and whether they decode to the very text.

    A null text has null ids, a null number of them, and counts as exact. An empty text has no
    ids. Repeated rows each get theirs, and columns other than `doc_id` and `text` are left out.
    Encoding and decoding share one worker, which so holds the vocabulary once.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    columns = [("n_tokens", T.LongType()), ("ids", T.ArrayType(T.IntegerType())), ("exact", T.BooleanType())]
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(name, kind) for name, kind in columns)])
    encoder_here = _shared(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_here()
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            texts = block.column("text")
            ids = encoder.encode(texts)
            exact = pc.fill_null(pc.equal(decode_ids(ids, encoder.vocabulary), texts), True)
            yield pa.record_batch([block.column("doc_id"), ids.value_lengths().cast(pa.int64()), ids, exact], names=schema.names)

    return rows.mapInArrow(run, schema)
