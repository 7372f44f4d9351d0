"""Ids of words seen before, within a limit of memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: What a remembered word costs besides its own bytes and those of its ids.
_ENTRY = 100
#: Longer words are worked out anew: they seldom come again.
LONGEST = 200


class Recall:
    """Remembers words that come again and lets go of the others.

    New words join the recent half. When it is full it becomes the older half, whose words stay
    only if they are asked for again. Both halves together take about `limit` bytes, whatever
    the words are.
    """

    def __init__(self, limit: int):
        self.half = limit // 2
        self.recent: dict = {}
        self.older: dict = {}
        self.size = 0

    def ids(self, words: list, code: Callable[[list], Iterable[tuple[object, bytes]]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start, then the end.

        `code` yields each word that isn't remembered with its ids as packed 32-bit integers.
        """
        recent, older = self.recent, self.older
        new = [word for word in words if word not in recent and word not in older]
        coded = dict(code(new)) if new else {}
        found = [recent.get(word) or older.get(word) or coded.get(word, b"") for word in words]
        self._keep(self._asked_again(words, found) if older else coded.items())
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=starts[1:])
        return np.frombuffer(b"".join(found), np.int32), starts

    def _asked_again(self, words: list, found: list[bytes]) -> Iterator[tuple[object, bytes]]:
        recent = self.recent
        return ((word, ids) for word, ids in zip(words, found) if word not in recent)

    def _keep(self, coded: Iterable[tuple[object, bytes]]) -> None:
        recent, size, size_of = self.recent, self.size, sys.getsizeof
        for word, ids in coded:
            if len(word) > LONGEST:
                continue
            recent[word] = ids
            size += size_of(word) + size_of(ids) + _ENTRY
            if size > self.half:
                self.older, self.recent, size = recent, {}, 0
                recent = self.recent
        self.size = size


def spread(ids: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at `places` one after another, and where each of them starts, then the end."""
    lengths = starts[places + 1] - starts[places]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], lengths)], ends
