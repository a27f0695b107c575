"""Wu-Manber multi-pattern search (Wu and Manber, 1994), using words as the alphabet."""

from collections.abc import Iterator, Sequence

import numpy as np

from pagelag.llm.tasks import concat_ranges

# ASCII letters (lowercased), digits and all non-ASCII bytes are word characters. Everything else is a separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

MAX_BLOCK_WORDS = 3

# A stream is split into lanes of this many positions. The cursors of all lanes advance in one vectorized step.
LANE_WORDS = 128


class WordStream:
    """The concatenated words of several texts. Text ``i`` spans the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        normalized = [
            b" ".join([*text.translate(_NORMALIZATION_TABLE).split(), b""])
            for text in texts
        ]
        self.bounds = np.cumsum([0, *(text.count(b" ") for text in normalized)])
        self._data = b"".join([b" ", *normalized, bytes(8)])
        self._offsets = np.flatnonzero(np.frombuffer(self._data, np.uint8) == 32) + 1

    def words(self, start: int, n_words: int) -> bytes:
        return self._data[self._offsets[start] : self._offsets[start + n_words]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hash(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        """Hash ``n_words`` words from each start, using each word's length and its first and last eight bytes.

        Hashes are computed on demand, so words that the search skips are never hashed.
        """
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(n_words):
            begin = self._offsets[starts + i]
            end = self._offsets[starts + i + 1] - 1
            mask = _PREFIX_BYTE_MASKS[np.minimum(end - begin, 8)]
            prefix = uint64_view[begin] & mask
            suffix = uint64_view[np.maximum(end - 8, begin)] & mask
            for part in (prefix, suffix + (end - begin).astype(np.uint64)):
                hashes = (hashes ^ hashes >> 32 ^ part) * _HASH_MULTIPLIER
        return hashes


class WindowMatcher:
    """Matches every sliding window of ``window`` words from ``items``. A shorter item is treated as a single window.

    Each window length has its own tables, so that one short item does not reduce the shift distance for all others.
    """

    def __init__(self, items: Sequence[bytes], window: int):
        stream = WordStream(items)
        n_words = np.diff(stream.bounds)
        lengths = np.minimum(n_words, window)
        self._tables = [
            ShiftTables(
                stream,
                concat_ranges(
                    stream.bounds[:-1][lengths == n], n_words[lengths == n] - n + 1
                ),
                n,
            )
            for n in np.unique(lengths[lengths > 0]).tolist()
        ]

    def find(
        self, stream: WordStream
    ) -> Iterator[tuple[int, int, int, frozenset[int]]]:
        """Yield each match's text index, start and end word offsets in that text, and matching item indices."""
        for tables in self._tables:
            yield from tables.find(stream)


class ShiftTables:
    """The shift table, suffix buckets and prefix hashes of the ``length``-word patterns at ``starts``."""

    def __init__(self, items: WordStream, starts: np.ndarray, length: int):
        self._items, self._length = items, length
        self._block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        self._lead = length - self._block
        self._bits = max(16, len(starts).bit_length() + 3)

        self._shifts = np.full(
            1 << self._bits, self._lead + 1, np.min_scalar_type(self._lead + 1)
        )
        for offset in range(self._lead + 1):
            self._shifts[self._slot(items, starts + offset)] = self._lead - offset

        keys = self._key(items, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = starts[order]

    def find(
        self, stream: WordStream
    ) -> Iterator[tuple[int, int, int, frozenset[int]]]:
        starts = self.stops(stream)
        text_ids = stream.text_at(starts)
        keys = self._key(stream, starts)
        lows = np.searchsorted(self._keys, keys, "left")
        highs = np.searchsorted(self._keys, keys, "right")
        is_candidate = (lows < highs) & (
            starts + self._length <= stream.bounds[text_ids + 1]
        )
        candidates = np.stack(
            [starts, text_ids, starts - stream.bounds[text_ids], lows, highs], axis=1
        )[is_candidate]

        match_cache = {}
        for start, text_id, position, low, high in candidates.tolist():
            words = stream.words(start, self._length)
            if words not in match_cache:
                matches = [
                    pos
                    for pos in self._starts[low:high]
                    if self._items.words(pos, self._length) == words
                ]
                match_cache[words] = frozenset(self._items.text_at(matches).tolist())
            if match_cache[words]:
                yield text_id, position, position + self._length, match_cache[words]

    def stops(self, stream: WordStream) -> np.ndarray:
        """Return the candidate start positions: those whose suffix block has a shift of zero."""
        n_positions = stream.bounds[-1] - self._length + 1
        cursors = np.arange(0, n_positions, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(stream, cursors + self._lead)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slot(self, stream: WordStream, block_starts: np.ndarray) -> np.ndarray:
        return stream.hash(block_starts, self._block) >> (64 - self._bits)

    def _key(self, stream: WordStream, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block's bucket into the high bits and the prefix hash into the low bits."""
        bucket = self._slot(stream, starts + self._lead)
        return (
            bucket << (64 - self._bits) | stream.hash(starts, self._lead) >> self._bits
        )
