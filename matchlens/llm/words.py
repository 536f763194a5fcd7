"""Words of Arrow text columns as 64-bit codes, computed with NumPy.

Tasks that compare long word sequences work on one integer per word
instead of Python strings. Two words get the same code when they are equal,
and different words share one only by a 64-bit hash collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (SplitMix64's finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of its texts in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, MULTIPLIER))


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``limit`` bytes, or one row each if longer.

    Arrow batches are cut by rows, so this is what bounds a task's memory
    where texts are long. The slices share the batch's memory.
    """
    for batch in batches:
        bounds = utf8(batch[column])[1]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


class Words:
    """Words of a text column: ``codes``, byte ``starts``, and ``bounds`` of each text in both.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``. The bytes are read
    in blocks that end between words, so the scratch memory does not grow
    with the length of a text.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = False):
        self.data, self.text_bounds = utf8(texts)
        byte_codes = _BYTE_CODES.copy()
        if fold_case:
            byte_codes[ord("A") : ord("Z") + 1] = byte_codes[ord("a") : ord("z") + 1]
        byte_codes[separators] = 0
        codes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        at = 0
        while at < len(self.data):
            stop = self._block_end(at, separators)
            block = self.data[at:stop]
            is_word = ~separators[block]
            first = is_word.copy()
            first[1:] &= ~is_word[:-1]
            low, high = np.searchsorted(self.text_bounds, [at, stop])
            begins = self.text_bounds[low:high] - at
            first[begins] = is_word[begins]
            found = np.flatnonzero(first)
            if len(found):
                lengths = np.diff(found, append=len(block))
                place = np.arange(found[0], len(block)) - np.repeat(found, lengths)
                values = byte_codes[block[found[0] :]] * _powers(1 << int(lengths.max()).bit_length())[place]
                codes.append(np.add.reduceat(values, found - found[0]))
                starts.append(found + at)
            at = stop
        self.codes, self.starts = np.concatenate(codes), np.concatenate(starts)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def _block_end(self, at: int, separators: np.ndarray) -> int:
        stop = at + BLOCK_BYTES
        while stop < len(self.data):
            gaps = np.flatnonzero(separators[self.data[stop : stop + BLOCK_BYTES]])
            if len(gaps):
                return stop + int(gaps[0])
            stop += BLOCK_BYTES
        return len(self.data)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs of ``length`` words and whether each lies within one text."""
        codes = sequence_codes(self.codes, length)
        text_of = np.repeat(np.arange(len(self.counts)), self.counts)
        return codes, text_of[: len(codes)] == text_of[length - 1 :]


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """One code for each run of ``length`` neighbouring codes, built by doubling."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    n = len(codes) - length + 1
    total, done = np.zeros(n, np.uint64), 0
    power, size = mix(codes), 1
    factor = MULTIPLIER
    scale = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                total += power[done : done + n] * scale
                done += size
                scale = scale * factor
            if done == length:
                return total
            power = power[:-size] + power[size:] * factor
            factor = factor * factor
            size *= 2


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of each run of ``length`` neighbouring values."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
