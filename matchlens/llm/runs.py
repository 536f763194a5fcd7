"""Runs of letters in Arrow text columns, found with NumPy and kept as Arrow strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .words import BLOCK_BYTES, byte_set, utf8

ASCII_LETTERS = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")))
BEYOND_ASCII = byte_set((0x80, 0xFF))
#: First byte of the characters U+00C0 to U+00FF in UTF-8.
LATIN_LEAD = 0xC3

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32


@dataclass
class LetterRuns:
    """Maximal runs of letters, with A-Z in lower case.

    ``letters`` holds the bytes of all runs and ``offsets`` where each begins
    in it. ``starts`` says where a run begins in the column's bytes, and
    ``text_of`` which text it is from.
    """

    letters: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    text_of: np.ndarray

    @property
    def strings(self) -> pa.StringArray:
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        return pa.StringArray.from_buffers(len(self.starts), offsets, pa.py_buffer(self.letters))

    def code_points(self) -> np.ndarray:
        """Length of each run in characters."""
        begins = np.append(0, np.cumsum((self.letters & 0xC0) != 0x80))
        return np.diff(begins[self.offsets])

    def pick(self, keep: np.ndarray) -> LetterRuns:
        """The runs for which ``keep`` is true."""
        sizes = np.diff(self.offsets)
        letters = self.letters[np.repeat(keep, sizes)]
        offsets = np.append(0, np.cumsum(sizes[keep]))
        return LetterRuns(letters, offsets, self.starts[keep], self.text_of[keep])


def letter_runs(texts: pa.Array, latin_only: bool = False) -> LetterRuns:
    """Runs of ASCII letters and characters beyond ASCII; null texts have none.

    With ``latin_only``, only U+00C0 to U+00FF count beyond ASCII. The bytes
    are read in blocks that end between runs, so the scratch memory does not
    grow with the length of a text.
    """
    data, bounds = utf8(texts)
    inside = ASCII_LETTERS | BEYOND_ASCII
    letters, sizes, starts = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        stop = at + BLOCK_BYTES
        while stop < len(data):
            gaps = np.flatnonzero(~inside[data[stop : stop + BLOCK_BYTES]])
            if len(gaps):
                stop += int(gaps[0])
                break
            stop += BLOCK_BYTES
        block = data[at:stop]
        if latin_only:
            is_letter = ASCII_LETTERS[block] | (block == LATIN_LEAD)
            is_letter[1:] |= block[:-1] == LATIN_LEAD
        else:
            is_letter = inside[block]
        first = is_letter.copy()
        first[1:] &= ~is_letter[:-1]
        low, high = np.searchsorted(bounds, [at, at + len(block)])
        begins = bounds[low:high] - at
        first[begins] = is_letter[begins]
        found = np.flatnonzero(first)
        if len(found):
            places = np.cumsum(is_letter)[found] - 1
            kept = _SMALL[block[is_letter]]
            letters.append(kept)
            sizes.append(np.diff(places, append=len(kept)))
            starts.append(found + at)
        at = stop
    where = np.concatenate(starts)
    offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
    return LetterRuns(np.concatenate(letters), offsets, where, np.searchsorted(bounds, where, "right") - 1)
