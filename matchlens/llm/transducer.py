"""Minimal acyclic transducer: a word list as one small automaton that gives each word its place in the list."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Edges sorted by ``state << 8 | byte``, with the state that each leads to and what it adds to the ordinal.

    ``entries[state]`` is 1 where a word may end.
    """

    keys: np.ndarray
    targets: np.ndarray
    adds: np.ndarray
    entries: np.ndarray
    longest: int

    def ordinals(self, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Ordinal of each word ``letters[offsets[i]:offsets[i + 1]]``, -1 for words that are not listed.

        All words go through the automaton at the same time, a byte a step.
        """
        sizes = np.diff(offsets)
        found = np.full(len(sizes), -1, np.int64)
        words = np.flatnonzero((sizes <= self.longest) & (sizes > 0)) if len(self.keys) else np.zeros(0, np.int64)
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(words):
            wanted = state << 8 | letters[offsets[words] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            on = self.keys[edge] == wanted
            words, edge = words[on], edge[on]
            state, total = self.targets[edge], total[on] + self.adds[edge]
            step += 1
            done = sizes[words] == step
            ends = done & (self.entries[state] > 0)
            found[words[ends]] = total[ends]
            words, state, total = words[~done], state[~done], total[~done]
        return found


def build_transducer(words: Iterable[bytes], first: int = 0) -> Transducer:
    """The minimal transducer of distinct words in ascending order; the first word has the ordinal ``first``.

    A state can no longer change once a word branches off before it. It is
    then replaced by an equal one if there is any, so that equal word endings
    are kept once.
    """
    # A state is its end mark and its edges, as (byte, number of a finished state).
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    sizes: list[int] = []
    path: list[tuple[bool, list]] = [(False, [])]  # states along the last word that may still change
    last, longest = b"", 0

    def finish(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = (ends, *edges)
            if state not in known:
                known[state] = len(states)
                states.append(state)
                sizes.append(ends + sum(sizes[to] for _, to in edges))
            path[-1][1].append((last[len(path) - 1], known[state]))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        finish(shared)
        path.extend((False, []) for _ in range(len(word) - shared))
        path[-1] = (True, path[-1][1])
        last, longest = word, max(longest, len(word))
    finish(0)
    # State 0 is the start; finished states follow.
    keys, targets, adds = [], [], []
    for number, (ends, *edges) in enumerate([(path[0][0], *path[0][1]), *states]):
        passed = int(ends) + (first if number == 0 else 0)
        for byte, to in edges:
            keys.append(number << 8 | byte)
            targets.append(to + 1)
            adds.append(passed)
            passed += sizes[to]
    entries = np.array([path[0][0], *(s[0] for s in states)], np.int8)
    return Transducer(*(np.array(x, np.int64) for x in (keys, targets, adds)), entries, longest)
