"""A minimal acyclic transducer from words to lists of numbers, kept in flat arrays.

Words share prefixes and suffixes.  Each transition knows how many words come before
those it leads to, so a walk adds up to the word's rank, which addresses its output.
The arrays are plain files that processes on one machine map into memory together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# For each transition its key, the state it leads to and the words it skips.
Table = tuple[np.ndarray, np.ndarray, np.ndarray]


def compiled(words: Sequence[bytes]) -> Table:
    """The transitions of the smallest automaton for sorted distinct words.

    Byte 0 must not occur in a word; it marks the end.  A transition's key is its
    state times 256 plus its byte.  The last one leads to the first state.
    """
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    edges: list[tuple[int, int, int]] = []

    def settled(open_state: list[tuple[int, int]]) -> int:
        shape = tuple(open_state)
        if shape not in known:
            known[shape] = state = len(sizes)
            before = 0
            for byte, target in shape:
                edges.append((state << 8 | byte, target, before))
                before += sizes[target]
            sizes.append(before or 1)
        return known[shape]

    path, last = [[]], b""
    for word in [*(w + b"\0" for w in words), b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            target = settled(path.pop())
            path[-1].append((last[len(path) - 1], target))
        path += [[] for _ in word[shared:]]
        last = word
    root = settled(path[0])
    keys, targets, skipped = zip(*sorted(edges), (np.iinfo(np.int64).max, root, 0), strict=True)
    return np.array(keys, np.int64), np.array(targets, np.int32), np.array(skipped, np.int32)


def ranks(table: Table, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rank of each word among the compiled ones, or -1.

    ``letters`` has a row per word, its bytes followed by zeros (one at least).
    """
    rank = np.zeros(len(letters), np.int64)
    keys, targets, skipped = table
    state = np.full(len(letters), targets[-1], np.int64)
    going = np.arange(len(letters))
    for place in range(letters.shape[1]):
        going = going[lengths[going] >= place]
        wanted = state[going] << 8 | letters[going, place]
        edge = np.searchsorted(keys, wanted)
        found = keys[edge] == wanted
        rank[going[~found]] = -1
        going, edge = going[found], edge[found]
        state[going] = targets[edge]
        rank[going] += skipped[edge]
    return rank
