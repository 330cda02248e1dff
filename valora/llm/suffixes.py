"""Suffix arrays by two-stage sorting.

Only suffixes that are smaller than the one after them are sorted by comparison.
A scan over the buckets of first letters then puts every other suffix in place:
it follows from the order of the suffixes one letter shorter.
"""

from __future__ import annotations

import numpy as np


def windows(text: np.ndarray, size: int) -> np.ndarray:
    """View of the ``size`` letters from every place, the text being padded with zeros."""
    return np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(size, np.uint8)), size)[: len(text)]


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is not."""
    n = len(text)
    turns = np.flatnonzero(text[1:] != text[:-1])  # last place of each run of equal letters, but for the final run
    up = np.append(text[turns] < text[turns + 1], False)
    return np.repeat(up, np.diff(np.concatenate([[-1], turns, [n - 1]])))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` (bytes without zero) in the order of their suffixes, as far as ``depth`` letters decide."""
    if not len(text):
        return np.zeros(0, np.int64)
    up = rising(text)
    chosen = np.flatnonzero(up)
    keys = np.ascontiguousarray(windows(text, depth)[chosen]).view(f"S{depth}").ravel()
    chosen = chosen[np.argsort(keys, kind="stable")]
    del keys
    bounds = np.searchsorted(text[chosen], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for letter in np.flatnonzero(np.bincount(text, minlength=256)).tolist():
        induced = []
        fresh = np.concatenate(waiting[letter]) if waiting[letter] else np.zeros(0, np.int64)
        while len(fresh):
            induced.append(fresh)
            before = fresh[fresh > 0] - 1
            fresh = before[text[before] == letter]
        bucket = np.concatenate([*induced, chosen[bounds[letter] : bounds[letter + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        letters = text[before]
        before, letters = before[letters > letter], letters[letters > letter]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each place of ``order`` has at least ``length`` letters in common with the one before it.

    ``length`` is at least 8.
    """
    words = np.ascontiguousarray(windows(text, 8)).view("<u8").ravel()
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        left = left[words[order[left] + at] == words[order[left - 1] + at]]
    same[left] = True
    return same
