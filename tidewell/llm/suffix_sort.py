"""Two-stage suffix sorting of a byte string, to find the strings that occur in it twice.

Only suffixes smaller than their successor are sorted directly. Every other suffix follows from
its successor's place: scanning the buckets of first bytes in order puts it behind the suffixes
of its own bucket found so far. Equal strings are then neighbours, and the common prefix of
neighbours tells how long they are equal.
"""

from __future__ import annotations

import numpy as np


def _sort_directly(at: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
    """Positions in the order of the ``8 * words`` bytes that follow each; only ties go on."""
    order = at[np.argsort(word[at], kind="stable")]
    key = word[order]
    new = np.append(True, key[1:] != key[:-1])
    for k in range(1, words):
        key = word[order + 8 * k]
        differ = ~new[1:] & (key[1:] != key[:-1])
        if differ.any():
            group = np.cumsum(new) - 1
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[1:][differ]] = True
            part = np.flatnonzero(mixed[group])
            sort = part[np.lexsort((key[part], group[part]))]
            order[part], key[part] = order[sort], key[sort]
            new[1:] |= key[1:] != key[:-1]
    return order


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(the ``wanted`` positions by their next ``length`` bytes, words of 8 bytes at each position)."""
    size = len(text)
    text = np.concatenate((text, np.zeros(length + 16, np.uint8)))
    word = np.ndarray((len(text) - 7,), ">u8", text.tobytes(), strides=(1,)).astype(np.uint64)
    # Smaller than its successor: decided where the next different byte stands.
    change = np.append(np.flatnonzero(text[1:size + 1] != text[:size]), size)
    step = change[np.searchsorted(change, np.arange(size + 1))]
    smaller = text[np.minimum(step + 1, len(text) - 1)] > text[step]
    smaller[size] = True
    # A suffix can only be induced from its successor, so runs go on to the next direct one.
    direct = np.append(np.flatnonzero(smaller), size)
    ends = direct[np.searchsorted(direct, wanted)]
    edge = np.zeros(size + 2, np.int32)
    np.add.at(edge, wanted, 1)
    np.add.at(edge, ends + 1, -1)
    used = np.cumsum(edge)[:size + 1] > 0
    seeds = _sort_directly(np.flatnonzero(used & smaller), word, -(-length // 8))
    seed_edges = np.searchsorted(text[seeds], np.arange(257))
    induced = used & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed = []
    for byte in range(256):
        bucket = list(waiting[byte])
        last = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        while len(last):  # a run of one byte induces within its own bucket
            before = last[last > 0] - 1
            last = before[induced[before] & (text[before] == byte)]
            bucket.append(last)
        bucket.append(seeds[seed_edges[byte]:seed_edges[byte + 1]])
        found = np.concatenate(bucket)
        if not len(found):
            continue
        placed.append(found)
        before = found[found > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        cuts = np.concatenate(([0], np.cumsum(counts)))
        for b in np.flatnonzero(counts):
            waiting[b].append(before[cuts[b]:cuts[b + 1]])
    mark = np.zeros(size + 1, bool)
    mark[wanted] = True
    order = np.concatenate(placed) if placed else np.empty(0, np.int64)
    return order[mark[order]], word


def repeated_starts(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Those of ``wanted`` whose next ``length`` bytes (a multiple of 8) also start at another one."""
    if not len(wanted):
        return wanted
    order, word = sorted_suffixes(text, wanted, length)
    equal = np.arange(len(order) - 1)
    for k in range(0, length, 8):  # common prefixes of neighbours, as far as needed
        equal = equal[word[order[equal] + k] == word[order[equal + 1] + k]]
    return np.unique(order[np.concatenate((equal, equal + 1))])
