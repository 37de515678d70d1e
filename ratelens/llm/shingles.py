"""Word shingles of whole texts as sets of 64-bit hashes.

Everything runs on arrays that hold a batch of texts, so a text costs a few
array operations whatever its length. Two sets of different shingles would
share a hash with a chance of about 2**-60 for each pair of shingles compared.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3  # 3 modulo 4: swapped letters give different sums
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A to Z count as a to z
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text by text, and where each text's words begin
    (and the last one's end).

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; a null text has none.
    """
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    begins = np.cumsum([1, *[len(text) + 1 for text in encoded]])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of so many words, as rising 64-bit hashes.

    A text with fewer words has one shingle of all its words; a text without
    words, or null, has none.
    """
    hashes, first = word_hashes(texts)
    weights = powers(0xD6E8FEB86659FD93, words + 1)[1:]
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i, weight in enumerate(weights):
        runs += hashes[i:i + len(runs)] * weight
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            sets.append(mixed((hashes[a:b] * weights[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def equal_cells(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two different sets whose Jaccard similarity is at
    least ``percent`` (below 100) share one. Returns positions in ``sets`` and keys.

    The hash space is halved again and again; a cell is one such part with the
    hashes that a set has there. For similar sets x and y, the share of hashes
    that only one has is at most r = (100 - percent) / (100 + percent) of
    |x| + |y|. One half has no greater share than the whole, so one can go down
    to a cell that has at most 1 / r hashes in both sets together, and not
    one of them in only one set: the cells are equal. Both sets report that
    cell, because its sizes and its parent's are in the range tested here.

    On the way down the share is either below r, and then stays below, or
    exactly r in both halves. In the latter case one can always take the first
    half, so parents of the least possible size count only where they are the
    first cell of their set.
    """
    largest = (100 + percent) // (2 * (100 - percent))
    parent_least = percent // (100 - percent) + 1
    first_least = -(-percent // (100 - percent))
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    keep = np.repeat(sizes >= first_least, sizes)
    owner, hashes = owner[keep], hashes[keep]
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    lowest = np.array([x[0] if len(x) else 0 for x in sets], np.uint64)
    for depth in range(1, 65):
        if not len(hashes):
            break
        part = hashes >> np.uint64(64 - depth)
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        sizes = np.diff(np.append(starts, len(hashes)))
        small = sizes <= largest
        sums = np.add.reduceat(mixed(hashes), starts)
        owners.append(owner[starts[small]])
        keys.append(mixed(sums[small] + np.uint64(depth)))
        first = hashes[starts] == lowest[owner[starts]]
        keep = np.repeat((sizes >= parent_least) | first & (sizes >= first_least), sizes)
        owner, hashes = owner[keep], hashes[keep]
    return np.concatenate(owners), np.concatenate(keys)
