"""Suffix arrays of text shards by induced sorting, on whole numpy buckets at a time.

Suffixes are classified by whether they are smaller than their right neighbour.
Only the leftmost smaller ones of each run are sorted by comparison; all others
follow from them in two linear passes over the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np

#: Smaller than any byte of a text.
END = 0


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix of ``text``, closed by ``END``, is smaller than the one that starts a byte later."""
    step = np.diff(text.astype(np.int16), append=1)
    at = np.arange(len(text))
    # A run of equal bytes is decided by the byte after it.
    decided = np.minimum.accumulate(np.where(step != 0, at, len(text))[::-1])[::-1]
    return step[decided] > 0


def numbers_at_each_byte(text: np.ndarray, kind: str) -> np.ndarray:
    """A view of ``text`` with the number of eight bytes that starts at each byte."""
    return np.ndarray(max(0, len(text) - 7), kind, np.ascontiguousarray(text), strides=(1,))


def words_at(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one number that sorts as they do; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    # Numbers in their places and the machine's own order are picked many times faster.
    return numbers_at_each_byte(padded, ">u8").astype(np.uint64)[np.minimum(starts, len(text))]


def sort_leftmost(
    text: np.ndarray, starts: np.ndarray, depth: int, read: int = 0, group: np.ndarray | None = None
) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes after them, within each ``group`` if given.

    Suffixes are sorted by eight bytes; those that tie are sorted recursively by
    the bytes that follow.
    """
    if read >= depth or len(starts) < 2:
        return starts
    group = np.zeros(len(starts), np.int64) if group is None else group
    keys = words_at(text, starts + read)
    order = np.lexsort((keys, group))
    starts, keys, group = starts[order], keys[order], group[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])])
    tied = ~new | np.concatenate([~new[1:], [False]])
    if tied.any():
        starts[tied] = sort_leftmost(text, starts[tied], depth, read + 8, np.cumsum(new)[tied])
    return starts


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], symbols: range) -> list[np.ndarray]:
    """The ``wanted`` suffixes of each bucket, from those already placed, in the direction of ``symbols``.

    ``seeds`` has what each bucket holds besides, to be read after its own part.
    """
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]

    def deal(suffixes: np.ndarray, symbol: int) -> np.ndarray:
        """Place the suffixes one byte longer; return those that fall in the same bucket."""
        longer = suffixes[suffixes > 0] - 1
        longer = longer[wanted[longer]]
        first = text[longer]
        order = np.argsort(first, kind="stable")
        longer, first = longer[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        same = longer[:0]
        for part in np.split(longer, cuts) if len(longer) else []:
            if text[part[0]] == symbol:
                same = part
            else:
                placed[text[part[0]]].append(part)
        return same

    for symbol in symbols:
        wave = np.concatenate(placed[symbol]) if placed[symbol] else np.zeros(0, np.int64)
        placed[symbol] = [wave]
        while len(wave):
            wave = deal(wave, symbol)
            placed[symbol].append(wave)
        deal(seeds[symbol], symbol)
    return [np.concatenate(parts) for parts in placed]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes over ``END``), sorted by at least ``depth`` bytes."""
    text = np.append(text, np.uint8(END))
    smaller = smaller_suffixes(text)
    leftmost = sort_leftmost(text, np.flatnonzero(smaller & ~np.concatenate([[True], smaller[:-1]])), depth)
    cuts = np.searchsorted(text[leftmost], np.arange(1, 256))
    larger = _induce(text, ~smaller, np.split(leftmost, cuts), range(256))
    # From the largest down, so every part is read and built backwards.
    rest = _induce(text, smaller, [part[::-1] for part in larger], range(255, -1, -1))
    return np.concatenate([part for up, down in zip(larger, rest) for part in (up, down[::-1])])


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """In text order: whether each suffix shares ``length`` bytes with the one before it in ``order``.

    Suffixes that are not in ``order`` share nothing.
    """
    shared = np.zeros(len(text), bool)
    equal = np.ones(max(0, len(order) - 1), bool)
    for read in [*range(0, length - 7, 8), max(0, length - 8)]:
        keys = words_at(text, order + read)
        equal &= keys[1:] == keys[:-1]
    shared[order[1:]] = equal
    return shared
