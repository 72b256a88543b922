"""Suffix order by hash comparisons, with numpy.

Prefix sums of a polynomial hash give the hash of any substring at once.
Binary search over them finds how far two suffixes agree, so comparing two
takes a logarithmic number of steps whatever their length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of ``base`` modulo 2**64."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Hashes of all substrings of ``data``."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, np.uint8)
        bits = max(10, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[self.data] * _powers(_BASE, bits)[:len(data)], out=self.sums[1:])
        # The inverse power takes out where a substring starts.
        self.shift = _powers(pow(_BASE, -1, 2**64), bits)

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.shift[starts]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        return (self.sums[length:] - self.sums[:-length]) * self.shift[:len(self.sums) - length]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share from their start, ``most`` at most."""
        low, step = np.zeros(len(a), np.int64), 1 << most.bit_length() - 1
        while step:
            fits = low + step <= most
            reach = np.where(fits, step, 0)
            same = self.of(a + low, reach) == self.of(b + low, reach)
            low += np.where(same, reach, 0)
            step >>= 1
        return low


def suffix_order(hashes: PrefixHashes, starts: np.ndarray, length: int, full: np.ndarray) -> np.ndarray:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes, whose hashes are ``full``.

    Suffixes are first put in order by sixteen bytes. Those that agree in
    them are merge-sorted: runs of doubling length are merged at once, each
    suffix finding its place in the neighbouring run by binary search.
    """
    words = np.lib.stride_tricks.sliding_window_view(hashes.data, 16)[starts].view(">u8").astype(np.uint64)
    order = np.lexsort((words[:, 1], words[:, 0]))
    words = words[order]
    group = np.cumsum(np.append(False, (words[1:] != words[:-1]).any(axis=1)))

    def less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones are told by their hashes at once."""
        out = full[a] != full[b]
        at = np.flatnonzero(out)
        x, y = starts[a[at]], starts[b[at]]
        shared = np.minimum(hashes.common(x, y, length), length - 1)
        out[at] = hashes.data[x + shared] < hashes.data[y + shared]
        return out

    size = np.bincount(group)
    tied = np.flatnonzero(size[group] > 1)
    if not len(tied):
        return order
    mine, group = order[tied], group[tied]
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(np.append(begin, len(group)))
    begin, size = np.repeat(begin, size), np.repeat(size, size)
    now, run = np.arange(len(tied)), 1
    while run < size.max():
        place = np.arange(len(tied)) - begin
        active = np.flatnonzero(size > run)
        at, first = place[active], begin[active]
        left = at // run % 2 == 0
        other = (at // run + np.where(left, 1, -1)) * run
        low = np.minimum(other, size[active])
        high = np.minimum(other + run, size[active])
        start, own = low.copy(), mine[now[active]]
        while True:
            going = np.flatnonzero(low < high)
            if not len(going):
                break
            middle = (low[going] + high[going]) // 2
            against = mine[now[first[going] + middle]]
            # Of equal suffixes those of the left run come first.
            on_left = left[going]
            before = less(np.where(on_left, against, own[going]), np.where(on_left, own[going], against)) == on_left
            low[going] = np.where(before, middle + 1, low[going])
            high[going] = np.where(before, high[going], middle)
        target = first + at // (2 * run) * 2 * run + at % run + low - start
        merged = now.copy()
        merged[target] = now[active]
        now, run = merged, 2 * run
    order[tied] = order[tied][now]
    return order


def equal_suffixes(hashes: PrefixHashes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the suffixes so that those with equal first ``length`` bytes share a number.

    Returns the numbers and the index of one suffix for each. Equal hashes
    of neighbours in suffix order are checked byte by byte.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    full = hashes.of(starts, length)
    order = suffix_order(hashes, starts, length, full)
    same = full[order[1:]] == full[order[:-1]]
    text = np.lib.stride_tricks.sliding_window_view(hashes.data, length)
    at = np.flatnonzero(same)
    for part in np.array_split(at, len(at) // 50_000 + 1):
        same[part] = (text[starts[order[part]]] == text[starts[order[part + 1]]]).all(axis=1)
    number = np.cumsum(np.append(True, ~same)) - 1
    out = np.empty(len(starts), np.int64)
    out[order] = number
    return out, order[np.flatnonzero(np.append(True, ~same))]
