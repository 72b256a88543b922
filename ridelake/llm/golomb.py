"""Golomb-Rice coding of sorted whole numbers with numpy.

The gaps between sorted random fingerprints follow a geometric
distribution, for which Golomb codes are optimal. A gap is stored as a
quotient in unary and a remainder of a fixed number of bits. The two parts
lie in separate streams, so that both decode without a loop.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEAD = struct.Struct("<QQB")


def encode(values: np.ndarray) -> bytes:
    """Code a sorted array of non-negative numbers below 2**62."""
    values = values.astype(np.int64)
    n = len(values)
    if n == 0:
        return _HEAD.pack(0, 0, 0)
    gaps = np.diff(values, prepend=values[0])
    mean = max(1.0, float(values[-1] - values[0]) / n)
    width = max(0, round(math.log2(mean * math.log(2)))) if mean > 1 else 0
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    return (_HEAD.pack(n, int(values[0]), width) + np.packbits(rest.astype(np.uint8)).tobytes()
            + np.packbits(unary).tobytes())


def decode(data: bytes) -> np.ndarray:
    """The array that ``encode`` was given."""
    n, first, width = _HEAD.unpack_from(data)
    if n == 0:
        return np.zeros(0, np.int64)
    body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
    cut = -(-n * width // 8)
    rest = np.unpackbits(body[:cut], count=n * width).reshape(n, width).astype(np.int64)
    ends = np.flatnonzero(np.unpackbits(body[cut:]))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1 << width) + (rest << np.arange(width)).sum(axis=1)
    return first + np.cumsum(gaps)
