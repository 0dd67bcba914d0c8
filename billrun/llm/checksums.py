"""CRC-32 checksums of many byte ranges at once."""

from __future__ import annotations

import zlib

import numpy as np

# The table of the byte-wise rule, read off the checksums of single bytes.
_TABLE = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], dtype=np.uint32)
_ONES = np.uint32(0xFFFFFFFF)
#: Bytes that all ranges are read in step; what is left of longer ones is read one range at a time.
_IN_STEP = 40


def extend_crc32(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each range of ``data`` the checksum of the bytes behind ``crc`` followed by the range.

    Start with zeros for the checksums of the ranges themselves.
    """
    state = crc.astype(np.uint32) ^ _ONES
    todo = np.flatnonzero(ends > starts)
    at = starts[todo]
    for _ in range(_IN_STEP):
        if not len(todo):
            break
        now = state[todo]
        state[todo] = _TABLE[(now ^ data[at]) & np.uint32(255)] ^ (now >> np.uint32(8))
        at = at + 1
        open_ = at < ends[todo]
        todo, at = todo[open_], at[open_]
    for i, a in zip(todo.tolist(), at.tolist()):
        state[i] = zlib.crc32(data[a:ends[i]].tobytes(), int(state[i] ^ _ONES)) ^ 0xFFFFFFFF
    return state ^ _ONES
