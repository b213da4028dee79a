"""Simple-8b coding of whole numbers, in blocks that decode without loops over words.

A stream is little-endian: the number of values, the number of blocks and the
number of large values (three unsigned 64-bit integers), the first word of each
block, the words, and the large values. A word's upper four bits select how
many values its lower 60 bits hold, all of one width. Values of more than 60
bits are escaped: selector 0 holds the place of one in the list of large values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values in a word and their width, by selector; selector 0 is the escape, 15 is not used.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])


def encode(values: np.ndarray) -> bytes:
    """Pack unsigned integers; each word takes as many values as fit."""
    values = np.ascontiguousarray(values, dtype="<u8")
    n, blocks = len(values), -(-len(values) // BLOCK)
    # Bits needed by each value; behind its last value a block is padded with zeros.
    padded = np.zeros((blocks, BLOCK + COUNTS.max()), dtype=np.uint8)
    bits = np.zeros(blocks * BLOCK, dtype=np.uint8)
    bits[:n] = _bit_lengths(values)
    padded[:, :BLOCK] = bits.reshape(blocks, BLOCK)
    chosen = np.zeros((blocks, BLOCK), dtype=np.uint8)
    widest = {1: padded}
    for count in (2, 4, 8, 16, 32):
        half = widest[count // 2]
        widest[count] = np.maximum(half[:, : -count // 2], half[:, count // 2 :])
    for selector in range(14, 0, -1):
        count = int(COUNTS[selector])
        half = 1 << (count.bit_length() - 1)
        most = np.maximum(widest[half][:, :BLOCK], widest[half][:, count - half : count - half + BLOCK])
        np.copyto(chosen, selector, where=most <= WIDTHS[selector])
    chosen = chosen.ravel()
    # Follow the words of all blocks at once.
    at = np.arange(blocks) * BLOCK
    limits = np.minimum(at + BLOCK, n)
    is_start = np.zeros(n, dtype=bool)
    while len(at):
        is_start[at] = True
        at = at + COUNTS[chosen[at]]
        going = at < limits
        at, limits = at[going], limits[going]
    starts = np.flatnonzero(is_start)
    taken = np.diff(np.append(starts, n))
    selectors = chosen[starts]
    words = np.zeros(len(starts), dtype="<u8")
    for selector in range(1, 15):
        own = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector] if len(own) else 0):
            more = own[taken[own] > k]
            words[more] |= values[starts[more] + k] << np.uint64(k * WIDTHS[selector])
    escaped = np.flatnonzero(selectors == 0)
    words[escaped] = np.arange(len(escaped))
    words |= selectors.astype("<u8") << np.uint64(60)
    first = np.searchsorted(starts, np.arange(blocks) * BLOCK)
    head = np.array([n, blocks, len(escaped), *first], dtype="<u8")
    return head.tobytes() + words.tobytes() + values[starts[escaped]].tobytes()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs."""
    if len(values) and int(values.max()) < len(_SMALL):
        return _SMALL[values]
    lengths = np.zeros(len(values), dtype=np.uint8)
    for bit in range(64):
        lengths += values >> np.uint64(bit) > 0
    return lengths


_SMALL = np.ceil(np.log2(np.arange(1 << 17) + 1.0)).astype(np.uint8)


def decode(stream: bytes) -> np.ndarray:
    """The values of a stream, as unsigned 64-bit integers."""
    data = np.frombuffer(stream, dtype="<u8")
    n, blocks, large = (int(x) for x in data[:3])
    first = data[3 : 3 + blocks].astype(np.int64)
    words = data[3 + blocks : len(data) - large]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    # A block's last word may be padded: its values end where the next block starts.
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), np.diff(np.append(first, len(words))))
    starts = before - before[first][block] + block * BLOCK if blocks else before
    counts = np.minimum(counts, np.minimum((block + 1) * BLOCK, n) - starts)
    out = np.zeros(n, dtype="<u8")
    for selector in range(1, 15):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector] if len(own) else 0):
            more = own[counts[own] > k]
            out[starts[more] + k] = (words[more] >> np.uint64(k * WIDTHS[selector])) & mask
    escaped = selectors == 0
    out[starts[escaped]] = data[len(data) - large :][(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out
