"""Canonical Huffman codes of limited length for arrays of token ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits per symbol, at most ``max_bits``, that make the counted symbols shortest (package-merge)."""
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    if len(weights) < 2:
        return np.ones(len(weights), np.uint8)
    if len(weights) > 1 << max_bits:
        raise ValueError(f"{len(weights)} symbols need more than {max_bits} bits")
    levels, items = [], weights
    for level in range(max_bits):
        if level:
            pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
            both = np.concatenate([weights, pairs])
            ranked = np.argsort(both, kind="stable")
            items = both[ranked]
            levels.append(np.cumsum(ranked < len(weights)))
        else:
            levels.append(np.arange(1, len(weights) + 1))
    lengths, taken = np.zeros(len(weights), np.uint8), 2 * len(weights) - 2
    for symbols in reversed(levels):
        if taken:
            used = symbols[taken - 1]
            lengths[:used] += 1
            taken = 2 * (taken - used)
    result = np.empty_like(lengths)
    result[order] = lengths
    return result


class Code(NamedTuple):
    """Codes by symbol for writing, and by the next ``bits`` bits for reading."""

    bits: int
    word: np.ndarray
    length: np.ndarray
    symbol_at: np.ndarray
    length_at: np.ndarray


def canonical_code(symbols: np.ndarray, lengths: np.ndarray) -> Code:
    """The code in which words ascend by length, then by symbol; lengths alone define it."""
    order = np.lexsort((symbols, lengths))
    symbols, lengths = symbols[order].astype(np.int64), lengths[order].astype(np.int64)
    bits = int(lengths.max(initial=1))
    room = 1 << (bits - lengths)
    start = np.cumsum(room) - room
    word, length = (np.zeros(int(symbols.max(initial=0)) + 1, np.uint64) for _ in range(2))
    word[symbols], length[symbols] = start >> (bits - lengths), lengths
    symbol_at, length_at = (np.zeros(1 << bits, np.int64) for _ in range(2))
    symbol_at[: room.sum()], length_at[: room.sum()] = np.repeat(symbols, room), np.repeat(lengths, room)
    return Code(bits, word, length, symbol_at, length_at)


def pack(ids: np.ndarray, code: Code, block: int) -> tuple[bytes, bytes]:
    """The ids' code words end to end, and the bit offset of every ``block``-th id."""
    lengths = code.length[ids]
    ends = np.cumsum(lengths, dtype=np.uint64)
    starts = ends - lengths
    words = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
    shifted = code.word[ids] << (np.uint64(64) - lengths - (starts & np.uint64(31)))
    at = (starts >> np.uint64(5)).astype(np.int64)
    # Code words don't overlap, so adding them up is joining their bits; sums stay exact below 2**53.
    high = np.bincount(at, shifted >> np.uint64(32), minlength=words)
    low = np.bincount(at + 1, shifted & np.uint64(0xFFFFFFFF), minlength=words)
    return (high + low).astype(">u4").tobytes(), starts[::block].astype("<u8").tobytes()


def unpack(payload: bytes, offsets: bytes, count: int, code: Code, block: int) -> np.ndarray:
    """The ``count`` packed ids; all blocks are read side by side, one id of each at a time."""
    at = np.frombuffer(offsets, "<u8").astype(np.int64)
    half = np.append(np.frombuffer(payload, ">u4"), [0, 0]).astype(np.uint64)
    window = half[:-1] << np.uint64(32) | half[1:]
    last, free, mask = len(window) - 1, 64 - code.bits, (1 << code.bits) - 1
    ids = np.empty((min(block, count), len(at)), np.uint32)
    for row in ids:
        next_bits = (window[np.minimum(at >> 5, last)] >> (free - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
        row[:] = code.symbol_at[next_bits]
        at += code.length_at[next_bits]
    return ids.T.reshape(-1)[:count] if count else np.empty(0, np.uint32)
