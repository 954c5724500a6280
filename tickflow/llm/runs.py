"""Front-coded sorted runs and their merge by a loser tree.

A run is a sorted list of byte strings in which each string is stored as the
length of the prefix it shares with the one before it, and the rest.  Merging
uses those lengths: every string in the tree carries the length of the prefix
it shares with the last winner.  Of two strings the one that shares more is the
smaller; only at equal lengths are bytes compared, and only those after the
known prefix.  No known prefix is compared twice.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end and a[known] == b[known]:
        known += 1
    return known


def encode_run(keys: Sequence[bytes], values: Sequence[int]) -> bytes:
    """Pack sorted keys, each with a whole number, into one compressed block."""
    shared = np.zeros(len(keys), np.int32)
    sizes = np.fromiter(map(len, keys), np.int32, len(keys))
    before, rest = b"", []
    for i, key in enumerate(keys):
        # Neighbours often share long prefixes: compare in steps of 16 bytes first.
        n = 0
        while key[n:n + 16] == before[n:n + 16] and n + 16 <= len(key) and n + 16 <= len(before):
            n += 16
        shared[i] = n = shared_prefix(before, key, n)
        rest.append(key[n:])
        before = key
    raw = b"".join([struct.pack("<I", len(keys)), shared.tobytes(), sizes.tobytes(), np.asarray(values, np.int64).tobytes(), *rest])
    return struct.pack("<Q", len(raw)) + pa.compress(raw, codec="zstd", asbytes=True)


def decode_run(block: bytes) -> Iterator[tuple[int, bytes, int]]:
    """``(prefix shared with the key before, key, value)`` in order."""
    size, = struct.unpack_from("<Q", block)
    raw = pa.decompress(block[8:], decompressed_size=size, codec="zstd", asbytes=True)
    n, = struct.unpack_from("<I", raw)
    shared = np.frombuffer(raw, np.int32, n, 4).tolist()
    sizes = np.frombuffer(raw, np.int32, n, 4 + 4 * n).tolist()
    values = np.frombuffer(raw, np.int64, n, 4 + 8 * n).tolist()
    at, key = 4 + 16 * n, b""
    for i in range(n):
        end = at + sizes[i] - shared[i]
        key = key[:shared[i]] + raw[at:end]
        at = end
        yield shared[i], key, values[i]


def merge_runs(blocks: Sequence[bytes]) -> Iterator[tuple[int, bytes, int]]:
    """Merge runs into one sorted stream of ``(prefix shared with the key before, key, value)``."""
    runs = [decode_run(b) for b in blocks]
    width = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, None, 0)
    head = [next(r, done) for r in runs] + [done] * (width - len(runs))
    # Until a first winner is known, every string shares nothing with it.
    shared = [h[0] if h[1] is not None else -1 for h in head]
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads; the loser's known prefix becomes that with the winner."""
        x, y = shared[a], shared[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        p, q = head[a][1], head[b][1]
        n = shared_prefix(p, q, x)
        if p[n:n + 1] <= q[n:n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    level = list(range(width))
    node = width
    while len(level) > 1:
        node //= 2
        winners = []
        for i in range(0, len(level), 2):
            win, lose = play(level[i], level[i + 1])
            losers[node + i // 2] = lose
            winners.append(win)
        level = winners
    winner = level[0]
    while head[winner][1] is not None:
        yield shared[winner], head[winner][1], head[winner][2]
        head[winner] = step = next(runs[winner], done)
        shared[winner] = step[0]
        node = (winner + width) // 2
        while node:
            other = losers[node]
            x, y = shared[winner], shared[other]
            if x < y or x == y and x >= 0:
                won, lost = play(winner, other)
                losers[node], winner = lost, won
            node //= 2
