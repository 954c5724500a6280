"""Shared helpers: table reading and byte-level text arrays.

The array helpers work on one Arrow batch at a time.  They see a batch of
texts as one run of UTF-8 bytes plus the offset of each text, so words,
lines and n-grams of many texts are found with a few numpy passes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that one numpy pass works on; bounds a task's memory.
BLOCK_BYTES = 2 << 20

#: Bytes that end a word: space, and tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps the bytes of A-Z to a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(os.path.join(root, name + ".parquet"))


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions the session asks for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_blocks(batches, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches, each with its texts as bytes and their offsets.

    A slice holds about ``BLOCK_BYTES`` of text, or one text where that is
    longer.  A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(low, high - low), data[ends[low]:ends[high]], ends[low:high + 1] - ends[low]
            low = high


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES * 5 // 4)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class SpanHasher:
    """64-bit hashes of any byte spans of one block, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin in that list.

    Words are runs of bytes other than space and tab to carriage return;
    they never cross from one text to the next.
    """
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    first = inside & (before | edge[:-1])
    last = inside & (after | edge[1:])
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum(first, out=count[1:])
    return np.flatnonzero(first), np.flatnonzero(last) + 1, count[offsets]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9FB21C651E98DF25) + words[i:i + n]
    return mix(total)
