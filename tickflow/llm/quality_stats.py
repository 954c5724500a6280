"""Word, symbol and repetition counts of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import SpanHasher, sequence_hashes, text_blocks, word_spans

#: Counts per document, in output order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_MARK = np.zeros(256, np.int64)
_MARK[list(b"!?=_~^{}[]\\/@+")] = 1
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
#: One for every byte that starts a code point.
_POINT = np.ones(256, np.int64)
_POINT[0x80:0xC0] = 0


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def _repeated_words(windows: np.ndarray, width: int, n: int) -> int:
    """Words inside windows that occur twice or more in the text."""
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    if not again.any():
        return 0
    cover = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + width, -1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def block_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of every text in one block of bytes."""
    spans = SpanHasher(data)
    starts, ends, firsts = word_spans(data, offsets)
    words = spans(starts, ends)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside[:-1])
    out = {name: np.zeros(len(offsets) - 1, np.int64) for name in COUNTS}
    out["n_words"] = np.diff(firsts)
    out["word_chars"] = _sums(_POINT[data] * inside, offsets)
    out["n_symbols"] = _sums(_SYMBOL[data], offsets)
    out["n_marks"] = _sums(_MARK[data], offsets)
    out["n_upper"] = _sums(_UPPER[data], offsets)
    # A line belongs to the text its first byte is in, and counts if it holds a word.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    text_of = np.searchsorted(offsets, line_starts, "right") - 1
    next_break = np.concatenate([breaks, [len(data)]])[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(next_break, offsets[text_of + 1])
    holds = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines, text_of = spans(line_starts[holds], line_ends[holds]), text_of[holds]
    line_firsts = np.searchsorted(text_of, np.arange(len(offsets)))
    out["n_lines"] = np.diff(line_firsts)
    for i in range(len(offsets) - 1):
        own = lines[line_firsts[i]:line_firsts[i + 1]]
        if len(own) > 1:
            out["n_dup_lines"][i] = len(own) - len(np.unique(own))
        n = firsts[i + 1] - firsts[i]
        if n > 5:
            out["n_repeat_words"][i] = _repeated_words(sequence_hashes(words[firsts[i]:firsts[i + 1]], 5), 5, n)
    return out


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document's whole text; a null text has none of anything.

    ``word_chars`` counts code points inside words, ``n_dup_lines`` lines with
    a word that equal an earlier line of the text, and ``n_repeat_words`` words
    inside five-word windows that the text holds twice or more.
    """
    def count(batches):
        for rows, data, offsets in text_blocks(batches):
            counts = block_counts(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                                             names=["doc_id", *COUNTS])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)
