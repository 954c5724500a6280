"""Removal of long passages that occur more than once in a corpus.

A sparse suffix array finds them.  Every stretch of ``length`` bytes holds an
anchor: the position whose next few bytes hash lowest among its first
positions.  Equal stretches have equal anchors, so only the suffixes that start
at anchors, about one position in 150, are sorted.  Each task sorts its own
suffixes into front-coded runs, the runs are exchanged by key range, and a loser
tree merges each range without comparing known prefixes again.  Suffixes that
meet an equal neighbour lead to the repeated passages.

Around those anchors an exact pass decides for each single start position
whether its ``length`` bytes occur elsewhere.  Where a whole neighbourhood is
repeated one comparison settles all its positions; only the ends of passages
are looked at position by position.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import SpanHasher, partitions, text_blocks
from tickflow.llm.runs import encode_run, merge_runs
from tickflow.session import saved

#: Suffixes in one sorted run at most.
RUN = 200_000

#: Passage ends with the same anchor text that one task compares at most.
ENDS = 20_000


class Anchors:
    """The anchors of one block of texts: position, and first and last start of the stretches it stands for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, reach: int):
        self.hashes = spans = SpanHasher(data)
        self.key = length - reach + 1
        gram = min(8, self.key)
        empty = np.empty(0, np.int64)
        self.at = self.low = self.high = self.text = empty
        if len(data) < length:
            return
        n = len(data) - gram + 1
        order = (spans.sums[gram:] - spans.sums[:n]) * spans.down[:n] * np.uint64(0xD6E8FEB86659FD93)
        order = (order >> np.uint64(31) << np.uint64(31)) | np.arange(n, dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        if width < reach:
            order = np.minimum(order[:width - reach], order[reach - width:])
        sizes = np.diff(offsets)
        last = np.repeat(offsets[1:], sizes)[:len(order)] - length
        starts = np.flatnonzero(np.arange(len(last)) <= last)
        if not len(starts):
            return
        at = (order[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) > 1)]))
        self.at, self.low = at[new], starts[new]
        self.high = starts[np.append(new[1:], len(starts)) - 1]
        self.text = np.searchsorted(offsets, self.low, "right") - 1


def _anchor_keys(data: np.ndarray, anchors: Anchors) -> list[bytes]:
    raw, size = data.tobytes(), anchors.key
    return [raw[a:a + size] for a in anchors.at.tolist()]


def range_borders(docs: DataFrame, length: int, reach: int, ranges: int) -> list[bytes]:
    """Keys that cut the suffixes into ranges of about equal size, from a sample of ten documents a range.

    The sample only balances the exchange; it has no influence on what is found.
    """
    def run(batches):
        for rows, data, offsets in text_blocks(batches):
            keys = _anchor_keys(data, Anchors(data, offsets, length, reach))
            yield pa.RecordBatch.from_arrays([pa.array(keys[::max(1, len(keys) // (4 * rows.num_rows))], pa.binary())], names=["key"])

    share = min(1.0, 10 * ranges / max(1, docs.count()))
    keys = sorted(bytes(r.key) for r in docs.select("text").sample(share, 1).mapInArrow(run, "key binary").collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def repeated_suffixes(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """Hashes of the anchor suffixes that occur twice or more, by a distributed merge sort."""
    borders = docs.sparkSession.sparkContext.broadcast(range_borders(docs, length, reach, partitions(docs.sparkSession)))

    def blocks(keys: list[bytes]):
        """One sorted run, cut at the range borders; equal keys are stored once, marked by 1."""
        keys.sort()
        first = [i for i, k in enumerate(keys) if not i or k != keys[i - 1]]
        again = [int(j - i > 1) for i, j in pairwise([*first, len(keys)])]
        keys = [keys[i] for i in first]
        cuts = [0, *(bisect_left(keys, b) for b in borders.value), len(keys)]
        parts = [(i, encode_run(keys[a:b], again[a:b])) for i, (a, b) in enumerate(pairwise(cuts)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())],
                                          names=["range", "run"])

    def sort(batches):
        keys: list[bytes] = []
        for _, data, offsets in text_blocks(batches):
            keys += _anchor_keys(data, Anchors(data, offsets, length, reach))
            if len(keys) >= RUN:
                yield blocks(keys)
                keys = []
        if keys:
            yield blocks(keys)

    def merge(table: pa.Table) -> pa.Table:
        found: list[bytes] = []
        size, before = length - reach + 1, 0
        for shared, key, again in merge_runs(table.column("run").to_pylist()):
            if shared == size:
                if before == 0:
                    found.append(key)
                before = 1
            else:
                before = again
                if again:
                    found.append(key)
        data = np.frombuffer(b"".join(found), np.uint8)
        starts = np.arange(len(found)) * size
        return pa.table({"suffix": SpanHasher(data)(starts, starts + size).view(np.int64)})

    return docs.select("text").mapInArrow(sort, "range int, run binary").groupBy("range").applyInArrow(merge, "suffix long")


def neighbourhoods(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """Every anchor with the hash of its suffix and that of the whole text its stretches cover."""
    def run(batches):
        for rows, data, offsets in text_blocks(batches):
            a = Anchors(data, offsets, length, reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.hashes(a.at, a.at + a.key).view(np.int64)), pa.array(a.hashes(a.low, a.high + length).view(np.int64)),
                 rows.column(0).take(pa.array(a.text)), pa.array((a.low - offsets[a.text]).astype(np.int32)),
                 pa.array((a.high - a.low + 1).astype(np.int32))], names=["suffix", "whole", "doc_id", "low", "n"])

    return docs.mapInArrow(run, "suffix long, whole long, doc_id long, low int, n int")


def single_positions(ends: DataFrame, length: int, tasks: int) -> DataFrame:
    """Start positions near passage ends whose ``length`` bytes occur elsewhere.

    ``ends`` has texts with the anchors to look at.  Positions that repeat
    within a block are settled there and only one of them travels on.
    """
    def hashes(batches):
        for rows, data, offsets in text_blocks(batches):
            spans, ids = SpanHasher(data), rows.column(0).to_pylist()
            entries = [(i, e) for i, own in enumerate(rows.column(2).to_pylist()) for e in own]
            sizes = np.array([e["n"] for _, e in entries])
            begins = np.array([offsets[i] + e["low"] for i, e in entries])
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            starts = np.repeat(begins, sizes) + step
            found = spans(starts, starts + length)
            _, first, which, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
            again = times[which] > 1
            sent = np.zeros(len(found), bool)
            sent[first] = True
            out: list[tuple] = []
            for (i, e), stop in zip(entries, np.cumsum(sizes).tolist()):
                own = slice(stop - e["n"], stop)
                steps, values, known, go = step[own].astype(np.int32), found[own], again[own], sent[own]
                for salt in range(e["salts"]):
                    mine = go & (values % np.uint64(e["salts"]) == salt) if e["salts"] > 1 else go
                    settled = steps[known].tobytes() if not salt else b""
                    if mine.any() or settled:
                        task = (e["suffix"] + salt * 0x9E3779B1) % tasks
                        out.append((task, ids[i], e["low"], steps[mine].tobytes(), values[mine].tobytes(), settled))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 6, (pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3))],
                names=["task", "doc_id", "low", "steps", "hashes", "settled"])

    def match(table: pa.Table) -> pa.Table:
        values = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("hashes")]
        _, which, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        again = np.split(times[which] > 1, np.cumsum([len(v) for v in values])[:-1])
        steps = [np.frombuffer(s, np.int32)[a].tobytes() + known for s, a, known in
                 zip(table.column("steps").to_pylist(), again, table.column("settled").to_pylist())]
        out = pa.table({"doc_id": table.column("doc_id"), "low": table.column("low"), "steps": pa.array(steps, pa.binary())})
        return out.filter(pa.array([len(s) > 0 for s in steps], pa.bool_()))

    return (ends.mapInArrow(hashes, "task long, doc_id long, low int, steps binary, hashes binary, settled binary")
            .groupBy("task").applyInArrow(match, "doc_id long, low int, steps binary"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes that repeated passages cover.

    A byte goes if it lies in any ``length``-byte stretch of a text's UTF-8
    form that also starts elsewhere, in the same document or another; stretches
    may overlap, never cross documents, and are judged on the whole input.
    Every copy goes, the first one too.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and ``kept_text``,
    in which characters cut in half are dropped.  A null text counts as empty.
    """
    reach = max(1, 3 * length // 4)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    near = saved(neighbourhoods(texts, length, reach).join(repeated_suffixes(texts, length, reach).distinct(), "suffix", "left_semi"))
    same = near.groupBy("suffix", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "low")).alias("first"))
    ends = (same.groupBy("suffix").agg(F.min("times").alias("fewest"), F.count("*").alias("kinds")).where("fewest = 1")
            .select("suffix", F.ceil(F.col("kinds") / ENDS).cast("int").alias("salts")))
    judged = saved(near.join(same.join(ends, "suffix", "left"), ["suffix", "whole"])
                   .withColumn("looked", F.expr("salts is not null and (times = 1 or first = struct(doc_id, low))"))
                   .where("times > 1 or looked").select("suffix", "doc_id", "low", "n", "times", "looked", "salts"))
    looked = judged.where("looked").groupBy("doc_id").agg(F.collect_list(F.struct("suffix", "low", "n", "salts")).alias("entries"))
    single = single_positions(texts.join(looked, "doc_id"), length, 4 * partitions(docs.sparkSession))
    found = (judged.where("times > 1").select("doc_id", "low", "n", F.lit(None).cast("binary").alias("steps"))
             .union(single.select("doc_id", "low", F.lit(0), "steps"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("low", "n", "steps")).alias("found")))

    def cut(batches):
        for rows, data, offsets in text_blocks(batches):
            out = []
            for i, own in enumerate(rows.column(2).to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                for e in own or ():
                    starts = e["low"] + (np.arange(e["n"]) if e["steps"] is None else np.frombuffer(e["steps"], np.int32))
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = text[~gone].tobytes() if own else text.tobytes()
                runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                out.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 3, pa.string(), pa.string())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return texts.join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
