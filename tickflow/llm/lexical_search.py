"""Ranked lexical search: the best documents for each item of a query table, over all documents.

Scores are sums of whole-number term weights times whole-number term impacts, so
a block of items against a block of documents is one dense matrix product.  It
runs in float64 on the BLAS library, which is exact as long as every partial sum
stays below 2**53: the vocabulary of an item tile is cut into slices that keep
to this bound, and the slices are added as 64-bit integers.

Each document is read once for a block of items.  What is kept of it are its
length and how often it holds each of the items' terms; document counts, weights
and scores all come from that.  Every task keeps its own best documents for each
item, all that tie with the last one included until the final order is known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import LOWER, SpanHasher, text_blocks, word_spans
from tickflow.session import saved

#: Distinct (item, term) pairs that are searched for at once; bounds what is sent to every task.
BLOCK_TERMS = 400_000

#: Items and documents of one matrix product.
ITEM_TILE, DOCUMENT_TILE = 64, 512

#: Terms of one matrix product.  A weight is at most 1000 * ln(2**64) < 44_400 and an impact
#: below 1_000_000, so a partial sum stays below 4096 * 44_400 * 10**6 < 2**48.
TERM_SLICE = 4096

#: ASCII letters (in lower case), digits and all bytes of other characters make terms; the rest ends them.
_TERM_BYTE = LOWER.copy()
_TERM_BYTE[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def text_terms(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For each block of rows, the hash of every term and where each text's terms begin in that list."""
    for rows, data, offsets in text_blocks(batches):
        data = _TERM_BYTE[data]
        starts, ends, firsts = word_spans(data, offsets)
        yield rows, SpanHasher(data)(starts, ends).view(np.int64), firsts


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item, as hashes."""
    def run(batches):
        for rows, terms, firsts in text_terms(batches):
            own = [np.unique(t) for t in np.split(terms, firsts[1:-1])]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(own, pa.list_(pa.int64()))], names=["item_id", "terms"])

    found = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "item_id long, terms array<long>")
    return found.select("item_id", F.explode("terms").alias("term")).distinct()


def term_counts(docs: DataFrame, vocabulary) -> DataFrame:
    """Length in terms of every document, and its counts of the terms in the broadcast sorted ``vocabulary``."""
    def run(batches):
        known = vocabulary.value
        for rows, terms, firsts in text_terms(batches):
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            held = np.flatnonzero(known[at] == terms)
            owner = np.searchsorted(firsts, held, "right") - 1
            pairs, times = np.unique(owner * len(known) + at[held], return_counts=True)
            owner, term = np.divmod(pairs, len(known))
            ends = np.searchsorted(owner, np.arange(rows.num_rows + 1))
            as_lists = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(firsts), pa.int64()), as_lists(term), as_lists(times)],
                                             names=["doc_id", "length", "terms", "times"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, length long, terms array<int>, times array<int>"))


def document_frequencies(counts: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms occurs."""
    def run(batches):
        total = np.zeros(size, np.int64)
        for rows in batches:
            total += np.bincount(rows.column(0).flatten().to_numpy(), minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(total[term])], names=["term", "docs"])

    out = np.zeros(size, np.int64)
    for term, docs in counts.select("terms").mapInArrow(run, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        out[term] = docs
    return out


class ItemTile:
    """Some items with a dense weight matrix over the terms that occur in them."""

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int):
        self.items, row = np.unique(items, return_inverse=True)
        own, column = np.unique(terms, return_inverse=True)
        self.place = np.full(size, -1, np.int32)
        self.place[own] = np.arange(len(own))
        self.weights = np.zeros((len(self.items), len(own)))
        self.weights[row, column] = weights[terms]

    def scores(self, document: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
        """Score of every item (row) for every document (column)."""
        place = self.place[terms]
        total = np.zeros((len(self.items), documents), np.int64)
        for low in range(0, self.weights.shape[1], TERM_SLICE):
            weights = self.weights[:, low:low + TERM_SLICE]
            inside = (place >= low) & (place < low + TERM_SLICE)
            tile = np.zeros((weights.shape[1], documents))
            tile[place[inside] - low, document[inside]] = impacts[inside]
            total += (weights @ tile).astype(np.int64)
        return total


class Best:
    """The ``top`` best documents of each item so far; equal scores by smaller id."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)  # a score that still counts
        self.rows = np.empty((3, 0), np.int64)  # item, score, document
        self.new: list[np.ndarray] = []

    def add(self, first: int, scores: np.ndarray, documents: np.ndarray) -> None:
        """Offer a tile of scores whose first row is item ``first``."""
        item, column = np.nonzero(scores >= self.least[first:first + len(scores), None])
        self.new.append(np.stack([item + first, scores[item, column], documents[column]]))
        if sum(n.shape[1] for n in self.new) > max(100_000, 2 * self.top * len(self.least)):
            self.settle()

    def settle(self) -> np.ndarray:
        """Drop all that is no longer among the best."""
        item, score, document = np.concatenate([self.rows, *self.new], axis=1)
        order = np.lexsort((document, -score, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        self.rows, self.new = np.stack([item, score, document])[:, order[rank < self.top]], []
        last = order[rank == self.top - 1]
        self.least[item[last]] = score[last]
        return self.rows


def best_documents(counts: DataFrame, ids: pa.Array, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, total: int,
                   length: int, top: int) -> DataFrame:
    """Every task's best documents for each item.

    ``items`` and ``terms`` are pairs of places in ``ids`` and in the vocabulary, by rising item.
    """
    shared = counts.sparkSession.sparkContext.broadcast((ids, items, terms, weights))

    def run(batches):
        ids, items, terms, weights = shared.value
        edges = np.searchsorted(items, np.arange(0, len(ids) + ITEM_TILE, ITEM_TILE))
        tiles = [ItemTile(items[a:b], terms[a:b], weights, len(weights)) for a, b in zip(edges, edges[1:])]
        best = Best(len(ids), top)
        for batch in batches:
            for low in range(0, batch.num_rows, DOCUMENT_TILE):
                rows = batch.slice(low, DOCUMENT_TILE)
                documents = rows.column(0).to_numpy()
                # Python's whole numbers have no upper bound, as the product of all three may need.
                m = np.array([100 - 50 + 50 * n * total // length for n in rows.column(1).to_pylist()], np.int64)
                held, times = rows.column(2).flatten().to_numpy(), rows.column(3).flatten().to_numpy().astype(np.int64)
                document = np.repeat(np.arange(len(documents)), rows.column(2).value_lengths().to_numpy())
                impacts = 1_000_000_000 * times // (1000 * times + 20 * m[document])
                for number, tile in enumerate(tiles):
                    best.add(number * ITEM_TILE, tile.scores(document, held, impacts, len(documents)), documents)
        item, score, document = best.settle()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(document), pa.array(score)], names=["item_id", "doc_id", "score"])

    return counts.where("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def _first(rows: DataFrame, top: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters (A-Z in lower case), digits and non-ASCII
    characters in the whole text.  A term weighs ``floor(1000 * ln((2N + 2) /
    (2 df + 1)))`` for N documents with terms, df of them with this one.  A
    document that holds it tf times adds that weight times ``10**9 tf div
    (1000 tf + 20 m)``, where m is 50 plus 50 times the document's length over
    the mean length.  Only scores above 0 count; equal ones rank by smaller id.

    Null and empty texts have no terms: such items get no rows, such documents
    are never found.  Rows of one ``item_id`` are one item with all their terms.
    A document row that is repeated is ranked each time; rows without a
    ``doc_id`` are left out.  Texts may be of any length, and other columns are
    ignored.  Without documents or items the result is empty.
    """
    spark = docs.sparkSession
    pairs = saved(item_terms(items))
    blocks = -(-pairs.count() // block_terms)
    found = []
    for block in range(blocks):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        items_of = pc.dictionary_encode(own.column("item_id"), null_encoding="encode").chunk(0)
        vocabulary, term = np.unique(own.column("term").to_numpy(), return_inverse=True)
        order = np.argsort(items_of.indices.to_numpy(), kind="stable")
        counts = saved(term_counts(docs, spark.sparkContext.broadcast(vocabulary)))
        total, length = counts.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not total:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in document_frequencies(counts, len(vocabulary)).tolist()])
        rows = best_documents(counts, items_of.dictionary, items_of.indices.to_numpy()[order], term[order], weights, total, length, top)
        found.append(_first(rows.withColumn("part", F.spark_partition_id() % 64), top, "item_id", "part"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return _first(reduce(DataFrame.union, found), top, "item_id").select("item_id", "rank", "doc_id", "score")
