"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Every set gets a few dozen minwise
tokens, the smallest members under independent hash functions.  A tree starts
by sending each set down the branches named by two chosen tokens; a node that
is still crowded chooses another token by its own path and branches again, so
similar sets stay together and others part.  Small nodes are compared
exhaustively on the full sets.  One tree misses a pair of similarity 0.8 with a
chance of 0.04, or 0.24 if it has to pass two crowded nodes; independent trees
repeat the search, which leaves a chance below one in a thousand for a pair that
only meets in crowded nodes and of a few in a million for all others.

Sets that merely share a common passage would crowd the nodes without being
similar enough.  Members that no other set has bound how similar a set can be to
any other, and so how large a partner may be.  A set without a possible partner
takes no part, and one that is out of reach of a node's other sets leaves it.

Crowded groups never meet in one task.  Equal sets count once.  A crowded node
is first compared with its most typical member, in chunks; what that already
joins into one component is not compared again.  Where few members are outside a
node's largest component, or at full depth, those are compared with the whole
node, in chunks, so no link is lost.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import LOWER, SpanHasher, sequence_hashes, text_blocks, word_spans
from tickflow.llm.components import components
from tickflow.session import saved

#: Minwise tokens per set.
TOKENS = 24

#: Independent trees.
TREES = 8

#: Sets that one task compares with each other at most.
NODE = 600

#: Buckets in which set members are counted to tell rare ones from common ones.
BUCKETS = 1 << 16

_SEEDS = np.random.default_rng(7).integers(0, 2**63, (2, TOKENS, 1), dtype=np.uint64)


def shingle_sets(batches, width: int):
    """For each block of documents its rows and the sorted shingle hashes of every text."""
    for rows, data, offsets in text_blocks(batches):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets)
        words = SpanHasher(data)(starts, ends)
        yield rows, [np.unique(sequence_hashes(own, min(width, len(own)))) if len(own) else own
                     for own in np.split(words, firsts[1:-1])]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit set identity and the minwise tokens of every document."""
    def run(batches):
        for rows, sets in shingle_sets(batches, width):
            tokens = [((s ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))).min(axis=1).view(np.int64) if len(s) else None for s in sets]
            identity = [np.array([s.sum(dtype=np.uint64), (s * (s >> np.uint64(7))).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(identity, pa.binary()),
                 pa.array(tokens, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "identity", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, identity binary, tokens array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of every document, as packed 64-bit hashes."""
    def run(batches):
        for rows, sets in shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest members of every set, one more than any set of at least ``percent`` similarity can lack.

    Members are counted by bucket, so the choice is a good guess only.
    """
    def members(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("shingles")]

    def count(batches):
        for batch in batches:
            if len(batch):
                times = np.bincount((np.concatenate(members(batch)) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(times)), pa.array(times[times > 0])], names=["bucket", "n"])

    times = np.zeros(BUCKETS, np.int64)
    for bucket, n in sets.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        times[bucket] = n

    def run(batches):
        for batch in batches:
            found = [s[np.argsort(times[s % np.uint64(BUCKETS)], kind="stable")[:len(s) - -(-percent * len(s) // 100) + 1]]
                     for s in members(batch)]
            if found:
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found).view(np.int64))], names=["doc_id", "member"])

    return sets.select("doc_id", "shingles").mapInArrow(run, "doc_id long, member long")


def with_reach(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of sets that may have a partner, with the size that it has at most as ``reach``.

    With ``own`` members that no other set has, a set of ``n`` shares at most
    ``n - own`` with a partner.  It is safe to overlook some of those members.
    """
    own = (rarest(sets, percent).groupBy("member").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
           .where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own")))
    return (rows.join(own, "doc_id", "left")
            .withColumn("reach", F.expr(f"{100 + percent} * (n_shingles - coalesce(own, 0)) div {percent} - n_shingles"))
            .where(F.col("reach") * 100 >= F.col("n_shingles") * percent).drop("own"))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs of at least ``percent`` similarity would.

    Searches outward from one set after another and compares each reached set
    only with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    vocabulary, members = np.unique(np.concatenate(sets), return_inverse=True)
    new = np.ones(len(sets), bool)
    links: list[tuple[int, int]] = []
    for seed in range(len(sets)):
        waiting = [seed] if new[seed] else []
        new[seed] = False
        while waiting and new.any():
            i = waiting.pop()
            present = np.zeros(len(vocabulary), np.int64)
            present[members[starts[i]:starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(present[members], starts)
            found = np.flatnonzero(new & (100 * shared >= percent * (sizes + sizes[i] - shared)))
            new[found] = False
            links += [(i, int(j)) for j in found]
            waiting += found.tolist()
    return links


def compared(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each task, confirmed on their full sets."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        links = spanning_links([np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")], percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return tasks.distinct().join(sets, "doc_id").groupBy("task").applyInArrow(run, "a long, b long")


def path_nodes(rows: DataFrame, trees: range) -> DataFrame:
    """The first nodes of each set in the given trees: two chosen tokens a tree."""
    first = F.array(*[F.xxhash64(F.lit(p), F.col("tokens")[p]) for t in trees for p in (2 * t, 2 * t + 1)])
    return rows.withColumn("node", F.explode(first)).drop("tokens")


def branched(crowded: DataFrame, rows: DataFrame) -> DataFrame:
    """Members of crowded nodes, sent down the branch of a token that the node's path chooses."""
    chosen = F.expr(f"cast(pmod(xxhash64(node, 1), {TOKENS}) as int)")
    return (crowded.select("node", "doc_id").join(rows, "doc_id")
            .withColumn("node", F.xxhash64("node", F.get("tokens", chosen))).drop("tokens"))


def unsettled(rows: DataFrame) -> DataFrame:
    """Rows of nodes whose members are in more than one component so far; equal nodes once, with their size.

    Sets that can only have smaller partners than the node offers are left out.
    """
    smallest = rows.groupBy("node").agg(F.min("n_shingles").alias("smallest"))
    rows = saved(rows.join(smallest, "node").where("reach >= smallest").drop("smallest"))
    nodes = (rows.groupBy("node").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"),
                                      F.sum(F.xxhash64("doc_id").cast("decimal(20)")).alias("members"))
             .where("low < high").groupBy("size", "members").agg(F.min("node").alias("node")))
    return saved(rows.join(nodes.select("node", "size"), "node"))


def in_chunks(crowded: DataFrame, chosen: DataFrame) -> DataFrame:
    """Tasks that compare the ``chosen`` members of each crowded node with the whole node.

    Both sides are dealt into chunks by a hash, and each pair of chunks is a task.
    """
    half = NODE // 2
    sizes = chosen.groupBy("node").agg(F.ceil(F.count("*") / half).alias("parts"))
    every = (crowded.join(sizes, "node")
             .withColumn("column", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / half)))
             .select("node", "doc_id", "column", F.explode(F.expr("sequence(0L, parts - 1)")).alias("row")))
    picked = (chosen.join(sizes, "node").withColumn("row", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
              .select("node", "doc_id", F.explode(F.expr(f"sequence(0L, ceil(size / {half}) - 1)")).alias("column"), "row"))
    return every.unionByName(picked).select(F.xxhash64("node", "row", "column").alias("task"), "doc_id")


def most_typical(crowded: DataFrame, rows: DataFrame) -> DataFrame:
    """The member of each crowded node whose tokens agree most often with the node's commonest ones.

    Of several, it is the one with the farthest reach, which has the fewest members of its own.
    """
    members = saved(crowded.select("node", "size", "doc_id", "reach").join(rows.select("doc_id", "tokens"), "doc_id"))
    common = members.groupBy("node").agg(F.array(*[F.mode(F.col("tokens")[i]) for i in range(TOKENS)]).alias("common"))
    agreed = F.expr("size(filter(zip_with(tokens, common, (x, y) -> x = y), z -> z))")
    return (members.join(common, "node").groupBy("node", "size")
            .agg(F.max(F.struct(agreed.alias("agreed"), "reach", (-F.col("doc_id")).alias("last"))).alias("best"))
            .select("node", "size", (-F.col("best.last")).alias("doc_id")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, trees: int = TREES, depth: int = 3) -> DataFrame:
    """Set size and group of every document.

    Documents are linked where the Jaccard similarity of their ``width``-word
    shingle sets is at least ``percent`` hundredths.  ``component_id`` is the
    smallest ``doc_id`` that links reach, and ``kept`` marks that document.  A
    text with fewer words is one shingle; a null text or one without words has
    none and is linked with nothing.  Words are runs of characters other than
    ASCII white space, with A-Z in lower case.
    """
    every = saved(sketches(docs, width))
    some = every.where("n_shingles > 0")
    classes = some.groupBy("identity").agg(F.min(F.struct("doc_id", "tokens", "n_shingles")).alias("first"))
    rows = saved(classes.select("first.*", F.col("first.doc_id").alias("part")))

    # Only sets that agree with another one on some pair of tokens need their full sets.
    # Of 12 pairs, a set of similarity 0.8 agrees on none with a chance of 5 in a million.
    pairs = F.array(*[F.xxhash64(F.lit(i), F.col("tokens")[i], F.col("tokens")[i + 1]) for i in range(0, TOKENS, 2)])
    first = rows.select("doc_id", F.explode(pairs).alias("pair"))
    shared = first.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1").select("pair")
    met = first.join(shared, "pair", "left_semi").select("doc_id").distinct()
    rows = saved(rows.join(met, "doc_id", "left_semi"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = saved(full_sets(texts.join(rows.select("doc_id"), "doc_id", "left_semi"), width))
    rows = saved(with_reach(rows, sets, percent))
    tokens, joined = rows, None

    def settle(links: DataFrame) -> None:
        """Add links to the components and mark each set with its own."""
        nonlocal rows, joined
        joined = components(links if joined is None else links.union(joined))
        rows = saved(tokens.join(joined.toDF("doc_id", "root"), "doc_id", "left")
                     .withColumn("part", F.coalesce("root", "doc_id")).drop("root"))

    crowded = unsettled(path_nodes(rows, range(1))).where(F.col("size") > NODE)
    if not crowded.isEmpty():
        settle(compared(in_chunks(crowded, most_typical(crowded, rows)), sets, percent))
    nodes, tasks = path_nodes(rows, range(trees)), []
    for level in range(depth):
        nodes = unsettled(nodes)
        tasks.append(nodes.where(F.col("size") <= NODE).select(F.col("node").alias("task"), "doc_id"))
        crowded = nodes.where(F.col("size") > NODE)
        if crowded.isEmpty():
            break
        main = crowded.groupBy("node").agg(F.mode("part").alias("main"))
        outside = saved(crowded.join(main, "node").where("part != main").select("node", "size", "doc_id"))
        last = outside.groupBy("node").agg(F.count("*").alias("n")).where(F.lit(level == depth - 1) | (F.col("n") <= NODE // 2))
        tasks.append(in_chunks(crowded.join(last, "node", "left_semi"), outside.join(last, "node", "left_semi")))
        if level < depth - 1:
            nodes = saved(branched(crowded.join(last, "node", "left_anti"), rows))
    settle(compared(reduce(DataFrame.union, tasks), sets, percent))

    groups = (classes.select("identity", F.col("first.doc_id").alias("doc_id"))
              .join(joined.toDF("doc_id", "root"), "doc_id", "left")
              .select("identity", F.coalesce("root", "doc_id").alias("root")))
    return (every.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("identity")).alias("identity"))
            .join(groups, "identity", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
