"""Lexical search, token counts and clustering against plain versions that see all rows at once."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickflow.llm import centroid_clusters as clusters
from tickflow.llm.lexical_search import Best, search
from tickflow.llm.token_counts import TokenCounter, count_tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    """Every score from its definition, one document at a time."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    questions: dict = {}
    for i, text in items:
        questions.setdefault(i, set()).update(terms(text))
    found = set()
    for item, wanted in questions.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("block", [400_000, 7])
def test_search_equals_plain_scores(spark, block):
    rng = random.Random(5)
    words = ["alpha", "Beta", "GAMMA", "größe", "ÄRA", "42", "x_y", "東京", "the", "The", "a-b"]
    docs = [(i, " ".join(rng.choices(words, range(1, 12), k=rng.choice([0, 1, 3, 8, 40])))) for i in range(300)]
    docs += [(1000 + i, "alpha beta") for i in range(40)]  # ties beyond the cut
    docs += [(2000, None), (2001, "!!! ???"), (2002, "42 " * 60_000), (2003, "alpha"), (2003, "alpha")]
    items = [(1, "alpha"), (2, "beta größe 42"), (3, None), (4, "unseen"), (5, "the Tokyo 東京 x"), (5, "alpha alpha"), (None, "gamma"), (-7, "y b")]
    got = search(spark.createDataFrame([(*d, "z", 0) for d in docs], "doc_id long, text string, score string, rank int"),
                 spark.createDataFrame(items, "item_id long, text string"), top=20, block_terms=block)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == plain_search(docs, items, 20) and len(rows) == len(set(rows))


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).isEmpty()
    assert search(docs, items.limit(0)).isEmpty()
    assert search(docs.where("false"), items.where("false")).isEmpty()


def test_best_keeps_ties_until_the_order_is_known():
    best = Best(1, 3)
    for ids in ([9, 8, 7], [6, 5, 4]):
        best.add(0, np.array([[5, 5, 5]]), np.array(ids))
        best.settle()
    assert best.rows[2].tolist() == [4, 5, 6]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_chunks_join_to_the_encoding_of_the_whole_text(model):
    counter = TokenCounter(model, chunk=50, overlap=5)
    rng = random.Random(1)
    for _ in range(600):
        letters = rng.choice(["ab ", "a", "aab", "the  infor\n", "ꀀ😀 x▁", "=- ", "Größe information </s><s> "])
        text = "".join(rng.choices(letters, k=rng.choice([1, 49, 50, 51, 100, 300, 700])))
        whole = len(counter.model.Encode(text))
        assert counter.count_chunks(text) == whole
        assert counter.count_words([text]) == [whole]


def test_token_counts_equal_the_library(spark, model):
    texts = [None, "", " ", "▁", "a ", "  two  spaces ", "<s>x</s><unk>", "tab\tline\r\nend", "x" * 25_000, "größer 東京 " * 6_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "same", 2)], "doc_id long, text string, n_tokens int")
    library = TokenCounter(model).model
    want = sorted((i, len((t or "").encode()), n := len(library.Encode(t or "")), n > 4096) for i, t in enumerate(texts))
    got = [tuple(r) for r in count_tokens(docs, model).collect()]
    assert sorted(r for r in got if r[0] is not None) == want
    assert [r[1:] for r in got if r[0] is None] == [want[-1][1:]]
    assert count_tokens(docs.limit(0), model).isEmpty()


def plain_clusters(rows: list[tuple], k: int, rounds: int, size: int, seed: int) -> set[tuple]:
    """k-means with Python's whole numbers, every distance computed."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own: dict = {}
        for _, v in kept:
            own.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(own[n]) for x in zip(*own[n])] if n in own else c for n, c in enumerate(centroids)]
    final = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, c, d in final:
        inertia[c] += d
    return {(i, c, d, inertia[c], inertia.total(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in final}


@pytest.mark.parametrize("spread,scale", [(0.05, 1), (0.6, 1), (3.0, 1), (0.5, 20_000)])
def test_clusters_equal_plain_k_means(spark, spread, scale):
    rng = np.random.default_rng(int(100 * spread))
    middle = rng.normal(size=(5, 6))
    points = (middle[rng.integers(0, 5, 600)] + spread * rng.normal(size=(600, 6))) * scale
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)] + [(0 + 600, [0.0] * 6), (601, [0.0] * 6)]
    odd = [(700, None), (701, [1.0] * 5), (702, [1.0] * 5 + [None]), (703, [1.0] * 5 + [float("nan")]), (704, [float("inf")] * 6), (705, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(3)
    got = clusters.cluster_vectors(vectors, clusters=5, size=6)
    assert {tuple(r) for r in got.collect()} == plain_clusters(rows, 5, 10, 6, 3)
    assert got.count() == len(rows)


def test_clusters_of_few_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance, r.inertia) for r in clusters.cluster_vectors(vectors, size=2).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert clusters.cluster_vectors(vectors, size=3).isEmpty()


def test_no_point_of_a_sphere_comes_closer_than_the_bound():
    rng = np.random.default_rng(2)
    tighter = 0
    for _ in range(300):
        old, new, sphere = rng.normal(size=(3, 4))
        radius = rng.uniform(0, 2)
        points = rng.normal(size=(500, 4))
        points = sphere + radius * points / np.linalg.norm(points, axis=1)[:, None] * rng.uniform(0, 1, (500, 1)) ** 0.1
        closer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = clusters.approach(old, new, sphere, radius)
        assert closer.max() <= bound + 1e-9 <= np.linalg.norm(new - old) + 2e-9
        tighter += bound < 0.9 * np.linalg.norm(new - old)
    assert tighter > 50
