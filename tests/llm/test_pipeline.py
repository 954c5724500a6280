"""The corpus pipeline's stages on made-up documents with planted passages."""

from __future__ import annotations

import random

import corpus_pipeline


def test_passages_of_fifty_words_are_cut(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))
    planted = prose(50)
    texts = [f"{prose(60)} {i}{planted}{i} {prose(60)}" for i in range(4)] + [prose(120) for _ in range(6)] + [None, "", planted]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stage = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert stage.columns == docs.columns
    got = {r.doc_id: r for r in stage.collect()}
    assert got.keys() == set(range(12))  # the last document held nothing else
    for i, text in enumerate(texts[:4]):
        before, after = text.split(planted)
        assert got[i].text == before + after and got[i].n_chars == len(got[i].text)
    assert all(got[i].text == (texts[i] or "") for i in range(4, 12))
