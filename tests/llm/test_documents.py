"""Operators on documents against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickflow.llm import near_dedup
from tickflow.llm.components import components
from tickflow.llm.language import identify_languages
from tickflow.llm.licenses import notices, scan_licenses
from tickflow.llm.mixing import mixed
from tickflow.llm.near_dedup import TOKENS, TREES, branched, near_duplicates, path_nodes
from tickflow.llm.quality_rules import judge_documents
from tickflow.llm.quality_stats import document_counts
from tickflow.llm.repeated_text import without_repeats
from tickflow.session import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, task string, node long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, langs=None):
    """Documents with the given texts, and columns whose names also occur inside the operators."""
    rows = [(i, t, langs[i] if langs else None, f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up_texts(seed=1, n=60):
    """Made-up texts: prose with shared passages, copies, near copies and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    prose = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passage = prose(30)
    texts = [None, "", " \n\t", "one", "one two", "a\x00b", "x" * 300, "ab" * 200, "é" * 150]
    for _ in range(n):
        text = prose(rng.randint(5, 80))
        if rng.random() < 0.4:
            text += "\n" + passage[rng.randint(0, 60):] + "\n" + prose(5)
        texts.append(text)
    texts += [texts[12], texts[12], texts[15].upper()]
    for text in texts[20:30]:
        own = text.split(" ")
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("length", [12, 40])
def test_repeated_passages_match_brute_force(spark, length):
    texts = made_up_texts()
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in without_repeats(table(spark, texts), length).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if times[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), sum(gone), runs), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].kept_text == kept.decode("utf-8", "ignore")


def expected_groups(texts, width):
    lower = {c: c + 32 for c in range(65, 91)}
    sets = []
    for t in texts:
        own = WORD.findall((t or "").translate(lower))
        k = min(width, len(own))
        sets.append({tuple(own[i:i + k]) for i in range(len(own) - k + 1)} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


@pytest.mark.parametrize("node", [200, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, node):
    """With nodes of four sets, every crowded-node path is taken too."""
    monkeypatch.setattr(near_dedup, "NODE", node)
    texts = made_up_texts(2)
    base = texts[-20].split(" ") * 2
    texts += [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(12)]
    sets, group = expected_groups(texts, 4)
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts), width=4).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == \
        [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    """Made-up texts: a common passage and words of their own, too many for any pair to be similar enough."""
    monkeypatch.setattr(near_dedup, "NODE", 4)
    compared, rows = near_dedup.compared, []
    monkeypatch.setattr(near_dedup, "compared", lambda tasks, *rest: rows.append(tasks.count()) or compared(tasks, *rest))
    passage = " ".join(f"common{k}" for k in range(60))
    texts = [passage + "".join(f" own{i}x{k}" for k in range(14)) for i in range(60)]
    got = near_duplicates(table(spark, texts), width=4).collect()
    assert all(r.kept for r in got) and len(got) == 60
    assert sum(rows) == 0


def test_similar_pairs_meet_even_where_all_nodes_are_crowded(spark):
    pairs = 20_000
    differs = lambda i: (F.col("doc_id") % 2 == 1) & (F.pmod(F.xxhash64("doc_id", F.lit(i)), F.lit(5)) == 0)
    token = lambda i: F.when(differs(i), F.col("doc_id")).otherwise(F.xxhash64("pair", F.lit(i)))
    rows = (spark.range(2 * pairs).select(F.col("id").alias("doc_id"), F.expr("id div 2").alias("pair"))
            .select("doc_id", F.array(*map(token, range(TOKENS))).alias("tokens"), F.col("doc_id").alias("part")))
    rows = saved(rows)
    nodes = branched(branched(path_nodes(rows, range(TREES)), rows), rows)
    met = nodes.groupBy("node").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("a").distinct().count()
    assert pairs - met < pairs / 1000


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101), (101, 100), (7, 7), (200, 200)]
    got = {r.a: r.b for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 103: 100}


def test_counts_match_brute_force(spark):
    texts = made_up_texts(3) + ["a b c d e a b c d e f", "x\ny\nx\n \n \nx", "#|a|# <b> 100%", "same same " * 9]
    got = {r.doc_id: r for r in document_counts(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        own = WORD.findall(t)
        lines = [line for line in t.split("\n") if WORD.search(line)]
        windows = Counter(tuple(own[k:k + 5]) for k in range(len(own) - 4))
        again = {k + j for k in range(len(own) - 4) if windows[tuple(own[k:k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == \
            (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)), t


def test_quality_rules_learn_a_planted_rule(spark):
    rng = random.Random(4)
    good = [" ".join(f"w{rng.randrange(500)}" for _ in range(40)) for _ in range(90)]
    bad = [" ".join(f"w{rng.randrange(500)}##" for _ in range(40)) for _ in range(90)]
    docs = table(spark, good + bad + [None])
    labels = spark.createDataFrame([(i, int(i < 90), 0) for i in range(0, 180, 1) if i % 4], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()}
    assert [i for i in range(181) if got[i] != (i < 90)] == []
    none = judge_documents(docs, labels.limit(0)).where("kept").count()
    assert none == 180


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["lor", "em", "ip", "sum"], "bb": ["schn", "ell", "kei", "ung"], "cc": ["ção", "nho", "lhe", "que"]}
    langs = [rng.choice(sorted(parts)) for _ in range(240)]
    texts = [" ".join("".join(rng.choices(parts[g], k=3)) for _ in range(25)) for g in langs]
    docs = table(spark, texts + [None, "", "123 !?"], langs + ["aa", "aa", "bb"])
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    held = range(1, 240, 3)
    assert sum(got[i].lang_pred == langs[i] for i in held) >= 0.97 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (240, 241, 242)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in unlabelled] == ["und"]


def test_mix_meets_its_targets_in_expectation(spark):
    rows = [(i, "big" if i % 10 else "small", "en" if i % 3 else "fr", 5 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    goals = {"source": spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, goal double"),
             "lang": spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, goal double")}
    out = mixed(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.col("tokens"), goals, rate=0.1)
    assert out.count() == 3000
    for column in ("source", "lang"):
        sums = [r.s for r in out.groupBy(column).agg(F.sum(F.col("tokens") * F.col("mix_probability")).alias("s")).collect()]
        assert abs(sums[0] - sums[1]) < 0.01 * sum(sums)
        assert sum(sums) == pytest.approx(0.1 * out.agg(F.sum("tokens")).first()[0], rel=0.01)
    assert abs(out.where("mixed_in").count() - out.agg(F.sum("mix_probability")).first()[0]) < 100


def test_licences_are_found_and_others_are_not(spark):
    texts = ["Some prose.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "The office renews every driving licence.", "plain text", None, ""]
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert [got[i].license for i in range(8)] == ["MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC", None, None, None, None]
    assert all(got[i].confirmed for i in range(4)) and got[0].notices[0].line == 1


def test_every_known_notice_is_found(spark):
    known = [(family, text) for family, texts in notices().items() for text in texts]
    known += [("CC-BY-SA", "Released under the CC BY-SA 4.0"), ("GPL-3.0", "Released under the GPLv3"), ("Apache-2.0", "Distributed under Apache-2.0")]
    got = {r.doc_id: r.license for r in scan_licenses(table(spark, [text for _, text in known])).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(known)] == known


def test_wrapped_notices_are_found_whole(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    texts = ["Licensed under the Apache\nLicense, Version 2.0", header.format(3), header.format(2), "Some prose.\nReleased under the CC\nBY 4.0.",
             "Released under the MIT License.\nLicensed under CC BY-NC 4.0.", "Released under the Apache\n\nhelicopter."]
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert [[(n.line, n.license) for n in got[i].notices] for i in range(6)] == [
        [(0, "Apache-2.0")], [(0, "GPL-3.0")], [(0, "GPL-2.0")], [(1, "CC-BY")], [(0, "MIT"), (1, "CC-BY-NC")], []]
    assert all(got[i].confirmed for i in range(5))


@pytest.mark.parametrize("operator", [without_repeats, near_duplicates, document_counts, scan_licenses,
                                      lambda d: identify_languages(d, F.lit(True)),
                                      lambda d: mixed(d, {"source": F.col("source")}, F.length("text"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, ["x"]).limit(0)).count() == 0
