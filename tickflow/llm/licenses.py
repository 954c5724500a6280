"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams tells licence families apart and
has a class for everything else, with a calibrated score below which a paragraph
counts as unknown.  A prediction is confirmed by comparing the paragraph with the
family's own notices.  The model is trained on notices made from the names and
phrases below; applying it takes Spark SQL expressions only.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence families and the names that notices give them.
NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2 license", "GNU GPL version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3 license", "GNU GPL version 3", "GPLv3"),
    "LGPL": ("GNU Lesser General Public License", "LGPL license", "LGPL"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3 license", "AGPLv3"),
    "BSD": ("BSD License", "3-Clause BSD License", "2-Clause BSD License"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "MPL 2.0 license", "MPL 2.0"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}

#: Phrases that notices put around a licence's name.
PHRASES = ("Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
           "This project is licensed under the terms of the {}.", "Distributed under the {}, see the license file.")

#: What GNU licences ask to be put at the top of each file.
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

#: Sentences of full licence texts and file headers.
SENTENCES = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "GPL-2.0": (GNU_HEADER.format("program", "General Public License", "2"),),
    "GPL-3.0": ("This program is free software: you can redistribute it under the terms of the GNU General Public License, version 3",
                GNU_HEADER.format("program", "General Public License", "3")),
    "LGPL": (GNU_HEADER.format("library", "Lesser General Public License", "2.1"), GNU_HEADER.format("library", "Lesser General Public License", "3")),
    "AGPL-3.0": (GNU_HEADER.format("program", "Affero General Public License", "3"),),
}

#: Paragraphs with similar words that name no licence of these families.
OTHERS = ("The license fee is due every year.", "A driving licence is required.", "See the license file for details.",
          "This product is licensed, not sold.", "He lost his licence last year.", "Licensed under a commercial agreement.",
          "Released under the new label.", "All rights reserved. No license is granted.", "The general public was not admitted.",
          "Permission to enter is granted by the office.", "Redistribution of wealth was debated.",
          "Apache helicopters flew over the town.", "The Apache web server answers requests.", "Mozilla released a new browser.",
          "The GPL was written by Richard Stallman.", "Creative Commons is an organization.")

#: Every notice holds one of these; other paragraphs are not looked at.
TRIGGERS = ("licen", "permission is hereby granted", "redistribut", "gpl", "apache", "mozilla", "mpl 2", "mplv2", "creative commons", "cc by")

#: The same as a regular expression for lower-case text, whatever stands between the words.
TRIGGERED = "|".join(TRIGGERS).replace(" ", "[^a-z0-9]+")

#: Lines over which one notice may be wrapped.
WRAPPED = 8


def words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def grams(own: list[str], lengths: tuple[int, ...]) -> set[str]:
    return {" ".join(own[i:i + n]) for n in lengths for i in range(len(own) - n + 1)}


def notices() -> dict[str, list[str]]:
    """The notices of each family."""
    return {family: [p.format(n) for n in names for p in PHRASES] + list(SENTENCES.get(family, ()))
            for family, names in NAMES.items()}


def train(epochs: int = 400, rate: float = 0.5, shrink: float = 2e-4) -> tuple[list[str], dict[str, list[float]], list[float], float]:
    """Families (the first stands for none), weights of each n-gram, biases, and the least probability to accept.

    Copies with words left out keep the model from leaning on single words.
    Weights shrink towards zero, which leaves few n-grams; every fourth copy is
    kept aside, and the least probability is the one above which all of these
    are right.
    """
    random = np.random.default_rng(17)
    families = ["", *NAMES]
    rows: list[tuple[int, list[str]]] = []
    for label, texts in enumerate([list(OTHERS) * 12, *notices().values()]):
        for text in texts:
            own = words(text)
            rows += [(label, own)] + [(label, [w for w in own if random.random() > 0.1]) for _ in range(3)]
    vocabulary = sorted(set().union(*(grams(own, (1, 2)) for _, own in rows)))
    place = {g: i for i, g in enumerate(vocabulary)}
    x = np.zeros((len(rows), len(vocabulary)))
    for i, (_, own) in enumerate(rows):
        x[i, [place[g] for g in grams(own, (1, 2))]] = 1
    y = np.eye(len(families))[[label for label, _ in rows]]
    fit = np.arange(len(rows)) % 4 != 3
    weights, bias = np.zeros((len(vocabulary), len(families))), np.zeros(len(families))

    def probabilities(x: np.ndarray) -> np.ndarray:
        p = np.exp(x @ weights + bias - (x @ weights + bias).max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    for _ in range(epochs):
        error = (probabilities(x[fit]) - y[fit]) / fit.sum()
        weights -= rate * 10 * (x[fit].T @ error)
        bias -= rate * error.sum(axis=0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
    bias[0] += 1.0  # paragraphs without any known n-gram belong to no family
    p = probabilities(x[~fit])
    wrong = (p.argmax(axis=1) != y[~fit].argmax(axis=1)) & (p.argmax(axis=1) > 0)
    least = float(max(0.5, p.max(axis=1)[wrong].max(initial=0.0)))
    kept = {g: weights[i].round(6).tolist() for g, i in place.items() if np.abs(weights[i]).max() > 1e-3}
    return families, kept, bias.tolist(), least


def _paragraph(line: str, families: list[str], least: float) -> str:
    """SQL for the family found in one paragraph, from its words; weights and notices are columns.

    A paragraph that holds a whole notice of its likeliest family needs no least probability.
    """
    own = f"filter(split(regexp_replace({line}, '[^a-z0-9]+', ' '), ' '), w -> w != '')"
    run = "transform(sequence(0, size(w) - {0}), i -> array_join(slice(w, i + 1, {0}), ' '))".format
    pairs, triples = (f"if(size(w) >= {n}, {run(n)}, cast(array() as array<string>))" for n in (2, 3))
    names = ", ".join(f"'{f}'" for f in families)
    return f"""
        transform(transform(transform(transform(transform(array({own}),
            w -> named_struct('seen', array_intersect(transform(weights, x -> x.gram), concat(w, {pairs})), 'triples', {triples})),
            s -> named_struct('triples', s.triples, 'logits', aggregate(filter(weights, x -> array_contains(s.seen, x.gram)), bias,
                (sum, x) -> zip_with(sum, x.weight, (a, b) -> a + b)))),
            s -> named_struct('triples', s.triples, 'family', element_at(array({names}), cast(array_position(s.logits, array_max(s.logits)) as int)),
                'probability', 1 / aggregate(s.logits, 0D, (sum, l) -> sum + exp(l - array_max(s.logits))))),
            s -> named_struct('family', s.family, 'probability', s.probability,
                'similarity', array_max(transform(filter(notices, n -> n.family = s.family),
                    n -> size(array_intersect(n.grams, s.triples)) / size(n.grams))))),
            s -> named_struct('family', if(s.family != '' and (s.probability > {least}D or s.similarity = 1), s.family, null),
                'probability', s.probability, 'similarity', s.similarity))[0]"""


def scan_licenses(docs: DataFrame, least_similarity: float = 0.6) -> DataFrame:
    """The licence notices of every document.

    A notice is a line, or up to ``WRAPPED`` lines of a paragraph where these
    together are more like a known notice; blank lines end a paragraph.
    ``license`` is the family of the most similar notice and ``probability`` its
    score, both null without one; ``confirmed`` is true where the notice holds
    at least ``least_similarity`` of the three-word runs of one of the family's
    own notices.  ``notices`` lists all that were found, with the numbers of
    their first lines from 0.  A null text has none.
    """
    families, weights, bias, least = train()
    model = json.dumps([{"gram": g, "weight": w} for g, w in weights.items()])
    known = json.dumps([{"family": f, "grams": sorted(grams(words(t), (3,)))} for f, texts in notices().items() for t in texts if len(words(t)) > 2])
    text = F.lower(F.col("text").cast("string"))
    lines = F.when(F.rlike(text, F.lit(TRIGGERED)), F.split(text, "\n"))
    # Every run of lines without a blank one that holds a trigger.
    joined = "array_join(slice(plain, i + 1, {}), ' ')".format
    looked = F.expr(f"""
        filter(flatten(transform(filter(sequence(0, size(plain) - 1), i -> {joined(WRAPPED)} rlike '{TRIGGERED}'),
            i -> transform(filter(sequence(1, least({WRAPPED}, size(plain) - i)), n -> n = 1 or not exists(slice(blank, i + 1, n), b -> b)),
                n -> named_struct('line', i, 'lines', n, 'text', {joined('n')})))), p -> p.text rlike '{TRIGGERED}')""")
    found = F.expr(f"filter(transform(looked, p -> named_struct('line', p.line, 'lines', p.lines, 'found', {_paragraph('p.text', families, least)})), n -> n.found.family is not null)")
    # Of runs that overlap, the most similar one counts, and the shortest of equals.
    chosen = F.expr("""
        array_sort(aggregate(
            array_sort(transform(found, n -> named_struct('order', named_struct('a', -n.found.similarity, 'b', n.lines, 'c', n.line), 'n', n))),
            filter(found, n -> false),
            (kept, s) -> if(exists(kept, k -> k.line < s.n.line + s.n.lines and s.n.line < k.line + k.lines), kept, concat(kept, array(s.n)))))""")
    best = F.expr("array_max(transform(found, n -> named_struct('similarity', n.found.similarity, 'probability', n.found.probability, 'family', n.found.family, 'line', -n.line)))")
    return (docs.select(F.col("doc_id").cast("long"), F.transform(lines, lambda l: F.regexp_replace(l, "[^a-z0-9]+", " ")).alias("plain"),
                        F.transform(lines, lambda l: ~F.rlike(l, F.lit(r"[\p{L}\p{N}]"))).alias("blank"),
                        F.from_json(F.lit(model), "array<struct<gram:string,weight:array<double>>>").alias("weights"),
                        F.from_json(F.lit(known), "array<struct<family:string,grams:array<string>>>").alias("notices"),
                        F.array(*map(F.lit, bias)).alias("bias"))
            .withColumn("looked", looked).withColumn("found", found).withColumn("found", chosen).withColumn("best", best)
            .select("doc_id", F.col("best.family").alias("license"), F.col("best.probability").alias("probability"),
                    (F.col("best.similarity") >= least_similarity).alias("confirmed"),
                    F.coalesce(F.transform("found", lambda n: F.struct(n["line"].alias("line"), n["found"]["family"].alias("license"),
                                                                      n["found"]["similarity"].alias("similarity"))), F.array()).alias("notices")))
