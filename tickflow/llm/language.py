"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte trigrams and 4-grams,
hashed into a fixed number of buckets; a linear softmax turns that average into
language probabilities.  Both parts are trained together by stochastic gradient
descent on labelled texts.  Rows kept out of training set the temperature of
the probabilities and the score below which an answer should not be trusted.

After training, embedding and softmax fold into one table of scores per bucket
and language, so a prediction only adds table rows up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import LOWER, text_blocks

BUCKETS = 1 << 15
ORDERS = (3, 4)

#: Bytes of letters, in lower case; anything else separates words.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def subwords(data: np.ndarray, offsets: np.ndarray):
    """For each gram length: bucket of the gram at every position, and the positions that each text has."""
    letters = _LETTERS[data].astype(np.uint32)
    for order in ORDERS:
        n = max(0, len(data) - order + 1)
        value = np.zeros(n, np.uint32)
        for i in range(order):
            value = value * np.uint32(257) + letters[i:i + n]
        value *= np.uint32(2654435761)
        ends = np.minimum(np.maximum(offsets[1:] - order + 1, offsets[:-1]), n)
        yield (value >> np.uint32(17)).astype(np.int32), np.minimum(offsets[:-1], n), ends


@dataclass
class LanguageModel:
    """Score of every bucket for every language, with the calibration of the result."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Language probabilities of every text of a block; a text without any gram gets the average answer."""
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        counts = np.zeros(len(offsets) - 1)
        for buckets, starts, ends in subwords(data, offsets):
            counts += ends - starts
            for k in range(len(self.languages)):
                total = np.zeros(len(buckets) + 1)
                np.cumsum(self.scores[k][buckets], out=total[1:], dtype=np.float64)
                sums[:, k] += total[ends] - total[starts]
        return self.probabilities(sums / np.maximum(counts, 1)[:, None] + self.bias)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 12, rate: float = 2.0) -> LanguageModel:
    """Fit embeddings and softmax to ``(language, buckets, shares)`` rows.  Every fifth row calibrates."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    random = np.random.default_rng(11)
    embedding = random.normal(0, 0.1, (BUCKETS, size))
    softmax, bias = random.normal(0, 0.1, (size, len(languages))), np.zeros(len(languages))
    wanted = np.eye(len(languages))[[languages.index(r[0]) for r in rows]]
    learned = [i for i in range(len(rows)) if i % 5] or [0]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learned):
            _, buckets, shares = rows[i]
            mean = shares @ embedding[buckets]
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max())
            error = wanted[i] - p / p.sum()
            pull = softmax @ error
            softmax += step * np.outer(mean, error)
            bias += 0.05 * step * error
            embedding[buckets] += step * len(buckets) ** 0.5 * shares[:, None] * pull
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ softmax).T.astype(np.float32)), bias)
    kept = [i for i in range(len(rows)) if i % 5 == 0]
    logits = np.array([model.scores[:, rows[i][1]].astype(float) @ rows[i][2] + bias for i in kept])
    truth = wanted[kept].argmax(axis=1)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(logits)[np.arange(len(kept)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 41), key=loss)
    p = model.probabilities(logits)
    best = p.max(axis=1)
    order = np.argsort(-best)
    right = np.cumsum(p.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(kept) + 1)
    good = np.flatnonzero(right >= 0.99)
    model.least_score = float(best[order][good[-1]]) if len(good) else 1.0
    return model


def training_rows(docs: DataFrame, per_language: int, most: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Bucket shares of at most ``per_language`` texts a language and ``most`` in all, picked by a hash of their id."""
    def run(batches):
        for rows, data, offsets in text_blocks(batches):
            grams = list(subwords(data, offsets))
            found, shares = [], []
            for i in range(rows.num_rows):
                buckets, times = np.unique(np.concatenate([b[s[i]:e[i]] for b, s, e in grams]), return_counts=True)
                found.append(buckets.astype(np.int32).tobytes())
                shares.append((times / max(1, times.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.binary()), pa.array(shares, pa.binary())],
                                             names=["lang", "buckets", "shares"])

    order = F.xxhash64("doc_id")
    picked = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
              .where(F.col("place") <= per_language).orderBy("place", "lang").limit(most).select("doc_id"))
    rows = docs.join(F.broadcast(picked), "doc_id").select("lang", "text").mapInArrow(run, "lang string, buckets binary, shares binary").collect()
    rows = [(r.lang, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows if r.buckets]
    return sorted(rows, key=lambda r: (r[1][:8].tobytes(), r[0], len(r[1])))


def identify_languages(docs: DataFrame, learn_from: Column, per_language: int = 400, most: int = 8000) -> DataFrame:
    """Language of every document's whole text.

    Learns from the ``lang`` values of documents for which ``learn_from``
    holds, at most ``per_language`` of each and ``most`` in all.  ``score`` is
    the calibrated probability of ``lang_pred``; ``confident`` marks scores at
    which 99 of 100 calibration texts were right.  Texts that are null or have
    no letter get ``und``, as do all where no language was learned.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    model = docs.sparkSession.sparkContext.broadcast(train(training_rows(texts.where(learn_from), per_language, most)))

    def run(batches):
        m = model.value
        for rows, data, offsets in text_blocks(batches):
            if m.languages:
                p = m.predict(data, offsets)
                names, best = [m.languages[k] for k in p.argmax(axis=1)], p.max(axis=1)
            else:
                names, best = ["und"] * rows.num_rows, np.zeros(rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(names, pa.string()), pa.array(best), pa.array(best >= m.least_score)],
                names=["doc_id", "written", "lang_pred", "score", "confident"])

    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (texts.select("doc_id", "text", written.alias("written"))
            .mapInArrow(run, "doc_id long, written boolean, lang_pred string, score double, confident boolean")
            .select("doc_id", F.when(F.col("written"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                    F.when(F.col("written"), F.col("score")).otherwise(0.0).alias("score"),
                    (F.col("written") & F.col("confident") & (F.col("lang_pred") != "und")).alias("confident")))
