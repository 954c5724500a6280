"""Learned decision lists for document quality.

Sequential covering learns ordered rules from labelled documents.  Each rule
is a conjunction of thresholds on document statistics; it is grown on one part
of the labelled rows and pruned on the other.  The finished list becomes one
Spark ``CASE WHEN`` expression, so applying it needs no Python.

Documents without text have no words and fail the base check.  Without any
labelled document no rule is learned, and only the base check rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.quality_stats import document_counts
from tickflow.session import saved

#: Statistics that rules may test, from the counts of a document.
FEATURES: dict[str, str] = {
    "words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_char": "n_upper / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` if ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray, names: list[str]) -> np.ndarray:
        column = values[:, names.index(self.feature)]
        return column >= self.threshold if self.above else column < self.threshold

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: np.ndarray, names: list[str]) -> np.ndarray:
    mask = np.ones(len(values), bool)
    for condition in rule:
        mask &= condition.holds(values, names)
    return mask


def _grow(values: np.ndarray, bad: np.ndarray, names: list[str], cuts: int, longest: int) -> Rule:
    """Add the condition of the largest information gain until the rule covers bad rows only."""
    rule: Rule = ()
    mask = np.ones(len(values), bool)
    while len(rule) < longest and (mask & ~bad).any():
        p, n = (mask & bad).sum(), (mask & ~bad).sum()
        best = (1e-9, None)
        for name in names:
            column = values[mask, names.index(name)]
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, cuts + 1)[1:])):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    held = condition.holds(values[mask], names)
                    p1, n1 = (held & bad[mask]).sum(), (held & ~bad[mask]).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                    if gain > best[0]:
                        best = (gain, condition)
        if best[1] is None:
            break
        rule += (best[1],)
        mask &= best[1].holds(values, names)
    return rule


def _prune(rule: Rule, values: np.ndarray, bad: np.ndarray, names: list[str]) -> tuple[Rule, float, int]:
    """The start of the rule that does best on rows it was not grown on, its precision and the bad rows it covers."""
    best: tuple[float, Rule, float, int] = (-2.0, rule, 0.0, 0)
    for k in range(len(rule), 0, -1):
        mask = _covered(rule[:k], values, names)
        p, n = int((mask & bad).sum()), int((mask & ~bad).sum())
        worth = (p - n) / (p + n) if p + n else -1.0
        if worth > best[0]:
            best = (worth, rule[:k], p / (p + n) if p + n else 0.0, p)
    return best[1:]


def learn(values: np.ndarray, bad: np.ndarray, names: list[str], least_precision: float = 0.95,
          least_covered: int = 3, most_rules: int = 24, cuts: int = 40, longest: int = 4) -> list[Rule]:
    """Ordered rules that pick out the ``bad`` rows of ``values``.

    Every third row is kept for pruning.  A rule joins the list if it is right
    for ``least_precision`` of the pruning rows it covers; the bad rows of one
    that is not are left to later rules no more.
    """
    held = np.arange(len(values)) % 3 == 2
    left = np.ones(len(values), bool)
    rules: list[Rule] = []
    for _ in range(most_rules):
        if (left & bad & ~held).sum() < least_covered:
            break
        grow, check = left & ~held, left & held
        grown = _grow(values[grow], bad[grow], names, cuts, longest)
        if not grown:
            break
        rule, precision, covered = _prune(grown, values[check], bad[check], names)
        if precision >= least_precision and covered >= least_covered:
            rules.append(rule)
            left &= ~_covered(rule, values, names)
        else:
            left &= ~(_covered(grown, values, names) & bad & ~held)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, from 1, or null."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}" for i, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END")


def labelled_sample(counts: DataFrame, labels: DataFrame, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and bad flags of at most ``most_rows`` labelled documents, picked by a hash of their id."""
    rows = (labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .join(counts, "doc_id")
            .select("quality", *(F.expr(e).alias(k) for k, e in FEATURES.items()), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).drop("doc_id").collect())
    table = np.array([tuple(r) for r in rows], float).reshape(len(rows), len(FEATURES) + 1)
    return table[:, 1:], table[:, 0] == 0


def judge_documents(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    their words in repeated five-word windows.  ``rule`` is the number of the
    learned rule that rejects the document, else null; ``kept`` is true where
    neither does.  The rules are learned from at most ``most_labelled`` rows
    of ``labels`` (``doc_id``, ``quality`` 0 or 1).
    """
    counts = saved(document_counts(docs))
    rules = learn(*labelled_sample(counts, labels, most_labelled), list(FEATURES))
    return (counts
            .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
            .withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
