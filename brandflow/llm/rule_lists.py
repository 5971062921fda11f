"""Readable quality rules, learnt from labelled documents.

Sequential covering: grow a conjunction of thresholds that singles out bad
documents, prune it on rows it has not seen, put it on the list, set aside what
it catches and go on.  The list becomes one Spark ``CASE`` expression, so
judging the corpus needs no model and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.llm.text_statistics import RATIOS, ratio, text_statistics
from brandflow.llm.stored import stored

MAX_LABELLED = 50_000
N_THRESHOLDS = 32
MAX_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """``name`` is at least (``above``) or below ``threshold``."""

    name: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        return ratio(self.name) >= self.threshold if self.above else ratio(self.name) < self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _caught(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    caught = np.ones(n, bool)
    for condition in rule:
        caught &= condition.holds(table[condition.name])
    return caught


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only bad rows are caught."""
    rule: Rule = ()
    caught = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (caught & ~bad).any():
        before, best, chosen = np.log2((caught & bad).sum() / caught.sum()), 0.0, None
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[caught], np.linspace(0, 1, N_THRESHOLDS))):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    now = caught & condition.holds(values)
                    hits = (now & bad).sum()
                    if hits and (gain := hits * (np.log2(hits / now.sum()) - before)) > best + 1e-9:
                        best, chosen = gain, condition
        if chosen is None:
            break
        rule += (chosen,)
        caught &= chosen.holds(table[chosen.name])
    return rule


def learn_rules(table: dict[str, np.ndarray], good: np.ndarray, least_precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules for bad rows; what none of them catches is good."""
    bad = ~good.astype(bool)
    part = np.random.default_rng(5).permutation(len(bad)) % 3
    left, rules = np.ones(len(bad), bool), []
    while (left & bad & (part > 0)).any():
        fit, hold = left & (part > 0), left & (part == 0)
        rule = _grow({name: values[fit] for name, values in table.items()}, bad[fit])
        unseen = {name: values[hold] for name, values in table.items()}

        def worth(rule: Rule) -> tuple[float, int]:
            caught = _caught(rule, unseen, int(hold.sum()))
            hits = int((caught & bad[hold]).sum())
            return (2 * hits - int(caught.sum())) / max(1, int(caught.sum())), -len(rule)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        caught = _caught(rule, table, len(bad)) & left
        if not rule or (caught & bad).sum() < max(3, least_precision * caught.sum()):
            break
        rules.append(rule)
        left &= ~caught
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The number of the first rule that catches a row of text statistics, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        found = F.when(holds, F.lit(number)).otherwise(found)
    return found


def judge_by_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Text statistics of every document and whether it passes.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated three-word windows; ``rule`` is the number of the
    first learnt rule that catches the text; ``kept`` is true when neither
    applies.  Rules are learnt from at most ``max_labelled`` rows of ``labels``
    (``doc_id``, ``quality``), those with the smallest hash of the id.

    A null text counts as empty and fails the base rules.  Without labels, or
    without bad ones, the list is empty.  Rows without an id are judged, not
    learnt from.
    """
    counted = stored(text_statistics(docs))
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = (
        counted.join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
        .select("quality", *[ratio(name).alias(name) for name in RATIOS])
        .toPandas()
    )
    rules = learn_rules({name: sample[name].to_numpy() for name in RATIOS}, sample["quality"].to_numpy())
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumns({"base_failed": base_failed, "rule": rules_column(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
