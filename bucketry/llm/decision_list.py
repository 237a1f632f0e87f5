"""Quality rules learned as an ordered decision list.

Sequential covering on labelled statistics: a rule (a conjunction of
thresholds) is grown on two thirds of the rows to cover low-quality texts,
pruned on the rest, and kept when it is precise there; the texts it covers are
then set aside and the next rule is learned.  The list becomes one Spark
``CASE WHEN``: the first rule that holds rejects the text, else it is kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.llm.rules import Condition, Rule, labelled_sample, limits, rule_column, rule_mask
from bucketry.llm.storage import free_name, stash
from bucketry.llm.text_stats import SHARES, text_stats

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _grow(table: dict, bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad & inside).any() and (bad & inside).any():
        before = np.log2((bad & inside).sum() / inside.sum())
        best = (1e-9, None, None)
        for name, values in table.items():
            here, hits = values[inside], bad[inside]
            for limit in limits(here):
                low = here <= limit
                for below, side in ((True, low), (False, ~low)):
                    p = int((hits & side).sum())
                    if p:
                        gain = p * (np.log2(p / side.sum()) - before)
                        if gain > best[0]:
                            best = (gain, Condition(name, below, float(limit)), None)
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].mask(table)
    return rule


def _worth(rule: Rule, table: dict, bad: np.ndarray) -> tuple[float, int]:
    """Smoothed precision of the rule and the bad rows that it covers."""
    covered = rule_mask(rule, table)
    hits = int((covered & bad).sum())
    return (hits + 1) / (int(covered.sum()) + 2), hits


def learn(table: dict[str, np.ndarray], good: np.ndarray, min_precision: float = 0.95, min_hits: int = 3,
          max_rules: int = 12, max_conditions: int = 4, seed: int = 7) -> list[Rule]:
    """Ordered rules that reject texts; empty when the labels show no bad texts."""
    bad = np.asarray(good) < 0.5
    part = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules and (bad & left & part).sum() >= min_hits:
        grown, held = left & part, left & ~part
        rule = _grow({k: v[grown] for k, v in table.items()}, bad[grown], max_conditions)
        prune_on = {k: v[held] for k, v in table.items()}
        options = [rule[:k] for k in range(len(rule), 0, -1)]
        if not options:
            break
        rule = max(options, key=lambda r: _worth(r, prune_on, bad[held]))
        precision, hits = _worth(rule, prune_on, bad[held])
        if hits < min_hits or precision < min_precision * (hits + 1) / (hits + 2):
            break
        rules.append(rule)
        left &= ~rule_mask(rule, table)
    return rules


def verdict(rules: list[Rule], stats: str) -> Column:
    """Number of the first rule that rejects the text, counted from 1; null when it is kept."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule_column(rule, stats), F.lit(number)).otherwise(found)
    return found


def base_failed(stats: str) -> Column:
    """Too few words, or too many of them in repeated windows."""
    s = F.col(stats)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def judge(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Each document's statistics and verdict: (doc_id, stats, base_failed, rule, kept).

    Rules are learned from ``labels`` (doc_id, quality 0 or 1) on at most
    ``max_rows`` labelled rows.  A null or empty text has no words and fails.
    Without labels only the fixed limits decide.  Repeated rows are judged one
    by one; columns other than ``doc_id`` and ``text`` are not read.
    """
    stats = stash(docs.select("doc_id", text_stats(F.col("text")).alias("stats")), "text-stats")
    table, good = labelled_sample(stats, labels, SHARES, "quality", max_rows)
    rules = learn(table, good) if len(good) else []
    return stats.select("doc_id", "stats", base_failed("stats").alias("base_failed"),
                        verdict(rules, "stats").alias("rule")
                        ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    The rules are learned from at most ``max_rows`` labelled documents, then one
    pass over the texts filters them where they lie, without moving them.  Null
    and empty texts are dropped; repeated rows are judged one by one.
    """
    ids = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_semi").distinct()
    if max_rows:  # few enough to be sent to the texts, which then stay in place
        ids = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    known = docs.select("doc_id", "text").join(ids, "doc_id")
    table, good = labelled_sample(known.select("doc_id", text_stats(F.col("text")).alias("stats")), labels,
                                  SHARES, "quality", max_rows)
    rules = learn(table, good) if len(good) else []
    name = free_name(docs, "stats")
    return docs.withColumn(name, text_stats(F.col("text"))).where(
        ~base_failed(name) & verdict(rules, name).isNull()).drop(name)
