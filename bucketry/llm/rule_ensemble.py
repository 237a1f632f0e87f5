"""Quality scores from a sparse ensemble of rules.

Small boosted trees over text statistics are grown on labelled rows; every
path of a tree is a conjunctive rule.  A logistic model with a lasso penalty
weighs the rules, most of them with zero, and the rest become one Spark column
expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.llm.rules import Condition, Rule, labelled_sample, limits, rule_column, rule_mask
from bucketry.llm.storage import stash
from bucketry.llm.text_stats import SHARES, text_stats


@dataclass
class RuleModel:
    """Log odds = ``base`` + the weights of the rules that hold."""

    base: float
    weights: dict[Rule, float]

    def column(self, stats: str) -> Column:
        """Probability of label 1, as a Spark expression."""
        odds = F.lit(float(self.base))
        for rule, weight in sorted(self.weights.items()):
            odds = odds + F.when(rule_column(rule, stats), F.lit(float(weight))).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))

    def predict(self, table: dict[str, np.ndarray]) -> np.ndarray:
        odds = self.base + sum((w * rule_mask(r, table) for r, w in self.weights.items()),
                               np.zeros(len(next(iter(table.values())))))
        return 1 / (1 + np.exp(-odds))


def _split(codes: np.ndarray, residual: np.ndarray, inside: np.ndarray, n_codes: int,
           least: int) -> tuple[float, int, int]:
    """Best (gain, statistic, code): rows with at most that code go left."""
    best = (1e-9, -1, -1)
    total, rows = residual[inside].sum(), int(inside.sum())
    for j in range(codes.shape[1]):
        here = codes[inside, j]
        left_n = np.cumsum(np.bincount(here, minlength=n_codes))[:-1]
        left_s = np.cumsum(np.bincount(here, residual[inside], minlength=n_codes))[:-1]
        right_n = rows - left_n
        fits = (left_n >= least) & (right_n >= least)
        if fits.any():
            gain = np.where(fits, left_s**2 / np.maximum(left_n, 1)
                            + (total - left_s) ** 2 / np.maximum(right_n, 1) - total**2 / rows, 0)
            if gain.max() > best[0]:
                best = (float(gain.max()), j, int(gain.argmax()))
    return best


def tree_rules(table: dict[str, np.ndarray], label: np.ndarray, trees: int = 25, depth: int = 3,
               rate: float = 0.3, least: int = 10, seed: int = 7) -> list[Rule]:
    """The rules on all paths of boosted trees, in a stable order."""
    names = list(table)
    cuts = [limits(table[n]) for n in names]
    codes = np.stack([np.searchsorted(c, table[n], "left") for n, c in zip(names, cuts)], axis=1)
    n_codes = max(len(c) for c in cuts) + 1
    rng, odds, rules = np.random.default_rng(seed), np.zeros(len(label)), set()
    for _ in range(trees):
        residual = label - 1 / (1 + np.exp(-odds))
        sampled = rng.random(len(label)) < 0.6
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(label), bool))]
        for _ in range(depth):
            grown = []
            for rule, inside in nodes:
                gain, j, code = _split(codes, residual, inside & sampled, n_codes, least) \
                    if (inside & sampled).any() else (0, -1, -1)
                if j < 0 or code >= len(cuts[j]):
                    grown.append((rule, inside))
                    continue
                low = codes[:, j] <= code
                for below, side in ((True, low), (False, ~low)):
                    path = tuple(sorted({*rule, Condition(names[j], below, float(cuts[j][code]))}))
                    rules.add(path)
                    grown.append((path, inside & side))
            nodes = grown
        for _, inside in nodes:
            if inside.any():
                odds[inside] += rate * 4 * residual[inside].mean()
    return sorted(rules)


def fit(table: dict[str, np.ndarray], label: np.ndarray, penalty: float = 0.002, steps: int = 400,
        **tree_options) -> RuleModel:
    """Fit the ensemble; with fewer than two classes it always gives their share (0.5 without rows)."""
    share = float(np.clip(label.mean(), 0.01, 0.99)) if len(label) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(np.unique(label)) < 2:
        return RuleModel(base, {})
    rules = tree_rules(table, label, **tree_options)
    if not rules:
        return RuleModel(base, {})
    holds = np.stack([rule_mask(r, table) for r in rules], axis=1).astype(np.float32)
    mean = holds.mean(axis=0)
    spread = np.maximum(holds.std(axis=0), 0.05)
    x = (holds - mean) / spread
    # Accelerated proximal gradient; the step comes from the largest eigenvalue.
    step = 4 / max(float(np.linalg.eigvalsh(x.T @ x / len(x))[-1]), 1e-6)
    w = ahead = np.zeros(len(rules))
    b, t = base, 1.0
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(x @ ahead.astype(np.float32) + b))) - label
        moved = ahead - step * (x.T @ off.astype(np.float32)) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        b -= 2 * off.mean()
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / after * (new - w), new, after
    weights = {r: float(v) for r, v in zip(rules, w / spread) if abs(v) > 1e-6}
    return RuleModel(float(b - (w / spread * mean).sum()), weights)


def score(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Each document's quality score between 0 and 1: (doc_id, score).

    The model is fitted on at most ``max_rows`` rows of ``labels`` (doc_id,
    quality 0 or 1).  Only statistics of the text are inputs.  Null and empty
    texts are scored like any other, with all statistics 0; repeated rows get
    equal scores; without labels every score is 0.5.
    """
    stats = stash(docs.select("doc_id", text_stats(F.col("text")).alias("stats")), "text-stats")
    model = fit(*labelled_sample(stats, labels, SHARES, "quality", max_rows))
    return stats.select("doc_id", model.column("stats").alias("score"))
