"""Threshold rules over named statistics, for numpy and for Spark."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Condition:
    """``name <= limit`` when ``below``, else ``name > limit``."""

    name: str
    below: bool
    limit: float

    def column(self, stats: str) -> Column:
        value = F.col(stats)[self.name].cast("double")
        return value <= F.lit(self.limit) if self.below else value > F.lit(self.limit)

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.name] <= self.limit if self.below else table[self.name] > self.limit

    def __str__(self) -> str:
        return f"{self.name} {'<=' if self.below else '>'} {self.limit:.6g}"


Rule = tuple[Condition, ...]


def rule_column(rule: Rule, stats: str) -> Column:
    """The conjunction as a Boolean column over the struct column ``stats``."""
    return reduce(and_, (c.column(stats) for c in rule), F.lit(True))


def rule_mask(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(table.values())))
    return reduce(and_, (c.mask(table) for c in rule), np.ones(size, bool))


def limits(values: np.ndarray, most: int = 32) -> np.ndarray:
    """Candidate thresholds: midpoints between neighbouring quantiles."""
    cuts = np.unique(np.quantile(values, np.linspace(0, 1, most + 1)))
    return (cuts[1:] + cuts[:-1]) / 2


def labelled_sample(stats: DataFrame, labels: DataFrame, names: tuple[str, ...], label: str,
                    most: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """At most ``most`` labelled rows, chosen by a hash of ``doc_id``, as arrays.

    ``stats`` has ``doc_id`` and the struct column ``stats``; rows without a
    label are left out.
    """
    rows = (
        stats.select("doc_id", "stats")
        .join(labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna(), "doc_id")
        .select(*[F.col("stats")[n].cast("double").alias(n) for n in names], "label",
                F.xxhash64("doc_id").alias("order"))
        .orderBy("order", "label", *names).limit(most).drop("order").toPandas()
    )
    return {n: rows[n].to_numpy(float) for n in names}, rows["label"].to_numpy(float)
