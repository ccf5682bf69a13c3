"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and may return different values when a task is retried.
Hashing the seed and the key gives the same value across clusters and task attempts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    exp,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from meterhouse.functions.cases import first_match

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate random columns from the row ``key``. Different tags give independent values."""

    key: str
    seed: int = DEFAULT_SEED

    def uniform(self, tag: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        hash_value = xxhash64(lit(f"{self.seed}:{tag}"), self.key, lit(tag))
        return (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52

    def integer(self, tag: str, upper_bound: int) -> Column:
        """Sample an integer uniformly from 0 to ``upper_bound - 1``, inclusive."""
        return floor(self.uniform(tag) * upper_bound)

    def log_normal(self, tag: str, mu: float, sigma: float) -> Column:
        """Sample from a log-normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * ln(self.uniform(f"{tag} radius")))
        return exp(mu + sigma * radius * cos(math.tau * self.uniform(f"{tag} angle")))

    def pareto(self, tag: str, alpha: float, scale: float) -> Column:
        """Sample from a Pareto distribution with minimum ``scale`` using the inverse CDF."""
        return scale * F.pow(self.uniform(tag), -1.0 / alpha)

    def category(self, tag: str, weights: Mapping[Any, float]) -> Column:
        """Sample from a small set of literals with probability proportional to weight."""
        sample = self.uniform(tag) * sum(weights.values())
        *cases, (_, last_category) = zip(
            (sample < bound for bound in accumulate(weights.values())), weights
        )
        return first_match(cases, default=last_category)
