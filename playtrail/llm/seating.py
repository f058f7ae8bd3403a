"""Vectorized sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish. These counts are
conditionally independent given the restaurant's auxiliary variable and each dish's parent probability:
``c`` customers occupy ``t`` tables with probability proportional to ``S(c, t) * weight ** t``. Here ``S``
is the generalised Stirling number, and ``weight`` is the auxiliary variable times the parent probability.
See Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney" (2006).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Sampling is exact up to this many customers. Above it, the saddle point approximation is very accurate.
MAX_EXACT_CUSTOMERS = 256

_BISECTIONS = 40


@dataclass(frozen=True)
class PitmanYor:
    """The Pitman-Yor prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def predict(
        self, dish_customers, dish_tables, total_customers, total_tables, parent_prob
    ):
        """Return the predictive probability of a dish, given its customer and table counts."""
        backoff_mass = self.strength + self.discount * total_tables
        return (
            dish_customers - self.discount * dish_tables + backoff_mass * parent_prob
        ) / (self.strength + total_customers)

    def draw_pull(
        self, total_tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, dish_customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and weight."""
        tables = np.minimum(dish_customers, 1).astype(np.int64)
        stirling = log_stirling(self.discount, MAX_EXACT_CUSTOMERS)
        weights = np.maximum(weights, np.finfo(float).tiny)
        for power in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
            bucket_max = 1 << power
            dishes = np.flatnonzero(
                (dish_customers > bucket_max // 2) & (dish_customers <= bucket_max)
            )
            logits = stirling[dish_customers[dishes], 1 : bucket_max + 1] + np.log(
                weights[dishes, None]
            ) * np.arange(bucket_max)
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[dishes] += (
                cumulative < rng.random((len(dishes), 1)) * cumulative[:, -1:]
            ).sum(axis=1)
        frequent_dishes = np.flatnonzero(dish_customers > MAX_EXACT_CUSTOMERS)
        tables[frequent_dishes] += self._draw_further_tables(
            dish_customers[frequent_dishes] - 1, weights[frequent_dishes], rng
        )
        return tables

    def log_evidence(self, customers: np.ndarray, tables: np.ndarray) -> float:
        """Return the terms of the seating log-likelihood that depend on the strength parameter."""

        def sum_log_rising_factorials(start: float, steps: np.ndarray) -> float:
            values, counts = np.unique(steps, return_counts=True)
            return counts @ [
                math.lgamma(start + value) - math.lgamma(start)
                for value in values.tolist()
            ]

        return sum_log_rising_factorials(
            self.strength / self.discount, tables
        ) - sum_log_rising_factorials(self.strength, customers)

    def _draw_further_tables(
        self,
        remaining_customers: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the number of tables beyond the first, from a binomial matched to the saddle point moments."""
        d = self.discount
        low = np.zeros(len(remaining_customers))
        high = np.full(len(remaining_customers), 60.0)
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            z, one_minus_z = -np.expm1(-mid), np.exp(-mid)
            other_table_customers = weights * z * one_minus_z ** (d - 1)
            below_target = (
                other_table_customers + (1 - d) * z / one_minus_z < remaining_customers
            )
            low = np.where(below_target, mid, low)
            high = np.where(below_target, high, mid)
        mean = weights / d * -np.expm1(-d * mid)
        customer_variance = (
            other_table_customers * (1 - d * z) / one_minus_z
            + (1 - d) * z / one_minus_z**2
        )
        trials = np.clip(
            np.ceil(customer_variance * (mean / other_table_customers) ** 2),
            1,
            remaining_customers,
        )
        return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Return the log generalised Stirling numbers, indexed by customer count and table count."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for n in range(max_customers):
        existing_table_term = log_s[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        new_table_term = log_s[n, : n + 1]
        log_s[n + 1, 1 : n + 2] = np.logaddexp(
            new_table_term, np.append(existing_table_term, -np.inf)
        )
    return log_s
