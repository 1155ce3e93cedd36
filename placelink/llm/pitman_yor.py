"""Gibbs sampling for a Chinese restaurant franchise with one restaurant per context and one parent.

This is the hierarchical Pitman-Yor model of Teh (2006). Predictions depend on the seating
arrangement only through the table count per dish, so the sampler tracks only those counts. Given
the parent's dish probabilities and one auxiliary variable per restaurant, the counts are
conditionally independent and each sweep samples them all at once. The cost scales with the number
of distinct (context, dish) pairs, regardless of their customer counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from placelink.llm.batches import sizes_to_bounds, concat_ranges, bounds_to_row_indices

# Table counts are sampled from exact Stirling numbers for up to this many customers. Above it, a
# saddle-point approximation is used, since being off by one table barely changes the probabilities.
EXACT_CUSTOMERS = 32

_BISECTIONS = 24
_STRENGTH_STEPS = (1.0, 0.3, 0.1)
_STRENGTH_PRIOR_MEAN = 10_000


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor model with a fixed shared discount and chain length. Strengths are sampled."""

    discount: float = 0.75
    initial_strength: float = 10.0
    burn_in: int = 6
    samples: int = 4
    seed: int = 0

    def predict(
        self,
        contexts: np.ndarray,
        dishes: np.ndarray,
        counts: np.ndarray,
        vocab_size: int,
        chain: int,
    ) -> np.ndarray:
        """Return P(dish | context) for distinct pairs, averaged over the sampled seatings.

        ``counts`` holds each pair's customer count, or 0 for a query-only pair. Contexts and dishes
        are zero-based indices. The parent's base distribution is uniform over ``vocab_size`` dishes.
        """
        rng = np.random.default_rng([self.seed, chain])
        observed = np.flatnonzero(counts)
        n_contexts = contexts.max() + 1
        n_dishes = dishes.max() + 1
        observed_dishes, dish_indices = _reindex(dishes[observed], n_dishes)
        observed_contexts, restaurant_indices = _reindex(contexts[observed], n_contexts)
        children = Restaurants(restaurant_indices, counts[observed], self, rng)
        parent_customers = _sum_by_group(dish_indices, children.tables)
        parent = Restaurants(
            np.zeros_like(observed_dishes), parent_customers, self, rng
        )

        prob_sums = np.zeros(len(counts))
        for sweep in range(self.burn_in + self.samples):
            children.reseat(
                parent.draw_probabilities(1 / vocab_size)[dish_indices[children.shared]]
            )
            parent.admit(_sum_by_group(dish_indices, children.tables))
            parent.reseat(1 / vocab_size)
            if sweep >= self.burn_in:
                discounted_probs, backoff_weights = parent.predictive()
                parent_probs = (
                    _scatter(discounted_probs, observed_dishes, n_dishes, 0)
                    + backoff_weights.prod() / vocab_size
                )
                discounted_probs, backoff_weights = children.predictive()
                prob_sums += (
                    _scatter(backoff_weights, observed_contexts, n_contexts, 1)[
                        contexts
                    ]
                    * parent_probs[dishes]
                )
                prob_sums[observed] += discounted_probs
        return prob_sums / self.samples


class Restaurants:
    """Seating state of one hierarchy level: customer and table counts per (restaurant, dish).

    Only the ``shared`` dishes, those with more than one customer or table, need resampling.
    """

    def __init__(
        self,
        restaurant_indices: np.ndarray,
        customers: np.ndarray,
        model: PitmanYor,
        rng: np.random.Generator,
    ):
        self._restaurant = restaurant_indices
        self._discount = model.discount
        self._random = rng
        self._log_stirling = log_stirling_numbers(model.discount)
        self.strength = model.initial_strength
        self.tables = np.ones_like(customers)
        self.admit(customers)
        self.tables[self.shared] = np.ceil(customers[self.shared] ** model.discount)
        self._all_tables = _sum_by_group(restaurant_indices, self.tables)

    def admit(self, customers: np.ndarray) -> None:
        """Set the customer counts and precompute the derived state that ``reseat`` needs."""
        self.customers, self._all_customers = customers, _sum_by_group(
            self._restaurant, customers
        )
        self._crowds = np.unique(self._all_customers, return_counts=True)
        self.shared = np.flatnonzero(np.maximum(customers, self.tables) > 1)
        n_restaurants = len(self._all_customers)
        self._busy, self._busy_one = _reindex(
            self._restaurant[self.shared], n_restaurants
        )
        self._law = TableCountDistribution(
            customers[self.shared], self._discount, self._log_stirling
        )

    def reseat(self, base: np.ndarray | float) -> None:
        """Resample table counts given each shared dish's parent probability, then the strength."""
        gamma_shape = self.strength / self._discount + self._all_tables[self._busy]
        weights = (
            self._discount
            * self._random.standard_gamma(gamma_shape)[self._busy_one]
            * base
        )
        new_tables = self._law.draw(np.maximum(weights, 1e-300), self._random)
        self._all_tables[self._busy] += _sum_by_group(
            self._busy_one, new_tables - self.tables[self.shared]
        )
        self.tables[self.shared] = new_tables
        self._draw_strength()

    def draw_probabilities(self, base: float) -> np.ndarray:
        """Sample dish probabilities given the seating. Assumes a single restaurant."""
        dish_masses = self._random.standard_gamma(
            self.customers - self._discount * self.tables
        )
        base_mass = self._random.standard_gamma(
            self.strength + self._discount * self.tables.sum()
        )
        return (dish_masses + base_mass * base) / (dish_masses.sum() + base_mass)

    def predictive(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities of joining a table, per dish, and opening one, per restaurant."""
        normalizer = self.strength + self._all_customers
        discounted_probs = (self.customers - self._discount * self.tables) / normalizer[
            self._restaurant
        ]
        return (
            discounted_probs,
            (self.strength + self._discount * self._all_tables) / normalizer,
        )

    def _draw_strength(self) -> None:
        """Resample the strength with Metropolis steps in log space, under an exponential prior."""
        histogram = np.bincount(self._all_tables)
        table_frequencies = np.flatnonzero(histogram), histogram[histogram > 0]

        def sum_log_rising_factorials(
            start: float, lengths: np.ndarray, frequencies: np.ndarray
        ) -> float:
            log_gammas = np.fromiter(
                map(math.lgamma, (start + lengths).tolist()), float
            )
            return (log_gammas - math.lgamma(start)) @ frequencies

        def log_density(strength: float) -> float:
            table_term = sum_log_rising_factorials(
                strength / self._discount, *table_frequencies
            )
            log_likelihood = table_term - sum_log_rising_factorials(
                strength, *self._crowds
            )
            return log_likelihood + math.log(strength) - strength / _STRENGTH_PRIOR_MEAN

        current_logp = log_density(self.strength)
        for step in _STRENGTH_STEPS:
            proposal = self.strength * math.exp(step * self._random.normal())
            if (
                proposal_logp := log_density(proposal)
            ) > current_logp - self._random.exponential():
                self.strength, current_logp = proposal, proposal_logp


class TableCountDistribution:
    """Per-dish distribution of t tables for c customers, proportional to S(c, t) * weight ** t."""

    def __init__(
        self, customers: np.ndarray, discount: float, log_stirling: np.ndarray
    ):
        self._is_exact = customers <= EXACT_CUSTOMERS
        self._discount = discount
        self._few, self._many = customers[self._is_exact], customers[~self._is_exact]
        self._bounds = sizes_to_bounds(self._few)
        self._dish, self._tables = bounds_to_row_indices(self._bounds), concat_ranges(
            np.ones_like(self._few), self._few
        )
        self._log_seatings = log_stirling[self._few[self._dish], self._tables]

    def draw(self, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        tables = np.empty(len(weights), np.int64)
        if len(self._few):
            tables[self._is_exact] = self._exactly(weights[self._is_exact], rng)
        if len(self._many):
            tables[~self._is_exact] = self._at_saddle_point(
                weights[~self._is_exact], rng
            )
        return tables

    def _exactly(self, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        starts, ends = self._bounds[:-1], self._bounds[1:]
        logits = self._log_seatings + self._tables * np.log(weights)[self._dish]
        logits -= np.maximum.reduceat(logits, starts)[self._dish]
        cdf = np.concatenate([[0], np.cumsum(np.exp(logits))])
        thresholds = cdf[starts] + rng.random(len(starts)) * (cdf[ends] - cdf[starts])
        n_below = sizes_to_bounds(cdf[1:] < thresholds[self._dish])
        return np.minimum(1 + n_below[ends] - n_below[starts], self._few)

    def _at_saddle_point(
        self, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts using the saddle-point approximation.

        With c = w (1 - y) y ** (d - 1), about w (1 - y ** d) / d additional tables are opened.
        """
        discount = self._discount
        n_trials = self._many - 1
        target = np.log(n_trials) - np.log(weights)
        log_odds = np.zeros(len(weights))
        for step in 64 / 2.0 ** np.arange(_BISECTIONS):
            estimate = (discount - 1) * log_odds - discount * np.log1p(np.exp(log_odds))
            log_odds += np.where(estimate > target, step, -step)
        expected_new_tables = (
            -weights * np.expm1(-discount * np.log1p(np.exp(-log_odds))) / discount
        )
        return 1 + rng.binomial(n_trials, np.minimum(expected_new_tables / n_trials, 1))


def log_stirling_numbers(discount: float) -> np.ndarray:
    """Return log S(c, t), where S is the total weight of all seatings of c customers at t tables."""
    stirling = np.zeros((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1))
    stirling[0, 0], tables = 1, np.arange(1, EXACT_CUSTOMERS + 1)
    for n_customers, row in enumerate(stirling[:-1]):
        stirling[n_customers + 1, 1:] = (
            row[:-1] + (n_customers - discount * tables) * row[1:]
        )
    return np.log(stirling, out=np.full_like(stirling, -np.inf), where=stirling > 0)


def _sum_by_group(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(groups, counts).astype(np.int64)


def _reindex(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values, all below ``size``, and each value's index among them."""
    is_present = np.bincount(values, minlength=size) > 0
    return np.flatnonzero(is_present), sizes_to_bounds(is_present)[values]


def _scatter(
    values: np.ndarray, indices: np.ndarray, size: int, fill_value: float
) -> np.ndarray:
    result = np.full(size, fill_value, float)
    result[indices] = values
    return result
