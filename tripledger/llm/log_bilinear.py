"""A log-bilinear language model over a fixed set of units, trained by noise-contrastive estimation (NCE).

The context embeddings are projected by position-specific matrices and summed into a predicted vector. A unit's score
is the dot product of its output embedding with that vector, plus a bias (Mnih and Teh, "A fast and simple algorithm for
training neural probabilistic language models", 2012). Training only discriminates the next unit from a few noise
samples drawn by frequency, so it never sums over all units. Scoring does, and returns normalised probabilities.
"""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np

from tripledger.llm.arrays import offsets_to_row_indices

# End-of-sequence unit, also used to pad the context before a text's first word.
BOUNDARY = 0

# Tokens per group sharing the same noise samples, and groups per training step.
_RUN_TOKENS, _STEP_RUNS = 32, 64

# Block sizes that keep the scoring arrays within the CPU caches.
_TABLE_CELLS, _SCORES_AT_ONCE = 1 << 18, 1 << 15


class LogBilinear:
    """Log-bilinear model. All parameters are views into one flat ``weights`` vector, so models can be averaged."""

    def __init__(
        self,
        frequencies: np.ndarray,
        context: int,
        width: int,
        weights: np.ndarray | None = None,
    ):
        self.frequencies = frequencies / frequencies.sum()
        self.context = context
        self.width = width
        table_size = len(frequencies) * width
        if weights is None:
            embeddings = np.random.default_rng(0).normal(0, 0.05, 2 * table_size)
            weights = np.concatenate(
                [
                    embeddings,
                    np.tile(np.eye(width).ravel(), context),
                    np.zeros(len(frequencies)),
                ]
            )
        self.weights = weights.astype(np.float32)
        inputs, outputs, projections, self._biases = np.split(
            self.weights, [table_size, 2 * table_size, -len(frequencies)]
        )
        self._inputs, self._outputs, self._places = (
            params.reshape(-1, width) for params in (inputs, outputs, projections)
        )

    def __reduce__(self):
        return LogBilinear, (self.frequencies, self.context, self.width, self.weights)

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with a copy of the given weights."""
        return LogBilinear(self.frequencies, self.context, self.width, weights)

    def contexts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window: the preceding units in the same text, nearest first."""
        positions = np.arange(len(units)) - offsets[offsets_to_row_indices(offsets)]
        lagged_units = [
            np.where(positions > lag, np.roll(units, lag + 1), BOUNDARY)
            for lag in range(self.context)
        ]
        return np.stack(lagged_units, axis=1)

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit given its context, normalised over all units."""
        # The biases are learnt relative to the frequencies.
        biases = (self._biases + np.log(self.frequencies)).astype(np.float32)
        predicted = self._context_vectors(contexts) @ self._places
        scores = (
            np.einsum("ij,ij->i", predicted, self._outputs.take(units, axis=0))
            + biases[units]
        )
        return scores - np.log(self._normalisers(contexts, np.exp(biases)))

    def gradient(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE ascent gradient for ``weights``. Each equal-sized token group shares one row of ``noise``."""
        context_vectors = self._context_vectors(contexts)
        predicted = context_vectors @ self._places
        grouped_predictions = predicted.reshape(len(noise), -1, self.width)
        true_vectors = self._outputs.take(units, axis=0)
        noise_vectors = self._outputs.take(noise, axis=0)
        logit_biases = self._biases - np.float32(np.log(noise.shape[1]))

        true_grad = _sigmoid(
            -np.einsum("ij,ij->i", predicted, true_vectors) - logit_biases[units]
        )[:, None]
        noise_grad = -_sigmoid(
            noise_vectors @ grouped_predictions.mT + logit_biases[noise, None]
        )
        predicted_grad = true_grad * true_vectors + (
            noise_grad.mT @ noise_vectors
        ).reshape(predicted.shape)
        targets = np.append(units, noise)
        gradients = (
            self._sum_by_unit(contexts.ravel(), predicted_grad @ self._places.T),
            self._sum_by_unit(
                targets,
                np.append(true_grad * predicted, noise_grad @ grouped_predictions),
            ),
            (context_vectors.T @ predicted_grad).ravel(),
            np.bincount(
                targets, np.append(true_grad, noise_grad.sum(axis=2)), len(logit_biases)
            ),
        )
        return np.concatenate(gradients, dtype=np.float32)

    def _normalisers(self, contexts: np.ndarray, priors: np.ndarray) -> np.ndarray:
        """Return the softmax denominator for each context: the sum of all units' exponentiated scores.

        A score has one term per context position, so its exponential is a product of one factor per context unit.
        Precomputing these factors with a matrix product for each block of units avoids per-token exponentials.
        """
        projected = self._inputs @ self._places.reshape(
            self.context, self.width, self.width
        )
        totals = np.zeros(len(contexts), np.float32)
        block_size = min(len(priors), _TABLE_CELLS // len(priors))
        batch_size = _SCORES_AT_ONCE // block_size
        for block_start in range(0, len(priors), block_size):
            factors = np.exp(
                projected @ self._outputs[block_start : block_start + block_size].T
            )
            for start in range(0, len(contexts), batch_size):
                rows = (
                    table.take(units, axis=0)
                    for table, units in zip(
                        factors, contexts[start : start + batch_size].T
                    )
                )
                totals[start : start + batch_size] += (
                    reduce(operator.imul, rows)
                    @ priors[block_start : block_start + block_size]
                )
        return totals

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self._inputs.take(contexts, axis=0).reshape(
            len(contexts), self.context * self.width
        )

    def _sum_by_unit(self, units: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        flat_indices = units.astype(np.int64)[:, None] * self.width + np.arange(
            self.width
        )
        return np.bincount(flat_indices.ravel(), vectors.ravel(), self._inputs.size)


class Trainer:
    """Trains a copy of a model with AdaGrad on shuffled tokens."""

    def __init__(
        self, model: LogBilinear, noise_units: int, learning_rate: float, seed: int
    ):
        self.model = model.with_weights(model.weights)
        self.tokens = 0
        self._noise_units = noise_units
        self._rate = np.float32(learning_rate)
        self._draw = np.random.default_rng(seed)
        self._squares = np.ones_like(model.weights)

    def learn(self, units: np.ndarray, offsets: np.ndarray) -> None:
        """Run one training pass over the encoded texts."""
        # Pad the last group by wrapping around to the start of the shuffled tokens.
        order = np.resize(
            self._draw.permutation(len(units)),
            -(-len(units) // _RUN_TOKENS) * _RUN_TOKENS,
        )
        contexts = self.model.contexts(units, offsets).take(order, axis=0)
        targets = units[order]
        frequencies = self.model.frequencies
        noise = self._draw.choice(
            len(frequencies),
            (len(order) // _RUN_TOKENS, self._noise_units),
            p=frequencies,
        )
        for group in range(0, len(noise), _STEP_RUNS):
            batch = slice(group * _RUN_TOKENS, (group + _STEP_RUNS) * _RUN_TOKENS)
            gradient = self.model.gradient(
                contexts[batch], targets[batch], noise[group : group + _STEP_RUNS]
            )
            self._squares += gradient * gradient
            self.model.weights += self._rate * gradient / np.sqrt(self._squares)
        self.tokens += len(units)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
