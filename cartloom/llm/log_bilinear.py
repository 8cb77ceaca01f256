"""A log-bilinear language model (Mnih and Hinton, 2007), fitted by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are multiplied by position-specific matrices and summed into a predicted
vector. A symbol's score is its bias plus the dot product of that prediction and its target embedding.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from cartloom.llm.boosting import sigmoid

MATMUL_BATCH_SIZE = 256
NOISE_TABLE_SIZE = 2**16
ADAM_BETAS = (0.9, 0.99)


class LogBilinear(NamedTuple):
    """Model weights. Methods take contexts as a matrix with one row per position and one column per example."""

    vectors: np.ndarray
    positions: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts the unigram frequencies regardless of context."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, dimensions**-0.5, (len(frequencies), dimensions)).astype(
                np.float32
            ),
            rng.normal(0, dimensions**-0.5, (context, dimensions, dimensions)).astype(
                np.float32
            ),
            np.zeros((len(frequencies), dimensions), np.float32),
            np.log(frequencies).astype(np.float32),
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_flat(self, weights: np.ndarray) -> LogBilinear:
        """Return a model of the same shape built from a flattened weight vector."""
        params = np.split(
            weights.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return LogBilinear(*(new.reshape(old.shape) for new, old in zip(params, self)))

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return natural log probabilities under the full softmax, normalising the distinct contexts in batches."""
        shape = (len(self.bias),) * len(contexts)
        context_ids, unique_contexts = pd.factorize(
            np.ravel_multi_index(contexts, shape)
        )
        projected = self.vectors @ self.positions
        predicted = sum(
            vectors[ids]
            for vectors, ids in zip(projected, np.unravel_index(unique_contexts, shape))
        )
        log_norms = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), MATMUL_BATCH_SIZE):
            batch = slice(start, start + MATMUL_BATCH_SIZE)
            scores = predicted[batch] @ self.targets.T + self.bias
            max_scores = scores.max(axis=1)
            log_norms[batch] = max_scores + np.log(
                np.exp(scores - max_scores[:, None]).sum(axis=1)
            )
        return (
            self._scores(projected, contexts * len(self.bias) + symbols, symbols)
            - log_norms[context_ids]
        )

    def contrastive_gradient(
        self, contexts: np.ndarray, candidates: np.ndarray, log_noise: np.ndarray
    ) -> LogBilinear:
        """Return the gradient of the mean noise-contrastive estimation loss.

        Row 0 of ``candidates`` holds the true symbols and the other rows hold noise samples. ``log_noise`` is the
        log of each symbol's expected count among the noise samples of one example.
        """
        n_symbols = len(self.bias)
        projected = self.vectors @ self.positions
        pair_indices = contexts[:, None] * n_symbols + candidates
        errors = sigmoid(
            self._scores(projected, pair_indices, candidates) - log_noise[candidates]
        )
        errors[0] -= 1
        grad_pairs = np.stack(
            [
                np.bincount(idx.ravel(), errors.ravel(), n_symbols**2)
                for idx in pair_indices
            ]
        )
        grad_pairs = (
            grad_pairs.astype(np.float32).reshape(-1, n_symbols, n_symbols)
            / candidates.shape[1]
        )
        grad_projected = grad_pairs @ self.targets
        return LogBilinear(
            (grad_projected @ self.positions.mT).sum(axis=0),
            self.vectors.T @ grad_projected,
            (grad_pairs.mT @ projected).sum(axis=0),
            grad_pairs[0].sum(axis=0),
        )

    def fitted(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        frequencies: np.ndarray,
        n_noise: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> tuple[LogBilinear, int]:
        """Take one Adam step per (contexts, symbols) batch and return the updated model and the example count."""
        noise_counts = np.ceil(frequencies * NOISE_TABLE_SIZE).astype(np.int64)
        noise_table = np.repeat(np.arange(len(noise_counts)), noise_counts)
        log_noise = np.log(n_noise * noise_counts / noise_counts.sum()).astype(
            np.float32
        )
        weights = self.flat()
        moment1 = 0.0
        moment2 = 0.0
        n_examples = 0
        for step, (contexts, symbols) in enumerate(batches, 1):
            candidates = np.vstack(
                [symbols, rng.choice(noise_table, (n_noise, len(symbols)))]
            )
            gradient = (
                self.with_flat(weights)
                .contrastive_gradient(contexts, candidates, log_noise)
                .flat()
            )
            rate1, rate2 = ((1 - beta) / (1 - beta**step) for beta in ADAM_BETAS)
            moment1 = moment1 + rate1 * (gradient - moment1)
            moment2 = moment2 + rate2 * (gradient**2 - moment2)
            # Epsilon is roughly the gradient of a few examples, so rare symbols do not overfit to a single one.
            weights -= learning_rate * moment1 / (np.sqrt(moment2) + 1 / len(symbols))
            n_examples += len(symbols)
        return self.with_flat(weights), n_examples

    def _scores(
        self, projected: np.ndarray, pair_indices: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Compute scores from per-position lookup tables of all (context symbol, target symbol) pairs."""
        tables = projected @ self.targets.T
        return sum(
            (table.ravel()[idx] for table, idx in zip(tables, pair_indices)),
            self.bias[symbols],
        )
