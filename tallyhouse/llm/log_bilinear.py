"""NumPy implementation of a log-bilinear language model (Mnih and Hinton, 2007).

Context embeddings are projected through per-position matrices and summed into a predicted vector.
A symbol's score is the dot product of that vector with its target embedding, plus its unigram
log-probability. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which avoids
normalisation. Scoring uses an exact class-factored softmax: first over symbol classes, then over
the symbols within a class.

All weights are rows of a single matrix, so they can be stored in a table and averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

CONTEXT_SIZE = 2
# Terminates every text and pads the context at the start of a text.
END_OF_TEXT = 0

TOKENS_PER_STEP = 1_024
# Tokens in a block share their noise samples, so the noise scores take one matrix multiplication.
BLOCK_TOKENS, NOISE_SAMPLES = 32, 8
LEARNING_RATE = 0.15
SCORING_BATCH_SIZE = 2_048
# Softmax normalisers are reused within chunks of this size, which bounds memory on very long texts.
SHARING_TOKENS = 200_000
# Keeps exponentials within float32 range.
MAX_SCORE = 30.0


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear language model with a class-factored softmax.

    ``unigram`` holds each symbol's probability. Each class is a contiguous range of symbols.

    ``weights`` stacks the context embeddings, symbol target embeddings, class target embeddings and
    position matrices, in that order. The last element of a predicted vector is fixed at 1, which
    gives each target a bias term.
    """

    unigram: np.ndarray
    class_of: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, dimensions: int, seed: int = 0
    ) -> LogBilinear:
        """Initialise a model close to the unigram distribution.

        Frequent symbols get small classes to minimise scoring cost.
        """
        mass = np.sqrt(frequencies)
        n_classes = np.sqrt(len(frequencies) / 2)
        bins = (mass.cumsum() - mass) * n_classes // mass.sum()
        _, class_of = np.unique(bins, return_inverse=True)
        n_rows = 2 * len(frequencies) + class_of[-1] + 1
        embeddings = np.random.default_rng(seed).normal(0, 0.05, (n_rows, dimensions))
        position_matrices = np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1))
        weights = np.vstack([embeddings, position_matrices]).astype(np.float32)
        return cls(frequencies / frequencies.sum(), class_of.astype(np.int16), weights)

    def log10_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's normalised log10 probability given its context.

        ``symbols`` must be a concatenation of complete texts.
        """
        contexts = _build_contexts(symbols)
        result = np.empty(len(symbols))
        for chunk in _batch_slices(len(symbols), SHARING_TOKENS):
            result[chunk] = np.log10(
                self._probabilities(contexts[chunk], symbols[chunk])
            )
        return result

    def _probabilities(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's probability given its context.

        The softmax normalisers dominate the cost, so the sum over classes is computed once per
        distinct context, and the within-class sum once per distinct (context, class) pair.
        """
        n_symbols = len(self.unigram)
        class_prior = np.bincount(self.class_of, self.unigram)
        targets = self.weights[n_symbols : 2 * n_symbols]
        class_targets = self.weights[2 * n_symbols :][: len(class_prior)]
        classes = self.class_of[symbols]

        context_keys = np.ravel_multi_index(contexts.T, [n_symbols] * CONTEXT_SIZE)
        context_order = np.argsort(context_keys)
        first_indices, context_ids = _find_key_runs(context_keys, context_order)
        _, predicted = self._predict(contexts.take(first_indices, axis=0))
        class_normalisers = _sum_candidate_odds(predicted, class_targets, class_prior)

        class_order = context_order[np.argsort(classes[context_order], kind="stable")]
        first_indices, pair_ids = _find_key_runs(
            context_ids * len(class_prior) + classes, class_order
        )
        pair_ranges = pairwise(
            lengths_to_offsets(
                np.bincount(classes[first_indices], minlength=len(class_prior))
            )
        )
        symbol_ranges = pairwise(lengths_to_offsets(np.bincount(self.class_of)))
        symbol_normalisers = np.empty(len(first_indices))
        for (start, end), (low, high) in zip(pair_ranges, symbol_ranges):
            vectors = predicted.take(context_ids[first_indices[start:end]], axis=0)
            symbol_normalisers[start:end] = _sum_candidate_odds(
                vectors, targets[low:high], self.unigram[low:high]
            )

        odds = class_prior[classes] * self.unigram[symbols]
        for batch in _batch_slices(len(symbols)):
            vectors = predicted.take(context_ids[batch], axis=0)
            for candidates, target_ids in (
                (class_targets, classes),
                (targets, symbols),
            ):
                scores = np.einsum(
                    "td,td->t", vectors, candidates.take(target_ids[batch], axis=0)
                )
                odds[batch] *= _clipped_exp(scores)
        return odds / (class_normalisers[context_ids] * symbol_normalisers[pair_ids])

    def learn(
        self, symbols: np.ndarray, grad_sq_sums: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad pass over a concatenation of complete texts.

        ``grad_sq_sums`` accumulates each row's mean squared gradient and is updated in place.
        """
        n_symbols = len(self.unigram)
        # Pad the last block by repeating earlier tokens.
        n_blocks = -(-len(symbols) // BLOCK_TOKENS)
        order = np.resize(rng.permutation(len(symbols)), n_blocks * BLOCK_TOKENS)
        contexts = _build_contexts(symbols).take(order, axis=0)
        observed = symbols[order].reshape(-1, BLOCK_TOKENS)
        noise = rng.choice(n_symbols, (n_blocks, NOISE_SAMPLES), p=self.unigram)
        samples = np.hstack([observed, noise])
        targets = np.stack(
            [n_symbols + samples, 2 * n_symbols + self.class_of[samples].astype(int)]
        )
        for start in range(0, len(order), TOKENS_PER_STEP):
            blocks = slice(
                start // BLOCK_TOKENS, (start + TOKENS_PER_STEP) // BLOCK_TOKENS
            )
            rows, gradients = self._gradients(
                contexts[start : start + TOKENS_PER_STEP], targets[:, blocks]
            )
            grad_sq_sums[rows] += (
                np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
            )
            rates = LEARNING_RATE / np.sqrt(grad_sq_sums.take(rows) + 0.1)
            updated = self.weights.take(rows, axis=0) + _scale_rows(rates, gradients)
            _view_rows_as_items(self.weights).put(rows, _view_rows_as_items(updated))

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.weights.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = embedded @ self.weights[-embedded.shape[1] :]
        predicted[:, -1] = 1
        return embedded, predicted

    def _gradients(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the affected weight rows and their NCE gradients, for ascent.

        ``targets`` holds weight row indices for symbols and for classes. Each block lists its
        observed targets followed by its noise samples.
        """
        n_rows, dimensions = self.weights.shape
        embedded, predicted = self._predict(contexts)
        predicted = predicted.reshape(-1, BLOCK_TOKENS, dimensions)
        observed_rows = targets[..., :BLOCK_TOKENS]
        noise_rows = targets[..., BLOCK_TOKENS:]
        observed, noise = (
            self.weights.take(rows, axis=0) for rows in (observed_rows, noise_rows)
        )
        grad_positive = 1 - _nce_posterior(
            np.einsum("kbtd,btd->kbt", observed, predicted)
        )
        grad_positive = grad_positive.repeat(dimensions).reshape(observed.shape)
        grad_negative = -_nce_posterior(predicted @ noise.mT)

        grad_predicted = (
            (grad_positive * observed + grad_negative @ noise)
            .sum(axis=0)
            .reshape(-1, dimensions)
        )
        grad_predicted[:, -1] = 0
        position_rows = np.arange(n_rows - embedded.shape[1], n_rows)
        sparse_grads = [
            (contexts, grad_predicted @ self.weights[position_rows].T),
            (observed_rows, grad_positive * predicted),
            (noise_rows, grad_negative.mT @ predicted),
            (position_rows, embedded.T @ grad_predicted),
        ]
        return _sum_gradients_by_row(sparse_grads, n_rows, dimensions)


def _sum_gradients_by_row(
    sparse_grads: list[tuple[np.ndarray, np.ndarray]], n_rows: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices in ``sparse_grads`` and the summed gradient for each."""
    used = np.zeros(n_rows, bool)
    for rows, _ in sparse_grads:
        used[rows] = True
    unique_rows = np.flatnonzero(used)
    # Viewing float32 pairs as complex64 halves the indexing work in the scatter-add.
    dtype, width = (
        (np.float32, dimensions) if dimensions % 2 else (np.complex64, dimensions // 2)
    )
    output_index = np.empty(n_rows, int)
    output_index[unique_rows] = np.arange(len(unique_rows))
    sums = np.zeros(len(unique_rows) * width, dtype)
    flat_indices = np.arange(len(sums)).reshape(-1, width)
    for rows, gradients in sparse_grads:
        values = gradients.astype(np.float32, copy=False).ravel().view(dtype)
        np.add.at(
            sums, flat_indices.take(output_index.take(rows), axis=0).ravel(), values
        )
    return unique_rows, sums.view(np.float32).reshape(-1, dimensions)


def _scale_rows(factors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. Faster than broadcasting for short rows."""
    return factors.repeat(rows.shape[1]).reshape(rows.shape) * rows


def _view_rows_as_items(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single ``np.void`` item, so it is copied as one block."""
    return matrix.view((np.void, matrix.shape[1] * matrix.itemsize))


def _build_contexts(symbols: np.ndarray) -> np.ndarray:
    """Return each symbol's preceding symbols, nearest first, without crossing text boundaries."""
    contexts = np.full((len(symbols), CONTEXT_SIZE), END_OF_TEXT, symbols.dtype)
    in_text = np.ones(len(symbols), bool)
    for lag in range(1, CONTEXT_SIZE + 1):
        in_text[lag:] &= symbols[:-lag] != END_OF_TEXT
        contexts[lag:, lag - 1] = np.where(in_text[lag:], symbols[:-lag], END_OF_TEXT)
    return contexts


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a target was observed rather than sampled from unigram noise."""
    return 1 / (1 + NOISE_SAMPLES * np.exp(np.minimum(-scores, MAX_SCORE)))


def _find_key_runs(
    keys: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each run of equal keys, and the run id of each element.

    ``order`` must be a permutation that makes equal keys adjacent.
    """
    is_run_start = np.diff(keys[order], prepend=-1) != 0
    run_ids = np.empty(len(keys), int)
    run_ids[order] = is_run_start.cumsum() - 1
    return order[is_run_start], run_ids


def _sum_candidate_odds(
    predicted: np.ndarray, candidates: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the prior-weighted softmax normaliser over all candidates for each predicted vector."""
    totals = np.empty(len(predicted))
    prior = prior.astype(np.float32)
    for batch in _batch_slices(len(predicted)):
        totals[batch] = _clipped_exp(predicted[batch] @ candidates.T) @ prior
    return totals


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores.clip(-MAX_SCORE, MAX_SCORE, out=scores), out=scores)


def _batch_slices(length: int, batch_size: int = SCORING_BATCH_SIZE) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
