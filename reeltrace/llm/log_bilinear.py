"""A log-bilinear language model (Mnih and Hinton, ICML 2007), trained with noise-contrastive estimation (NCE).

The embeddings of the preceding vocabulary units are multiplied by per-position matrices and summed. A unit's logit is
the dot product of that sum with its output embedding, plus its log prior. Training only has to distinguish each token
from a few noise samples drawn from the prior (Mnih and Teh, ICML 2012), so it needs no normalisation.

Scoring normalises exactly with a two-level softmax: over the classes (ranges of consecutive units with their own
output embeddings), then over the units in the token's class. Both levels are batched matrix products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from reeltrace.llm.arrays import run_offsets

_BATCH_TOKENS = 2048
_SCORING_BATCH_TOKENS = 768
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.05
# Initial value of each vector's Adagrad squared-gradient accumulator. Prevents overfitting to rare units.
_INITIAL_ACCUMULATOR = 0.05


@dataclass
class LogBilinear:
    """Log-bilinear model. ``vectors`` stacks the input, start, output and class embeddings and the position matrices.

    ``effort`` is the Adagrad accumulator: each vector's sum of mean squared gradients, whose root divides its step size.
    """

    prior: np.ndarray
    context: int
    vectors: np.ndarray
    effort: np.ndarray

    def __post_init__(self) -> None:
        self.start = len(self.prior)
        self._class_size = _class_size(len(self.prior))
        self._class_prior = np.add.reduceat(
            self.prior, np.arange(0, len(self.prior), self._class_size)
        )
        self._outputs = self.start + 1
        self._classes = self._outputs + len(self.prior)
        self._positions = self._classes + len(self._class_prior)

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts the prior distribution regardless of context."""
        inputs = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, (len(prior) + 1, dimensions)
        )
        outputs = np.zeros(
            (len(prior) + math.ceil(len(prior) / _class_size(len(prior))), dimensions)
        )
        vectors = np.concatenate(
            [inputs, outputs, *[np.eye(dimensions)] * context], dtype=np.float32
        )
        return cls(
            prior,
            context,
            vectors,
            np.full(len(vectors), _INITIAL_ACCUMULATOR, np.float32),
        )

    def histories(self, unit_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's preceding unit ids within its text, nearest first, padded with the start token."""
        histories = np.empty((len(unit_ids), self.context), np.int32)
        for distance in range(self.context):
            histories[1:, distance] = (
                histories[:, distance - 1] if distance else unit_ids
            )[:-1]
            histories[offsets[:-1], distance] = self.start
        return histories

    def train(
        self, unit_ids: np.ndarray, histories: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Train for one pass, in mini-batches strided across all texts. Return the update count for each vector."""
        n_batches = -(-len(unit_ids) // _BATCH_TOKENS)
        n_updates = np.zeros(len(self.vectors), np.int64)
        noise_ids = rng.choice(
            len(self.prior), (n_batches, _NOISE_SAMPLES), p=self.prior
        )
        for batch in range(n_batches):
            rows, gradients = self.gradients(
                unit_ids[batch::n_batches],
                histories[batch::n_batches],
                noise_ids[batch],
            )
            self.effort[rows] += (
                np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
            )
            updates = _scale_rows(
                gradients, _LEARNING_RATE / np.sqrt(self.effort[rows])
            )
            self.vectors[rows] = self.vectors.take(rows, 0) + updates
            n_updates[rows] += 1
        return n_updates

    def gradients(
        self, unit_ids: np.ndarray, histories: np.ndarray, noise_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the NCE log-likelihood: row indices into ``vectors`` and their gradients."""
        unit_ids = unit_ids.astype(np.intp)
        context_ids = histories.ravel()
        position_matrices = self.vectors[self._positions :]
        context_vectors = self.vectors.take(context_ids, 0).reshape(len(unit_ids), -1)
        predicted = context_vectors @ position_matrices
        rows = []
        grads = []
        predicted_grad = 0
        for offset, group_size in (
            (self._outputs, 1),
            (self._classes, self._class_size),
        ):
            rows += [offset + unit_ids // group_size, offset + noise_ids // group_size]
            target_vectors = self.vectors.take(rows[-2], 0)
            noise_vectors = self.vectors.take(rows[-1], 0)
            target_errors = 1 - _nce_data_probability(
                np.einsum("ij,ij->i", predicted, target_vectors), len(noise_ids)
            )
            noise_errors = _nce_data_probability(
                predicted @ noise_vectors.T, len(noise_ids)
            )
            grads += [
                _scale_rows(predicted, target_errors),
                -(noise_errors.T @ predicted),
            ]
            predicted_grad = (
                predicted_grad
                + _scale_rows(target_vectors, target_errors)
                - noise_errors @ noise_vectors
            )
        rows += [context_ids, np.arange(self._positions, len(self.vectors))]
        grads += [
            (predicted_grad @ position_matrices.T).reshape(-1, predicted_grad.shape[1]),
            context_vectors.T @ predicted_grad,
        ]
        return _sum_by_row(rows, grads, len(self.vectors))

    def log_probabilities(
        self, unit_ids: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability, normalised over all units given its history."""
        class_ids = (unit_ids // self._class_size).astype(np.uint16)
        order = np.argsort(class_ids, kind="stable")
        log_probs = np.empty(len(unit_ids))
        class_vectors = self.vectors[self._classes : self._positions]
        position_matrices = self.vectors[self._positions :]
        for run_start, run_end in pairwise(run_offsets(class_ids[order]).tolist()):
            class_id = int(class_ids[order[run_start]])
            members = slice(
                class_id * self._class_size, (class_id + 1) * self._class_size
            )
            member_vectors = self.vectors[self._outputs : self._classes][members]
            for batch_start in range(run_start, run_end, _SCORING_BATCH_TOKENS):
                indices = order[
                    batch_start : min(batch_start + _SCORING_BATCH_TOKENS, run_end)
                ]
                predicted = (
                    self.vectors.take(histories.take(indices, 0), 0).reshape(
                        len(indices), -1
                    )
                    @ position_matrices
                )
                class_log_probs = _log_softmax(
                    class_vectors, self._class_prior, predicted, class_id
                )
                member_log_probs = _log_softmax(
                    member_vectors,
                    self.prior[members],
                    predicted,
                    unit_ids[indices] - members.start,
                )
                log_probs[indices] = class_log_probs + member_log_probs
        return log_probs


def _class_size(n_units: int) -> int:
    return math.isqrt(n_units - 1) + 1


def _nce_data_probability(logits: np.ndarray, n_noise: int) -> np.ndarray:
    """Convert ``logits`` (excluding the log prior) in place to the probability that a unit is data rather than noise."""
    logits -= math.log(n_noise)
    logits *= 0.5
    probs = np.tanh(logits, out=logits)
    probs += 1
    probs *= 0.5
    return probs


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", rows, factors)


def _sum_by_row(
    rows: list[np.ndarray], values: list[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by row index. Adjacent floats are added as one complex number to halve the scatter writes."""
    is_present = np.zeros(n_rows, bool)
    complex_dtype = np.result_type(values[0], np.complex64)
    is_present[np.concatenate(rows)] = True
    distinct_rows = np.flatnonzero(is_present)
    width = values[0].shape[1] // 2
    output_rows = np.empty(n_rows, np.intp)
    flat_indices = np.arange(len(distinct_rows) * width).reshape(-1, width)
    output_rows[distinct_rows], sums = np.arange(len(distinct_rows)), np.zeros(
        flat_indices.size, complex_dtype
    )
    for chunk_rows, chunk_values in zip(rows, values):
        np.add.at(
            sums,
            flat_indices.take(output_rows[chunk_rows], 0).ravel(),
            chunk_values.view(complex_dtype).ravel(),
        )
    return distinct_rows, sums.view(values[0].dtype).reshape(len(distinct_rows), -1)


def _log_softmax(
    outputs: np.ndarray,
    prior: np.ndarray,
    predicted: np.ndarray,
    target_ids: np.ndarray,
) -> np.ndarray:
    """Return the targets' log-softmax. Logits are centred on their prior-weighted mean so the sum cannot underflow."""
    weights = prior.astype(outputs.dtype)
    centred = outputs - weights @ outputs / weights.sum()
    logits = centred @ predicted.T
    target_logits = logits[target_ids, np.arange(len(predicted))] + np.log(
        prior[target_ids]
    )
    with np.errstate(over="ignore"):
        log_normalisers = np.log(weights @ np.exp(logits, out=logits), dtype=np.float64)
    for token_idx in np.flatnonzero(~np.isfinite(log_normalisers)):
        log_normalisers[token_idx] = np.logaddexp.reduce(
            centred @ predicted[token_idx] + np.log(prior)
        )
    return target_logits - log_normalisers
