"""A small neural network that predicts a word from its surrounding context window.

The context embeddings are concatenated and passed through one tanh layer. The output is a class-factored softmax: one
over word classes, then one over the words in a class (Goodman, "Classes for Fast Maximum Entropy Training", 2001).
This gives a normalized distribution over the vocabulary while computing only about a hundred outputs per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_EMBEDDING, _HIDDEN, _CLASSES, _WORDS = range(4)
# Rows and weights are processed in tiles of these sizes so that intermediate results fit in the CPU cache.
_TILE_ROWS = 448
_TILE_WEIGHTS = 2**15
_LN_2 = math.log(2)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. `reach` is the number of context words on each side of the target."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64


class WindowNetwork:
    """Context-window model. Word IDs index `counts`, ideally sorted descending; `len(counts)` is the padding ID.

    All parameters are views into the flat `weights` vector, so they can be averaged across tasks.
    """

    def __init__(
        self, shape: Architecture, counts: np.ndarray, weights: np.ndarray | None = None
    ):
        # Binning by equal square-root frequency mass minimizes the expected size of a word's class.
        sqrt_counts = np.sqrt(counts)
        quantiles = (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum()
        _, class_starts, self._class_of = np.unique(
            quantiles * shape.classes // 1, return_index=True, return_inverse=True
        )
        self._class_edges = np.append(class_starts, len(counts))
        self._shapes = [
            (len(counts) + 1, shape.embedding),
            (2 * shape.reach * shape.embedding, shape.hidden),
            (len(class_starts), shape.hidden),
            (len(counts), shape.hidden),
        ]
        self.weights = self._initial(counts) if weights is None else weights.copy()
        self._gradient = np.zeros_like(self.weights)
        self._squares = np.ones_like(self.weights)
        self._ones = np.ones(len(counts), self.weights.dtype)
        embedding_grad = _view_as_complex(self._layers(self._gradient)[_EMBEDDING])
        self._cells = np.arange(embedding_grad.size).reshape(embedding_grad.shape)

    def log_probabilities(
        self, contexts: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return ln P(word | context) for each word and its row in `contexts`."""
        order = _by_word(word_ids)
        hidden = self._hidden(contexts.take(order, axis=0))
        weights = self._layers(self.weights)
        normalizers = np.ones((2, len(word_ids)), hidden.dtype)
        logits = np.zeros((2, len(word_ids)), hidden.dtype)
        with np.errstate(over="ignore", invalid="ignore"):
            for layer, outputs, rows, target_indices in self._softmaxes(
                word_ids[order]
            ):
                index = layer - _CLASSES, rows
                _, normalizers[index], logits[index] = self._odds(
                    weights[layer][outputs], hidden[rows], target_indices
                )
        log_probs = np.empty(len(word_ids), np.float32)
        log_probs[order] = (logits * _LN_2 - np.log(normalizers)).sum(axis=0)
        return log_probs

    def learn(
        self, contexts: np.ndarray, word_ids: np.ndarray, learning_rate: float
    ) -> None:
        """Run one Adagrad step on the negative log-likelihood of a batch."""
        full_gradient = self.gradient(contexts, word_ids)
        for tile in _tile_slices(len(full_gradient), _TILE_WEIGHTS):
            gradient = full_gradient[tile]
            sum_squares = self._squares[tile]
            weights = self.weights[tile]
            sum_squares += np.square(gradient)
            gradient *= learning_rate
            gradient /= np.sqrt(sum_squares)
            weights -= gradient

    def gradient(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood. The next call overwrites the returned array."""
        order = _by_word(word_ids)
        contexts = contexts.take(order, axis=0)
        hidden = self._hidden(contexts)
        self._gradient.fill(0)
        weights = self._layers(self.weights)
        gradients = self._layers(self._gradient)
        hidden_error = np.empty_like(hidden)
        with np.errstate(over="ignore", invalid="ignore"):
            for layer, outputs, rows, target_indices in self._softmaxes(
                word_ids[order]
            ):
                output_weights = weights[layer][outputs]
                error, normalizers, _ = self._odds(
                    output_weights, hidden[rows], target_indices
                )
                error *= np.reciprocal(normalizers)
                error.ravel()[target_indices] -= 1
                if layer == _CLASSES:
                    gradients[layer] += error @ hidden[rows]
                    np.matmul(error.T, output_weights, out=hidden_error[rows])
                else:
                    np.matmul(error, hidden[rows], out=gradients[layer][outputs])
                    hidden_error[rows] += error.T @ output_weights
        hidden_weights_t = np.ascontiguousarray(weights[_HIDDEN].T)
        embedding_grad = _view_as_complex(gradients[_EMBEDDING])
        for rows in _tile_slices(len(word_ids), _TILE_ROWS):
            error = hidden_error[rows]
            error *= 1 - np.square(hidden[rows])
            gradients[_HIDDEN] += (
                _embed_contexts(weights[_EMBEDDING], contexts[rows]).T @ error
            )
            indices = self._cells.take(contexts[rows], axis=0)
            np.add.at(
                embedding_grad.ravel(),
                indices.ravel(),
                (error @ hidden_weights_t).view(embedding_grad.dtype).ravel(),
            )
        return self._gradient

    def _initial(self, counts: np.ndarray) -> np.ndarray:
        """Return initial weights: random features and bias-only outputs, so training starts from a unigram model."""
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        embedding, hidden, class_weights, word_weights = self._layers(weights)
        rng = np.random.default_rng(0)
        embedding[:] = rng.normal(0, 0.1, embedding.shape)
        hidden[:] = rng.normal(0, len(hidden) ** -0.5, hidden.shape)
        class_counts = np.bincount(self._class_of, counts)
        class_weights[:, -1] = np.log(class_counts / counts.sum())
        word_weights[:, -1] = np.log(counts / class_counts[self._class_of])
        return weights

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        offsets = np.cumsum([0, *(rows * columns for rows, columns in self._shapes)])
        return [
            vector[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), self._shapes)
        ]

    def _hidden(self, contexts: np.ndarray) -> np.ndarray:
        """Compute the hidden activations. The last unit is fixed at 1 and acts as the bias input for the outputs."""
        layers = self._layers(self.weights)
        hidden = np.empty((len(contexts), layers[_HIDDEN].shape[1]), self.weights.dtype)
        for rows in _tile_slices(len(contexts), _TILE_ROWS):
            np.tanh(
                _embed_contexts(layers[_EMBEDDING], contexts[rows]) @ layers[_HIDDEN],
                out=hidden[rows],
            )
        hidden[:, -1] = 1
        return hidden

    def _softmaxes(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
        """Yield the layer, output slice, row slice and flat target-logit indices of each softmax.

        `word_ids` must be sorted. The class softmaxes come first and cover every row exactly once.
        """
        classes = self._class_of[word_ids]
        positions = np.arange(len(word_ids))
        for rows in _tile_slices(len(word_ids), _TILE_ROWS):
            n_rows = rows.stop - rows.start
            yield _CLASSES, slice(None), rows, classes[rows] * n_rows + positions[
                :n_rows
            ]
        offsets = np.searchsorted(word_ids, self._class_edges)
        target_indices = (
            (word_ids - self._class_edges[classes]) * np.diff(offsets)[classes]
            + positions
            - offsets[classes]
        )
        for (id_start, id_end), (start, end) in zip(
            pairwise(self._class_edges.tolist()), pairwise(offsets.tolist())
        ):
            if id_end - id_start > 1 and end > start:
                yield _WORDS, slice(id_start, id_end), slice(
                    start, end
                ), target_indices[start:end]

    def _odds(
        self, weights: np.ndarray, hidden: np.ndarray, target_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return unnormalized probabilities (one column per row of `hidden`), column sums and base-2 target logits.

        Logits are rarely large, so the maximum is only subtracted for numerical stability if a sum is out of range.
        """
        scaled_hidden = hidden.T.copy()
        scaled_hidden *= 1 / _LN_2
        for subtract_max in (False, True):
            scores = weights @ scaled_hidden
            if subtract_max:
                scores -= scores.max(axis=0)
            target_logits = scores.take(target_indices)
            normalizers = self._ones[: len(scores)] @ np.exp2(scores, out=scores)
            if (
                1e-30 < normalizers[normalizers.argmin()]
                and normalizers[normalizers.argmax()] < 1e30
            ):
                break
        return scores, normalizers, target_logits


def _by_word(word_ids: np.ndarray) -> np.ndarray:
    # Downcast because NumPy uses radix sort for integers of up to 16 bits.
    return np.argsort(
        word_ids.astype(np.min_scalar_type(word_ids.max())), kind="stable"
    )


def _tile_slices(length: int, tile_size: int) -> list[slice]:
    return [
        slice(start, min(start + tile_size, length))
        for start in range(0, length, tile_size)
    ]


def _embed_contexts(embedding: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return embedding.take(contexts, axis=0).reshape(len(contexts), -1)


def _view_as_complex(matrix: np.ndarray) -> np.ndarray:
    """View even-length rows as complex numbers, so that each scatter-add updates two entries."""
    return (
        matrix
        if matrix.shape[1] % 2
        else matrix.view(np.result_type(matrix.dtype, np.complex64))
    )
