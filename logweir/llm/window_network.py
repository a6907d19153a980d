"""A small feed-forward network that predicts the class of a masked token from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds ``reach`` tokens on each side and passes them through one ReLU layer to a softmax over ``classes``.

    Parameters are stored in one flat vector, so that independently trained replicas can be averaged.
    """

    reach: int = 2
    embedded_words: int = 4096
    embedding: int = 8
    hidden: int = 32
    classes: int = 48

    @property
    def padding(self) -> int:
        """The input id for positions outside a text. It follows the ids of the embedded words and the classes."""
        return self.embedded_words + self.classes

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray:
        """Return random embeddings and hidden weights, with a zero output layer that predicts classes uniformly."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden_weights, *_ = self.layers(parameters)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / hidden_weights.shape[1]), hidden_weights.shape
        )
        return parameters

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, hidden weights, hidden biases, output weights and output biases."""
        layers, start = [], 0
        for shape in self._shapes():
            layers.append(parameters[start : start + math.prod(shape)].reshape(shape))
            start += math.prod(shape)
        return layers

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class, given its context of ``2 * reach`` input ids."""
        *_, logits = self._forward(self.layers(parameters), contexts)
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the targets."""
        layers = embeddings, hidden_weights, _, output_weights, _ = self.layers(
            parameters
        )
        embedded, activations, d_logits = self._forward(layers, contexts)
        np.exp(d_logits, out=d_logits)
        d_logits *= 1 / d_logits.sum(axis=0)
        d_logits[targets, np.arange(len(targets))] -= 1
        d_hidden = output_weights.T @ d_logits
        d_hidden *= activations > 0
        d_inputs = (d_hidden.T @ hidden_weights).reshape(-1, self.embedding)
        input_ids = contexts.ravel()
        d_embeddings = np.stack(
            [np.bincount(input_ids, column, len(embeddings)) for column in d_inputs.T],
            axis=1,
        )
        grads = (
            d_embeddings,
            d_hidden @ embedded,
            d_hidden.sum(axis=1),
            d_logits @ activations.T,
            d_logits.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=parameters.dtype)

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.padding + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    @staticmethod
    def _forward(
        layers: list[np.ndarray], contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. After the embedding layer each example is a column, to vectorise sums over classes."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
        embedded = embeddings.take(contexts.ravel(), axis=0).reshape(len(contexts), -1)
        activations = hidden_weights @ embedded.T
        activations += hidden_bias
        activations *= activations > 0
        logits = output_weights @ activations
        logits += output_bias
        logits -= logits.max(axis=0)
        return embedded, activations, logits
