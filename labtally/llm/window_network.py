"""A small neural network that predicts a masked word from its left and right context.

The concatenated context embeddings feed one tanh layer. A two-level hierarchical softmax selects one of
:data:`NUM_BRANCHES` branches and then one of as many leaves, so :data:`NUM_CELLS` output classes need only 64 logits.
Activations are laid out with one column per example, which keeps every reduction vectorised.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NUM_BRANCHES = 32
NUM_CELLS = NUM_BRANCHES * NUM_BRANCHES

_ROOT_INDEX = NUM_BRANCHES
_LOGIT_ROWS = np.array(
    [
        np.arange(NUM_CELLS) // NUM_BRANCHES,
        NUM_BRANCHES + np.arange(NUM_CELLS) % NUM_BRANCHES,
    ]
)


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Parameters are stored in a flat float32 vector for easy serialisation and averaging.

    ``window`` words on each side are looked up in an embedding table of shape ``(inputs, width)``. The last
    of the ``hidden`` units is fixed at 1, so its output weights act as biases. Examples are passed as
    ``contexts`` (one row of input ids each) and ``targets`` (output class ids), and must be sorted by target.
    """

    window: int = 2
    inputs: int = 4096
    width: int = 12
    hidden: int = 24

    def initial(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that ignore the context and predict each class's relative frequency."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self._layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        counts = class_counts.reshape(NUM_BRANCHES, NUM_BRANCHES) + 1e-6
        layers.outputs[:_ROOT_INDEX, :, -1] = np.log(
            counts / counts.sum(axis=1, keepdims=True)
        )
        layers.outputs[_ROOT_INDEX, :, -1] = np.log(counts.sum(axis=1) / counts.sum())
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        _, _, logits = self._forward(
            self._layers(parameters), contexts, _branch_spans(targets)
        )
        target_logits = logits.reshape(-1)[_target_logit_indices(targets)]
        return (target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))).sum(
            axis=0
        )

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the examples."""
        layers = self._layers(parameters)
        spans = _branch_spans(targets)
        embedded, hidden, logits = self._forward(layers, contexts, spans)
        logit_grads = np.exp(logits, out=logits)
        logit_grads *= 1 / logit_grads.sum(axis=1, keepdims=True)
        logit_grads.reshape(-1)[_target_logit_indices(targets)] -= 1

        gradient = np.empty_like(parameters)
        layer_grads = self._layers(gradient)
        layer_grads.outputs[:] = 0
        hidden_grads = np.empty_like(hidden)
        for branch, span in spans:
            np.matmul(
                logit_grads[1, :, span],
                hidden[:, span].T,
                out=layer_grads.outputs[branch],
            )
            np.matmul(
                layers.outputs[branch].T,
                logit_grads[1, :, span],
                out=hidden_grads[:, span],
            )
        np.matmul(logit_grads[0], hidden.T, out=layer_grads.outputs[_ROOT_INDEX])
        hidden_grads += layers.outputs[_ROOT_INDEX].T @ logit_grads[0]
        hidden_grads *= 1 - hidden * hidden
        np.matmul(hidden_grads, embedded, out=layer_grads.hidden)
        layer_grads.hidden_bias[:] = hidden_grads.sum(axis=1, keepdims=True)

        input_ids = contexts.T.ravel()
        embedding_grads = np.zeros((self.width, self.inputs), gradient.dtype)
        context_grads = (
            layers.hidden.reshape(self.hidden, -1, self.width).T.reshape(
                -1, self.hidden
            )
            @ hidden_grads
        )
        for embedding_grad, context_grad in zip(
            embedding_grads, context_grads.reshape(self.width, -1), strict=True
        ):
            np.add.at(embedding_grad, input_ids, context_grad)
        layer_grads.embeddings[:] = embedding_grads.T
        return gradient

    def _forward(
        self, layers: Layers, contexts: np.ndarray, spans: list[tuple[int, slice]]
    ) -> tuple[np.ndarray, ...]:
        embedded = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = layers.hidden @ embedded.T
        hidden += layers.hidden_bias
        np.tanh(hidden, out=hidden)
        hidden[-1] = 1
        logits = np.empty((2, NUM_BRANCHES, len(contexts)), hidden.dtype)
        np.matmul(layers.outputs[_ROOT_INDEX], hidden, out=logits[0])
        for branch, span in spans:
            np.matmul(layers.outputs[branch], hidden[:, span], out=logits[1, :, span])
        logits -= logits.max(axis=1, keepdims=True)
        return embedded, hidden, logits

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.inputs, self.width),
            (self.hidden, 2 * self.window * self.width),
            (self.hidden, 1),
            (NUM_BRANCHES + 1, NUM_BRANCHES, self.hidden),
        ]

    def _layers(self, parameters: np.ndarray) -> Layers:
        views = []
        for shape in self._shapes():
            views.append(parameters[: math.prod(shape)].reshape(shape))
            parameters = parameters[math.prod(shape) :]
        return Layers(*views)


def _branch_spans(targets: np.ndarray) -> list[tuple[int, slice]]:
    offsets = np.searchsorted(
        targets, np.arange(0, NUM_CELLS + 1, NUM_BRANCHES)
    ).tolist()
    return [
        (branch, slice(start, end))
        for branch, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]


def _target_logit_indices(targets: np.ndarray) -> np.ndarray:
    """Return the indices of each example's target branch and leaf in the flattened logits."""
    return (_LOGIT_ROWS * len(targets)).take(targets, axis=1) + np.arange(len(targets))
