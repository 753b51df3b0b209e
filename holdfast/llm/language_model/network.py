"""Forward and backward passes for one causal self-attention layer with a feed-forward head, on batches of windows.

All weights are stored in one flat array, which the optimiser updates and which is averaged across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Base-2 logits are clipped to this magnitude so that softmax can skip the pass that finds the maximum.
MAX_SCORE_BITS = 43.0
# exp2 costs half as much as exp. This factor is applied to the small weight matrices rather than to every logit.
BITS_PER_NAT = 1 / math.log(2)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: tokens per window, input symbols, embedding width, hidden width and output classes."""

    window: int = 32
    symbols: int = 1024
    width: int = 16
    hidden: int = 32
    classes: int = 48

    def __post_init__(self) -> None:
        if self.symbols < self.classes:
            raise ValueError(
                "Every class needs a symbol, so there cannot be fewer symbols than classes."
            )

    def layout(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.symbols, self.width),
            **dict.fromkeys(("query", "key", "value"), (self.width, self.width)),
            "distance_bias": (self.window,),
            "hidden": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
            "class_bias": (self.classes,),
        }

    def named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat array of weights or gradients into views keyed by parameter name."""
        views, offset = {}, 0
        for name, shape in self.layout().items():
            views[name] = flat[offset : (offset := offset + math.prod(shape))].reshape(
                shape
            )
        return views

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialise weights to predict `class_priors` regardless of context and to attend more to nearby tokens."""
        size = sum(map(math.prod, self.layout().values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        params = self.named(weights)
        params["distance_bias"][:] = -np.log1p(np.arange(self.window) ** 2 / 4)
        params["output"][:] = 0
        params["class_bias"][:] = np.log(class_priors)
        return weights


class _AttentionOutput(NamedTuple):
    inputs: np.ndarray
    input_columns: np.ndarray
    probes: np.ndarray
    attention: np.ndarray
    mixed: (
        np.ndarray
    )  # attention-weighted average of the inputs, before the value projection


def _rows(array: np.ndarray) -> np.ndarray:
    """Flatten all windows to one row per token, so that applying weights is a single matrix multiplication."""
    return array.reshape(-1, array.shape[-1])


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits.clip(-MAX_SCORE_BITS, MAX_SCORE_BITS, out=logits), out=logits)


def _row_sums(array: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For an axis this short, matrix multiplication is several times faster than ``sum``."""
    return (_rows(array) @ np.ones(array.shape[-1], array.dtype)).reshape(
        *array.shape[:-1], 1
    )


class Network:
    """Predicts the class of the next token from the symbols up to each position in a window."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self._shape = shape
        self.weights = weights
        self._parts = shape.named(weights)
        self._distances = np.subtract.outer(
            np.arange(shape.window), np.arange(shape.window)
        )
        self._embedding_cells = np.arange(shape.symbols * shape.width).reshape(
            shape.symbols, shape.width
        )

    def _affinity(self) -> np.ndarray:
        """Return the scaled query-key matrix M. Scores are ``inputs @ M @ inputs.T``, avoiding a key projection."""
        return (
            self._parts["query"] @ self._parts["key"].T / math.sqrt(self._shape.width)
        )

    def _attend(self, symbols: np.ndarray, start_pos: int = 0) -> _AttentionOutput:
        """Compute causal self-attention for the positions from `start_pos` onwards."""
        inputs = self._parts["embedding"].take(symbols, axis=0)
        distances = self._distances[start_pos:]
        queries = inputs[:, start_pos:] @ (BITS_PER_NAT * self._affinity())
        inputs_t = np.ascontiguousarray(inputs.mT)
        attention = _clipped_exp2(queries @ inputs_t)
        # Apply the causal mask and the learned relative position bias as a single factor.
        attention *= np.exp(self._parts["distance_bias"])[distances] * (distances >= 0)
        attention *= 1 / _row_sums(attention)
        return _AttentionOutput(
            inputs, inputs_t, queries, attention, attention @ inputs
        )

    def _head(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hidden activations and the per-token and class-bias factors of the unnormalised probabilities."""
        hidden = states @ self._parts["hidden"]
        exp_logits = _clipped_exp2(
            hidden.clip(0, np.inf, out=hidden) @ (BITS_PER_NAT * self._parts["output"])
        )
        return hidden, exp_logits, np.exp(self._parts["class_bias"])

    def log_probabilities(self, symbols: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability that each symbol in each window is followed by the given class.

        If `classes` has fewer columns, they align with the last positions, and earlier positions are context only.
        """
        start_pos = symbols.shape[1] - classes.shape[1]
        targets = classes.ravel()
        attended = self._attend(symbols, start_pos)
        _, exp_logits, prior = self._head(
            attended.inputs[:, start_pos:] + attended.mixed @ self._parts["value"]
        )
        target_scores = exp_logits.take(
            np.arange(0, exp_logits.size, len(prior)) + targets
        ) * prior.take(targets)
        return np.log(target_scores / (_rows(exp_logits) @ prior)).reshape(
            classes.shape
        )

    def gradient(
        self, symbols: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over the positions selected by `loss_mask`."""
        flat_grad = np.zeros_like(self.weights)
        params = self._parts
        grads = self._shape.named(flat_grad)
        inputs, inputs_t, queries, attention, context = self._attend(symbols)
        states = inputs + context @ params["value"]
        hidden, d_logits, prior = self._head(states)

        def linear_backward(
            name: str, x: np.ndarray, d_y: np.ndarray, scale: np.ndarray | int = 1
        ) -> np.ndarray:
            """Backpropagate through ``y = x @ weights``. The per-column `scale` is not yet applied to `d_y`."""
            grads[name][:] = (x.mT @ d_y).sum(axis=0) * scale
            return d_y @ np.ascontiguousarray((params[name] * scale).T)

        loss_weights = (loss_mask.ravel() / np.count_nonzero(loss_mask)).astype(
            flat_grad.dtype
        )
        targets = classes.ravel()
        d_logits *= (loss_weights / (_rows(d_logits) @ prior)).reshape(
            *classes.shape, 1
        )
        d_logits.ravel()[
            np.arange(0, d_logits.size, len(prior)) + targets
        ] -= loss_weights / prior.take(targets)
        grads["class_bias"][:] = np.ones_like(loss_weights) @ _rows(d_logits) * prior
        d_hidden = linear_backward("output", hidden, d_logits, prior)
        d_hidden *= hidden > 0
        d_states = linear_backward("hidden", states, d_hidden)

        d_context = linear_backward("value", context, d_states)
        d_attn_scores = d_context @ inputs_t
        d_attn_scores -= _row_sums(np.multiply(context, d_context, out=context))
        d_attn_scores *= attention
        grads["distance_bias"][:] = np.bincount(
            np.abs(self._distances).ravel(), d_attn_scores.sum(axis=0).ravel()
        )
        d_inputs = np.add(d_states, attention.mT @ d_context, out=d_states)
        d_queries = d_attn_scores @ inputs
        d_affinity = _rows(inputs).T @ _rows(d_queries) / math.sqrt(self._shape.width)
        grads["query"][:], grads["key"][:] = (
            d_affinity @ params["key"],
            d_affinity.T @ params["query"],
        )
        d_inputs += d_queries @ np.ascontiguousarray(self._affinity().T)
        d_inputs += d_attn_scores.mT @ np.multiply(
            queries, 1 / BITS_PER_NAT, out=queries
        )
        np.add.at(
            grads["embedding"].ravel(),
            self._embedding_cells.take(symbols, axis=0).ravel(),
            d_inputs.ravel(),
        )
        return flat_grad
