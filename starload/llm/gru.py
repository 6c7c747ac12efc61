"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Inputs have shape
(steps, windows, features). Internally, both directions are stacked and the window axis comes last,
so each gate is a contiguous block and each time step needs only a few array operations.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_MASKED_ENERGY = -1e4


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise weights for `hidden_size` units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the logit for each window. `mask` (steps, windows) is false at padded positions."""
    states = _encode(weights, _stack_bidirectional(inputs), _stack_bidirectional(mask))
    _, pooled = _attention_pool(weights, states, mask)
    return weights["output"] @ pooled + weights["output_bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    stacked = _stack_bidirectional(inputs)
    stacked_mask = _stack_bidirectional(mask)
    step_caches = []
    states = _encode(weights, stacked, stacked_mask, step_caches)
    attention, pooled = _attention_pool(weights, states, mask)
    d_logits = (
        sigmoid(weights["output"] @ pooled + weights["output_bias"]) - labels
    ) / len(labels)

    d_pooled = np.outer(weights["output"], d_logits)
    d_energy = attention * np.einsum("thw,hw->tw", states - pooled, d_pooled)
    d_states = (
        attention[:, None] * d_pooled
        + d_energy[:, None] * weights["attention"][:, None]
    )
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_x_proj, d_h_proj = _backprop_through_time(
        weights, step_caches, np.stack([d_forward, d_backward[::-1]], 1), stacked_mask
    )

    prev_states = np.stack([step.before for step in step_caches])
    gradients = {
        "input": (d_x_proj @ stacked).sum(axis=0),
        "recurrent": (d_h_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
        "bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("thw,tw->h", states, d_energy),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_stacked = d_x_proj.swapaxes(2, 3) @ weights["input"]
    return gradients, d_stacked[:, 0] + d_stacked[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay and in-place updates."""

    def __init__(self, weights: Weights, weight_decay: float) -> None:
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            direction = first_moment / (1 - 0.9**self._steps) / denominator
            self._weights[name] -= learning_rate * (
                direction + self._decay * self._weights[name]
            )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _encode(
    weights: Weights,
    stacked: np.ndarray,
    mask: np.ndarray,
    step_caches: list[_StepCache] | None = None,
) -> np.ndarray:
    """Return hidden states (steps, 2 * hidden_size, windows). Padding leaves a state unchanged."""
    hidden_size = weights["recurrent"].shape[-1]
    num_steps, _, num_windows = mask.shape
    states = np.empty((num_steps, 2 * hidden_size, num_windows), stacked.dtype)
    state = np.zeros((2, hidden_size, num_windows), stacked.dtype)
    update_mask = mask[:, :, None].astype(stacked.dtype)
    for t in range(num_steps):
        x_proj = weights["input"] @ stacked[t].swapaxes(1, 2)
        x_proj += weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            x_proj[:, 2 * hidden_size :] + reset * h_proj[:, 2 * hidden_size :]
        )
        if step_caches is not None:
            step_caches.append(
                _StepCache(state, gates, h_proj[:, 2 * hidden_size :], candidate)
            )
        state = state + update_mask[t] * update * (candidate - state)
        states[t, :hidden_size], states[-1 - t, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weights per time step and the weighted mean of the hidden states."""
    energy = np.where(mask, weights["attention"] @ states, _MASKED_ENERGY)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("thw,tw->hw", states, attention)


def _backprop_through_time(
    weights: Weights,
    step_caches: list[_StepCache],
    d_states: np.ndarray,
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each time step's input and recurrent projections."""
    num_steps, _, hidden_size, num_windows = d_states.shape
    d_x_proj, d_h_proj = np.empty(
        (2, num_steps, 2, 3 * hidden_size, num_windows), d_states.dtype
    )
    d_state = np.zeros_like(d_states[0])
    for t, step in reversed(list(enumerate(step_caches))):
        d_state += d_states[t]
        update = step.gates[:, :hidden_size]
        reset = step.gates[:, hidden_size:]
        d_candidate = d_state * mask[t, :, None] * update
        d_preactivation = d_candidate * (1 - step.proposal**2)
        d_x_proj[t, :, :hidden_size] = (
            d_candidate * (step.proposal - step.before) * (1 - update)
        )
        d_x_proj[t, :, hidden_size : 2 * hidden_size] = (
            d_preactivation * step.recalled * reset * (1 - reset)
        )
        d_x_proj[t, :, 2 * hidden_size :] = d_preactivation
        d_h_proj[t] = d_x_proj[t]
        d_h_proj[t, :, 2 * hidden_size :] *= reset
        d_state += weights["recurrent"].swapaxes(1, 2) @ d_h_proj[t] - d_candidate
    return d_x_proj, d_h_proj
