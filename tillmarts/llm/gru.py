"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays have shape (step, direction, feature, window), so each step is vectorized over both directions and all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool = False
) -> tuple[np.ndarray, Backward]:
    """Compute a logit for each window of ``inputs`` (step, window, feature), skipping steps where ``mask`` is false.

    Also returns a backward function that maps logit gradients to weight and input gradients. It is only valid
    when ``learn`` is true.
    """
    num_steps, num_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], 1)
    bidir_mask = np.stack([mask, mask[::-1]], 1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    cache = []
    for step in range(num_steps):
        input_proj = weights["input"] @ bidir_inputs[step].mT
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update, reset, recurrent_term = (
            gates[:, :hidden_size] * bidir_mask[step],
            gates[:, hidden_size:],
            hidden_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term)
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if learn:
            cache.append((update, reset, recurrent_term, candidate))

    concat_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], 1)
    attn_scores = np.where(mask, weights["attention"] @ concat_states, -1e30)
    attn_weights = np.exp(attn_scores - attn_scores.max(0))
    attn_weights /= attn_weights.sum(0)
    # The output layer is linear, so it can be applied to each hidden state before pooling.
    step_logits = weights["output"] @ concat_states
    pooled = (attn_weights * step_logits).sum(0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - pooled)
        d_concat_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_outputs = np.stack(
            [d_concat_states[:, :hidden_size], d_concat_states[::-1, hidden_size:]], 1
        )
        d_input_proj, d_hidden_proj = np.empty(
            (2, num_steps, 2, 3 * hidden_size, num_windows), inputs.dtype
        )
        d_state = 0
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            np.concatenate([d_update, d_reset, d_candidate], 1, out=d_input_proj[step])
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], 1, out=d_hidden_proj[step]
            )
            d_state = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]
            )
        gradients = {
            "input": (d_input_proj @ bidir_inputs).sum(0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(0),
            "gate_bias": d_input_proj.sum((0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", concat_states, d_attn_scores),
            "output": np.einsum("sfw,sw->f", concat_states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = d_input_proj.mT @ weights["input"]
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result
