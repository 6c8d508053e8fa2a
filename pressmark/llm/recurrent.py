"""A bidirectional gated recurrent unit (GRU) network with attention pooling that outputs one logit per window.

Inputs have shape (position, feature, window). Both directions are computed together along a leading axis of size 2.
"""

from __future__ import annotations

import numpy as np

from pressmark.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def initial_weights(
    n_features: int, hidden_size: int, max_timescale: int, rng: np.random.Generator
) -> Weights:
    """Return random initial weights. Each direction's rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, n_features**-0.5, (2, 3 * hidden_size, n_features)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    # Increasingly negative update gate biases give the units memory timescales from 1 to ``max_timescale`` steps.
    weights["bias"][:, :hidden_size, 0] = -np.linspace(
        0, np.log(max_timescale), hidden_size
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _states(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states at every position. ``tape`` records activations for backpropagation."""
    seq_len, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, n_windows), inputs.dtype)
    for step in range(seq_len):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        recurrent_term = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term)
        if tape is not None:
            tape.append((step_inputs, state, update, reset, recurrent_term, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention weights, the per-position logits, and the attention-weighted mean of those logits."""
    scores = weights["attention"] @ states
    position_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, position_logits, (attention * position_logits).sum(axis=0)


def logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    return _attention_pool(weights, _states(weights, inputs))[-1] + weights["offset"]


def gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients of the mean logistic loss using backpropagation through time."""
    tape = []
    hidden_size = weights["recurrent"].shape[-1]
    states = _states(weights, inputs, tape)
    attention, position_logits, pooled = _attention_pool(weights, states)
    d_logits = (sigmoid(pooled + weights["offset"]) - labels) / len(labels)
    d_position_logits = attention * d_logits
    d_scores = d_position_logits * (position_logits - pooled)
    grads = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "attention": np.einsum("tw,thw->h", d_scores, states),
        "output": np.einsum("tw,thw->h", d_position_logits, states),
        "offset": d_logits.sum(keepdims=True),
    }
    d_states = (
        d_scores[:, None] * weights["attention"][:, None]
        + d_position_logits[:, None] * weights["output"][:, None]
    )

    d_inputs, d_state = np.zeros_like(inputs), 0
    for step, (
        step_inputs,
        prev_state,
        update,
        reset,
        recurrent_term,
        candidate,
    ) in reversed(list(enumerate(tape))):
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        grads["input"] += d_input_proj @ step_inputs.mT
        grads["recurrent"] += d_hidden_proj @ prev_state.mT
        grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward_input, d_backward_input = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_forward_input
        d_inputs[-1 - step] += d_backward_input
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_inputs
