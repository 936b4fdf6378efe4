"""A small bidirectional gated recurrent layer in numpy, with backpropagation through time.

Arrays are laid out (step, feature, sequence): one step of all sequences is one matrix, so the work
per step is a few matrix products and element-wise functions over long rows.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def layer(inputs: int, hidden: int, rng: np.random.Generator) -> Parameters:
    """Weights of both directions: `w` for inputs, `u` for the state, `b`; gates are update, reset, new."""
    return {
        "w": rng.normal(0, inputs**-0.5, (2, 3 * hidden, inputs)).astype(np.float32),
        "u": rng.normal(0, hidden**-0.5, (2, 3 * hidden, hidden)).astype(np.float32),
        "b": np.zeros((2, 3 * hidden, 1), np.float32),
    }


def forward(p: Parameters, x: np.ndarray, mask: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States (step, 2 * hidden, sequence) of inputs x. `mask` (step, 1, sequence) is 0 at padding.

    A `tape` collects what `backward` needs.
    """
    steps, _, n = x.shape
    size = p["u"].shape[2]
    states = np.empty((steps, 2 * size, n), np.float32)
    for way in (0, 1):
        w, u, b = p["w"][way], p["u"][way], p["b"][way]
        h = np.zeros((size, n), np.float32)
        for t in range(steps) if way == 0 else reversed(range(steps)):
            gates = w @ x[t]
            gates += b
            own = u @ h
            zr = sigmoid(gates[: 2 * size] + own[: 2 * size])
            z, r = zr[:size], zr[size:]
            new = np.tanh(gates[2 * size :] + r * own[2 * size :])
            after = (new + z * (h - new)) * mask[t]
            if tape is not None:
                tape.append((way, t, h, z, r, new, own[2 * size :]))
            states[t, way * size : (way + 1) * size] = h = after
    return states


def backward(p: Parameters, x: np.ndarray, mask: np.ndarray, tape: list, d_states: np.ndarray) -> tuple[Parameters, np.ndarray]:
    """Gradients of the weights and of the inputs, from those of the states."""
    size = p["u"].shape[2]
    grads = {k: np.zeros_like(v) for k, v in p.items() if k in ("w", "u", "b")}
    d_x = np.zeros_like(x)
    d_h, last = np.float32(0), None
    for way, t, h, z, r, new, own in reversed(tape):
        if way != last:
            d_h, last = np.zeros_like(h), way
        d_after = (d_h + d_states[t, way * size : (way + 1) * size]) * mask[t]
        d_new = d_after * (1 - z) * (1 - new * new)
        d_z = d_after * (h - new) * z * (1 - z)
        d_r = d_new * own * r * (1 - r)
        d_gates = np.concatenate([d_z, d_r, d_new])
        d_own = np.concatenate([d_z, d_r, d_new * r])
        grads["w"][way] += d_gates @ x[t].T
        grads["u"][way] += d_own @ h.T
        grads["b"][way] += d_gates.sum(1, keepdims=True)
        d_x[t] += p["w"][way].T @ d_gates
        d_h = d_after * z + p["u"][way].T @ d_own
    return grads, d_x


class Adam:
    """Adam steps for a dictionary of arrays, with gradients clipped to a norm of 1 each."""

    def __init__(self, parameters: Parameters, rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.second = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, grads: Parameters) -> None:
        self.steps += 1
        for k, g in grads.items():
            g = g / max(1.0, float(np.linalg.norm(g)))
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.005 * (g * g - self.second[k])
            mean = self.first[k] / (1 - 0.9**self.steps)
            spread = np.sqrt(self.second[k] / (1 - 0.995**self.steps))
            self.parameters[k] -= (self.rate * mean / (spread + 1e-7)).astype(np.float32)
