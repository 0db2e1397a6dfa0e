"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

WORD, CHARACTER, HIDDEN, ATTENTION = 8, 4, 8, 8
Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(words: int, characters: int, seed: int = 7) -> Parameters:
    """Random weights; `f_` and `b_` are the forward and backward direction."""
    rng = np.random.default_rng(seed)
    inputs = WORD + 2 * CHARACTER
    make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)
    p = {"words": 0.1 * rng.standard_normal((words, WORD)).astype(np.float32), "heads": 0.1 * rng.standard_normal((characters, CHARACTER)).astype(np.float32),
         "tails": 0.1 * rng.standard_normal((characters, CHARACTER)).astype(np.float32)}
    for d in "fb":
        p |= {f"{d}_in": make(inputs, 3 * HIDDEN), f"{d}_back": make(HIDDEN, 3 * HIDDEN), f"{d}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return p | {"attend": make(2 * HIDDEN, ATTENTION), "focus": make(ATTENTION), "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}


def projected(p: Parameters) -> dict[str, np.ndarray]:
    """Each embedding times the input weights, once, so that scoring only has to add up looked-up rows."""
    w = np.hstack([p["f_in"], p["b_in"]])
    bias = np.hstack([p["f_bias"], p["b_bias"]])
    cut = [0, WORD, WORD + CHARACTER, WORD + 2 * CHARACTER]
    return {k: p[k] @ w[a:b] + (bias if k == "words" else 0) for k, a, b in zip(("words", "heads", "tails"), cut, cut[1:])}


def _run(gates: np.ndarray, back: np.ndarray, keep: list | None) -> np.ndarray:
    """All states of one direction; gates: (steps, rows, 3 * HIDDEN) from the inputs."""
    h = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
    for t, x in enumerate(gates):
        own = h @ back
        rz = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        r, z = rz[:, :HIDDEN], rz[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((h, r, z, new, own[:, 2 * HIDDEN :]))
        h = states[t] = new + z * (h - new)
    return states


def forward(p: Parameters, table: dict[str, np.ndarray], windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logit of each window; windows: (rows, steps, 3) numbers of the word, its head and its tail."""
    ids = windows.transpose(1, 0, 2)
    gates = table["words"][ids[..., 0]] + table["heads"][ids[..., 1]] + table["tails"][ids[..., 2]]
    runs: dict[str, list | None] = {d: [] if keep is not None else None for d in "fb"}
    ahead = _run(gates[..., : 3 * HIDDEN], p["f_back"], runs["f"])
    behind = _run(gates[::-1, :, 3 * HIDDEN :], p["b_back"], runs["b"])[::-1]
    states = np.concatenate([ahead, behind], axis=2)
    seen = np.tanh(states @ p["attend"])
    weight = np.exp(np.clip(seen @ p["focus"], -30, 30))
    weight /= weight.sum(axis=0)
    pooled = (weight[..., None] * states).sum(axis=0)
    if keep is not None:
        keep |= {"ids": ids, "runs": runs, "states": states, "seen": seen, "weight": weight, "pooled": pooled}
    return pooled @ p["out"] + p["bias"][0]


def gradients(p: Parameters, windows: np.ndarray, wanted: np.ndarray) -> tuple[float, Parameters]:
    """Mean log loss and its gradient by back-propagation through time."""
    k: dict = {}
    logit = forward(p, projected(p), windows, k)
    n = len(windows)
    loss = float(np.mean(np.logaddexp(0, logit) - wanted * logit))
    d_logit = ((_sigmoid(logit) - wanted) / n).astype(np.float32)
    g: Parameters = {"out": k["pooled"].T @ d_logit, "bias": np.array([d_logit.sum()], np.float32)}
    d_pooled = d_logit[:, None] * p["out"]
    d_weight = (k["states"] * d_pooled).sum(axis=2)
    d_focus = k["weight"] * (d_weight - (k["weight"] * d_weight).sum(axis=0))
    g["focus"] = np.einsum("tn,tna->a", d_focus, k["seen"])
    d_seen = d_focus[..., None] * p["focus"] * (1 - k["seen"] ** 2)
    g["attend"] = np.einsum("tnh,tna->ha", k["states"], d_seen)
    d_states = k["weight"][..., None] * d_pooled + d_seen @ p["attend"].T
    inputs = np.concatenate([p[name][k["ids"][..., c]] for c, name in enumerate(("words", "heads", "tails"))], axis=2)
    d_inputs = np.zeros_like(inputs)
    for d, part in (("f", slice(HIDDEN)), ("b", slice(HIDDEN, None))):
        order = slice(None, None, 1 if d == "f" else -1)
        d_run, x, back = d_states[order, :, part], inputs[order], p[f"{d}_back"]
        d_gates, d_h, g[f"{d}_back"] = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32), np.zeros_like(back)
        for t in range(len(x) - 1, -1, -1):
            h, r, z, new, own = k["runs"][d][t]
            d_h = d_h + d_run[t]
            d_new = d_h * (1 - z) * (1 - new**2)
            d_z = d_h * (h - new) * z * (1 - z)
            d_r = d_new * own * r * (1 - r)
            d_own = np.hstack([d_r, d_z, d_new * r])
            d_gates[t] = np.hstack([d_r, d_z, d_new])
            g[f"{d}_back"] += h.T @ d_own
            d_h = d_h * z + d_own @ back.T
        g[f"{d}_in"] = np.einsum("tni,tng->ig", x, d_gates)
        g[f"{d}_bias"] = d_gates.sum(axis=(0, 1))
        d_inputs[order] += d_gates @ p[f"{d}_in"].T
    at = 0
    for c, name in enumerate(("words", "heads", "tails")):
        g[name] = np.zeros_like(p[name])
        width = p[name].shape[1]
        np.add.at(g[name], k["ids"][..., c], d_inputs[..., at : at + width])
        at += width
    return loss, g


class Adam:
    """Adaptive moment steps over a set of parameters, in place."""

    def __init__(self, p: Parameters, rate: float) -> None:
        self.p, self.rate, self.step = p, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))

    def move(self, g: Parameters) -> None:
        self.step += 1
        for k, v in g.items():
            self.mean[k] += 0.1 * (v - self.mean[k])
            self.square[k] += 0.001 * (v * v - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.step), self.square[k] / (1 - 0.999**self.step)
            self.p[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
