"""A bidirectional gated recurrent network with attention pooling, in numpy.

Windows are arrays (steps, windows, inputs) with a mask of real steps.  ``train`` fits the network to 0/1
labels by Adam on the cross entropy, together with a table of vectors: each word also enters as the sum of
the vectors of its parts.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
HIDDEN, KEYS = 8, 8
WIDTH = 4  # of learned vectors
FLOOR = {"table": 1e-3}  # vectors of rare parts take small steps
FORGET = 0.5  # share of words whose vectors are hidden in a training step, so that none is learned by heart


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"keys": (2 * HIDDEN, KEYS), "query": (KEYS,), "out": (2 * HIDDEN,), "bias": (1,)}
    for side in "fb":
        shapes |= {f"{side}x": (inputs, 3 * HIDDEN), f"{side}h": (HIDDEN, 3 * HIDDEN), f"{side}b": (3 * HIDDEN,)}
    return {k: (rng.normal(size=s) * (0.3 if len(s) > 1 or k in ("query", "out") else 0)).astype(np.float32) for k, s in shapes.items()}


def with_vectors(x: np.ndarray, parts: np.ndarray, w: Weights) -> np.ndarray:
    """The inputs of each word followed by the sum of its parts' vectors; ``parts`` are rows of the table."""
    return np.concatenate([x, w["table"][parts].sum(axis=-2)], axis=-1)


def _run(x: np.ndarray, mask: np.ndarray, w: Weights, side: str, tape: list | None = None) -> np.ndarray:
    """Hidden states of one direction; ``x`` and ``mask`` are in reading order."""
    states = np.empty((*x.shape[:2], HIDDEN), dtype=x.dtype)
    h = np.zeros(states.shape[1:], dtype=x.dtype)
    for t in range(len(x)):
        given, kept = x[t] @ w[side + "x"] + w[side + "b"], h @ w[side + "h"]
        gates = sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
        update = 1 - mask[t][:, None] * (1 - update)  # a padded step keeps the state
        if tape is not None:
            tape.append((h, reset, update, fresh, kept[:, 2 * HIDDEN :]))
        h = fresh + update * (h - fresh)
        states[t] = h
    return states


def _back(x: np.ndarray, mask: np.ndarray, w: Weights, side: str, tape: list, d_states: np.ndarray, grad: Weights, d_x: np.ndarray) -> None:
    dh = np.zeros_like(tape[0][0])
    for t in range(len(x) - 1, -1, -1):
        h, reset, update, fresh, kept = tape[t]
        dh = dh + d_states[t]
        d_update = dh * (h - fresh) * update * (1 - (update - 1 + mask[t][:, None]) / np.maximum(mask[t][:, None], 1)) * mask[t][:, None]
        d_fresh = dh * (1 - update) * (1 - fresh * fresh)
        d_reset = d_fresh * kept * reset * (1 - reset)
        d_given = np.concatenate([d_reset, d_update, d_fresh], axis=1)
        d_kept = np.concatenate([d_reset, d_update, d_fresh * reset], axis=1)
        grad[side + "x"] += x[t].T @ d_given
        grad[side + "b"] += d_given.sum(axis=0)
        grad[side + "h"] += h.T @ d_kept
        d_x[t] += d_given @ w[side + "x"].T
        dh = dh * update + d_kept @ w[side + "h"].T


def forward(x: np.ndarray, mask: np.ndarray, w: Weights, tapes: tuple[list, list] | None = None) -> tuple[np.ndarray, tuple]:
    """The logit of each window, and what the backward pass needs."""
    tapes = tapes or (None, None)
    ahead = _run(x, mask, w, "f", tapes[0])
    behind = _run(x[::-1], mask[::-1], w, "b", tapes[1])[::-1]
    states = np.concatenate([ahead, behind], axis=2)
    keys = np.tanh(states @ w["keys"])
    focus = np.exp(keys @ w["query"]) * mask
    focus = focus / np.maximum(focus.sum(axis=0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", focus, states)
    return pooled @ w["out"] + w["bias"], (states, keys, focus, pooled)


def gradients(x: np.ndarray, mask: np.ndarray, labels: np.ndarray, w: Weights) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean cross entropy for the weights and for ``x``."""
    tapes: tuple[list, list] = ([], [])
    logits, (states, keys, focus, pooled) = forward(x, mask, w, tapes)
    grad = {k: np.zeros_like(v) for k, v in w.items() if k != "table"}
    d_logit = (sigmoid(logits) - labels) / len(labels)
    grad["out"], grad["bias"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
    d_pooled = d_logit[:, None] * w["out"]
    d_focus = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = focus * (d_focus - (focus * d_focus).sum(axis=0))
    grad["query"] = np.einsum("tb,tbk->k", d_score, keys)
    d_keys = d_score[:, :, None] * w["query"] * (1 - keys * keys)
    grad["keys"] = np.einsum("tbh,tbk->hk", states, d_keys)
    d_states = focus[:, :, None] * d_pooled + d_keys @ w["keys"].T
    d_x = np.zeros_like(x)
    _back(x, mask, w, "f", tapes[0], d_states[:, :, :HIDDEN], grad, d_x)
    _back(x[::-1], mask[::-1], w, "b", tapes[1], d_states[::-1, :, HIDDEN:], grad, d_x[::-1])
    return grad, d_x


def train(
    x: np.ndarray, parts: np.ndarray, table_rows: int, mask: np.ndarray, labels: np.ndarray, epochs: int, batch: int, rate: float = 0.01
) -> Weights:
    """``parts`` (steps, windows, parts of a word) are rows of a new table with ``table_rows`` vectors."""
    w = new_weights(x.shape[2] + WIDTH)
    rng = np.random.default_rng(7)
    w["table"] = np.zeros((table_rows, WIDTH), dtype=np.float32)
    mean, square, step = {k: 0 for k in w}, {k: 0 for k in w}, 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            part = order[i : i + batch]
            given = with_vectors(x[:, part], parts[:, part], w)
            shown = (rng.random(given.shape[:2]) >= FORGET).astype(np.float32)[:, :, None] / (1 - FORGET)
            given[:, :, -WIDTH:] *= shown
            grad, d_given = gradients(given, mask[:, part], labels[part], w)
            d_words = np.repeat((d_given[:, :, -WIDTH:] * shown).reshape(-1, WIDTH), parts.shape[2], axis=0)
            rows = parts[:, part].ravel()
            grad["table"] = np.stack([np.bincount(rows, d, table_rows) for d in d_words.T], axis=1)
            step += 1
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = (w[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + FLOOR.get(k, 1e-7))).astype(np.float32)
    return w
