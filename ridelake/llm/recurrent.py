"""A gated recurrent network over token classes, trained and run with numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 32
LANES = 128
WINDOW = 32
#: Updates for which lanes are left long enough where a task has few tokens.
UPDATES = 40


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(classes: int) -> dict[str, np.ndarray]:
    """Small random weights; ``inputs`` holds what each class adds to the gates."""
    rng = np.random.default_rng(11)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)
    return {"inputs": normal(classes, 3 * HIDDEN), "state": normal(HIDDEN, 3 * HIDDEN),
            "output": normal(HIDDEN, classes), "bias": np.zeros(classes, np.float32)}


def _step(net: dict, x: np.ndarray, h: np.ndarray) -> tuple:
    """The next state from what the token adds to the gates, and the parts it is made of."""
    g = h @ net["state"]
    gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
    reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN:] + reset * g[:, 2 * HIDDEN:])
    return new + keep * (h - new), gates, new, g[:, 2 * HIDDEN:]


class Training:
    """Fits a copy of a network to sequences of classes by backpropagation through windows of ``WINDOW`` tokens."""

    def __init__(self, net: dict[str, np.ndarray], rate: float):
        self.net, self.rate, self.updates, self.lanes = {k: v.copy() for k, v in net.items()}, rate, 0, 1
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}

    def learn(self, documents: list[np.ndarray], end: int) -> None:
        """Read all ``documents`` once; each ends with ``end``.

        They are laid end to end and cut into lanes that run side by side.
        The state passes from window to window and starts anew with each
        document. The last lane is filled up from the start. Few tokens
        make fewer lanes, not fewer updates.
        """
        stream = np.concatenate([[end], *documents])
        self.lanes = max(self.lanes, min(LANES, len(stream) // (WINDOW * UPDATES)))
        lanes = max(1, min(self.lanes, len(stream) // WINDOW))
        length = -(-(len(stream) - 1) // lanes)
        stream = np.resize(stream, lanes * length + 1)
        read, follow = stream[:-1].reshape(lanes, length), stream[1:].reshape(lanes, length)
        h = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            tokens, wanted = read[:, at:at + WINDOW].T, follow[:, at:at + WINDOW].T
            steps, goes_on = [], (tokens != end)[:, :, None]
            for x, same in zip(self.net["inputs"][tokens], goes_on):
                h = h * same
                steps.append((h, *_step(self.net, x, h)))
                h = steps[-1][1]
            self._update(_backward(self.net, tokens, wanted, steps, end))

    def _update(self, grads: dict[str, np.ndarray]) -> None:
        self.updates += 1
        for k, g in grads.items():
            first, second = self.moments[k]
            g = np.clip(g, -1, 1)
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            self.net[k] -= self.rate * (first / (1 - 0.9**self.updates)) / (np.sqrt(second / (1 - 0.99**self.updates)) + 1e-6)


def _backward(net: dict, tokens: np.ndarray, wanted: np.ndarray, steps: list, end: int) -> dict:
    before, after = (np.concatenate([step[i] for step in steps]) for i in (0, 1))
    error = after @ net["output"]
    error += net["bias"]
    np.exp(error, out=error)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(error)), wanted.ravel()] -= 1
    error /= tokens.shape[1]
    back = (error @ net["output"].T).reshape(*tokens.shape, HIDDEN)
    added, d_states = (np.empty((*tokens.shape, 3 * HIDDEN), np.float32) for _ in range(2))
    state, goes_on = np.ascontiguousarray(net["state"].T), (tokens != end)[:, :, None]
    carried = np.float32(0)
    for i in range(len(steps) - 1, -1, -1):
        h, _, gates, new, inner = steps[i]
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        d = back[i]
        d += carried
        kept = d * keep
        slope = gates * (1 - gates)
        d_new = (d - kept) * (1 - new * new)
        follows = d_states[i]
        np.multiply(d_new * inner, slope[:, :HIDDEN], out=follows[:, :HIDDEN])
        np.multiply(d * (h - new), slope[:, HIDDEN:], out=follows[:, HIDDEN:2 * HIDDEN])
        np.multiply(d_new, reset, out=follows[:, 2 * HIDDEN:])
        added[i, :, :2 * HIDDEN] = follows[:, :2 * HIDDEN]
        added[i, :, 2 * HIDDEN:] = d_new
        kept += follows @ state
        kept *= goes_on[i]
        carried = kept
    order = np.argsort(tokens.ravel(), kind="stable")
    present, starts = np.unique(tokens.ravel()[order], return_index=True)
    inputs = np.zeros_like(net["inputs"])
    inputs[present] = np.add.reduceat(added.reshape(-1, 3 * HIDDEN)[order], starts)
    return {"inputs": inputs, "state": before.T @ d_states.reshape(-1, 3 * HIDDEN), "output": after.T @ error,
            "bias": error.sum(axis=0)}


def log_likelihood(net: dict, documents: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log-probability of each whole sequence of classes, its ``end`` included.

    Documents run side by side, the longest first; those that have ended
    drop out of the computation.
    """
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    sizes = np.array([len(documents[i]) for i in order])
    total = np.zeros(len(documents))
    columns = np.full((sizes[0] if len(sizes) else 0, len(order)), end, np.int16)
    for lane, i in enumerate(order):
        columns[:len(documents[i]), lane] = documents[i]
    active = np.searchsorted(-sizes, -np.arange(len(columns)), side="left")
    h = np.zeros((len(order), HIDDEN), np.float32)
    token = np.full(len(order), end)
    for target, n in zip(columns, active):
        h = _step(net, net["inputs"][token[:n]], h[:n])[0]
        score = h @ net["output"]
        score += net["bias"]
        own = score[np.arange(n), target[:n]].astype(np.float64)
        total[:n] += own - np.log(np.exp(score, out=score).sum(axis=1))
        token = target
    out = np.empty(len(documents))
    out[order] = total
    return out
