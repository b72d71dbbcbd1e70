"""A small gated recurrent network over symbols, in numpy.

The network reads one symbol at a time and gives the chances of the next one as
a product of two softmax outputs: the class of the symbol, and the symbol within
its class.  So a step costs two short outputs instead of one long one.  It learns
by backpropagation through windows of the text (truncated: gradients stop at the
window's edge, the state is carried on).
"""

from __future__ import annotations

import heapq

import numpy as np

CLASSES, MEMBERS = 16, 16
SYMBOLS = CLASSES * MEMBERS
#: The symbol that ends a text; the state starts anew after it.
END = 0


class Network:
    """Weights by name: ``e`` inputs, ``u`` and ``v`` recurrent, ``c``/``cb`` classes, ``m``/``mb`` members."""

    def __init__(self, shares: np.ndarray, hidden: int = 16, seed: int = 7):
        """``shares``: how often each symbol occurs; the outputs start from it."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3 / np.sqrt(hidden)).astype(np.float32)
        table = np.maximum(shares, 1e-7).reshape(CLASSES, MEMBERS)
        self.hidden = hidden
        self.weights = {
            "e": draw(SYMBOLS, 3 * hidden), "u": draw(hidden, 2 * hidden), "v": draw(hidden, hidden),
            "c": draw(hidden, CLASSES), "cb": np.log(table.sum(1)).astype(np.float32),
            "m": draw(CLASSES, hidden, MEMBERS), "mb": np.log(table / table.sum(1, keepdims=True)).astype(np.float32),
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at : at + w.size].astype(np.float32).reshape(w.shape)
            at += w.size
        return self

    def read(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step (first: before it) for inputs (steps, lanes)."""
        w, n = self.weights, self.hidden
        states = np.empty((len(inputs) + 1, inputs.shape[1], n), np.float32)
        states[0] = state
        given, kept = w["e"][inputs], []
        for t in range(len(inputs)):
            h = np.where((inputs[t] == END)[:, None], np.float32(0), states[t])
            gates = h @ w["u"]
            gates += given[t, :, : 2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            part = gates[:, n:] * h
            new = part @ w["v"]
            new += given[t, :, 2 * n :]
            np.tanh(new, out=new)
            step = new - h
            step *= gates[:, :n]
            np.add(h, step, out=states[t + 1])
            kept.append((h, gates, part, new))
        return states, kept

    def outputs(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None, scale: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log chances of ``targets``; with ``slopes`` also the slope of
        their scaled sum for each state, and those of the weights in ``slopes``."""
        w, rows = self.weights, np.arange(len(targets))
        kinds = (targets // MEMBERS).astype(np.uint8)
        scores = states @ w["c"]
        scores += w["cb"]
        chosen = scores[rows, kinds]
        np.exp(scores, out=scores)
        sums = scores.sum(1)
        result = chosen - np.log(sums)
        back = None
        if slopes is not None:
            scores *= (-scale / sums)[:, None]
            scores[rows, kinds] += scale
            slopes["c"], slopes["cb"] = states.T @ scores, scores.sum(0)
            back = scores @ w["c"].T
            slopes["m"], slopes["mb"] = np.zeros_like(w["m"]), np.zeros_like(w["mb"])
        order = np.argsort(kinds, kind="stable")
        edges = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
        members = targets % MEMBERS
        for k in range(CLASSES):
            own = order[edges[k] : edges[k + 1]]
            if not len(own):
                continue
            h, y, at = states[own], members[own], np.arange(len(own))
            scores = h @ w["m"][k]
            scores += w["mb"][k]
            chosen = scores[at, y]
            np.exp(scores, out=scores)
            sums = scores.sum(1)
            result[own] += chosen - np.log(sums)
            if slopes is not None:
                scores *= (-scale[own] / sums)[:, None]
                scores[at, y] += scale[own]
                slopes["m"][k], slopes["mb"][k] = h.T @ scores, scores.sum(0)
                back[own] += scores @ w["m"][k].T
        return result, back

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, weight: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Slopes of the mean log chance over one window, and the state after it."""
        w, n = self.weights, self.hidden
        states, kept = self.read(inputs, state)
        found: dict = {}
        scale = (weight / max(1.0, weight.sum())).astype(np.float32).ravel()
        _, back = self.outputs(states[1:].reshape(-1, n), targets.ravel(), found, scale)
        back = back.reshape(len(inputs), -1, n)
        found["u"], found["v"] = np.zeros_like(w["u"]), np.zeros_like(w["v"])
        given = np.empty((*inputs.shape, 3 * n), np.float32)
        carried = np.zeros_like(back[0])
        for t in range(len(inputs) - 1, -1, -1):
            h, gates, part, new = kept[t]
            z, r = gates[:, :n], gates[:, n:]
            carried += back[t]
            d_new = carried * z * (1 - new * new)
            d_part = d_new @ w["v"].T
            d_gates = np.concatenate([carried * (new - h), d_part * h], axis=1)
            d_gates *= gates * (1 - gates)
            found["v"] += part.T @ d_new
            found["u"] += h.T @ d_gates
            given[t, :, : 2 * n], given[t, :, 2 * n :] = d_gates, d_new
            carried = carried * (1 - z) + d_part * r + d_gates @ w["u"].T
            carried[inputs[t] == END] = 0
        flat = inputs.ravel()
        order = np.argsort(flat, kind="stable")
        present, starts = np.unique(flat[order], return_index=True)
        found["e"] = np.zeros_like(w["e"])
        found["e"][present] = np.add.reduceat(given.reshape(-1, 3 * n)[order], starts)
        return found, states[-1]

    def learn(self, stream: np.ndarray, window: int = 16, rate: float = 0.01, memory: dict | None = None) -> None:
        """One pass over a stream of symbols in which each text ends with ``END``.
        The stream is read in parallel lanes; ``memory`` keeps the optimiser's
        (Adam's) means from one call to the next."""
        memory = {} if memory is None else memory
        lanes = int(np.clip(len(stream) // 1024, 8, 1024))
        steps = -(-len(stream) // lanes)
        padded = np.full(lanes * steps, END, np.uint8)
        padded[: len(stream)] = stream
        targets = padded.reshape(lanes, steps).T
        real = (np.arange(lanes * steps) < len(stream)).reshape(lanes, steps).T
        inputs = np.vstack([np.full((1, lanes), END, np.uint8), targets[:-1]])
        state = np.zeros((lanes, self.hidden), np.float32)
        for t in range(0, steps, window):
            cut = slice(t, t + window)
            found, state = self.slopes(inputs[cut], targets[cut], real[cut], state)
            memory["n"] = memory.get("n", 0) + 1
            size = rate * np.sqrt(1 - 0.99 ** memory["n"]) / (1 - 0.9 ** memory["n"])
            for name, slope in found.items():
                mean, square = memory.get(name, (0.0, 0.0))
                memory[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
                self.weights[name] += (size * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)

    def score(self, stream: np.ndarray, first: np.ndarray, window: int = 64) -> np.ndarray:
        """Natural log chance of each whole text; text i is stream[first[i]:first[i + 1]],
        its end included.  The state is carried through the text, however long."""
        lengths = np.diff(first)
        lanes = min(1024, len(lengths))
        # Longest first, each text behind the shortest lane.
        ends = [(0, k) for k in range(lanes)]
        begin, lane = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            at, k = ends[0]
            begin[i], lane[i] = at, k
            heapq.heapreplace(ends, (at + int(lengths[i]), k))
        size = np.zeros(lanes, np.int64)
        for at, k in ends:
            size[k] = at
        order = np.argsort(-size, kind="stable")
        place = np.empty(lanes, np.int64)
        place[order] = np.arange(lanes)
        size, lane = size[order], place[lane]
        # Every lane's texts in a row, one lane after another.
        base = np.append(0, np.cumsum(size))
        to = np.repeat(base[lane] + begin - first[:-1], lengths) + np.arange(len(stream))
        targets, text = np.empty(len(stream), np.uint8), np.empty(len(stream), np.int64)
        targets[to], text[to] = stream, np.repeat(np.arange(len(lengths)), lengths)
        inputs = np.append(np.uint8(END), targets[:-1])  # before each lane stands an end as well
        total, state = np.zeros(len(lengths)), np.zeros((lanes, self.hidden), np.float32)
        for t in range(0, int(size.max(initial=0)), window):
            active = int(np.searchsorted(-size, -t, side="left"))
            steps = min(window, int(size[0]) - t)
            at = base[:active] + np.arange(t, t + steps)[:, None]
            inside = np.arange(t, t + steps)[:, None] < size[:active]
            at = np.where(inside, at, 0)
            states, _ = self.read(inputs[at], state[:active])
            state = states[-1]
            picked = at[inside]
            chances, _ = self.outputs(states[1:][inside], targets[picked])
            total += np.bincount(text[picked], chances, len(total))
        return total
