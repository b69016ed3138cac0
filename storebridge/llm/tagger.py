"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

# Characters are read by class: ASCII punctuation each for itself, digits, small
# and capital letters, blanks, and everything beyond ASCII.
CLASSES = np.full(128, 0, np.int64)
CLASSES[ord("0"):ord("9") + 1], CLASSES[ord("a"):ord("z") + 1], CLASSES[ord("A"):ord("Z") + 1] = 1, 2, 3
for _n, _c in enumerate(" \n@.-+()_%/:,=#*|\"'"):
    CLASSES[ord(_c)] = 4 + _n
N_CLASSES = 25  # the last stands for padding


def classes(text: str) -> np.ndarray:
    """Class of every code point."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, CLASSES[np.minimum(codes, 127)], 23)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Scores ``tags`` for every character of equally long windows."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.params = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "trans": np.zeros((tags, tags))}
        for d in "fb":
            self.params[f"{d}x"] = rng.normal(0, 0.3, (N_CLASSES, 4 * hidden))
            self.params[f"{d}h"] = rng.normal(0, 0.3, (hidden, 4 * hidden))
            self.params[f"{d}x"][:, hidden:2 * hidden] += 1  # start with memory kept
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def _run(self, x: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """Hidden states (T, B, H) of one direction; ``x`` is (T, B)."""
        n, (wx, wh) = self.hidden, (self.params[f"{d}x"], self.params[f"{d}h"])
        h = c = np.zeros((x.shape[1], n), np.float32)
        states = np.empty((*x.shape, n), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = wx[x[t]] + h @ wh
            gates, g = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before = (h, c)
            c = gates[:, n:2 * n] * c + gates[:, :n] * g
            tc = np.tanh(c)
            h = gates[:, 2 * n:] * tc
            states[t] = h
            if trace is not None:
                trace.append((t, gates, g, tc, *before))
        return states

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (T, B, tags) of windows (T, B)."""
        both = np.concatenate([self._run(x, "f"), self._run(x, "b")], axis=2)
        return both @ self.params["out"] + self.params["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (T, B)."""
        scores, trans = self.emissions(x), self.params["trans"]
        best, back = scores[0], []
        for s in scores[1:]:
            paths = best[:, :, None] + trans
            back.append(paths.argmax(1))
            best = paths.max(1) + s
        tags = [best.argmax(1)]
        for b in reversed(back):
            tags.append(np.take_along_axis(b, tags[-1][:, None], 1)[:, 0])
        return np.array(tags[::-1])

    def _crf(self, e: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss per window with its gradients by emissions and transitions."""
        trans, (n, size, k) = self.params["trans"], e.shape
        fore, rear = np.empty_like(e), np.zeros_like(e)
        fore[0] = e[0]
        for t in range(1, n):
            paths = fore[t - 1][:, :, None] + trans
            top = paths.max(1)
            fore[t] = np.log(np.exp(paths - top[:, None]).sum(1)) + top + e[t]
        for t in range(n - 2, -1, -1):
            paths = trans + (e[t + 1] + rear[t + 1])[:, None, :]
            top = paths.max(2)
            rear[t] = np.log(np.exp(paths - top[:, :, None]).sum(2)) + top
        top = fore[-1].max(1)
        total = np.log(np.exp(fore[-1] - top[:, None]).sum(1)) + top
        by_e = np.exp(fore + rear - total[None, :, None])
        by_trans = np.zeros_like(trans)
        for t in range(1, n):
            by_trans += np.exp(fore[t - 1][:, :, None] + trans + (e[t] + rear[t])[:, None, :]
                               - total[:, None, None]).sum(0)
        rows, cols = np.indices(y.shape)
        gold = e[rows, cols, y].sum(0) + trans[y[:-1], y[1:]].sum(0)
        by_e[rows, cols, y] -= 1
        np.add.at(by_trans, (y[:-1], y[1:]), -1)
        return float((total - gold).mean()), by_e / size, by_trans / size

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        n, traces = self.hidden, {"f": [], "b": []}
        both = np.concatenate([self._run(x, d, traces[d]) for d in "fb"], axis=2)
        loss, by_e, by_trans = self._crf(both @ self.params["out"] + self.params["bias"], y)
        grads = {"out": np.einsum("tbh,tbk->hk", both, by_e), "bias": by_e.sum((0, 1)), "trans": by_trans}
        by_both = by_e @ self.params["out"].T
        for d, part in (("f", by_both[:, :, :n]), ("b", by_both[:, :, n:])):
            wh = self.params[f"{d}h"]
            gx, gh = np.zeros_like(self.params[f"{d}x"]), np.zeros_like(wh)
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            for t, gates, g, tc, h0, c0 in reversed(traces[d]):
                i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
                dh = dh + part[t]
                dc = dc + dh * o * (1 - tc * tc)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tc * o * (1 - o),
                                     dc * i * (1 - g * g)], axis=1)
                np.add.at(gx, x[t], dz)
                gh += h0.T @ dz
                dh, dc = dz @ wh.T, dc * f
            grads[f"{d}x"], grads[f"{d}h"] = gx, gh
        return loss, grads

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.02,
              seed: int = 6) -> float:
        """Fit windows ``x`` to tags ``y``, both (windows, T), by Adam; returns the last loss."""
        rng, step, loss = np.random.default_rng(seed), 0, 0.0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                own = order[at:at + batch]
                loss, grads = self._gradients(x[own].T, y[own].T)
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.params[k] -= (rate * 0.6 ** epoch * (m / (1 - 0.9 ** step))
                                       / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return loss
