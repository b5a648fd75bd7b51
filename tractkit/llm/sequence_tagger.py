"""Character tagger in numpy: a bidirectional LSTM gives label scores, a CRF's transitions tie them together."""

from __future__ import annotations

import numpy as np

#: Letter classes: one for each printable ASCII letter, line ends and everything else.
CLASSES = 97
Weights = dict[str, np.ndarray]


def letter_classes(text: str) -> np.ndarray:
    """Class of each code point."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes == 10, 95, 96)).astype(np.uint8)


def new_weights(labels: int, width: int, seed: int = 0) -> Weights:
    """Random start; ``letters`` and ``own`` hold the reading direction first: ahead, then back."""
    draw = np.random.default_rng(seed)
    out = {
        "out": draw.normal(0, 0.2, (2 * width, labels)), "bias": np.zeros(labels), "step": np.zeros((labels, labels)),
        "letters": draw.normal(0, 0.3, (2, CLASSES, 4 * width)), "own": draw.normal(0, 1 / np.sqrt(width), (2, width, 4 * width)),
    }
    out["letters"][:, :, width : 2 * width] += 1.0  # forget gates start open
    return {k: v.astype(np.float32) for k, v in out.items()}


def _both_ways(values: np.ndarray) -> np.ndarray:
    """``(time, rows)`` as ``(time, direction, rows)``, the second direction from the end."""
    return np.stack([values, values[::-1]], 1)


def label_scores(weights: Weights, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Scores ``(time, rows, labels)`` of windows ``(rows, time)``, the states behind them, and each step's gates."""
    own, width = weights["own"], weights["own"].shape[1]
    inputs = weights["letters"][np.arange(2)[:, None], _both_ways(classes.T)]
    h = c = np.zeros((2, len(classes), width), np.float32)
    states, steps = np.empty((*inputs.shape[:3], width), np.float32), []
    for t, x in enumerate(inputs):
        gates = x + h @ own
        i, f, o = np.split(1 / (1 + np.exp(-gates[..., : 3 * width])), 3, 2)
        g = np.tanh(gates[..., 3 * width :])
        before, c = c, f * c + i * g
        shown = np.tanh(c)
        states[t] = h = o * shown
        steps.append((before, i, f, o, g, shown))
    both = np.concatenate([states[:, 0], states[::-1, 1]], 2)
    return both @ weights["out"] + weights["bias"], states, steps


def best_labels(weights: Weights, classes: np.ndarray) -> np.ndarray:
    """The most probable label sequence of each window."""
    scores = label_scores(weights, classes)[0]
    best, came = scores[0], []
    for t in range(1, len(scores)):
        options = best[:, :, None] + weights["step"]
        came.append(options.argmax(1))
        best = options.max(1) + scores[t]
    path = [best.argmax(1)]
    for choice in reversed(came):
        path.append(choice[np.arange(len(choice)), path[-1]])
    return np.stack(path[::-1], 1)


def _label_slopes(scores: np.ndarray, step: np.ndarray, truth: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of the true labels, and its slopes by score and by transition.

    Sums over all label sequences run forwards and backwards; each place is scaled to a sum of one.
    """
    length, rows, labels = scores.shape
    top, most = scores.max(2, keepdims=True), step.max()
    here, onward = np.exp(scores - top, dtype=np.float64), np.exp(step - most, dtype=np.float64)
    ahead, back = here.copy(), np.ones_like(here)
    scale = np.empty((length, rows, 1))
    for t in range(length):
        if t:
            ahead[t] *= ahead[t - 1] @ onward
            back[-t - 1] = (here[-t] * back[-t]) @ onward.T
            back[-t - 1] /= back[-t - 1].sum(1, keepdims=True)
        scale[t] = ahead[t].sum(1, keepdims=True)
        ahead[t] /= scale[t]
    found = ahead * back
    found /= found.sum(2, keepdims=True)
    came, went = ahead[:-1], here[1:] * back[1:]
    came = came / ((came @ onward) * went).sum(2, keepdims=True)
    pairs = onward * (came.reshape(-1, labels).T @ went.reshape(-1, labels))
    np.add.at(pairs, (truth[:-1], truth[1:]), -1)
    right = np.take_along_axis(scores, truth[..., None].astype(np.int64), 2).sum() + step[truth[:-1], truth[1:]].sum()
    total = np.log(scale).sum() + top.sum() + most * rows * (length - 1)
    return float(total - right) / rows, (found - np.eye(labels)[truth]).astype(np.float32) / rows, pairs / rows


def gradients(weights: Weights, classes: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the labels and its gradients."""
    scores, states, steps = label_scores(weights, classes)
    loss, found, pairs = _label_slopes(scores, weights["step"], labels.T)
    both = np.concatenate([states[:, 0], states[::-1, 1]], 2)
    ahead, back = np.split(found @ weights["out"].T, 2, 2)
    slope, own = np.stack([ahead, back[::-1]], 1), weights["own"]
    gates = np.empty((*states.shape[:3], own.shape[2]), np.float32)
    later_h = later_c = np.zeros_like(states[0])
    for t in range(len(states) - 1, -1, -1):
        before, i, f, o, g, shown = steps[t]
        dh = slope[t] + later_h
        dc = later_c + dh * o * (1 - shown**2)
        gates[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o), dc * i * (1 - g**2)], 2)
        later_h, later_c = gates[t] @ own.transpose(0, 2, 1), dc * f
    flat = lambda values: values.swapaxes(0, 1).reshape(2, -1, values.shape[-1])
    letters = np.eye(CLASSES, dtype=np.float32)[_both_ways(classes.T)]
    return loss, {
        "step": pairs, "bias": found.sum((0, 1)), "out": np.tensordot(both, found, ((0, 1), (0, 1))),
        "letters": flat(letters).transpose(0, 2, 1) @ flat(gates),
        "own": flat(states[:-1]).transpose(0, 2, 1) @ flat(gates[1:]),
    }


def train_tagger(classes: np.ndarray, labels: np.ndarray, kinds: int, width: int = 24, steps: int = 250, batch: int = 48, rate: float = 0.02) -> Weights:
    """Fit to labelled windows by Adam with a falling rate; the same windows give the same weights."""
    weights = new_weights(kinds, width)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    draw = np.random.default_rng(1)
    for n in range(1, steps + 1):
        rows = draw.integers(0, len(classes), min(batch, len(classes)))
        _, slopes = gradients(weights, classes[rows], labels[rows])
        size = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
        for k, g in slopes.items():
            g = g * min(1.0, 5 / (size + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g**2
            move = mean[k] / (1 - 0.9**n) / (np.sqrt(spread[k] / (1 - 0.99**n)) + 1e-6)
            weights[k] = (weights[k] - rate * (1 - 0.9 * n / steps) * move).astype(np.float32)
    return weights
