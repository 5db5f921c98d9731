"""A small causal self-attention model in numpy: one head over windows of class numbers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WINDOW, CONTEXT, WIDTH = 64, 16, 24
#: Windows whose gradients are computed at a time.
PART = 16


def new_weights(classes: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Starting weights; input ``classes`` stands for the start of a text."""
    draw = np.random.default_rng(seed)
    shapes = {"embed": (classes + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "out": (WIDTH, classes), "bias": (classes,)}
    return {name: (draw.normal(0, 0.2, shape) * (name != "bias")).astype(np.float32) for name, shape in shapes.items()}


def flatten(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([x.ravel() for x in weights.values()])


def unflatten(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    parts = np.split(np.asarray(values, np.float32), np.cumsum([x.size for x in like.values()])[:-1])
    return {name: part.reshape(x.shape) for (name, x), part in zip(like.items(), parts)}


#: By place that is looked at and place that looks.
PAST = np.triu(np.ones((WINDOW, WINDOW), np.float32))


def in_range(x: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """``x``, in place, with exponentials that fit its type and keep their ratios over the second of three axes.

    Only extreme values need a shift by the largest one, of those ``seen``.
    """
    if x.max() > 80 or x.min() < -80:
        if seen is not None:
            x[:, seen == 0] = -np.inf
        x -= x.max(1, keepdims=True)
    return x


def total(x: np.ndarray) -> np.ndarray:
    """Sums over the second of three axes, which is kept."""
    return np.ones((1, x.shape[1]), x.dtype) @ x


def projection(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w["query"], w["key"], w["value"]], axis=1)


def forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple:
    """Attention over windows of inputs; place t sees the inputs up to t, the classes before it.

    Places are the last axis of all arrays, so that sums over the others run over whole rows.
    Returns the parts that gradients need, and the outcome with a row of ones for the bias.
    """
    x = np.ascontiguousarray((w["embed"][inputs] + w["place"]).swapaxes(1, 2))
    q, k, v = np.split(projection(w).T @ x, 3, axis=1)
    a = k.swapaxes(1, 2) @ (q / np.float32(WIDTH ** 0.5))
    np.exp(in_range(a, PAST), out=a)
    a *= PAST
    share = 1 / total(a)
    seen = v @ a
    seen *= share
    h = np.ones((len(x), WIDTH + 1, x.shape[2]), x.dtype)
    np.add(x, seen, out=h[:, :-1])
    return x, q, k, v, a, share, seen, h


def logits(w: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    return in_range(np.vstack([w["out"], w["bias"]]).T @ h)


def log_probabilities(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, first: int = 0) -> np.ndarray:
    """Natural logarithms of the targets' probabilities, from place ``first`` on, given what comes before each."""
    z = logits(w, forward(w, inputs)[-1][:, :, first:])
    own = np.take_along_axis(z, targets[:, None, first:], 1)[:, 0]
    return own - np.log(total(np.exp(z, out=z))[:, 0])


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability over the ``real`` places."""
    weight = (real / max(real.sum(), 1)).astype(np.float32)[:, None]
    # Arrays of few windows stay in the processor's cache.
    parts = [part_gradients(w, *(x[k:k + PART] for x in (inputs, targets, weight))) for k in range(0, len(inputs), PART)]
    return {name: sum(part[name] for part in parts) for name in w}


def part_gradients(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the sum of negative log probabilities, each times its ``weight``."""
    x, q, k, v, a, share, seen, h = forward(w, inputs)
    dz = logits(w, h)
    np.exp(dz, out=dz)
    dz *= weight / total(dz)
    np.put_along_axis(dz, targets[:, None], np.take_along_axis(dz, targets[:, None], 1) - weight, 1)
    dh = w["out"] @ dz
    # ``a`` holds the attention before it is divided by its sum; ``share`` makes up for that
    shared = dh * share
    ds = v.swapaxes(1, 2) @ shared
    ds -= total(shared * seen)
    ds *= a
    scale = np.float32(WIDTH ** -0.5)
    over = np.concatenate([k * scale @ ds, q * scale @ ds.swapaxes(1, 2), shared @ a.swapaxes(1, 2)], axis=1)
    dx = dh + projection(w) @ over
    query, key, value = np.split((x @ over.swapaxes(1, 2)).sum(0), 3, axis=1)
    out = (h @ dz.swapaxes(1, 2)).sum(0)
    one_hot = np.eye(len(w["embed"]), dtype=np.float32)[inputs]
    return {"embed": (dx @ one_hot).sum(0).T, "place": dx.sum(0).T, "query": query, "key": key, "value": value,
            "out": out[:-1], "bias": out[-1]}


def train(w: dict[str, np.ndarray], parts: Iterable[tuple[np.ndarray, np.ndarray]], start: int, rate: float,
          batch: int = 32) -> dict[str, np.ndarray]:
    """One pass of Adam over windows of classes, whose first column is the input before the window.

    The windows come in parts, each with a mask of the places to learn from.
    """
    w = {name: x.copy() for name, x in w.items()}
    mean, square = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    step = 0
    for windows, real in parts:
        for at in range(0, len(windows), batch):
            part, step = windows[at:at + batch], step + 1
            for name, g in gradients(w, part[:, :-1], np.minimum(part[:, 1:], start - 1), real[at:at + batch]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                w[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return w
