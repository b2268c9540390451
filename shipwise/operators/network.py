"""Small fully connected ReLU regression network, in NumPy, for use inside
Spark tasks.

This module depends on NumPy only and is shipped to Python workers by value,
so executors need no copy of the package. It holds the per-task arithmetic:
forward pass, gradients, Adam steps over one shard's rows, and the input
gradient used to explain a prediction. Spark decides where the rows are and
combines the per-shard results.
"""

from __future__ import annotations

import numpy as np

ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
# Batches of each shard that are put in order at a time.
GATHERED_BATCHES = 64
# Rows whose errors are taken at a time.
ERROR_ROWS = 1024


def layer_sizes(n_inputs: int, hidden_dim: int, num_hidden: int) -> list[int]:
    return [n_inputs] + [hidden_dim] * num_hidden + [1]


def n_params(sizes: list[int]) -> int:
    return sum(sizes[i] * sizes[i + 1] + sizes[i + 1] for i in range(len(sizes) - 1))


def init_params(sizes: list[int], seed: int) -> np.ndarray:
    """Uniform in +-1/sqrt(fan_in) for weights and biases, as common deep
    learning libraries initialise linear layers."""
    rng = np.random.default_rng(seed)
    parts = []
    for i in range(len(sizes) - 1):
        bound = 1.0 / np.sqrt(sizes[i])
        parts.append(rng.uniform(-bound, bound, size=(sizes[i + 1], sizes[i])).ravel())
        parts.append(rng.uniform(-bound, bound, size=sizes[i + 1]))
    return np.concatenate(parts)


def unpack(vec: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases of each layer, as views of the last dimension of ``vec``."""
    layers, pos = [], 0
    for i in range(len(sizes) - 1):
        w_n = sizes[i + 1] * sizes[i]
        w = vec[..., pos : pos + w_n].reshape(*vec.shape[:-1], sizes[i + 1], sizes[i])
        pos += w_n
        b = vec[..., pos : pos + sizes[i + 1]]
        pos += sizes[i + 1]
        layers.append((w, b))
    return layers


def rowwise_matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` summed in a fixed order per row, so a row's result never
    depends on which other rows share its batch (BLAS kernels may change the
    summation order with the matrix shape)."""
    out = np.zeros((a.shape[0], b.shape[1]))
    for k in range(a.shape[1]):
        out = out + a[:, k : k + 1] * b[k]
    return out


def forward(vec: np.ndarray, sizes: list[int], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Outputs (n,) and the activations of every layer (input first)."""
    acts = [x]
    h = x
    layers = unpack(vec, sizes)
    for i, (w, b) in enumerate(layers):
        z = rowwise_matmul(h, w.T) + b
        h = np.maximum(z, 0.0) if i < len(layers) - 1 else z
        acts.append(h)
    return h[:, 0], acts


def _joined(sizes: list[int]) -> np.ndarray:
    """The order of the parameters in which every unit's bias follows its weights.
    With a row of ones below its inputs, a layer is then a single product."""
    layers = unpack(np.arange(n_params(sizes)), sizes)
    return np.concatenate([np.column_stack([w, b]).ravel() for w, b in layers])


def _joined_layers(vec: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Weights and biases of each layer in one array, as views of ``vec`` in the order of :func:`_joined`."""
    ends = np.cumsum([(n + 1) * units for n, units in zip(sizes, sizes[1:])])[:-1]
    parts = np.split(vec, ends, axis=-1)
    return [part.reshape(*vec.shape[:-1], units, n + 1) for part, n, units in zip(parts, sizes, sizes[1:])]


def _activations(sizes: list[int], networks: int, rows: int) -> list[np.ndarray]:
    """Room for the outputs of every hidden layer, with a row of ones below them."""
    return [np.ones((networks, units + 1, rows)) for units in sizes[1:-1]]


def _gradient_into(layers: list, grads: list, room: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Writes the gradients of several networks, each for the mean squared error
    of its own batch, into ``grads`` and returns the errors summed over the rows
    of each batch. The networks are the first dimension of every array and the
    rows of a batch the last, which is the faster way round for layers that are
    narrower than a batch. No single row's result leaves this function, so BLAS
    may sum in any order."""
    acts = [x, *room]
    for layer, before, after in zip(layers, acts, room):
        np.matmul(layer, before, out=after[:, :-1])
        np.maximum(after, 0.0, out=after)
    off = layers[-1] @ acts[-1] - y
    delta = (2.0 / y.shape[2]) * off
    for i in range(len(layers) - 1, -1, -1):
        np.matmul(delta, acts[i].transpose(0, 2, 1), out=grads[i])
        if i > 0:
            delta = layers[i][:, :, :-1].transpose(0, 2, 1) @ delta
            delta *= acts[i][:, :-1] > 0
    return (off @ off.transpose(0, 2, 1))[:, 0, 0]


def _columns(shards: list[np.ndarray], batch_size: int) -> np.ndarray:
    """The batches of equally many rows of each shard, with a column for each row and a row of ones below."""
    n, width = shards[0].shape
    out = np.ones((n // batch_size, len(shards), width + 1, batch_size))
    for i, x in enumerate(shards):
        out[:, i, :-1] = x.reshape(-1, batch_size, width).transpose(0, 2, 1)
    return out


def mse_gradient(vec: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error of a batch and its gradient for every parameter."""
    order = _joined(sizes)
    g, found = np.empty((1, len(vec))), np.empty(len(vec))
    layers, grads = _joined_layers(vec[None, order], sizes), _joined_layers(g, sizes)
    (error,) = _gradient_into(layers, grads, _activations(sizes, 1, len(y)), _columns([x], len(y))[0], y[None, None])
    found[order] = g[0]
    return float(error) / len(y), found


def squared_error(vec: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray) -> float:
    """Squared error summed over all rows."""
    off = np.empty(len(y))
    layers = unpack(vec, sizes)
    for at in range(0, len(y), ERROR_ROWS):  # so few rows that the processor's cache holds their activations
        h = x[at : at + ERROR_ROWS].T
        for i, (w, b) in enumerate(layers):
            h = w @ h
            h += b[:, None]
            if i < len(layers) - 1:
                np.maximum(h, 0.0, out=h)
        off[at : at + ERROR_ROWS] = h[0]
    off -= y
    return float(np.vdot(off, off))


def _adam_steps(
    state: np.ndarray, step: int, sizes: list[int], shards: list[tuple], start: int, stop: int, lr: float, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Adam over the batches of rows ``order[start:stop]`` of each shard, after
    ``step`` earlier steps. Returns the new state and each shard's summed error."""
    b1, b2 = ADAM_BETAS
    joined = _joined(sizes)
    vec, m, v = (np.ascontiguousarray(s[:, joined]) for s in state)
    g, change = np.empty_like(vec), np.empty_like(vec)
    layers, grads = _joined_layers(vec, sizes), _joined_layers(g, sizes)  # views, so they follow every step
    room = _activations(sizes, len(shards), batch_size)
    lost = np.zeros(len(shards))
    for at in range(start, stop, GATHERED_BATCHES * batch_size):
        picked = [order[at : min(stop, at + GATHERED_BATCHES * batch_size)] for _, _, order in shards]
        xs = _columns([x[rows] for (x, _, _), rows in zip(shards, picked)], batch_size)
        ys = np.stack([y[rows].reshape(-1, 1, batch_size) for (_, y, _), rows in zip(shards, picked)], axis=1)
        for x, y in zip(xs, ys):
            lost += _gradient_into(layers, grads, room, x, y)
            step += 1
            m *= b1
            m += np.multiply(g, 1 - b1, out=change)
            v *= b2
            g *= g
            v += np.multiply(g, 1 - b2, out=change)
            np.sqrt(np.divide(v, 1 - b2**step, out=change), out=change)
            change += ADAM_EPS
            np.divide(m, change, out=change)
            change *= lr / (1 - b1**step)
            vec -= change
    after = np.empty_like(state)
    after[:, :, joined] = np.stack([vec, m, v])
    return after, lost


def adam_epochs(
    vec: np.ndarray, m: np.ndarray, v: np.ndarray, step: int, sizes: list[int], shards: list[tuple], lr: float, batch_size: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int, float]]:
    """:func:`adam_epoch` for each of several shards (x, y, order), all from the
    same state. A batch is so small that NumPy's calls cost more than its
    arithmetic, so the shards that still have a full batch take their steps in
    the same calls. No shard's result depends on the others."""
    state = np.repeat(np.stack([vec, m, v])[:, None], len(shards), axis=1)
    lost = np.zeros(len(shards))
    n = np.array([len(order) for _, _, order in shards])
    full = n // batch_size * batch_size
    start = 0
    for stop in np.unique(full[full > 0]).tolist():
        going = np.flatnonzero(full >= stop)
        state[:, going], error = _adam_steps(
            state[:, going], step + start // batch_size, sizes, [shards[i] for i in going], start, stop, lr, batch_size
        )
        lost[going] += error
        start = stop
    for i in np.flatnonzero(n > full).tolist():
        rest = int(n[i] - full[i])
        state[:, [i]], error = _adam_steps(state[:, [i]], step + int(full[i]) // batch_size, sizes, [shards[i]], int(full[i]), int(n[i]), lr, rest)
        lost[i] += error[0]
    return [(*state[:, i], step + -(-int(n[i]) // batch_size), float(lost[i])) for i in range(len(shards))]


def adam_epoch(
    vec: np.ndarray,
    m: np.ndarray,
    v: np.ndarray,
    step: int,
    sizes: list[int],
    x: np.ndarray,
    y: np.ndarray,
    order: np.ndarray,
    lr: float,
    batch_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, float]:
    """One pass of mini-batch Adam over rows in ``order``. Returns the new
    parameters and moments, the step count and the sum over batches of
    (batch loss x batch rows), taken while the weights move."""
    return adam_epochs(vec, m, v, step, sizes, [(x, y, order)], lr, batch_size)[0]


def input_gradient(vec: np.ndarray, sizes: list[int], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs and d(output)/d(input) for every row (ReLU masks are exact)."""
    out, acts = forward(vec, sizes, x)
    layers = unpack(vec, sizes)
    g = np.repeat(layers[-1][0], x.shape[0], axis=0)  # (n, h_last)
    for i in range(len(layers) - 2, -1, -1):
        g = g * (acts[i + 1] > 0)
        g = rowwise_matmul(g, layers[i][0])
    return out, g


def top_contributions(contrib: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the ``k`` largest |contribution| per row, largest
    first, ties to the later input."""
    d = contrib.shape[1]
    later_first = contrib[:, ::-1]
    order = np.argsort(-np.abs(later_first), axis=1, kind="stable")[:, :k]
    idx = d - 1 - order
    return idx, np.take_along_axis(contrib, idx, axis=1)
