"""A character tagger: two small LSTMs, one each way, under a linear-chain CRF.

Plain numpy.  Sequences lie side by side, one column each, and are processed
one character at a time.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(n_symbols: int, n_tags: int, hidden: int = 8, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    weights: Weights = {"chain": np.zeros((n_tags, n_tags)), "bias": np.zeros((n_tags, 1))}
    for way in ("forward", "backward"):
        weights[f"{way}_in"] = rng.normal(0, 0.4, (4 * hidden, n_symbols))
        weights[f"{way}_in"][hidden:2 * hidden] += 1.0  # remember at first
        weights[f"{way}_state"] = rng.normal(0, 0.3, (4 * hidden, hidden))
        weights[f"{way}_out"] = rng.normal(0, 0.3, (n_tags, hidden))
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _run(codes: np.ndarray, into: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """States, cells and gates for every step; gates are input, forget, output and news."""
    steps, n = codes.shape
    hidden = state.shape[1]
    h, c = np.zeros((steps + 1, hidden, n), np.float32), np.zeros((steps + 1, hidden, n), np.float32)
    gates = np.empty((steps, 4 * hidden, n), np.float32)
    for t in range(steps):
        z = gates[t]
        np.take(into, codes[t], axis=1, out=z, mode="clip")
        z += state @ h[t]
        z[:3 * hidden] *= 0.5
        np.tanh(z, out=z)
        z[:3 * hidden] *= 0.5
        z[:3 * hidden] += 0.5
        c[t + 1] = z[:hidden] * z[3 * hidden:] + z[hidden:2 * hidden] * c[t]
        h[t + 1] = z[2 * hidden:3 * hidden] * np.tanh(c[t + 1])
    return h, c, gates


def _back(codes: np.ndarray, state: np.ndarray, ran: tuple, d_h: np.ndarray, n_symbols: int) -> tuple:
    """Gradients of the input and state weights."""
    h, c, gates = ran
    hidden = state.shape[1]
    d_in, d_state = np.zeros((4 * hidden, n_symbols), np.float32), np.zeros_like(state)
    carry_h = carry_c = np.zeros_like(h[0])
    for t in range(len(codes) - 1, -1, -1):
        i, f, o, g = gates[t].reshape(4, hidden, -1)
        squashed = np.tanh(c[t + 1])
        now = d_h[t] + carry_h
        cell = now * o * (1 - squashed**2) + carry_c
        d_z = np.concatenate([cell * g * i * (1 - i), cell * c[t] * f * (1 - f),
                              now * squashed * o * (1 - o), cell * i * (1 - g**2)])
        d_state += d_z @ h[t].T
        symbols = np.zeros((codes.shape[1], n_symbols), np.float32)
        symbols[np.arange(codes.shape[1]), codes[t]] = 1
        d_in += d_z @ symbols
        carry_h, carry_c = state.T @ d_z, cell * f
    return d_in, d_state


def scores(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """Tag scores [step, tag, sequence] for symbol codes [step, sequence]; keeps one step's states."""
    steps, n = codes.shape
    hidden = weights["forward_state"].shape[1]
    emit = np.empty((steps, len(weights["bias"]), n), np.float32)
    emit[:] = weights["bias"]
    z = np.empty((4 * hidden, n), np.float32)
    halved = np.repeat(np.float32([0.5, 1]), [3 * hidden, hidden])[:, None]  # a sigmoid is a tanh of half its input
    for way, order in (("forward", range(steps)), ("backward", range(steps - 1, -1, -1))):
        into, state, out = halved * weights[f"{way}_in"], halved * weights[f"{way}_state"], weights[f"{way}_out"]
        h, c = np.zeros((hidden, n), np.float32), np.zeros((hidden, n), np.float32)
        for t in order:
            np.take(into, codes[t], axis=1, out=z, mode="clip")
            z += state @ h
            np.tanh(z, out=z)
            z[:3 * hidden] *= 0.5
            z[:3 * hidden] += 0.5
            c *= z[hidden:2 * hidden]
            c += z[:hidden] * z[3 * hidden:]
            np.tanh(c, out=h)
            h *= z[2 * hidden:3 * hidden]
            emit[t] += out @ h
    return emit


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def gradients(codes: np.ndarray, tags: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean negative log likelihood of the tag sequences, and its gradients."""
    steps, n = codes.shape
    chain, n_tags = weights["chain"], len(weights["chain"])
    ran = {"forward": _run(codes, weights["forward_in"], weights["forward_state"]),
           "backward": _run(codes[::-1], weights["backward_in"], weights["backward_state"])}
    there, back = ran["forward"][0][1:], ran["backward"][0][:0:-1]
    emit = weights["forward_out"] @ there + weights["backward_out"] @ back + weights["bias"]
    alpha, beta = np.empty_like(emit), np.zeros_like(emit)
    alpha[0] = emit[0]
    for t in range(1, steps):
        alpha[t] = emit[t] + _log_sum(alpha[t - 1][:, None] + chain[:, :, None], 0)
    for t in range(steps - 2, -1, -1):
        beta[t] = _log_sum(chain[:, :, None] + (emit[t + 1] + beta[t + 1])[None], 1)
    total = _log_sum(alpha[-1], 0)
    gold = np.zeros_like(emit)
    np.put_along_axis(gold, tags[:, None, :], 1, axis=1)
    loss = total.sum() - (gold * emit).sum() - chain[tags[:-1], tags[1:]].sum()
    d_emit = (np.exp(alpha + beta - total) - gold) / n
    pairs = np.exp(alpha[:-1, :, None] + chain[None, :, :, None] + (emit[1:] + beta[1:])[:, None] - total)
    d_chain = pairs.sum(axis=(0, 3))
    np.subtract.at(d_chain, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    found = {"chain": d_chain / n, "bias": d_emit.sum(axis=(0, 2))[:, None]}
    for way, states, order in (("forward", there, 1), ("backward", back, -1)):
        found[f"{way}_out"] = np.einsum("stn,shn->th", d_emit, states)
        d_h = (weights[f"{way}_out"].T @ d_emit)[::order]
        found[f"{way}_in"], found[f"{way}_state"] = _back(
            codes[::order], weights[f"{way}_state"], ran[way], d_h, weights[f"{way}_in"].shape[1])
    return float(loss) / n, found


def train(codes: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, steps: int = 250, batch: int = 64,
          rate: float = 0.02, hidden: int = 8, seed: int = 7) -> Weights:
    """Fit on sequences [step, sequence] with Adam."""
    weights, rng = new_weights(n_symbols, n_tags, hidden, seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, codes.shape[1], batch)
        _, found = gradients(codes[:, chosen], tags[:, chosen], weights)
        norm = np.sqrt(sum((g**2).sum() for g in found.values()))
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in found.items():
            g = g * min(1.0, 5 / norm)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            weights[k] = (weights[k] - now * (mean[k] / (1 - 0.9**step))
                          / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return weights


def decode(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """The likeliest tag sequence of each column."""
    emit, chain = scores(codes, weights), weights["chain"]
    # Sequences in which tag 0 leads everywhere by more than the transitions can gain need no search.
    lead = emit[:, 0] - emit[:, 1:].max(axis=1)
    open_ = np.flatnonzero((lead <= 2 * np.ptp(chain)).any(axis=0))
    tags = np.zeros(codes.shape, np.int8)
    if not len(open_):
        return tags
    emit = emit[:, :, open_]
    best, came = emit[0], np.empty((len(codes), *emit.shape[1:]), np.int8)
    for t in range(1, len(codes)):
        ways = best[:, None] + chain[:, :, None]
        came[t] = ways.argmax(axis=0)
        best = ways.max(axis=0) + emit[t]
    tag = best.argmax(axis=0)
    for t in range(len(codes) - 1, -1, -1):
        tags[t, open_] = tag
        if t:
            tag = np.take_along_axis(came[t], tag[None], axis=0)[0]
    return tags
