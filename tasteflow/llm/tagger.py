"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def init_weights(characters: int, hidden: int, tags: int, seed: int) -> Weights:
    random = np.random.default_rng(seed)
    weights = {"tag_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for side in ("fore", "back"):
        weights[f"{side}_in"] = random.normal(0, 0.3, (characters, 4 * hidden))
        weights[f"{side}_in"][:, hidden : 2 * hidden] += 1
        weights[f"{side}_state"] = random.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        weights[f"{side}_out"] = random.normal(0, hidden**-0.5, (hidden, tags))
    return weights


def _lstm(inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for gate ``inputs`` (time, rows, 4 * hidden), and what backpropagation needs."""
    size = state.shape[0]
    hidden = np.zeros((len(inputs) + 1, inputs.shape[1], size), inputs.dtype)
    cell, steps = hidden[0], []
    for t, given in enumerate(inputs):
        gates = given + hidden[t] @ state
        gates[:, : 3 * size] = _sigmoid(gates[:, : 3 * size])
        gates[:, 3 * size :] = np.tanh(gates[:, 3 * size :])
        let, keep, show, new = (gates[:, i * size : (i + 1) * size] for i in range(4))
        before, cell = cell, keep * cell + let * new
        bent = np.tanh(cell)
        hidden[t + 1] = show * bent
        steps.append((let, keep, show, new, before, bent))
    return hidden, steps


def _lstm_slopes(slopes: np.ndarray, hidden: np.ndarray, steps: list, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the gate inputs and of ``state``, given those of the hidden states."""
    inner = np.zeros((len(slopes), slopes.shape[1], state.shape[1]), slopes.dtype)
    state_slope, from_next, cell_slope = np.zeros_like(state), 0.0, 0.0
    for t in range(len(slopes) - 1, -1, -1):
        let, keep, show, new, before, bent = steps[t]
        at = slopes[t] + from_next
        cell_slope = cell_slope + at * show * (1 - bent**2)
        parts = (cell_slope * new * let * (1 - let), cell_slope * before * keep * (1 - keep), at * bent * show * (1 - show), cell_slope * let * (1 - new**2))
        inner[t] = np.hstack(parts)
        state_slope += hidden[t].T @ inner[t]
        from_next, cell_slope = inner[t] @ state.T, cell_slope * keep
    return inner, state_slope


def tag_scores(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """Score of every tag at every place of the rows of ``codes`` (rows, time)."""
    fore = _lstm(weights["fore_in"][codes.T], weights["fore_state"])[0][1:]
    back = _lstm(weights["back_in"][codes.T[::-1]], weights["back_state"])[0][:0:-1]
    return (fore @ weights["fore_out"] + back @ weights["back_out"] + weights["tag_bias"]).transpose(1, 0, 2)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_slopes(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood of ``tags`` (time, rows) for scores and moves."""
    length, rows, count = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        behind[length - 1 - t] = _log_sum(moves + (scores[length - t] + behind[length - t])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)[:, None]
    score_slope = np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, :, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    score_slope[np.arange(length)[:, None], np.arange(rows), tags] -= 1
    return score_slope / rows, pairs / rows


def train_tagger(codes: np.ndarray, tags: np.ndarray, characters: int, tag_count: int, hidden: int, steps: int, batch: int = 48, rate: float = 0.02) -> Weights:
    """Fit the tagger to rows of character ``codes`` and their ``tags`` with Adam."""
    weights, random = init_weights(characters, hidden, tag_count, 1), np.random.default_rng(2)
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(codes), batch)
        letters, wanted = codes[chosen].T, tags[chosen].T
        passes = {"fore": letters, "back": letters[::-1]}
        runs = {side: _lstm(weights[f"{side}_in"][given], weights[f"{side}_state"]) for side, given in passes.items()}
        seen = {"fore": runs["fore"][0][1:], "back": runs["back"][0][:0:-1]}
        scores = sum(seen[side] @ weights[f"{side}_out"] for side in seen) + weights["tag_bias"]
        error, moves = _crf_slopes(scores, weights["moves"], wanted)
        slopes = {"moves": moves, "tag_bias": error.sum(axis=(0, 1))}
        for side, given in passes.items():
            slopes[f"{side}_out"] = np.einsum("tbh,tbk->hk", seen[side], error)
            back = error @ weights[f"{side}_out"].T
            inner, slopes[f"{side}_state"] = _lstm_slopes(back if side == "fore" else back[::-1], *runs[side], weights[f"{side}_state"])
            slopes[f"{side}_in"] = np.zeros_like(weights[f"{side}_in"])
            np.add.at(slopes[f"{side}_in"], given, inner)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():
            slope = np.clip(slope, -1, 1)
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            weights[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return {name: w.astype(np.float32) for name, w in weights.items()}


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tag sequence of every row of ``scores`` (rows, time, tags)."""
    best, came = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + moves
        came.append(options.argmax(axis=1))
        best = options.max(axis=1) + scores[:, t]
    tags, rows = [best.argmax(axis=1)], np.arange(len(scores))
    for step in reversed(came):
        tags.append(step[rows, tags[-1]])
    return np.array(tags[::-1]).T
