"""A recurrent labeller that tells the main text of a web page from everything around it.

A bidirectional LSTM in numpy reads the blocks of a page in order. Each block is a vector of its hashed
path elements, its hashed words and a few measures, so a block is judged with the whole page in view.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa

from .page_blocks import Paths
from .word_arrays import text_slices, word_hashes, words

#: Hash places of path elements and of words.
PATH_PLACES = 1024
WORD_PLACES = 48
#: Cells of the network in each direction.
CELLS = 20
#: Blocks that go through the network at once; a longer page makes a batch of its own.
BATCH_BLOCKS = 1 << 15

_NAME = re.compile(r"[a-z]+")


def path_vectors(paths: Paths) -> np.ndarray:
    """A vector for each path: the hashed names, classes, ids and roles of its elements; the innermost count apart."""
    out = np.zeros((len(paths.elements), PATH_PLACES), np.float32)
    for number in range(1, len(out)):
        parent, element = paths.elements[number]
        out[number] = out[parent]
        tag, *names = _NAME.findall(element) or ["other"]
        for name in [f"<{tag}>", *names]:
            out[number, crc32(name.encode()) % (PATH_PLACES - 32)] = 1
    innermost = [crc32(element.split(" ")[0].encode()) % 32 for _, element in paths.elements]
    out[np.arange(len(out)), PATH_PLACES - 32 + np.array(innermost)] = 1
    return out


class Blocks:
    """The blocks of some pages as inputs of the network: their paths' vectors once, and measures of each block."""

    def __init__(self, pages: list[list[tuple[str, int, float]]], by_path: np.ndarray):
        blocks = [b for page in pages for b in page]
        self.by_path = by_path
        self.bounds = np.cumsum([0] + [len(page) for page in pages])
        self.path = np.array([b[1] for b in blocks], np.int64)
        self.own = np.zeros((len(blocks), WORD_PLACES + 4), np.float32)
        if not blocks:
            return
        for first, data, starts in text_slices(pa.array([b[0] for b in blocks], pa.string())):
            begin, end, bounds = words(data, starts)
            n = len(starts) - 1
            owner = np.repeat(np.arange(n), np.diff(bounds))
            places = (word_hashes(data, begin, end) % np.uint64(WORD_PLACES)).astype(np.int64)
            counts = np.bincount(owner * WORD_PLACES + places, minlength=n * WORD_PLACES).reshape(n, WORD_PLACES)
            number = np.diff(bounds)
            self.own[first : first + n, :-4] = counts / np.maximum(number, 1)[:, None]
            self.own[first : first + n, -4] = np.log1p(number) / 4
        self.own[:, -3] = [b[2] for b in blocks]
        self.own[:, -2] = [b[0][-1] in ".!?\u2026\"\u00bb\u201d" for b in blocks]
        self.own[:, -1] = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_weights(seed: int = 5) -> dict[str, np.ndarray]:
    """Weights to start from: for each direction inputs and state to the gates, then both states to the label."""
    draw = np.random.default_rng(seed).normal
    out = {"label": draw(0, 0.1, 2 * CELLS + 1)}
    for way in ("on", "back"):
        out[f"{way}_path"] = draw(0, 0.1, (PATH_PLACES, 4 * CELLS))
        out[f"{way}_own"] = draw(0, 0.1, (WORD_PLACES + 4, 4 * CELLS))
        out[f"{way}_own"][-1, CELLS : 2 * CELLS] += 1  # remember at first
        out[f"{way}_state"] = draw(0, 0.1, (CELLS, 4 * CELLS))
    return {k: v.astype(np.float32) for k, v in out.items()}


def _run(gates_in: np.ndarray, state_weights: np.ndarray, filled: np.ndarray, order: range, trace: list | None = None) -> np.ndarray:
    """States after each step of one direction; steps past the end of a page leave the state as it is."""
    pages, steps, _ = gates_in.shape
    state, memory = np.zeros((2, pages, CELLS), np.float32)
    out = np.empty((pages, steps, CELLS), np.float32)
    for t in order:
        z = gates_in[:, t] + state @ state_weights
        gates = _sigmoid(z[:, : 3 * CELLS])
        take, keep, show = gates[:, :CELLS], gates[:, CELLS : 2 * CELLS], gates[:, 2 * CELLS :]
        new = np.tanh(z[:, 3 * CELLS :])
        on = filled[:, t, None]
        after = np.where(on, keep * memory + take * new, memory)
        seen = np.tanh(after)
        if trace is not None:
            trace.append((t, take, keep, show, new, memory, seen, state, on))
        state, memory = np.where(on, show * seen, state), after
        out[:, t] = state
    return out


def _learn_run(trace: list, state_weights: np.ndarray, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' inputs and of the state weights, from those of the states."""
    d_gates = np.zeros((*d_out.shape[:2], 4 * CELLS), np.float32)
    d_weights = np.zeros_like(state_weights)
    d_state, d_memory = np.zeros((2, len(d_out), CELLS), np.float32)
    for t, take, keep, show, new, memory, seen, before, on in reversed(trace):
        d_state = d_state + d_out[:, t]
        d_after = d_memory + d_state * show * (1 - seen * seen)
        z = np.concatenate(
            [
                d_after * new * take * (1 - take),
                d_after * memory * keep * (1 - keep),
                d_state * seen * show * (1 - show),
                d_after * take * (1 - new * new),
            ],
            axis=1,
        )
        z = np.where(on, z, 0)
        d_gates[:, t] = z
        d_weights += before.T @ z
        d_state = np.where(on, z @ state_weights.T, d_state)
        d_memory = np.where(on, d_after * keep, d_memory)
    return d_gates, d_weights


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of pages side by side, filled up with zeros, and where they are filled by the pages."""
    steps = max(len(p) for p in pages)
    filled = np.arange(steps) < np.array([len(p) for p in pages])[:, None]
    out = np.zeros((*filled.shape, *pages[0].shape[1:]), np.float32)
    out[filled] = np.concatenate(pages)
    return out, filled


def label_scores(weights: dict[str, np.ndarray], blocks: Blocks) -> np.ndarray:
    """For each block how far it is taken for main text (above 0) or not."""
    out = np.zeros(len(blocks.path), np.float32)
    bounds, lengths = blocks.bounds, np.diff(blocks.bounds)
    order = [i for i in np.argsort(lengths, kind="stable").tolist() if lengths[i]]
    by_path = {way: blocks.by_path @ weights[f"{way}_path"] for way in ("on", "back")}
    while order:
        size = max(1, BATCH_BLOCKS // int(lengths[order[-1]]))
        own, order = order[-size:], order[:-size]
        rows = [slice(bounds[i], bounds[i + 1]) for i in own]
        states = []
        for way, turn in (("on", 1), ("back", -1)):
            gates, filled = _padded([by_path[way][blocks.path[r]] + blocks.own[r] @ weights[f"{way}_own"] for r in rows])
            states.append(_run(gates, weights[f"{way}_state"], filled, range(gates.shape[1])[::turn]))
        scores = np.concatenate(states, axis=2) @ weights["label"][:-1] + weights["label"][-1]
        for r, i, score in zip(rows, own, scores):
            out[r] = score[: lengths[i]]
    return out


def fit_weights(blocks: Blocks, labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Fit the network to pages of labelled blocks (1 for main text) by gradient descent on the logistic loss.

    Each step takes pages of about the same length.
    """
    weights = new_weights()
    means = {k: np.zeros_like(v) for k, v in weights.items()}
    squares = {k: np.zeros_like(v) for k, v in weights.items()}
    lengths = np.diff(blocks.bounds)
    order = [i for i in np.argsort(lengths, kind="stable").tolist() if lengths[i]]
    draw = np.random.default_rng(11)
    for step in range(1, steps + 1):
        first = int(draw.integers(max(1, len(order) - batch + 1)))
        rows = [np.arange(blocks.bounds[i], blocks.bounds[i + 1]) for i in order[first : first + batch]]
        wanted, filled = _padded([labels[r] for r in rows])
        rows = np.concatenate(rows)
        seen, place = np.unique(blocks.path[rows], return_inverse=True)
        by_place = np.argsort(place, kind="stable")
        starts = np.searchsorted(place[by_place], np.arange(len(seen)))
        runs = {}
        for way, turn in (("on", 1), ("back", -1)):
            gates = np.zeros((*filled.shape, 4 * CELLS), np.float32)
            gates[filled] = (blocks.by_path[seen] @ weights[f"{way}_path"])[place] + blocks.own[rows] @ weights[f"{way}_own"]
            trace: list = []
            runs[way] = _run(gates, weights[f"{way}_state"], filled, range(filled.shape[1])[::turn], trace), trace
        states = np.concatenate([runs["on"][0], runs["back"][0]], axis=2)
        scores = states @ weights["label"][:-1] + weights["label"][-1]
        d_score = np.where(filled, _sigmoid(scores) - wanted, 0) / len(rows)
        slopes = {"label": np.append(np.einsum("pt,ptc->c", d_score, states), d_score.sum())}
        for i, way in enumerate(("on", "back")):
            d_states = (d_score[:, :, None] * weights["label"][i * CELLS : (i + 1) * CELLS]).astype(np.float32)
            d_gates, slopes[f"{way}_state"] = _learn_run(runs[way][1], weights[f"{way}_state"], d_states)
            d_gates = d_gates[filled]
            slopes[f"{way}_own"] = blocks.own[rows].T @ d_gates
            slopes[f"{way}_path"] = blocks.by_path[seen].T @ np.add.reduceat(d_gates[by_place], starts)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            means[k] += (0.1 * (slope - means[k])).astype(np.float32)
            squares[k] += (0.01 * (slope * slope - squares[k])).astype(np.float32)
            weights[k] -= (pace * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights
