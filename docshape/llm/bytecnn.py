"""A small byte-level convolutional text classifier in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Every byte becomes a learned
vector; learned filters read a whole chunk at once, along with how far the chunk repeats the bytes just
before it; the strongest response of each filter over all chunks (max-pooling) feeds a logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK, STRIDE, WIDTH = 16, 8, 4
LAGS = range(2, 26)


@dataclass
class ByteCnn:
    """Weights: byte vectors, filters over a chunk, and how pooled responses combine."""

    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def new_model(filters: int = 32, seed: int = 1) -> ByteCnn:
    rng = np.random.default_rng(seed)
    inputs = CHUNK * WIDTH + 1
    return ByteCnn(rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32),
                   rng.normal(0, inputs ** -0.5, (inputs, filters)).astype(np.float32),
                   np.zeros(filters, np.float32), rng.normal(0, 0.1, filters).astype(np.float32), np.zeros(1, np.float32))


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of a block of texts (chunk x byte), the share of each that repeats earlier bytes, and the
    index of each text's first chunk. Texts are padded with zero bytes, so each has one chunk at least."""
    length = np.diff(offsets)
    steps = np.maximum(1, -(-(length - (CHUNK - STRIDE)) // STRIDE))
    padded = steps * STRIDE + CHUNK - STRIDE
    begin = np.concatenate([[0], np.cumsum(padded)])
    flat = np.zeros(begin[-1], np.uint8)
    flat[np.arange(len(data)) + np.repeat(begin[:-1] - offsets[:-1], length)] = data
    first = np.concatenate([[0], np.cumsum(steps)])
    at = np.arange(first[-1]) * STRIDE + np.repeat(np.arange(len(length)) * (CHUNK - STRIDE), steps)
    repeats = np.zeros(len(at), np.uint8)
    same = np.zeros(len(flat), bool)
    for lag in LAGS:
        same[:lag] = False
        np.equal(flat[lag:], flat[:-lag], out=same[lag:])
        cell = np.bitwise_count(np.packbits(same))
        np.maximum(repeats, cell[at // 8] + cell[at // 8 + 1], out=repeats)
    return np.lib.stride_tricks.sliding_window_view(flat, CHUNK)[at], repeats, first


def _inputs(m: ByteCnn, grid: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    x = np.empty((len(grid), CHUNK * WIDTH + 1), np.float32)
    x[:, :-1] = m.bytes_[grid].reshape(len(grid), -1)
    x[:, -1] = repeats * np.float32(4 / CHUNK)
    return x


def scores(m: ByteCnn, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text of a block."""
    grid, repeats, first = chunks(data, offsets)
    pooled = np.maximum.reduceat(_inputs(m, grid, repeats) @ m.filters, first[:-1], axis=0)
    return _sigmoid(np.maximum(pooled + m.bias, 0) @ m.out + m.out_bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 3e-3,
          seed: int = 1, filters: int = 32) -> ByteCnn:
    """Fit by Adam on the log loss. Only the chunk that won the pooling carries a filter's gradient."""
    m, rng = new_model(filters, seed), np.random.default_rng(seed)
    names = ("bytes_", "filters", "bias", "out", "out_bias")
    mean, square = ({n: np.zeros_like(getattr(m, n)) for n in names} for _ in range(2))
    cut = [chunks(np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            grid = np.concatenate([cut[i][0] for i in rows])
            repeats = np.concatenate([cut[i][1] for i in rows])
            first = np.cumsum([0] + [len(cut[i][0]) for i in rows])
            x = _inputs(m, grid, repeats)
            z = x @ m.filters
            won = np.stack([z[a:b].argmax(0) + a for a, b in zip(first[:-1], first[1:])])
            pooled = np.maximum(np.take_along_axis(z, won, 0) + m.bias, 0)
            error = (_sigmoid(pooled @ m.out + m.out_bias) - labels[rows]).astype(np.float32) / len(rows)
            back = error[:, None] * m.out * (pooled > 0)
            seen = x[won]
            grad = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True), "bias": back.sum(0),
                    "filters": np.einsum("nf,nfi->if", back, seen)}
            to_bytes = (back[:, :, None] * m.filters.T[None, :, :-1]).reshape(-1, WIDTH)
            grad["bytes_"] = np.stack([np.bincount(grid[won].ravel(), to_bytes[:, j], 256) for j in range(WIDTH)], 1)
            step += 1
            for n in names:
                mean[n] += 0.1 * (grad[n] - mean[n])
                square[n] += 0.001 * (grad[n] ** 2 - square[n])
                move = rate * (1 - epoch / epochs) * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.999 ** step)) + 1e-8)
                setattr(m, n, (getattr(m, n) - move).astype(np.float32))
    return m
