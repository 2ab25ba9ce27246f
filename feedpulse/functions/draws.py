"""Vectorised seeded draws for Arrow-batched Python tasks.

All draws are pure functions of their inputs (seed, replicate, keys), so results do not depend on
partitioning, batch boundaries or task retries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


def feistel_permute(index: np.ndarray, size: np.ndarray, key: np.ndarray, rounds: int = 6) -> np.ndarray:
    """Map ``index`` in ``[0, size)`` through a keyed pseudo-random permutation of ``[0, size)``.

    A balanced Feistel network permutes ``[0, 4^h)`` for the smallest ``4^h >= size``; values that
    land outside ``[0, size)`` are walked through the network again until they fall inside, which
    keeps the map a bijection on ``[0, size)``. Each key gives an independent permutation.
    """
    index = index.astype(np.uint64)
    size = size.astype(np.uint64)
    key = key.astype(np.uint64)
    bits = np.ceil(np.log2(np.maximum(size.astype(np.float64), 2.0))).astype(np.int64)
    half = ((bits + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)

    round_keys = [np.uint64((r * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF) for r in range(rounds)]

    def once(x: np.ndarray, h: np.ndarray, m: np.ndarray, k: np.ndarray) -> np.ndarray:
        left, right = x >> h, x & m
        for rk in round_keys:
            with np.errstate(over="ignore"):
                f = splitmix64(k ^ splitmix64(right + rk)) & m
            left, right = right, left ^ f
        return (left << h) | right

    out = once(index, half, mask, key)
    todo = out >= size
    while todo.any():
        out[todo] = once(out[todo], half[todo], mask[todo], key[todo])
        todo = out >= size
    return out


def draw_key(seed: int, *parts: np.ndarray) -> np.ndarray:
    """A 64-bit key per row from ``seed`` and integer key columns (chained SplitMix64)."""
    key = splitmix64(np.full(len(parts[0]), seed & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64))
    for part in parts:
        key = splitmix64(key ^ np.asarray(part).astype(np.int64).view(np.uint64))
    return key


def sample_positions(tasks: pd.DataFrame, seed: int, chunk_rows: int = 1_000_000):
    """For each task row ``(..., arm_code, replicate, n_arm, sample_size)`` yield the positions
    ``pi(0), ..., pi(sample_size - 1)`` of a permutation of ``[0, n_arm)`` keyed by
    ``(seed, experiment_id, arm_code, replicate)``: a uniform sample without replacement."""
    sizes = tasks["sample_size"].to_numpy(dtype=np.int64)
    start = 0
    while start < len(tasks):
        stop, total = start, 0
        while stop < len(tasks) and (total == 0 or total + sizes[stop] <= chunk_rows):
            total += sizes[stop]
            stop += 1
        part = tasks.iloc[start:stop]
        counts = sizes[start:stop]
        rep = np.repeat(np.arange(len(part)), counts)
        offsets = np.repeat(np.cumsum(counts) - counts, counts)
        j = np.arange(total, dtype=np.int64) - offsets
        keys = draw_key(
            seed,
            part["experiment_id"].to_numpy(),
            part["arm_code"].to_numpy(),
            part["replicate"].to_numpy(),
        )[rep]
        idx = feistel_permute(j, part["n_arm"].to_numpy(dtype=np.int64)[rep], keys)
        yield pd.DataFrame(
            {
                "experiment_id": part["experiment_id"].to_numpy()[rep],
                "arm": part["arm"].to_numpy()[rep],
                "replicate": part["replicate"].to_numpy()[rep],
                "idx": idx.astype(np.int64),
            }
        )
        start = stop


def poisson_totals(batches, replicates: int):
    """Likes and views of every bootstrap replicate, per experiment and arm, over the cells of a task.

    A cell ``(experiment_id, arm, likes, views, m, key)`` stands for ``m`` equal units; the sum of their
    Poisson(1) weights is one Poisson(``m``) draw. ``key`` seeds a cell's draws, so they do not depend on
    how cells are dealt to tasks.
    """
    totals: dict[tuple[int, str], np.ndarray] = {}
    for batch in batches:
        for cell in batch.itertuples(index=False):
            weights = np.random.default_rng(cell.key & 0xFFFFFFFFFFFFFFFF).poisson(cell.m, replicates)
            total = totals.setdefault((cell.experiment_id, cell.arm), np.zeros((2, replicates), dtype=np.int64))
            total += np.outer((cell.likes, cell.views), weights)
    for (experiment_id, arm), (likes, views) in totals.items():
        yield pd.DataFrame({"experiment_id": experiment_id, "arm": arm, "replicate": np.arange(replicates),
                            "likes": likes, "views": views})
