"""Vectorised hashes and minima over every run of bytes in a text."""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, (2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(data: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """A hash of the ``width`` bytes from every position at which so many are left; ``family`` (0 or 1) picks the function.

    Hashes of two neighbouring runs combine to that of the longer one, so runs double in length, and those
    that add up to ``width`` are joined.
    """
    if len(data) < width:
        return np.empty(0, np.uint64)
    run, factor, length = _BYTE_CODES[family][data], _BASES[family], 1
    whole, covered = None, 0
    while True:
        if width & length:
            if whole is None:
                whole = run
            else:
                count = len(data) - covered - length + 1
                whole = whole[:count] * np.uint64(factor) + run[covered:covered + count]
            covered += length
        if covered == width:
            return scrambled(whole)
        run = run[:-length] * np.uint64(factor) + run[length:]
        factor = factor * factor % 2**64
        length *= 2


def running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (``np.minimum`` or ``np.maximum``) over every ``width`` consecutive values."""
    count, length = len(values) - width + 1, 1
    while 2 * length <= width:
        values = pick(values[:-length], values[length:])
        length *= 2
    return values if length == width else pick(values[:count], values[width - length:width - length + count])


def local_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The positions whose value is the smallest of some ``width`` consecutive ones; of all values if there are fewer.

    Which of them a run of ``width`` values selects depends on that run alone, so equal runs select equal places.
    """
    if len(values) <= width:
        return np.flatnonzero(values == values.min()) if len(values) else np.empty(0, np.int64)
    lowest = running(values, width, np.minimum)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(running(np.concatenate((edge, lowest, edge)), width, np.maximum) == values)
