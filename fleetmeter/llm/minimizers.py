"""Group a text's sliding windows into runs by minimizer, so that identical windows in any text get the same key.

A window's minimizer is its fixed-length substring with the smallest hash, with ties going to the leftmost. It depends
only on the window's bytes. See Roberts et al., "Reducing storage requirements for biological sequence comparison"
(2004).
"""

from functools import cache

import numpy as np

from fleetmeter.llm.words import ODD_MULTIPLIER

MAX_WINDOW = 1 << 16

_SECTION_WINDOWS = 1 << 16
_POSITIONS = _SECTION_WINDOWS + MAX_WINDOW
_POSITION_MASK = np.uint64(_POSITIONS - 1)


def pieces(data: bytes, window_size: int, minimizer_size: int) -> np.ndarray:
    """Split the sliding windows of ``data`` into runs that share a minimizer.

    Returns one column per run: first window index, end index (exclusive), minimizer offset and minimizer hash.
    """
    sections = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(data) - window_size + 1, _SECTION_WINDOWS):
        sections.append(
            _split_section_by_minimizer(
                data[offset : offset + _SECTION_WINDOWS + window_size - 1],
                window_size,
                minimizer_size,
            )
        )
        sections[-1][:3] += offset
    return np.concatenate(sections, axis=1)


def _split_section_by_minimizer(
    data: bytes, window_size: int, minimizer_size: int
) -> np.ndarray:
    powers, inverse_powers, positions = _rolling_hash_tables()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.frombuffer(data, np.uint8) * powers[: len(data)], out=prefix_sums[1:])
    hashes = (
        prefix_sums[minimizer_size:] - prefix_sums[:-minimizer_size]
    ) * inverse_powers[: len(data) - minimizer_size + 1]

    minima = hashes & ~_POSITION_MASK | positions[: len(hashes)]
    span = 1
    hashes_per_window = window_size - minimizer_size + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    bounds = np.concatenate(
        [[0], (minima[1:] != minima[:-1]).nonzero()[0] + 1, [len(minima)]]
    )
    minimizer_offsets = (minima[bounds[:-1]] & _POSITION_MASK).view(np.int64)
    return np.array(
        [
            bounds[:-1],
            bounds[1:],
            minimizer_offsets,
            hashes[minimizer_offsets].view(np.int64),
        ]
    )


@cache
def _rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the multiplier's powers (from exponent 2), its modular inverse's powers (from 1) and the positions."""
    inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))
    powers = np.full(_POSITIONS + 1, ODD_MULTIPLIER).cumprod()[1:]
    return (
        powers,
        np.full(_POSITIONS, inverse).cumprod(),
        np.arange(_POSITIONS, dtype=np.uint64),
    )
