"""Test wavelet matrices on shard-sized inputs."""

import tracemalloc

import numpy as np

from starloom.llm.wavelet import WaveletMatrix


def test_long_sequence_round_trips_with_bounded_peak_memory():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 1_000_003), 49_407).astype(
        np.uint32
    )
    tracemalloc.start()
    try:
        decoded = WaveletMatrix.build(values).decode()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(decoded, values)
    assert peak_bytes < 11 * len(values)
