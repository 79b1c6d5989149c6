"""Packed counts and remembered prices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meteolake.llm import common, scoring


def test_packed_counts_add_up():
    keys = np.array([5, -3, 7, 9], dtype=np.int64)
    hashes = np.array([1, 2, 1 << 63, (1 << 64) - 1], dtype=np.uint64)
    rows = [b for times in (1, 2) for b in common.pack_counts(keys, np.full(4, times), hashes, 2)]
    table = pa.Table.from_batches(rows)
    assert table["part"].to_pylist() == [0, 1, 0, 1]
    found, counts = common.add_counts(table)
    assert found.tolist() == [-3, 5, 7, 9] and counts.tolist() == [3] * 4
    assert not list(common.pack_counts(keys[:0], keys[:0], hashes[:0], 2))


def test_remembered_prices_equal_fresh_ones():
    rng = np.random.default_rng(4)
    table = rng.normal(size=scoring.ORDERS * scoring.TABLE_SLOTS).astype(np.float16)
    mixer = scoring.Mixer.fresh()
    grams = scoring._grams([b"one text and another one", b"", b"one text more"])
    fresh = mixer.log10_probabilities(table, grams)
    # With two places, n-grams take each other's all the time.
    for bits in (1, 12):
        prices = scoring.Prices(mixer, table, bits)
        for _ in range(2):
            assert np.allclose(prices.of(grams), fresh)
    halves = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    halves = halves[np.isfinite(halves)]
    assert np.array_equal(scoring._widened(halves), halves.astype(np.float32))
