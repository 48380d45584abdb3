"""Tests for alternating fits: vectors are independent of the block layout, and each pass shuffles little data."""

import numpy as np
import pyarrow as pa
import pytest

from reelyard.operators import block_fitting
from reelyard.operators.batches import pack_arrays, unpack_arrays


@pytest.fixture(scope="module")
def votes():
    rng = np.random.default_rng(0)
    users = 2**40 + rng.zipf(1.3, 2000) % 300
    movies = -(rng.zipf(1.3, 2000) % 100)
    ratings = rng.integers(1, 6, 2000)
    return list(zip(users.tolist(), movies.tolist(), map(float, ratings)))


def test_partition_key_adds_little_to_payload_size():
    users, movies = np.random.default_rng(1).integers(0, 2**12, (2, 50_000))
    zeros = np.zeros(len(users), np.int32)
    columns = {
        "id_0": users,
        "id_1": movies,
        "section_0": zeros,
        "section_1": zeros + 1,
        "label": zeros + 4.0,
    }
    columns |= {
        "hot_0": zeros > 0,
        "hot_1": zeros > 0,
        "delivery_0": zeros,
        "delivery_1": zeros,
    }
    payloads = [
        batch["data"][0].as_py()
        for batch in block_fitting.deal_rows([pa.record_batch(columns)])
    ]
    for payload, pairs in zip(
        payloads, (zip(users, movies), zip(movies, users)), strict=True
    ):
        arrays = unpack_arrays(payload)
        assert sorted(zip(arrays["id"], arrays["other"])) == sorted(pairs)
        assert len(payload) < 1.25 * len(pack_arrays(other=arrays["other"]))
