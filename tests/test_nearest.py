from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, create_df
from twinsift.operators.nearest import find_nearest_neighbours
from twinsift.profiles import signed_profile


def make_templated_signatures(
    seed: int, mutation_rate: float, n_values: int
) -> dict[int, tuple]:
    """Generate signatures by randomly mutating positions in copies of three templates."""
    rng = np.random.default_rng(seed)
    templates = rng.integers(0, 4, (3, 32))
    values = templates[rng.integers(0, 3, 250)]
    mutation_mask = rng.random(values.shape) < mutation_rate
    values[mutation_mask] = rng.integers(0, n_values, mutation_mask.sum())
    return dict(zip(rng.permutation(10_000).tolist(), map(tuple, values.tolist())))


@pytest.mark.parametrize(("changed", "n_values"), [(0.05, 2**32), (0.3, 6)])
def test_nearest_neighbours_match_brute_force(spark, any_scale, changed, n_values):
    signatures = make_templated_signatures(1, changed, n_values)
    bucket_keys = {
        doc_id: brute_force.bucket_keys(values) for doc_id, values in signatures.items()
    }
    expected = []
    for doc_id, signature in signatures.items():
        candidates = [
            (sum(a != b for a, b in zip(signature, signatures[other_id])), other_id)
            for other_id in signatures
            if other_id != doc_id and bucket_keys[doc_id] & bucket_keys[other_id]
        ]
        if candidates:
            hamming_distance, neighbour_id = min(candidates)
            expected.append((doc_id, neighbour_id, 1 - hamming_distance / 32))

    packed_rows = [
        (doc_id, np.array(v, "<u4").tobytes()) for doc_id, v in signatures.items()
    ]
    signatures_df = create_df(spark, packed_rows, "doc_id bigint, signature binary")
    assert_rows_equal(
        find_nearest_neighbours(signatures_df, signed_profile()), expected
    )
