from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyard.llm import passages, repeats
from tallyard.llm.seeds import (
    _group_by_bucket,
    _find_duplicate_hashes,
    _sample_batch,
    minimisers,
)

HASHES = st.lists(st.integers(0, 5), max_size=30)
SAMPLERS = [partial(repeats._sample, 50), partial(passages._sample_seeds, 5, 100)]


@given(HASHES, st.integers(1, 12))
def test_minimisers_select_leftmost_minimum_hash_per_window(hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    positions = minimisers(np.array(hashes, np.uint64) << np.uint64(40), window_size)
    assert positions.tolist() == [
        min(window, key=hashes.__getitem__) for window in windows
    ]


@given(HASHES)
def test_distinguishes_duplicate_hashes_from_first_occurrence(hashes):
    is_duplicated, repeat_indices = _find_duplicate_hashes(np.array(hashes, np.int64))
    assert is_duplicated.tolist() == [hashes.count(value) > 1 for value in hashes]
    assert repeat_indices.tolist() == [
        i for i, value in enumerate(hashes) if value in hashes[:i]
    ]


def test_skewed_seed_is_distributed_across_all_buckets():
    buckets = _group_by_bucket(pa.record_batch({"seed": [7] * 1000}), 10)
    assert [len(bucket) for bucket in buckets["seed"]] == [100] * 10


@pytest.mark.parametrize("sample", SAMPLERS)
@pytest.mark.parametrize("texts", [[b""], [b"", b" "], [b"too short"]])
def test_short_texts_have_no_seeds(sample, texts):
    assert (
        len(
            _group_by_bucket(_sample_batch([(1, 1, text) for text in texts], sample), 4)
        )
        == 0
    )


@pytest.mark.parametrize("sample", SAMPLERS)
def test_periodic_text_has_few_seeds(sample):
    assert 0 < len(_sample_batch([(1, 1, b"la " * 2000)], sample)) < 250
