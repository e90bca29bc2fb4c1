"""Tests that vectorized word splitting and hashing match processing each text individually."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from tripledger.llm.arrays import batch_by_size
from tripledger.llm.words import split_words

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "é", " ", "\n", "\x00", "a" * 15]), max_size=12
    ).map("".join)
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_and_hashes_them_consistently(texts):
    words = split_words(pa.array(["left out", *texts])[1:])
    strings = words.strings().to_pylist()
    assert [
        strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [split_on_whitespace(text) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_batches_cover_all_rows_and_isolate_oversized_rows():
    batches = batch_by_size(np.array([4, 4, 4, 30, 0, 10]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]
