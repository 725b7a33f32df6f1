"""Batched word splitting matches applying a regular expression to each text."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cdcmart.llm.arrays import slice_by_weight
from cdcmart.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.corpus import words_of

PATTERNS = {
    WHITE_SPACE: r"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aZ9_É😀 \n\v\x1c\x00 "), max_size=6),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex(texts, separators):
    words = split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], separators, lower=True
    )
    actual = [
        [word.decode() for word in words.distinct()[words.ids[start:end]]]
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [words_of(text, PATTERNS[separators]) for text in texts]


def test_slices_respect_weight_limit_unless_single_element_exceeds_it():
    assert list(slice_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
