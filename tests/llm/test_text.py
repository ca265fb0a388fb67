"""Test vectorized word splitting against regular expressions."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gemtally.llm.arrays import to_list_array
from gemtally.llm.text import ALPHANUMERIC, NON_SPACE, split_words, iter_text_slices

TEXTS = st.lists(
    st.none() | st.text("aAzZ09 \t\n\x0b\x00_-,[{é語😀"), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NON_SPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["spaced", "alphanumeric"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_split_words_matches_regex(word_bytes, pattern, texts):
    words = split_words(
        pa.array(["not part of the slice", *texts], pa.string())[1:], word_bytes
    )
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    assert to_list_array(words.offsets, words.to_arrow()).to_pylist() == expected


def test_word_hashes_depend_on_every_byte_but_not_on_context():
    variants = [
        base[:i] + char + base[i:]
        for base in ["a" * 40]
        for i in range(41)
        for char in "b\x00"
    ]
    variants += [
        "a" * length + suffix for length in range(1, 40) for suffix in ("", "\x00")
    ]
    hashes = (
        split_words(pa.array([" ".join(variants), "\n\n".join(variants)]), NON_SPACE)
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(set(variants))
    assert (hashes[0] == hashes[1]).all()


def test_slices_do_not_split_texts():
    texts = pa.array(["aaa", "bbb", None, "c" * 50, "d"])
    assert list(iter_text_slices(texts, 9)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
