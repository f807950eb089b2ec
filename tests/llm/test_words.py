import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import chunk_texts
from tallyhouse.llm.words import split_on_whitespace, split_terms
from tests.llm.support import shingle_text, find_word_matches

TEXTS = st.lists(
    st.text("aAb É\0\t\n\r\x1f\xa0,\N{PACKAGE}", max_size=40), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashing_preserves_shingle_overlap(texts, shingle_size):
    shingle_hashes = (
        split_on_whitespace(pa.array(texts)).shingles(shingle_size).distinct()
    )
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert len({*shingle_hashes.of(i)} & {*shingle_hashes.of(j)}) == len(
                shingle_text(a, shingle_size) & shingle_text(b, shingle_size)
            )
    assert shingle_hashes.sizes.tolist() == [
        len(shingle_text(text, shingle_size)) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_offsets_count_code_points(texts):
    words = split_on_whitespace(pa.array(texts))
    spans = list(zip(words.code_points(words.starts), words.code_points(words.ends)))
    assert spans == [
        match.span() for text in texts for match in find_word_matches(text)
    ]


def test_terms_ignore_case_and_punctuation_in_any_script():
    texts = [
        "«ÉTÉ», \N{LEFT DOUBLE QUOTATION MARK}ДОМ\N{EM DASH}42! İx",
        "été дом 42 ix",
    ]
    words = split_terms(pa.array(texts))
    assert words.hashes()[:4].tolist() == words.hashes()[4:].tolist()
    spans = list(zip(words.code_points(words.starts), words.code_points(words.ends)))
    assert spans == [
        match.span() for text in texts for match in re.finditer(r"\w+", text)
    ]


def test_long_words_are_hashed_without_truncation():
    texts = [
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a",
        "a\0",
    ]
    assert len(set(split_on_whitespace(pa.array(texts)).hashes())) == len(texts)


def test_texts_are_not_split_across_chunks():
    chunks = chunk_texts(pa.array(["a" * 50, "", "b", "c" * 7, "d"]), chunk_bytes=10)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["a" * 50],
        ["", "b", "c" * 7],
        ["d"],
    ]
