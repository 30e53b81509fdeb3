"""Tests for word splitting against a reference regular expression."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.words import STEM_LETTERS, WordSplitter
from tests.llm.support import prose

SPLITTER = WordSplitter()


def assert_split_matches_regex(texts):
    words = SPLITTER.split(texts)
    matches_per_text = [
        list(regex.finditer(r"\p{Han}|[^\W_\p{Han}]+", text)) for text in texts
    ]
    all_matches = [match for matches in matches_per_text for match in matches]
    assert list(words.bounds[1:] - words.bounds[:-1]) == list(
        map(len, matches_per_text)
    )
    assert list(zip(words.starts, words.ends)) == [
        match.span() for match in all_matches
    ]
    for hashes, prefix_length in ((words.hashes, None), (words.stems, STEM_LETTERS)):
        terms = [match[0].lower()[:prefix_length] for match in all_matches]
        assert len(set(zip(hashes, terms))) == len(set(hashes)) == len(set(terms))


@given(st.lists(st.text("aAbÉéя1 _.\n\0😀漢字")))
@settings(deadline=None)
def test_split_matches_regex_on_short_texts(texts):
    assert_split_matches_regex(texts)


def test_words_in_long_text_are_not_split_at_chunk_boundaries():
    assert_split_matches_regex(["", prose(1, 60_000), "end"])
