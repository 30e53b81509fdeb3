"""Tests for language identification using synthetic languages."""

from collections import Counter

import pytest
import zstandard

from paysieve.llm import language
from paysieve.llm.language import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "bdfgklmnprst", "bb": "bcdhjlmnqrvw", "cc": "бвгджзклмнпр"}
LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (prose(seed, 80, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(150)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        table(
            spark,
            [*EXAMPLES, (None, "dd"), ("123", "ee"), ("no language", None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_unseen_texts_despite_case_and_noise(spark, dictionaries):
    texts = [
        (prose(seed, 20, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(500, 530)
    ]
    noisy_texts = [(text.upper().replace(" ", "!! 42 "), lang) for text, lang in texts]
    predictions = identify_languages(
        table(spark, texts + noisy_texts, LABELLED_SCHEMA), dictionaries
    ).collect()
    assert dictionaries.keys() == ALPHABETS.keys()
    assert all(
        row.language.lang == row.lang and not row.language.rejected
        for row in predictions
    )
    assert all(0.5 < row.language.score <= 1 for row in predictions)


def test_identifies_three_word_texts(spark, dictionaries):
    texts = [
        (prose(seed, 3, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(500, 600)
    ]
    predictions = identify_languages(table(spark, texts, LABELLED_SCHEMA), dictionaries)
    assert predictions.filter(
        "language.lang = lang AND NOT language.rejected"
    ).count() > 0.9 * len(texts)


@pytest.mark.parametrize("words", [20, 150, 1000])
def test_compression_parameters_are_independent_of_text_length(
    spark, dictionaries, words
):
    text = prose(800, words)
    payload = f" {text} ".encode() + bytes(16)

    def compressed_size(content):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=1024, dict_size=len(content)
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return sum(
            len(compressor.compress(payload[offset : offset + 1024]))
            for offset in range(0, len(payload), 1024)
        )

    best_size, second_best_size, _ = sorted(map(compressed_size, dictionaries.values()))
    prediction = (
        identify_languages(table(spark, [(1, text)]), dictionaries).first().language
    )
    assert (prediction.lang, prediction.margin) == (
        "aa",
        1 - best_size / second_best_size,
    )


def test_rejects_low_margin_and_breaks_ties_alphabetically(spark, dictionaries):
    identical_dicts = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    assert tuple(
        identify_languages(table(spark, [(1, prose(700))]), identical_dicts)
        .first()
        .language
    ) == ("x", 0.5, 0.0, True)


def test_texts_without_letters_are_undetermined_and_dropped(spark, dictionaries):
    docs = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 7] + [(8, "12 ... ½ 😀")]
    non_alpha_docs = [row for row in docs if not any(map(str.isalpha, row[1] or ""))]
    predictions = identify_languages(table(spark, non_alpha_docs), dictionaries).select(
        "language.*"
    )
    assert collect_sorted_rows(predictions) == [("und", 0.0, 0.0, True)] * len(
        non_alpha_docs
    )
    identified_df = drop_unidentified(
        with_conflicting_columns(table(spark, docs)), dictionaries
    )
    assert collect_sorted_rows(identified_df) == collect_sorted_rows(
        with_conflicting_columns(
            table(spark, [row for row in docs if row not in non_alpha_docs])
        )
    )


def test_duplicates_and_partitioning_do_not_affect_dictionaries(spark):
    duplicated_df = table(
        spark, EXAMPLES + EXAMPLES[:1] * 500, LABELLED_SCHEMA
    ).repartition(3)
    trained_dicts = train_dictionaries(duplicated_df, dictionary_bytes=4096)
    assert trained_dicts == train_dictionaries(
        table(spark, EXAMPLES, LABELLED_SCHEMA), dictionary_bytes=4096
    )
    assert all(len(content) <= 4096 for content in trained_dicts.values())


def test_dictionary_contains_most_frequent_words_across_all_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "_COUNTED_AT_ONCE", 100)
    texts = {
        lang: [prose(seed, 900, letters) for seed in range(200)]
        for lang, letters in ALPHABETS.items()
    }
    rows = [(text, lang) for lang in texts for text in texts[lang]]
    trained_dicts = train_dictionaries(
        table(spark, rows, LABELLED_SCHEMA).repartition(2), dictionary_bytes=4096
    )
    for lang in ALPHABETS:
        word_counts = Counter(" ".join(texts[lang]).encode().split())
        _, *whole_words = trained_dicts[lang].split()
        assert len(trained_dicts[lang]) == 4096 and len(set(whole_words)) == len(
            whole_words
        )
        assert [word_counts[word] for word in whole_words] == sorted(
            word_counts.values()
        )[-len(whole_words) :]


def test_trains_on_full_text_for_languages_without_spaces(spark):
    def make_unspaced_examples(seeds, num_words):
        rows = (
            (prose(seed, num_words, letters), lang)
            for lang, letters in ALPHABETS.items()
            for seed in seeds
        )
        return [(text.replace(" ", ""), lang) for text, lang in rows]

    examples = make_unspaced_examples([0], 12_000)
    trained_dicts = train_dictionaries(table(spark, examples, LABELLED_SCHEMA))
    assert all(
        Counter(trained_dicts[lang].replace(b" ", b"")) == Counter(text.encode())
        for text, lang in examples
    )
    predictions = identify_languages(
        table(spark, make_unspaced_examples(range(500, 520), 40), LABELLED_SCHEMA),
        trained_dicts,
    )
    assert (
        predictions.filter("language.lang = lang AND NOT language.rejected").count()
        == 60
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_dicts = train_dictionaries(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "word")]), empty_dicts)
        .first()
        .language.lang
        == "und"
    )
    assert identify_languages(table(spark, []), empty_dicts).count() == 0


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(table(spark, EXAMPLES, LABELLED_SCHEMA))
