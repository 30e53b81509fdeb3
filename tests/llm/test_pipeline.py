"""End-to-end pipeline tests on a corpus that exercises every filtering stage."""

from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from paysieve.llm import latent
from paysieve.llm.datasets import BENCHMARK, DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    compute_tfidf_vectors,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, add_parquet_file

BENCHMARK_ITEM = prose(9000, 30)


@pytest.fixture
def data_dir(tmp_path):
    add_parquet_file(
        BENCHMARK.path(tmp_path),
        [{"item_id": 1, "text": BENCHMARK_ITEM}],
        BENCHMARK.schema,
    )
    return str(tmp_path)


def test_each_stage_drops_its_target_documents_and_keeps_clean_ones(spark, data_dir):
    clean_docs = [(seed, prose(seed, 900), "aa") for seed in range(100, 160)]
    clean_docs += [
        (seed, prose(seed, 900, "бвгджзклмнпр"), "bb") for seed in range(160, 200)
    ]
    docs_to_drop = [
        (10, "12345", "aa"),
        (11, clean_docs[0][1].upper()),
        (900, clean_docs[1][1] + " ba"),
        (12, f"{prose(12)} {BENCHMARK_ITEM}"),
    ]
    rows = [
        dict(zip(DOCUMENTS.schema.names, row))
        for row in clean_docs + docs_to_drop + EDGE_CASE_DOCUMENTS[:-1]
    ]
    add_parquet_file(DOCUMENTS.path(data_dir), rows, DOCUMENTS.schema)
    first_pieces = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    assert collect_sorted_column(first_pieces, "doc_id") == [
        None,
        4,
        5,
        6,
        6,
        *range(100, 200),
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('disk full') IS NULL")

    rows = [{"doc_id": doc_id, "text": prose(doc_id // 2)} for doc_id in range(6)]
    add_parquet_file(DOCUMENTS.path(data_dir), rows, DOCUMENTS.schema)
    work_dir = str(tmp_path / "work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", corpus_pipeline.exact_dedup), ("last", failing_stage)],
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("last", corpus_pipeline.packing)],
    )
    assert collect_sorted_column(
        corpus_pipeline.run(spark, data_dir, work_dir), "doc_id"
    ) == [1, 3, 5]


def test_language_id_trains_on_all_words_in_training_split(
    spark, data_dir, monkeypatch
):
    rows = [
        (doc_id, f"{prose(doc_id)} {prose(doc_id, 1, 'chjqvwxz')}", "aa")
        for doc_id in range(2000)
    ]
    training_words = {
        word
        for doc_id, text, _ in rows
        if crc32(b"%d" % doc_id) % 4 != 2
        for word in text.encode().split()
    }
    original_drop = corpus_pipeline.drop_unidentified
    trained_dicts = {}

    def spy_drop_unidentified(docs, dictionaries):
        trained_dicts.update(dictionaries)
        return original_drop(docs, dictionaries)

    monkeypatch.setattr(corpus_pipeline, "drop_unidentified", spy_drop_unidentified)
    identified_df = corpus_pipeline.language_id(
        spark, table(spark, rows, "doc_id long, text string, lang string"), data_dir
    )
    assert identified_df.count() == len(rows)
    assert set(trained_dicts["aa"].split()) == training_words


def test_decontamination_fits_on_all_input_passages(spark, data_dir, monkeypatch):
    texts = [prose(seed, 150, "chjqvwxz") for seed in range(6)]
    original_svd = latent.randomised_svd
    projection_norms = []

    def spy_randomised_svd(passages, vocabulary, idf, *args):
        components = original_svd(passages, vocabulary, idf, *args)
        projection_norms.extend(
            np.linalg.norm(
                compute_tfidf_vectors(texts, vocabulary, idf) @ components, axis=1
            )
        )
        return components

    monkeypatch.setattr(latent, "randomised_svd", spy_randomised_svd)
    decontaminated_df = corpus_pipeline.decontamination(
        spark, table(spark, enumerate([*texts, BENCHMARK_ITEM])), data_dir
    )
    assert collect_sorted_column(decontaminated_df, "doc_id") == list(range(6))
    assert projection_norms == pytest.approx([1] * 6 * 9, abs=0.01)


def test_empty_corpus_produces_no_pieces(spark, data_dir):
    add_parquet_file(DOCUMENTS.path(data_dir), [], DOCUMENTS.schema)
    assert (
        collect_sorted_column(corpus_pipeline.run(spark, data_dir), "sequence_id") == []
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_preserves_schema_on_empty_input(spark, data_dir, name, stage):
    docs = with_conflicting_columns(
        table(spark, [], "doc_id long, text string, lang string")
    )
    result = stage(spark, docs, data_dir)
    assert result.count() == 0
    assert name == "packing" or result.dtypes == docs.dtypes
