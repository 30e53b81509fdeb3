"""Tests for the predefined corpus queries, using reference SQL and held-out documents."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.datasets import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.support import assert_same_rows, collect_sorted_rows


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for dataset in (DOCUMENTS, PAGES, BENCHMARK):
            conn.read_parquet(dataset.path(data_dir)).create_view(dataset.name)
        return conn.sql(statement).to_arrow_table()


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact copies", "archived pages"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    actual = query(spark, medium_dir).toArrow()
    expected = run_sql(statement, medium_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).join(
        DOCUMENTS.read(spark, medium_dir), "doc_id"
    )
    assert (
        fraction_matching(
            predictions.filter("held_out"), "lang_pred = lang AND NOT rejected"
        )
        > 0.97
    )
    for doc_id, held_out in collect_sorted_rows(predictions, "doc_id", "held_out"):
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored = (
        queries.toxicity_scores(spark, large_dir)
        .join(LABELS.read(spark, large_dir), "doc_id")
        .filter("held_out")
    )
    outcomes = collect_sorted_rows(scored, "toxic", "predicted")
    assert outcomes.count((1, 1)) > 8 * max(
        outcomes.count((0, 1)), outcomes.count((1, 0))
    )


def test_flags_documents_containing_benchmark_text(spark, medium_dir):
    statement = """SELECT doc_id, bool_or(contains(lower(d.text), lower(b.text)))
        FROM documents d, benchmark b GROUP BY doc_id"""
    flags = collect_sorted_rows(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    )
    assert flags == collect_sorted_rows(run_sql(statement, medium_dir))


def test_shards_contain_every_document(spark, small_dir):
    texts = collect_sorted_rows(DOCUMENTS.read(spark, small_dir), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.shuffled_shards(spark, small_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_page_texts_have_no_footer(spark, small_dir):
    assert (
        fraction_matching(
            queries.page_texts(spark, small_dir),
            "n_chars > 0 AND NOT contains(text, '©')",
        )
        == 1
    )


def test_replaces_all_email_addresses(spark, medium_dir):
    assert (
        fraction_matching(
            DOCUMENTS.read(spark, medium_dir), "contains(text, '.example.com')"
        )
        > 0
    )
    assert (
        fraction_matching(
            queries.surrogate_texts(spark, medium_dir), "contains(text, '.example.com')"
        )
        == 0
    )
