"""Queries that run each operator on a full corpus table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.datasets import BENCHMARK, DOCUMENTS, LABELS, PAGES
from paysieve.llm.decontamination import find_leaks
from paysieve.llm.exact_dedup import mark_exact_duplicates
from paysieve.llm.language import identify_languages, train_dictionaries
from paysieve.llm.main_text import extract_main_text
from paysieve.llm.packing import tokenize_and_split, pack_sequences
from paysieve.llm.sharding import write_shards
from paysieve.llm.simhash import group_near_duplicates
from paysieve.llm.surrogates import replace_personal_data
from paysieve.llm.toxicity import score_toxicity, train_toxicity
from paysieve.llm.warc import read_archive, write_archive
from paysieve.sources.workspace import Workspace

SEQUENCE_TOKENS = 1024
END_ID = 2
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3

# Spark config key for the surrogate secret. Set it for real data: anyone who knows the secret can test PII guesses.
SURROGATE_SECRET_CONF_KEY = "spark.paysieve.surrogateSecret"
_EXAMPLE_SECRET = "an example that protects nothing"


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replacements."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF_KEY, _EXAMPLE_SECRET).encode()
    pseudonymised = replace_personal_data(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), secret
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("surrogates").alias("n_replaced"), "surrogates"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component within Hamming distance 3."""
    groups = group_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new WARC archive, then read it back and return the record metadata."""
    archive_dir = Workspace(spark, work_dir).new_path("archive")
    write_archive(PAGES.read(spark, data_dir), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(PAGES.read(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split's labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    passage_count = F.size("passages").alias("n_passages")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted, passage_count
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries built from the training split, flagging ambiguous results."""
    docs = DOCUMENTS.read(spark, data_dir)
    return identify_languages(
        docs, train_dictionaries(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.margin",
        "language.rejected",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_sequences(
        build_token_pieces(DOCUMENTS.read(spark, data_dir), tokenizer_file).drop("ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and strongest match."""
    docs = DOCUMENTS.read(spark, data_dir)
    best_match = F.max(
        F.struct("overlap", "cosine", "answer_found", "item_id", "start", "end")
    ).alias("clearest")
    leaks = find_leaks(docs, BENCHMARK.read(spark, data_dir))
    leaks = leaks.groupBy("doc_id").agg(F.count("*").alias("items"), best_match)
    item_count = F.coalesce("items", F.lit(0))
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    return joined.select(
        "doc_id",
        (item_count > 0).alias("contaminated"),
        item_count.alias("n_items"),
        "clearest.*",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all documents to shuffled shards with equal row counts and return metadata for the rows read back."""
    sharded = write_shards(
        DOCUMENTS.read(spark, data_dir),
        Workspace(spark, work_dir).new_path("shards"),
        NUM_SHARDS,
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    marked = mark_exact_duplicates(DOCUMENTS.read(spark, data_dir))
    text_sha256 = F.translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def held_out() -> Column:
    """Return a predicate for the 25% test split, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def build_token_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise documents into pieces and add ``ids_crc32``. Defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return tokenize_and_split(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
