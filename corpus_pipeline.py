"""Pipeline that turns raw documents into packed training sequences using the ``paysieve.llm`` operators.

Each stage takes a session, the previous stage's output documents, and the input table directory.
All but the last return a subset of those documents with the schema unchanged. See the operator
docstrings for how nulls, empty texts and duplicate rows are handled; empty input yields empty output.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm.datasets import BENCHMARK, DOCUMENTS
from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.exact_dedup import drop_exact_duplicates
from paysieve.llm.language import drop_unidentified, train_dictionaries
from paysieve.llm.packing import pack_sequences
from paysieve.llm.queries import SEQUENCE_TOKENS, held_out, build_token_pieces
from paysieve.llm.simhash import drop_near_duplicates
from paysieve.session import build_session
from paysieve.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages."""
    return drop_unidentified(docs, train_dictionaries(docs.filter(~held_out())))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_sequences(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to a new directory and reading it back.

    Reusing a ``work_dir`` resumes after its last completed stage, so different input tables need a
    different ``work_dir``. Without one, every run starts from scratch.
    """
    workspace = Workspace(spark, work_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        output_path = workspace.made_once(name, partial(_store, stage, docs, sf_dir))
        logger.info("the result of %s is in %s", name, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _store(
    stage: Callable[[SparkSession, DataFrame, str], DataFrame],
    docs: DataFrame,
    sf_dir: str,
    path: str,
) -> None:
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path, compression="zstd")


def main() -> None:
    """Run the pipeline as a ``spark-submit`` job."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "work_dir",
        help="where each stage's result is kept; an interrupted run resumes from there",
    )
    arguments = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    run(build_session(), arguments.data_dir, arguments.work_dir)


if __name__ == "__main__":
    main()
