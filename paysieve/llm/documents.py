"""Helpers for joining an operator's findings back to the source documents.

The join key is ``doc_id`` plus ``text_hash``. Rows with a null id, or an id shared with a different
text, are therefore still evaluated independently, while fully duplicated rows are treated as one
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.session import materialize

# Session config: findings up to this size are broadcast to avoid shuffling the texts.
BROADCAST_BYTES_KEY = "spark.paysieve.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20


def text_hash() -> Column:
    """Return the hash of ``text`` as a ``text_hash`` column."""
    return F.xxhash64("text").alias("text_hash")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row_columns(source_df: DataFrame, **results: Column) -> list[Column]:
    """Unpack the columns of ``source_df`` from ``row``, adding ``results`` or replacing columns of the same name."""
    names = (
        name.lower() if name.lower() in results else name for name in source_df.columns
    )
    return [
        column.alias(name)
        for name, column in (
            {name: F.col("row")[name] for name in names} | results
        ).items()
    ]


def prepare_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Materializing leaves no aggregation above the shuffle, so adaptive query execution can split
    skewed partitions in the sort-merge join.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return materialized.hint("broadcast" if size_bytes <= threshold else "merge")


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no match in ``findings``, preserving all columns."""
    return _join_findings(
        docs, findings.select("doc_id", "text_hash"), "left_anti"
    ).select("row.*")


def left_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the documents, packed as ``row`` structs, to ``findings``. Expects at most one finding per document."""
    return _join_findings(docs, findings, "left")


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row_hash") == F.col("text_hash")
    )
    return docs.select(row_struct(), text_hash().alias("row_hash")).join(
        prepare_for_join(findings), condition, how
    )
