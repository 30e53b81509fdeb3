"""Pseudonymize personal data with realistic surrogates that preserve referential integrity.

Each distinct entity in the corpus gets a surrogate generated from a keyed hash of its value, so all
its mentions share one surrogate regardless of document or formatting. Candidates are checked against
each other and against every detected real value, and are regenerated on collision. Distinct entities
therefore stay distinct, and no surrogate refers to another real entity in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.documents import left_join_findings, unpack_row_columns, text_hash
from paysieve.llm.entities import find_mentions
from paysieve.llm.stand_ins import generate_surrogate, format_surrogate
from paysieve.llm.tasks import decode_texts, map_columns, make_text_udf
from paysieve.session import materialize

_MAX_ATTEMPTS = 40
_MENTIONS_SCHEMA = "array<struct<start: long, end: long, kind: string, value: string>>"
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, and add a ``surrogates`` column of their spans and kinds.

    Replaces names, email and IP addresses, phone, card, account and social security numbers, and access
    tokens. Everything else is unchanged: a null text stays null, with no spans. Each input row yields one
    output row, including duplicates and null ids. Other columns are preserved, except that an existing
    ``surrogates`` column is overwritten. Empty input returns no rows. The result is deterministic for a
    given corpus and secret.
    """
    mentions = materialize(_extract_mentions(docs))
    edits = (
        mentions.join(assign_surrogates(mentions, secret), ["kind", "value"])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "kind", "surrogate"))
            ).alias("edits")
        )
    )
    has_edits = F.col("edits").isNotNull()
    apply_edits_udf = F.arrow_udf(
        _apply_edits, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    # Send only the texts that have edits to the Python worker.
    edited = left_join_findings(docs, edits).withColumn(
        "edited", apply_edits_udf(F.when(has_edits, F.col("row.text")), "edits")
    )
    text = F.when(has_edits, F.col("edited.text")).otherwise(F.col("row.text"))
    return edited.select(
        *unpack_row_columns(docs, text=text, surrogates=F.col("edited.spans"))
    )


def assign_surrogates(mentions: DataFrame, secret: bytes) -> DataFrame:
    """Return a materialized table with one ``surrogate`` per distinct ``kind`` and ``value``.

    Surrogates are unique and never equal a real value. On a collision, the entity that sorts first keeps the candidate.
    """
    pending = entities = materialize(mentions.select("kind", "value").distinct())
    reserved = entities.select(F.col("value").alias("surrogate"))
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        available = _generate_candidates(pending, secret, attempt).join(
            reserved, "surrogate", "left_anti"
        )
        deduplicated = available.groupBy("surrogate").agg(
            F.min(F.struct("kind", "value")).alias("winner")
        )
        assignments.append(materialize(deduplicated.select("winner.*", "surrogate")))
        pending = materialize(
            pending.join(assignments[-1], ["kind", "value"], "left_anti")
        )
        if not pending.count():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select("surrogate"))
    raise RuntimeError(
        "the corpus holds so many values of one kind that no surrogates are left"
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    find_mentions_udf = make_text_udf(
        docs.sparkSession, lambda: find_mentions, _MENTIONS_SCHEMA
    )
    return docs.select("doc_id", text_hash(), F.inline(find_mentions_udf("text")))


def _generate_candidates(entities: DataFrame, secret: bytes, attempt: int) -> DataFrame:
    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            kinds, values = batch["kind"].to_pylist(), batch["value"].to_pylist()
            yield kinds, values, [
                generate_surrogate(secret, kind, value, attempt)
                for kind, value in zip(kinds, values)
            ]

    return map_columns(
        entities, generate_batches, "kind string, value string, surrogate string"
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    span_type = pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
    )
    edited = map(_edit_text, decode_texts(texts), edits.to_pylist())
    return pa.array(
        edited,
        pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))]),
        size=len(texts),
    )


def _edit_text(
    text: str, edits: list[dict] | None
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, length_delta = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits or ()):
        replacement = format_surrogate(kind, surrogate, text[start:end])
        parts += [text[cursor:start], replacement]
        spans.append(
            (start + length_delta, start + length_delta + len(replacement), kind)
        )
        cursor = end
        length_delta = length_delta + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
