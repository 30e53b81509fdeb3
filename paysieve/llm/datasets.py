"""Text corpus table definitions. Each table is a ``<name>.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from paysieve.sources.datasets import Dataset


def _table(name: str, **columns: DataType) -> Dataset:
    return Dataset(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


_LONG, _STRING = LongType(), StringType()

DOCUMENTS = _table(
    "documents", doc_id=_LONG, text=_STRING, lang=_STRING, source=_STRING, n_chars=_LONG
)
PAGES = _table("pages", page_id=_LONG, url=_STRING, html=_STRING)
BENCHMARK = _table("benchmark", item_id=_LONG, text=_STRING, answer=_STRING)
LABELS = _table("labels", doc_id=_LONG, toxic=_LONG)
