"""Small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.llm import latent
from paysieve.llm.words import WordSplitter
from tests.support import frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key digest kept bucket fingerprint text_hash length rank count draw edits value a.b".split()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns or need quoting."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def compute_tfidf_vectors(
    texts: Iterable[str], vocabulary: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the L2-normalised TF-IDF vector of each passage in the texts, with one column per ``vocabulary`` term."""
    terms = latent.Passages.of(WordSplitter().split(texts)).terms
    return (
        (terms[:, :, None] == vocabulary).sum(axis=1)
        * idf[vocabulary]
        / latent.compute_tfidf_norms(terms, idf)[:, None]
    )


def prose(seed: int, words: int = 60, letters: str = "bdfgklmnprst") -> str:
    """Generate text with Zipf-like word frequencies. Different ``letters`` simulate a different language."""
    vocabulary, cum_weights = _build_vocabulary(letters)
    return " ".join(Random(seed).choices(vocabulary, cum_weights=cum_weights, k=words))


@cache
def _build_vocabulary(letters: str) -> tuple[list[str], list[float]]:
    rng = Random(letters)
    syllables = [consonant + vowel for consonant in letters for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=1 + (rank > 20) + (rank > 400)))
        for rank in range(5000)
    ]
    return words, list(accumulate(1 / (rank + 3) for rank in range(len(words))))


LONG_TEXT = prose(-1, 400_000)

# Null and empty texts, a very long text, a duplicate row, a duplicate id and null ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, prose(1005)),
    (5, prose(1005)),
    (6, prose(1006)),
    (6, prose(1007)),
    (None, prose(1008)),
    (None, None),
    (7, "\0 İß 😀 漢字"),
]
