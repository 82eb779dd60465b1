"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id",
    "kept",
    "size",
    "position",
    "doc",
    "note",
    "text_sha256",
    "copy",
    "a.b c",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Über ÜBER über",
    "a\x0bb\x0cc\xa0d\x1ce\0f 😀",
    "\n\n",
]

requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)


def prose(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_padded_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame, padding rows that are shorter than the schema with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, text[, source]) rows plus conflicting columns."""
    df = create_padded_df(spark, "doc_id bigint, text string, source string", rows)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def build_rows_with_edge_cases(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to the texts and edge cases, then append a duplicate first row and a null-ID row."""
    rows = [
        (3 * index - 7, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, rows[0][1])]


def sort_rows_with_id(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows with a non-null ID, sorted by ID."""
    return sorted((row for row in rows if row[0] is not None), key=lambda row: row[0])


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}
