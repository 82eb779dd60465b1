"""Helpers for selecting documents, joining annotations and building SQL text expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, struct

from watchpost.functions.sql import literal
from watchpost.llm.steps import hint_shuffle_hash

WHITE_SPACE = " \t\n\x0b\x0c\r"


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return docs_df.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def join_annotations(
    texts_df: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to a much narrower table on ``doc_id``, using a hash join to avoid a sort."""
    return texts_df.join(hint_shuffle_hash(annotations_df), "doc_id", how)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``excluded_df``, preserving all columns."""
    remaining_df = join_annotations(
        docs_df.filter("doc_id IS NOT NULL"), excluded_df.select("doc_id"), "left_anti"
    )
    return remaining_df.select(docs_df["*"])


def replace_texts(
    docs_df: DataFrame, annotations_df: DataFrame, text_expr: str
) -> DataFrame:
    """Replace each document's text, and recompute ``n_chars`` if that column exists.

    ``text_expr`` is a SQL expression over ``doc.text`` and the ``note`` struct, which holds the
    document's row from ``annotations_df`` and is null if there is no match.
    """
    annotated_df = join_annotations(
        docs_df.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("doc")),
        annotations_df.select("doc_id", struct("*").alias("note")),
        "left",
    )
    updated_df = annotated_df.select(
        col("doc").withField("text", expr(text_expr)).alias("doc")
    ).select("doc.*")
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("bigint"))


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases A to Z and leaves other characters unchanged."""
    translate_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text_expr}) = octet_length({text_expr}), lower({text_expr}), {translate_expr})"


def word_count(text_expr: str) -> str:
    """Return a SQL expression that counts the words in the text, or gives 0 for null."""
    return f"bigint(coalesce(regexp_count({text_expr}, {literal(f'[^{WHITE_SPACE}]+')}), 0))"


def normalize_whitespace(text_expr: str) -> str:
    """Return a SQL expression that collapses whitespace to single spaces and trims the text."""
    whitespace_pattern = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE[1:]}]"
    return f"trim(regexp_replace({text_expr}, {literal(whitespace_pattern)}, ' '))"
