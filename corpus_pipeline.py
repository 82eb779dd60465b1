"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including any extra ones. Rows with a null ID are
dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from watchpost.llm.line_dedup import drop_repeated_lines
from watchpost.llm.mixing import CorpusMix
from watchpost.llm.near_duplicates import drop_near_duplicates
from watchpost.llm.packing import pack_documents, read_tokenizer
from watchpost.llm.quality import drop_low_quality
from watchpost.llm.queries import (
    EOS_TOKEN_ID,
    MIX_CONFIG,
    TOKENIZER_FILE,
    select_pieces_with_checksum,
    load_quality_target,
    read_table,
)
from watchpost.llm.steps import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or do not resemble the high-quality target set."""
    return drop_low_quality(docs, load_quality_target(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document that contains it. No documents are dropped."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of five-word shingles).

    Documents with no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source matches its target weight.

    Documents with no words are dropped, and duplicate rows for a document count once.
    """
    return CorpusMix(docs, MIX_CONFIG).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its token ID pieces into sequences."""
    pieces = pack_documents(docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID)
    return select_pieces_with_checksum(pieces, "copy", "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing out and reading back each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
