"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

Texts and token ids are reported as digests so that results are cheap to compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.sql import named_columns, is_in
from watchpost.llm.documents import normalize_whitespace
from watchpost.llm.embedding_dedup import find_near_duplicate_vectors
from watchpost.llm.exact_dedup import exact_duplicate_groups
from watchpost.llm.html_extraction import extract_main_text
from watchpost.llm.line_dedup import dedupe_lines
from watchpost.llm.mixing import CorpusMix, MixConfig, round_robin_weights
from watchpost.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from watchpost.llm.packing import pack_documents, read_tokenizer
from watchpost.llm.quality import resample, sample_target_documents
from watchpost.llm.substring_dedup import remove_repeated_spans
from watchpost.sources.scratch import new_scratch_path

MIX_CONFIG = MixConfig(round_robin_weights(5, 2, 1), budget=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_quality_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents in ``data_dir`` that are labelled as high quality."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sample_target_documents(docs, labels)


def select_pieces_with_checksum(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select packed pieces, replacing their token ids with a CRC32 checksum."""
    layout_columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *layout_columns,
        *extra_columns,
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4, percent=80))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and report the words removed per document."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    digest = named_columns(kept_sha256=f"sha2({normalize_whitespace('text')}, 256)")
    return deduplicated.select("doc_id", "n_words", "n_removed", *digest)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix 1.5 times the size of the corpus."""
    return CorpusMix(read_table(spark, data_dir, "documents"), MIX_CONFIG).usage()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each line only in the first document containing it, and report the lines dropped."""
    return dedupe_lines(read_table(spark, data_dir, "documents"), min_length=10).select(
        "doc_id",
        "n_lines",
        *named_columns(
            n_dropped="bigint(size(dropped_lines))", kept_sha256="sha2(text, 256)"
        ),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group among vectors with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return select_pieces_with_checksum(
        pack_documents(docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against the high-quality examples and report whether it is kept."""
    return resample(
        read_table(spark, data_dir, "documents"), load_quality_target(spark, data_dir)
    )
