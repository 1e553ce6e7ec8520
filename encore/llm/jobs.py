"""Jobs over a corpus folder with the tables ``documents``, ``labels`` and ``embeddings``.

Each takes ``(spark, folder)`` and runs one operator over the whole table with its
usual settings.  Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.bpe import encoding_digests
from encore.llm.embedding_dedup import near_vectors
from encore.llm.exact_dedup import exact_duplicates
from encore.llm.filter_audit import audit_filters
from encore.llm.language_id import identify_language
from encore.llm.lm_scoring import score_texts
from encore.llm.minhash_dedup import near_duplicates
from encore.llm.packing import pack_documents
from encore.llm.prefix_forest import nearest_vectors
from encore.llm.sharding import shuffled_shards
from encore.llm.source_audit import source_divergence
from encore.llm.token_files import token_file_digests
from encore.llm.tokens import tokenizer_file
from encore.sources.parquet import read_table, table_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SHARDS = 40
NEIGHBOURS = 20


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "documents"), ("doc_id", "text", *columns))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of one label at a cosine of 0.98 or more and mark those to keep."""
    vectors = read_table(spark, table_path(data_dir, "embeddings"), ("vec_id", "embedding", "label"))
    return near_vectors(vectors)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest every document's token ids and the text they decode to."""
    return encoding_digests(_documents(spark, data_dir), tokenizer_file(WORD_VOCABULARY))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ in white space at most."""
    return exact_duplicates(_documents(spark, data_dir))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model learned from four fifths of them."""
    return score_texts(_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into few training sequences of at most 4096 tokens."""
    return pack_documents(_documents(spark, data_dir), tokenizer_file(WORD_VOCABULARY))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    return identify_language(_documents(spark, data_dir, "lang"), tokenizer_file(WORD_VOCABULARY))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and digest what is read back."""
    return token_file_digests(_documents(spark, data_dir), tokenizer_file(BYTE_VOCABULARY))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents over 40 shards of equal row counts in a computable shuffle."""
    return shuffled_shards(_documents(spark, data_dir), SHARDS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five quality filters in all 120 orders, by language."""
    labels = read_table(spark, table_path(data_dir, "labels"), ("doc_id", "quality", "toxic"))
    return audit_filters(_documents(spark, data_dir, "lang"), labels)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the words of each source with the other sources of its language."""
    return source_divergence(_documents(spark, data_dir, "lang", "source"))


def neighbouring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings for each twentieth one."""
    vectors = read_table(spark, table_path(data_dir, "embeddings"), ("vec_id", "embedding"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS)
