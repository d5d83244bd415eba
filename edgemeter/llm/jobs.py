"""Jobs that run the corpus operators with production settings, called as ``(spark, data_dir)``.

Each job reads a full table and returns results for every row. Texts and token ids are replaced
with digests so that two runs can be compared cheaply.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, log, lower, lpad, sha2

from edgemeter.llm.embedding_dedup import find_near_duplicates
from edgemeter.llm.frames import split_words
from edgemeter.llm.language_id import identify_languages, learn_profiles
from edgemeter.llm.line_dedup import dedup_lines
from edgemeter.llm.mixing import Mix, mix_sources, source_names
from edgemeter.llm.packing import pack_documents
from edgemeter.llm.sharding import assign_shards, categorical_dimension
from edgemeter.llm.simhash import near_duplicate_groups
from edgemeter.llm.substring_dedup import dedup_substrings
from edgemeter.llm.tokenizing import token_ids
from edgemeter.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def standard_mix(docs: DataFrame) -> Mix:
    """Mix the sources, assigning ``SOURCE_WEIGHTS`` round-robin in source name order."""
    return mix_sources(docs, dict(zip(source_names(docs), cycle(SOURCE_WEIGHTS))))


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ``ids`` and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    ids = token_ids(col("text"), tokenizer_path, END_OF_DOCUMENT_ID, by_word=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, ids).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, near-duplicate group and ``kept`` flag."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "embeddings")).rows


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    return dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% held-out split."""
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return standard_packing(read_corpus_table(spark, data_dir)).drop("ids")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's removed word count and kept text digest."""
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return dedup_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    mix = standard_mix(read_corpus_table(spark, data_dir))
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by language, size and line count."""
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", "lang", "nvl(text, '') AS text"
    )
    doc_stats = docs.selectExpr(
        "doc_id",
        "lang",
        f"octet_length(text) + {RECORD_OVERHEAD_BYTES}L AS size",
        "crc32(text) AS text_crc32",
        r"octet_length(text) - octet_length(replace(text, '\n')) + 1 AS n_lines",
    )
    dimensions = [categorical_dimension(col("lang")), log("size"), log("n_lines")]
    sharded = assign_shards(
        doc_stats, col("size"), dimensions, col("text_crc32"), shards=SHARDS
    )
    return sharded.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "int(NULL) AS grown_shard",
    )
