"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64
from xxhash import xxh64_intdigest

from edgemeter.llm.batches import text_udf, to_utf8_bytes
from edgemeter.llm.components import find_connected_components
from edgemeter.llm.frames import nest_columns, unnest_columns
from edgemeter.llm.hamming_trie import BITS, find_spanning_edges
from edgemeter.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLES_PER_CHUNK = 50_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long; a bit is set if over half the shingle hashes set it.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are joined by spaces, hashed
    with XXH64 and weighted by frequency. A text shorter than ``shingle_words`` forms one shingle,
    and a null or blank text hashes to zero.
    """

    @text_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("string"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints are deduplicated before the search, and all texts without words form one group.
    Each row is grouped by its own text, even if rows share a ``doc_id``. Rows with a null
    ``doc_id`` create no edges and have no component. Other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all its columns.

    Unrelated texts that share an id are deduplicated within their own groups. Ties within a group
    are broken by a hash of the text and then by the other columns. Rows with a null id are kept.
    """
    canonical_keys = materialize(
        _assign_groups(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .groupBy("group", "doc_id")
        .agg(F.min("version").alias("version"))
    )
    # Rank before the join so that each task drops its duplicate rows ahead of the single shuffle.
    dedup_window = Window.partitionBy("doc_id", "version").orderBy("others")
    deduplicated = (
        docs.select(nest_columns(), *_row_key())
        .withColumn("others", col("row").withField("text", lit("")).cast("string"))
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .join(canonical_keys, ["doc_id", "version"])
    )
    return unnest_columns(deduplicated).union(docs.filter("doc_id IS NULL"))


def _row_key() -> list[Column]:
    """Return ``doc_id`` and a ``version`` hash that distinguishes texts with the same id."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("version")]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``fingerprint``, ``group`` (canonical fingerprint) and ``component_id``."""
    fingerprints = materialize(
        docs.select(
            *_row_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    vertices = distinct_fingerprints.selectExpr("fingerprint AS id", "fingerprint")
    groups = find_connected_components(
        find_spanning_edges(vertices, max_distance)
    ).toDF("fingerprint", "group")
    group_members = groups.join(distinct_fingerprints, "fingerprint")
    group_ids = materialize(
        group_members.groupBy("group").agg(F.min("first_id").alias("group_id"))
    )
    component_lookup = materialize(
        distinct_fingerprints.join(
            groups.join(group_ids, "group"), "fingerprint", "left"
        ).selectExpr(
            "fingerprint",
            "coalesce(group, fingerprint) AS group",
            "coalesce(group_id, first_id) AS component_id",
        )
    )
    return fingerprints.join(component_lookup, "fingerprint", "left")
