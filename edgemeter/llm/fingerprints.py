"""Document fingerprints as bottom-k sketches, using only built-in Spark functions.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles, which is
a uniform sample that is consistent across documents. Sketches merge losslessly and estimate the
overlap between two texts (Broder, "On the resemblance and containment of documents", 1997).
Estimates are exact below k shingles, and otherwise have an error of about 1 / sqrt(k). All
functions applied to the same sketches must use the same ``k``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    conv,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from edgemeter.llm.frames import split_words

K = 128
SHINGLE_WORDS = 5
_SHINGLES_PER_CHUNK = 4096
_MERGE_BUCKETS = (1 << 20, 1 << 10, 1)


def bottom_k_sketch(
    text: Column, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, merging one chunk of shingles at a time.

    Words are split on ASCII whitespace and compared exactly. A text with fewer than
    ``shingle_words`` words yields one shingle. A null text or one with no words has an empty sketch.
    """

    def sketch_words(word_hashes: Column) -> Column:
        last_start = greatest(size(word_hashes) - shingle_words, lit(0))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                *(get(word_hashes, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + (_SHINGLES_PER_CHUNK - 1), last_start)
            )
            return merge(acc, transform(starts, hash_shingle), k)

        empty = array().cast("array<long>")
        chunk_starts = sequence(lit(0), last_start, lit(_SHINGLES_PER_CHUNK))
        return when(
            size(word_hashes) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _let(transform(split_words(text), lambda word: xxhash64(word)), sketch_words)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return _bottom_k(array_union(a, b), k)


def jaccard_similarity(a: Column, b: Column, k: int = K) -> Column:
    """Estimate Jaccard similarity from two sketches. Returns 1 if both are empty."""
    intersection = array_intersect(a, b)
    return _let(
        merge(a, b, k), lambda sample: _overlap_ratio(sample, intersection, lit(1.0))
    )


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimate the fraction of shingles in ``a`` that are also in ``b``, or 1 if ``a`` is empty.

    Only hashes within the range sampled by ``b`` can be checked. Returns null if ``b`` is so much
    larger that no hash of ``a`` falls in that range.
    """
    in_range = F.filter(a, lambda value: coalesce(value <= get(b, k - 1), lit(True)))
    return _let(
        in_range, lambda sample: _overlap_ratio(sample, b, when(size(a) == 0, 1.0))
    )


def estimate_distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash range the sketch spans."""
    range_fraction = get(sketch, k - 1) / 2.0**64 + 0.5
    return coalesce(try_divide(lit(k - 1), range_fraction), size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(text: Column) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, -10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of each row's ``text`` and its estimated ``n_shingles``, with no shuffle.

    Identical texts have identical sketches. Existing columns with an output column's name are
    replaced, and all others pass through unchanged.
    """
    sketched = docs.withColumn(
        "sketch", bottom_k_sketch(col("text").cast("string"), k, shingle_words)
    )
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches(df: DataFrame, key: str, k: int = K) -> DataFrame:
    """Merge into one ``sketch`` per ``key`` value (including null), e.g. chapters into a book.

    Uses tree aggregation, so a key with a billion rows merges about a thousand sketches at a time.
    """
    sketches = df.select(
        col(key).alias("key"), "sketch", xxhash64("sketch").alias("lane")
    )
    merged = _bottom_k(array_distinct(flatten(collect_set("sketch"))), k)
    for num_buckets in _MERGE_BUCKETS:
        bucket = pmod("lane", lit(num_buckets)).alias("lane")
        sketches = sketches.groupBy("key", bucket).agg(merged.alias("sketch"))
    return sketches.select(col("key").alias(key), "sketch")


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(hashes), 1, k)


def _overlap_ratio(sample: Column, reference: Column, if_empty: Column) -> Column:
    overlap = size(array_intersect(sample, reference))
    return coalesce(try_divide(overlap, size(sample)), if_empty)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return transform(array(value), body)[0]
