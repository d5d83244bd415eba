"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length chunks plus a remainder. Spark builds a histogram of chunk
lengths, column generation turns it into packing patterns, and chunks are assigned to pattern slots
by their rank among chunks of the same length. Only the histogram is collected and only the patterns
are broadcast; the sequence length bounds the size of both.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from edgemeter.llm.cutting_stock import Pattern, plan_patterns
from edgemeter.llm.frames import bucket_count, bucket_totals, with_prefix_sum
from edgemeter.llm.tokenizing import ID_TYPE
from edgemeter.workspace import materialize, new_folder

SEQUENCE_LENGTH = 2048
_ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame,
    ids: Column,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = 0.03,
) -> DataFrame:
    """Assign every token in each row's ``ids`` (see ``token_ids``) to exactly one sequence.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``ids``, the
    document's ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Chunks in a
    sequence are contiguous.

    Some lengths pack poorly, for example when most documents fill just over half a sequence.
    Chunks from patterns whose padding fraction exceeds ``max_padding`` are concatenated instead,
    at the cost of one split per sequence. Set ``max_padding`` to 1 to disable this.

    Duplicate rows are packed each time, and rows with a null ``doc_id`` are packed like any other.
    Chunks are ranked by a hash of ``doc_id`` and ``start``, so adjacent chunks in a sequence are
    unrelated. Other columns are ignored.
    """
    spark = docs.sparkSession
    chunks_df = _pieces(docs, ids, capacity).withColumn(
        "draw", xxhash64("doc_id", "start")
    )
    chunks_df = chunks_df.withColumn(
        "lane", shiftright("draw", 64 - bucket_count(spark).bit_length())
    )
    totals_df = materialize(bucket_totals(chunks_df, "length", lit(1)))
    histogram = dict(totals_df.groupBy("length").sum("total").collect())
    placement_table = _build_placement_table(
        plan_patterns(histogram, capacity), capacity, max_padding
    )

    order_by = ["draw", "doc_id", "start", "doc_tokens", "ids"]
    ranked_df = with_prefix_sum(chunks_df, totals_df, "length", order_by, lit(1))
    positioned_df = (
        ranked_df.join(broadcast(spark.createDataFrame(placement_table)), "length")
        .filter("before >= first_rank AND before < first_rank + uses")
        .withColumn("position", expr("first_position + (before - first_rank) * stride"))
    )
    return _split_at_sequence_boundaries(positioned_df, capacity)


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return a row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and ``documents`` offsets.

    Sequences whose length is a power of two already have a usable shape and are not padded.
    """
    num_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            concat(expr("aggregate(parts.ids, X'', (a, b) -> a || b)"), padding).alias(
                "ids"
            ),
            "n_tokens",
            expr(
                "transform(parts, part -> struct(part.doc_id, part.offset)) AS documents"
            ),
        )
    )


def _pieces(docs: DataFrame, ids: Column, capacity: int) -> DataFrame:
    """Split documents into chunks and write them to shared storage so tokenization runs once.

    Zstandard compresses the token IDs to a third of their size.
    """
    chunk_bytes = capacity * _ID_BYTES
    chunks_df = (
        docs.select(col("doc_id").cast("long"), ids.alias("whole"))
        .selectExpr("*", f"length(whole) div {_ID_BYTES} AS doc_tokens")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            f"""inline(transform(
                array_repeat(0, int(ceil(doc_tokens / {capacity}))),
                (unused, n) -> struct(
                    n * {capacity}L AS start,
                    substring(whole, n * {chunk_bytes} + 1, {chunk_bytes}) AS ids)))""",
        )
        .selectExpr("*", f"length(ids) div {_ID_BYTES} AS length")
    )
    folder = new_folder(docs.sparkSession, "pieces")
    chunks_df.write.parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(chunks_df.schema).parquet(folder)


def _build_placement_table(
    patterns: list[tuple[Pattern, int]], capacity: int, max_padding: float
) -> pa.Table:
    """Map the rank ranges of each chunk length to global token positions across all sequences."""
    next_rank = Counter()
    unpacked_counts = Counter()
    rows = []
    position = 0
    for lengths, count in patterns:
        if capacity - sum(lengths) > max_padding * capacity:
            unpacked_counts.update(
                {length: n * count for length, n in Counter(lengths).items()}
            )
            continue
        offset = 0
        for length in lengths:
            rows.append((length, next_rank[length], count, position + offset, capacity))
            next_rank[length] += count
            offset += length
        position += count * capacity
    for length, count in sorted(unpacked_counts.items()):
        rows.append((length, next_rank[length], count, position, length))
        position += count * length
    columns = np.array(rows, np.int64).reshape(-1, 5).T.copy()
    return pa.table(
        list(columns), ["length", "first_rank", "uses", "first_position", "stride"]
    )


def _split_at_sequence_boundaries(positioned_df: DataFrame, capacity: int) -> DataFrame:
    return (
        positioned_df.selectExpr(
            "*", f"least(length, {capacity} - position % {capacity}) AS head"
        )
        .selectExpr("*", "stack(2, 0L, head, head, length - head) AS (skipped, kept)")
        .filter("kept > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "kept AS length",
            f"substring(ids, int(skipped) * {_ID_BYTES} + 1, int(kept) * {_ID_BYTES}) AS ids",
            "doc_tokens",
            f"(position + skipped) div {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
        )
    )
