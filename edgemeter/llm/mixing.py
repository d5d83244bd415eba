"""Weighted source mixing, using fixed-size blocks apportioned by the Sainte-Laguë method.

Each source's documents are concatenated in a seeded random order, once per epoch, and split into
equal-sized blocks. Each shard holds a set number of blocks, allocated to the sources with the
highest quotients, and each source supplies its blocks in order. As a result, every shard has the
target mixture, and no token is repeated until its entire source has been consumed.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    xxhash64,
)

from edgemeter.llm.batches import text_udf, to_utf8_bytes
from edgemeter.llm.frames import (
    bucket_count,
    bucket_totals,
    nest_columns,
    unnest_columns,
    with_prefix_sum,
)
from edgemeter.workspace import materialize

MAX_SOURCES = 100_000
_MIN_BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class Mix:
    """The outputs of a mixing plan.

    ``documents`` contains every input row with ``size``, ``source_size``, its source's ``target``
    and ``taken``, the number of tokens sampled from it including repeats. ``spans`` maps token
    ranges (``start``, ``length``) of each ``doc_id`` to a ``shard`` and ``epoch``. ``corpus``
    contains each input row, unchanged, once per time it is sampled; the document in which a
    source's last block ends is rounded to whole copies, and only documents in its bucket are
    shuffled. ``quotas`` maps each source to its block count per shard.
    """

    documents: DataFrame
    spans: DataFrame
    corpus: DataFrame
    quotas: dict[str | None, list[int]]
    block_size: int


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""

    @text_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(text.split()) for text in to_utf8_bytes(texts)], pa.int64()
        )

    return count_words(text.cast("string"))


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct ``source`` values sorted by code point, nulls last.

    Raises ``ValueError`` if there are more than ``MAX_SOURCES``.
    """
    sources_df = docs.select(col("source").cast("string")).distinct()
    source_rows = sources_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return [row.source for row in source_rows]


def capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_total = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), remaining_total * weights[index] / remaining_weight
        )
        remaining_total -= targets[index]
        remaining_weight -= weights[index]
    return targets


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Apportion ``seats`` by the highest quotients of ``votes`` divided by 1, 3, 5, etc.

    Ties go to the lowest index. A common divisor allocates all but the last few seats in one step,
    so the running time does not depend on the number of seats.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    initial_seats = max(seats - len(votes), 0)
    allocations = [
        math.floor(Fraction(vote) * initial_seats / total + Fraction(1, 2))
        for vote in votes
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(votes[index]) / (2 * allocations[index] + 1), index

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocations)):
        index = heap[0][1]
        allocations[index] += 1
        heapq.heapreplace(heap, make_heap_entry(index))
    return allocations


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    size: Column | None = None,
    budget: int | None = None,
    max_repeats: int = 3,
    shards: int = 16,
    block_size: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` tokens, defaulting to the total size of the sources in ``weights``.

    ``size`` is a row's token count, by default the word count of ``text``. No source or document is
    sampled more than ``max_repeats`` times. ``block_size`` is reduced if the smallest target
    requires it. Only one row per entry of ``weights`` is collected and broadcast.

    A null source is keyed as ``None``. Sources missing from ``weights`` are grouped together and
    never sampled. Empty and null texts have size 0 and are never sampled. Duplicate rows and rows
    with a null ``doc_id`` count like any other. Existing columns with an output column's name are
    overwritten in ``documents`` and preserved in ``corpus``.
    """
    if min(weights.values(), default=0) < 0 or min(max_repeats, shards, block_size) < 1:
        raise ValueError(
            "Weights must be at least 0; repeats, shards and block size at least 1"
        )
    spark, sources = docs.sparkSession, list(weights)
    size = word_count(col("text")) if size is None else size
    keyed_df = _with_shuffle_order(docs, sources, size, seed)
    totals_df = materialize(bucket_totals(keyed_df, "source_no", col("size")))
    size_by_source = dict(totals_df.groupBy("source_no").sum("total").collect())
    source_sizes = [
        size_by_source.get(source_no, 0) for source_no in range(len(sources) + 1)
    ]

    caps = [max_repeats * source_size for source_size in source_sizes]
    budget = sum(source_sizes[:-1]) if budget is None else budget
    targets = capped_targets([*weights.values(), 0], caps, budget)
    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(block_size, min_target // _MIN_BLOCKS_PER_SOURCE))
    num_blocks = round(sum(targets) / block_size)
    # Allocations never shrink as the total grows, so shard quotas are differences of these offsets.
    block_offsets = list(
        zip(
            *(
                sainte_lague(targets, num_blocks * n // shards)
                for n in range(shards + 1)
            )
        )
    )

    plan_columns = {
        "source_no": list(range(len(source_sizes))),
        "name": pa.array([*sources, None], pa.string()),
        "source_size": source_sizes,
        "target": [float(target) for target in targets],
        "edges": [
            [min(n * block_size, cap) for n in offsets]
            for offsets, cap in zip(block_offsets, caps)
        ],
    }
    plan_df = broadcast(_with_epochs(spark.createDataFrame(pa.table(plan_columns))))
    allocated_df = _allocate_by_prefix_sum(keyed_df, totals_df, plan_df)
    boundaries_df = broadcast(_find_boundary_buckets(totals_df, plan_df))
    boundary_docs = _with_shuffle_order(
        _filter_to_boundary_buckets(docs, boundaries_df, seed), sources, size, seed
    )
    replicated_df = _replicate_rows(
        _allocate_whole_buckets(keyed_df, plan_df, boundaries_df)
    )
    return Mix(
        documents=unnest_columns(
            allocated_df, "size", "source_size", "target", "taken"
        ),
        spans=_build_spans(allocated_df, max_repeats, shards),
        corpus=replicated_df.union(
            _replicate_rows(_allocate_by_prefix_sum(boundary_docs, totals_df, plan_df))
        ),
        quotas={
            name: [b - a for a, b in zip(offsets, offsets[1:])]
            for name, offsets in zip(sources, block_offsets)
        },
        block_size=block_size,
    )


def _shuffle_key_and_bucket(docs: DataFrame, seed: int) -> tuple[Column, Column]:
    """Return each row's seeded shuffle key and bucket. Buckets are ordered ranges of keys."""
    shuffle_key = xxhash64(lit(seed), docs["doc_id"])
    return shuffle_key, shiftright(
        shuffle_key, 64 - bucket_count(docs.sparkSession).bit_length()
    )


def _with_shuffle_order(
    docs: DataFrame, sources: list[str | None], size: Column, seed: int
) -> DataFrame:
    """Assign each row a source number, shuffle key (``draw``) and bucket (``lane``)."""
    source_lookup = pa.table(
        {
            "source": pa.array(sources, pa.string()),
            "number": pa.array(range(len(sources)), pa.int64()),
        }
    )
    shuffle_key, bucket = _shuffle_key_and_bucket(docs, seed)
    keyed_df = docs.select(
        nest_columns(),
        col("source").cast("string").alias("name"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        shuffle_key.alias("draw"),
        bucket.alias("lane"),
    )
    same_source = col("name").eqNullSafe(col("source"))
    return keyed_df.join(
        broadcast(docs.sparkSession.createDataFrame(source_lookup)), same_source, "left"
    ).select(
        "row",
        "size",
        "draw",
        "lane",
        coalesce("number", lit(len(sources))).alias("source_no"),
    )


def _with_epochs(plan_df: DataFrame) -> DataFrame:
    """Add each source's full epoch count (``passes``) and partial epoch token count (``rest``)."""
    end = "element_at(edges, -1)"
    size = "greatest(source_size, 1)"
    return plan_df.selectExpr(
        "*", f"{end} div {size} AS passes", f"{end} % {size} AS rest"
    )


def _allocate_by_prefix_sum(
    keyed_df: DataFrame, totals_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """Add each row's token offset (``before``) and sampled token count (``taken``).

    ``keyed_df`` must consist of complete buckets.
    """
    order_by = ["draw", "row.doc_id", "size"]
    offsets_df = with_prefix_sum(
        keyed_df, totals_df, "source_no", order_by, col("size")
    )
    sampled_tokens = expr("passes * size + least(size, greatest(rest - before, 0))")
    return offsets_df.join(plan_df, "source_no").withColumn("taken", sampled_tokens)


def _find_boundary_buckets(totals_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """For each source with a partial epoch, return the bucket in which that epoch ends."""
    running_total = F.sum("total").over(Window.partitionBy("source_no").orderBy("lane"))
    return (
        totals_df.withColumn("so_far", running_total)
        .join(plan_df, "source_no")
        .filter("rest BETWEEN 1 AND so_far")
        .groupBy("source_no", "name")
        .agg(F.min("lane").alias("last_lane"))
    )


def _filter_to_boundary_buckets(
    docs: DataFrame, boundaries_df: DataFrame, seed: int
) -> DataFrame:
    """Keep documents in their source's boundary bucket, the only one where row order matters."""
    same_source = docs["source"].cast("string").eqNullSafe(boundaries_df["name"])
    _, bucket = _shuffle_key_and_bucket(docs, seed)
    return docs.join(
        boundaries_df, same_source & (bucket == boundaries_df["last_lane"]), "semi"
    )


def _allocate_whole_buckets(
    keyed_df: DataFrame, plan_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Return rows outside the boundary buckets with ``taken`` added, without a shuffle."""
    return (
        keyed_df.join(plan_df, "source_no")
        .join(boundaries_df.drop("name"), "source_no", "left")
        .filter("NOT lane <=> last_lane")
        .withColumn("taken", expr("(passes + if(lane < last_lane, 1, 0)) * size"))
    )


def _replicate_rows(allocated_df: DataFrame) -> DataFrame:
    copies = expr("explode(array_repeat(0, int(round(try_divide(taken, size)))))")
    return unnest_columns(allocated_df.select("row", copies))


def _build_spans(allocated_df: DataFrame, max_repeats: int, shards: int) -> DataFrame:
    return (
        allocated_df.filter("taken > 0")
        .selectExpr("*", f"explode(sequence(0, {max_repeats - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + before AS place")
        .selectExpr("*", f"explode(sequence(0, {shards - 1})) AS shard")
        .selectExpr("*", "greatest(edges[shard] - place, 0) AS start")
        .selectExpr("*", "least(edges[shard + 1] - place, size) - start AS length")
        .filter("length > 0")
        .select("row.doc_id", "row.source", "shard", "epoch", "start", "length")
    )
