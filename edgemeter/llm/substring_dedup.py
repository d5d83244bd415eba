"""Exact substring deduplication: remove passages that occur earlier in the corpus.

A passage of ``min_words`` words can only repeat if every window inside it repeats. So short windows
are counted first, only the duplicates are extended to twice their length and counted again, and
so on until the window covers the whole passage: 5, 10 and 20 words by default.

Each passage starts from its minimizer, the short window with the smallest hash. Identical passages
select and extend the same window, so no duplicate is missed, while overlapping passages usually
share a minimizer, so the first level shuffles about one record per eight words. Windows match if
both a 64-bit hash and an independently hashed bucket (the ``lane`` column) are equal. Bucket size
is bounded, so the false match probability stays below one in 10^12 per window at any corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length
from xxhash import xxh3_64_intdigest

from edgemeter.llm.batches import (
    offsets,
    iter_and_release_memory,
    run_bounds,
    iter_slices,
    concat_ranges,
    text_udf,
    to_utf8_bytes,
)
from edgemeter.llm.frames import quoted_col, shuffle_partitions
from edgemeter.workspace import materialize_and_count

_MIN_WINDOW_WORDS = 4
_BYTES_PER_BUCKET = 16 << 20
_BYTES_PER_SLICE = 4 << 20

# Documents are keyed by id and text hash, so that different texts with the same id stay distinct.
_DOCUMENT_KEY = ["doc_id", "version"]

# A range of passage start positions in a document, and the hash of a window those passages share.
_RANGE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("count", "<i4")]
)
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("range", _RANGE_DTYPE)])
_PACKED_RECORDS_SCHEMA = "lane int, settled boolean, records binary"
_CANDIDATES_SCHEMA = "doc_id long, version int, starts array<int>, stops array<int>"
_RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed", "removed"]


@dataclass(frozen=True)
class _Level:
    """Settings for one counting pass: window ``lengths`` so far and ``passage`` length in words."""

    lengths: tuple[int, ...]
    passage: int
    lanes: int
    spare_first: bool = False


def window_lengths(min_words: int) -> tuple[int, ...]:
    """Return the window length for each level, doubling up to ``min_words``."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    half = (min_words + 1) // 2
    return (
        (*window_lengths(half), min_words)
        if half >= _MIN_WINDOW_WORDS
        else (min_words,)
    )


def dedup_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a passage of ``min_words`` words that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``
    and then by start position. Returns each row's ``doc_id``, the remaining ``text`` with its
    original spacing, ``n_words``, ``n_removed`` and the ``removed`` spans of word positions.

    A null text stays null and has no words. Duplicate rows count as one document and get the same
    result. Different texts with the same ``doc_id`` are separate documents, ordered by text hash.
    Rows with a null id are unchanged. Other columns are appended, except those with the same name
    as an output column.

    All levels run in one query plan, which shuffles the texts once and reuses that exchange. Each
    level processes only documents with candidates, so it has no work once none remain.
    """
    passthrough_aliases = {
        name: f"other_{i}" for i, name in enumerate(docs.drop(*_RESULT_COLUMNS).columns)
    }
    texts, num_buckets = _prepare_texts(
        docs,
        *(quoted_col(name).alias(alias) for name, alias in passthrough_aliases.items()),
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    lengths = window_lengths(min_words)
    candidates = texts_with_id.drop(*passthrough_aliases.values())
    for depth, length in enumerate(lengths, 1):
        level = _Level(
            lengths[:depth], min_words, num_buckets, spare_first=length == min_words
        )
        candidate_ranges = _prune_candidates(candidates, level)
        candidates = _join_texts(candidate_ranges, texts_with_id)
    marked_docs = texts_with_id.join(candidate_ranges, _DOCUMENT_KEY, "left")
    cleaned = _remove_marked_passages(
        marked_docs.unionByName(texts.filter("doc_id IS NULL"), True), min_words
    )
    return cleaned.select(*_RESULT_COLUMNS, *passthrough_aliases.values()).toDF(
        *_RESULT_COLUMNS, *passthrough_aliases
    )


def longest_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Estimate duplicate passage lengths by doubling from ``min_words`` until no candidates remain.

    Returns each ``doc_id`` that has a duplicate passage, with ``n_words`` set to the longest tested
    length at which it has one. Useful for tuning ``min_words`` for a corpus.
    """
    texts, num_buckets = _prepare_texts(docs.filter("doc_id IS NOT NULL"))
    lengths = window_lengths(min_words)
    candidates = texts
    level_results = []
    for depth in range(1, len(lengths)):
        candidate_ranges = _prune_candidates(
            candidates, _Level(lengths[:depth], min_words, num_buckets)
        )
        candidates = _join_texts(candidate_ranges, texts)
    length, remaining = min_words, True
    while remaining:
        candidate_ranges, remaining = materialize_and_count(
            _prune_candidates(candidates, _Level((length,), length, num_buckets))
        )
        level_results.append(
            candidate_ranges.select("doc_id", lit(length).alias("n_words"))
        )
        length = 2 * length
        candidates = _join_texts(candidate_ranges, texts)
    return (
        reduce(DataFrame.union, level_results)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
    )


def _prepare_texts(
    docs: DataFrame, *passthrough_columns: Column
) -> tuple[DataFrame, int]:
    """Return keyed documents and a bucket count. Skips no-op casts, which hinder exchange reuse."""
    texts = docs.select("doc_id", "text", *passthrough_columns)
    for (name, actual_type), expected_type in zip(texts.dtypes, ("bigint", "string")):
        if actual_type != expected_type:
            texts = texts.withColumn(name, col(name).cast(expected_type))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * (
        1 + total_bytes // (num_partitions * _BYTES_PER_BUCKET)
    )
    return texts.withColumn("version", F.hash("text")), num_buckets


def _group_by_bucket(packed: DataFrame) -> GroupedData:
    """Partition buckets round-robin, which balances with few buckets and so keeps payloads large."""
    return packed.repartitionById(
        shuffle_partitions(packed.sparkSession), "lane"
    ).groupBy("lane")


def _join_texts(candidate_ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ranges to texts, sorted so that a retried task yields the same slices and records."""
    return texts.join(candidate_ranges, _DOCUMENT_KEY).sortWithinPartitions(
        _DOCUMENT_KEY
    )


def _prune_candidates(candidates: DataFrame, level: _Level) -> DataFrame:
    """Return each document's ranges of passages whose window is duplicated at this level.

    Each slice of documents is deduplicated map-side and emits each distinct window once, so even
    a passage found in a third of the corpus causes no bucket skew.
    """

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            for row_slice in iter_slices(batch["text"], _BYTES_PER_SLICE):
                windows, bucket_hashes = _build_windows(batch[row_slice], level)
                first_indices, duplicates = _find_duplicate_windows(
                    windows, level.spare_first
                )
                yield _pack_records(
                    windows[first_indices], bucket_hashes[first_indices], level.lanes
                )
                yield _pack_by_document(duplicates, level.lanes)

    def find_bucket_duplicates(packed: pa.Table) -> pa.Table:
        windows = _unpack_records(
            packed.filter(pc.invert(packed["settled"])), _WINDOW_DTYPE
        )
        map_side_duplicates = _unpack_records(
            packed.filter(packed["settled"]), _RANGE_DTYPE
        )
        duplicates = np.concatenate(
            [
                map_side_duplicates,
                _find_duplicate_windows(windows, level.spare_first)[1],
            ]
        )
        return pa.table(_pack_by_document(duplicates, level.lanes))

    def collect_document_ranges(packed: pa.Table) -> pa.Table:
        ranges = _merge_ranges(_unpack_records(packed, _RANGE_DTYPE))
        run_starts, _ = run_bounds(ranges["doc_id"], ranges["version"])
        doc_offsets = pa.array(np.append(run_starts, len(ranges)), pa.int32())
        starts = pa.ListArray.from_arrays(doc_offsets, ranges["start"].copy())
        stops = pa.ListArray.from_arrays(doc_offsets, ranges["start"] + ranges["count"])
        doc_keys = {name: ranges[name][run_starts] for name in _DOCUMENT_KEY}
        return pa.table({**doc_keys, "starts": starts, "stops": stops})

    packed_duplicates = _group_by_bucket(
        candidates.mapInArrow(emit_windows, _PACKED_RECORDS_SCHEMA)
    ).applyInArrow(find_bucket_duplicates, _PACKED_RECORDS_SCHEMA)
    return _group_by_bucket(packed_duplicates).applyInArrow(
        collect_document_ranges, _CANDIDATES_SCHEMA
    )


def _build_windows(
    docs: pa.RecordBatch, level: _Level
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate passages' windows at this level, and a second hash to bucket each."""
    hashes, doc_offsets = _word_hashes(docs["text"])
    starts = doc_offsets[:-1]
    stops = doc_offsets[1:] - level.passage + 1
    if "starts" in docs.schema.names:
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["starts"].value_lengths().to_numpy()
        )
        stops = np.minimum(
            stops[doc_indices], starts[doc_indices] + docs["stops"].flatten().to_numpy()
        )
        starts = starts[doc_indices] + docs["starts"].flatten().to_numpy()
    passage_starts = concat_ranges(starts, stops)

    min_length = level.lengths[0]
    length = level.lengths[-1]
    window_starts = passage_starts
    if length < level.passage:
        windows_per_passage = level.passage - min_length + 1
        window_starts = _sliding_argmin(
            _window_hashes(hashes, min_length), windows_per_passage
        )[passage_starts]
        for prev_length, next_length in pairwise(level.lengths):
            can_extend_right = (
                window_starts + next_length <= passage_starts + level.passage
            )
            window_starts = np.where(
                can_extend_right,
                window_starts,
                np.maximum(passage_starts, window_starts + prev_length - next_length),
            )

    run_starts, run_stops = run_bounds(
        window_starts, passage_starts - np.arange(len(passage_starts))
    )
    window_starts = window_starts[run_starts]
    passage_starts = passage_starts[run_starts]
    doc_indices = np.searchsorted(doc_offsets, passage_starts, side="right") - 1
    windows = np.empty(len(window_starts), _WINDOW_DTYPE)
    windows["hash"] = _window_hashes(hashes, length)[window_starts]
    for name in _DOCUMENT_KEY:
        windows["range"][name] = docs[name].to_numpy()[doc_indices]
    windows["range"]["start"] = passage_starts - doc_offsets[doc_indices]
    windows["range"]["count"] = run_stops - run_starts
    prefix_sums = np.cumsum(np.insert(hashes, 0, 0))
    return windows, prefix_sums[window_starts + length] - prefix_sums[window_starts]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    dict_encoded = word_lists.flatten().dictionary_encode()
    indices = dict_encoded.indices.to_numpy()
    is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[indices]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(dict_encoded.dictionary)), np.uint64
    )
    return hashes[indices[is_word]], offsets(is_word)[word_lists.offsets.to_numpy()]


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the steps that double a window from one item to ``length``; the last may overlap."""
    width = 1
    while width < length:
        yield min(width, length - width)
        width *= 2


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    for step in _doubling_steps(length):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:] * np.uint64(
            0xD1342543DE82EF95
        )
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def _sliding_argmin(values: np.ndarray, length: int) -> np.ndarray:
    indices = np.arange(len(values))
    for step in _doubling_steps(length):
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
    return indices


def _range_sort_keys(ranges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the ``np.lexsort`` keys that order ranges by document and then start position."""
    return ranges["start"], ranges["version"], ranges["doc_id"]


def _find_duplicate_windows(
    windows: np.ndarray, exclude_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct window's first occurrence, and the duplicates' ranges."""
    order = np.lexsort((*_range_sort_keys(windows["range"]), windows["hash"]))
    run_starts, run_stops = run_bounds(windows["hash"][order])
    ranges = windows["range"][order]
    run_lengths = run_stops - run_starts
    if exclude_first:
        is_duplicate = ranges != np.repeat(ranges[run_starts], run_lengths)
    else:
        is_duplicate = np.repeat(run_lengths > 1, run_lengths)
    return order[run_starts], ranges[is_duplicate]


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort ranges and merge adjacent or overlapping ones within each document."""
    ranges = ranges[np.lexsort(_range_sort_keys(ranges))]
    run_starts, run_stops = run_bounds(ranges["doc_id"], ranges["version"])
    starts = np.repeat(run_starts << 32, run_stops - run_starts) + ranges["start"]
    max_stops = np.maximum.accumulate(starts + ranges["count"])
    run_starts, run_stops = run_bounds(np.cumsum(starts > np.roll(max_stops, 1)))
    merged = ranges[run_starts]
    merged["count"] = max_stops[run_stops - 1] - starts[run_starts]
    return merged


def _pack_records(
    records: np.ndarray, bucket_hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack records into one row per bucket, which is far cheaper to shuffle than one per record."""
    bucket_ids = (bucket_hashes % np.uint64(num_buckets)).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, records = bucket_ids[order], records[order]
    run_starts, run_stops = run_bounds(bucket_ids)
    packed = pa.array(
        [records[start:stop].tobytes() for start, stop in zip(run_starts, run_stops)],
        pa.binary(),
    )
    is_resolved = pa.repeat(records.dtype == _RANGE_DTYPE, len(run_starts))
    return pa.record_batch(
        {"lane": bucket_ids[run_starts], "settled": is_resolved, "records": packed}
    )


def _pack_by_document(ranges: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    ranges = _merge_ranges(ranges)
    doc_keys = (ranges["doc_id"] ^ ranges["version"]).astype(np.uint64)
    return _pack_records(ranges, _mix_hash(doc_keys), num_buckets)


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed["records"].to_pylist()), dtype)


def _remove_marked_passages(marked_docs: DataFrame, min_words: int) -> DataFrame:
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    result_type = pa.struct(
        {"text": pa.binary(), "n_words": pa.int64(), "removed": pa.list_(span_type)}
    )

    @text_udf(
        "text binary, n_words long, removed array<struct<start: long, stop: long>>"
    )
    def remove_passages(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = zip(to_utf8_bytes(texts), starts.to_pylist(), stops.to_pylist())
        cleaned = [
            _remove_ranges_from_text(
                text, zip(row_starts or (), row_stops or ()), min_words
            )
            for text, row_starts, row_stops in rows
        ]
        return pa.array(cleaned, result_type)

    n_removed_sql = (
        "aggregate(kept.removed, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return marked_docs.withColumn(
        "kept", remove_passages("text", "starts", "stops")
    ).withColumns(
        {
            "text": expr("if(text IS NULL, NULL, string(kept.text))"),
            "n_words": col("kept.n_words"),
            "n_removed": expr(n_removed_sql),
            "removed": col("kept.removed"),
        }
    )


def _remove_ranges_from_text(
    text: bytes, passage_ranges: Iterator, min_words: int
) -> tuple[bytes, int, list]:
    """Remove passage ranges from a text, including each removed word's trailing whitespace."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values >= 9) & (byte_values <= 13)
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    spans = []
    for start, stop in passage_ranges:
        stop = min(stop - 1 + min_words, len(word_starts))
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        if start < stop:
            spans.append((start, stop))
    byte_offsets = np.append(word_starts, len(text))
    bounds = [
        0,
        *(byte_offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return (
        b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        len(word_starts),
        spans,
    )
