"""Helpers for the Arrow batches and NumPy arrays that tasks work on."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, null as empty. Bytes split, strip and lower-case by ASCII rules alone."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 8192
) -> Iterator[slice]:
    """Cover a batch with slices of bounded size. A longer text gets a slice to itself."""
    ends = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_and_release_memory(batches: Iterable) -> Iterator:
    """A task's batches. Arrow's freed memory is then given back, which idle workers would keep."""
    yield from batches
    pa.default_memory_pool().release_unused()


def text_udf(return_type: str, **limits: int) -> Callable:
    """Make an Arrow UDF of a function whose first argument is texts, and feed it ``slices``."""

    def decorate(function: Callable[..., pa.Array]) -> Callable:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in iter_and_release_memory(batches):
                columns = batch if isinstance(batch, tuple) else (batch,)
                for part in iter_slices(columns[0], **limits):
                    yield function(*(column[part] for column in columns))

        run.__name__ = function.__name__
        return arrow_udf(run, return_type)

    return decorate


def offsets(lengths) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs in which none of the columns changes."""
    edges = np.ones(len(columns[0]) + 1, dtype=bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    bounds = np.flatnonzero(edges)
    return bounds[:-1], bounds[1:]


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers of the ranges from ``starts`` up to ``stops``, range after range."""
    lengths = np.maximum(stops - starts, 0)
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())
