"""Incremental line deduplication across documents, backed by sorted runs of line hashes.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's dedup key is
the line with ASCII whitespace trimmed and A-Z lowercased, identified by its 128-bit hash. Each key
is owned by the smallest ``doc_id`` containing it in the first batch where it appears. The owner
keeps all its lines with that key, and they are dropped from every other document. Lines with short
keys are always kept.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, isnull
from xxhash import xxh3_128_digest

from edgemeter.llm.batches import text_udf, to_utf8_bytes
from edgemeter.llm.frames import shuffle_partitions, nest_columns, unnest_columns
from edgemeter.sinks.files import Files
from edgemeter.workspace import new_folder, materialize_and_count

MIN_CHARS = 10
COUNT_COLUMNS = ("n_lines", "n_dropped")
_HASHES_PER_BUCKET = 4_000_000


class LineIndex:
    """An LSM-style index of previously seen line hashes, stored as sorted runs in ``folder``.

    A run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined to it
    without shuffling the run. Each batch adds a run at level 0, and ``fan_in`` runs at one level
    are compacted into one at the next, which keeps the run count logarithmic. A small manifest per
    batch lists the active runs. It is written last, so a failed batch leaves the index unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = Files(spark, folder)
        self._buckets = buckets
        self._fan_in = fan_in

    def add(self, batch_id: int, hashes_df: DataFrame) -> DataFrame:
        """Index a batch of (``line_hash``, ``doc_id``) rows; return new hashes and their owners.

        Batch IDs must be consecutive from 0. Replaying an ID returns its original result.
        """
        if not self._files.exists(self._manifest_path(batch_id)):
            runs = self.runs(batch_id - 1) if batch_id else []
            new_run = self._write(self.unseen(hashes_df, runs), level=0)
            manifest = {"added": new_run, "runs": self._compact([*runs, new_run])}
            self._files.create_text(self._manifest_path(batch_id), json.dumps(manifest))
        return self._read(self._manifest(batch_id)["added"])

    def runs(self, batch_id: int) -> list[dict]:
        """Return the runs that are active after the given batch, oldest first."""
        return self._manifest(batch_id)["runs"]

    def unseen(self, hashes_df: DataFrame, runs: list[dict]) -> DataFrame:
        """Return each hash not found in any of ``runs``, with its smallest ``doc_id``."""
        unseen_df = self._bucketed(
            hashes_df.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        )
        for run in runs:
            unseen_df = unseen_df.join(
                self._read(run).hint("merge"), "line_hash", "anti"
            )
        return unseen_df

    def _compact(self, runs: list[dict]) -> list[dict]:
        while (
            len(runs) >= self._fan_in
            and runs[-self._fan_in]["level"] == runs[-1]["level"]
        ):
            older_runs = runs[: -self._fan_in]
            runs_to_merge = runs[-self._fan_in :]
            merged_df = self._bucketed(
                reduce(DataFrame.union, map(self._read, runs_to_merge))
            )
            runs = [*older_runs, self._write(merged_df, runs_to_merge[0]["level"] + 1)]
        return runs

    def _bucketed(self, hashes_df: DataFrame) -> DataFrame:
        return hashes_df.repartition(self._buckets, "line_hash")

    def _write(self, hashes_df: DataFrame, level: int) -> dict:
        run = {
            "name": f"run-{uuid.uuid4().hex}",
            "level": level,
            "buckets": self._buckets,
        }
        self._files.make_folder(f"{self._folder}/{run['name']}")
        with self._table(run) as table:
            hashes_df.write.insertInto(table)
        return run

    def _read(self, run: dict) -> DataFrame:
        with self._table(run) as table:
            return self._spark.table(table)

    @contextmanager
    def _table(self, run: dict) -> Iterator[str]:
        """Temporarily register a run as an external table, as bucketing needs catalog metadata."""
        table = f"line_run_{uuid.uuid4().hex}"
        location = f"{self._folder}/{run['name']}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE TABLE {table} (line_hash binary, doc_id long) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:09d}.json"

    def _manifest(self, batch_id: int) -> dict:
        if not self._files.exists(self._manifest_path(batch_id)):
            raise ValueError(f"Batch {batch_id} has not been added to {self._folder}")
        return json.loads(self._files.read_text(self._manifest_path(batch_id)))


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate one incremental batch, e.g. from ``foreachBatch``; see ``dedup_lines``."""
    owners_df = index.add(batch_id, line_hashes(docs, min_chars))
    return unnest_columns(
        _keep_first_occurrences(docs, owners_df, min_chars), "text", *COUNT_COLUMNS
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    batches: int = 4,
    counts: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Deduplicate a corpus's lines with a new index, in ``batches`` ascending ``doc_id`` ranges.

    Returns every row with its remaining lines as ``text``, plus the columns requested in
    ``counts``: ``n_lines`` (before deduplication) and ``n_dropped``. The number of batches does not
    affect the result. Null texts stay null. Rows that share a ``doc_id`` count as one document, and
    rows with a null ``doc_id`` are not deduplicated. Other columns pass through, and existing
    columns with an output column's name are overwritten.
    """
    spark = docs.sparkSession
    hashes_df, num_hashes = materialize_and_count(line_hashes(docs, min_chars))
    buckets = max(shuffle_partitions(spark), math.ceil(num_hashes / _HASHES_PER_BUCKET))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    index = LineIndex(spark, new_folder(spark, "line-index"), min(buckets, max_buckets))

    probabilities = [i / batches for i in range(batches)]
    boundaries = sorted(
        set(map(int, hashes_df.approxQuantile("doc_id", probabilities, 0.01))) - {2**63}
    )[1:]
    owner_dfs = [
        index.add(batch_id, hashes_df.filter(col("doc_id").between(start, stop - 1)))
        for batch_id, (start, stop) in enumerate(
            pairwise([-(2**63), *boundaries, 2**63])
        )
    ]
    return unnest_columns(
        _keep_first_occurrences(docs, reduce(DataFrame.union, owner_dfs), min_chars),
        "text",
        *counts,
    )


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return one ``line_hash`` per ``doc_id`` and key of at least ``min_chars`` code points."""

    @text_udf("array<binary>")
    def distinct_hashes(texts: pa.Array) -> pa.Array:
        hash_sets = (
            {_hash_line(line, min_chars) for line in text.split(b"\n")}
            for text in to_utf8_bytes(texts)
        )
        return pa.array(
            [sorted(hashes - {None}) for hashes in hash_sets], pa.list_(pa.binary())
        )

    return docs.filter("doc_id IS NOT NULL").select(
        explode(distinct_hashes(col("text").cast("string"))).alias("line_hash"),
        col("doc_id").cast("long"),
    )


def _hash_line(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip().lower()
    return (
        xxh3_128_digest(key) if len(key.decode(errors="replace")) >= min_chars else None
    )


def _keep_first_occurrences(
    docs: DataFrame, owners_df: DataFrame, min_chars: int
) -> DataFrame:
    """Drop lines owned by another document.

    Documents are joined to the hashes they own rather than those they drop, so a common line does
    not become a hot join key.
    """
    result_type = pa.struct(
        {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    )

    @text_udf("text binary, n_lines long, n_dropped long")
    def filter_lines(
        texts: pa.Array, owned_hashes: pa.Array, exempt_mask: pa.Array
    ) -> pa.Array:
        rows = []
        for text, hashes, is_exempt in zip(
            to_utf8_bytes(texts), owned_hashes.to_pylist(), exempt_mask.to_pylist()
        ):
            lines, allowed_hashes = text.split(b"\n"), {None, *(hashes or ())}
            kept_lines = [
                line
                for line in lines
                if is_exempt or _hash_line(line, min_chars) in allowed_hashes
            ]
            rows.append(
                (b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
            )
        return pa.array(rows, result_type)

    owned_hashes_df = owners_df.groupBy("doc_id").agg(
        collect_list("line_hash").alias("owned")
    )
    dedup_result = filter_lines(
        col("row.text").cast("string"), "owned", isnull("doc_id")
    )
    return (
        docs.select(nest_columns(), col("doc_id").cast("long"))
        .join(owned_hashes_df, "doc_id", "left")
        .select("row", dedup_result.alias("kept"))
        .select("row", "kept.*")
        .withColumn("text", expr("if(row.text IS NULL, NULL, string(text))"))
    )
