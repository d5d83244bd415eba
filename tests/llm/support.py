"""Shared test data and reference implementations for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from edgemeter.definitions import get_job_sql
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "Ünï CÖDÉ 𝒳 😀 \x00 \x1c \x85 İ",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def make_random_text(seed, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, TEXTS_SCHEMA, enumerate(texts))


def components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def get_shuffle_row_counts(rows: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    rows.collect()
    counts = []
    stack = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return counts


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", executed_plan(rows)))


def assert_matches_definition(job, spark: SparkSession, data_dir: str) -> None:
    conn = duckdb.connect(config={"threads": 2})
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = conn.sql(get_job_sql(job.__name__))
    result_df = job(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
