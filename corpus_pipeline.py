"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the corpus tables. Every stage except the last preserves its input columns, including any extra
ones. Empty input produces empty output.
"""

import argparse
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, length

from edgemeter.llm.jobs import read_corpus_table, standard_mix, standard_packing
from edgemeter.llm.language_id import filter_identified, learn_profiles
from edgemeter.llm.line_dedup import dedup_lines
from edgemeter.llm.packing import assemble_sequences
from edgemeter.llm.simhash import drop_near_duplicates
from edgemeter.sinks.files import Files
from edgemeter.workspace import new_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Rows with a null or incorrect ``lang`` are classified by their text like any other row. If no
    rows are labelled, no profiles can be learned, so every text containing a letter is kept.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_identified(docs, profiles)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``.

    Every row is kept, even if all of its lines are removed. Null text stays null.
    """
    deduped = dedup_lines(docs, counts=())
    if "n_chars" in deduped.columns:
        deduped = deduped.withColumn("n_chars", length("text").cast("long"))
    return deduped


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, with the smallest ``doc_id``. Null-id rows are all kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times with its original id.

    A null source is treated like any other source. Texts with no words are never sampled.
    """
    return standard_mix(docs).corpus


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows' token ids, including duplicates, into sequences. Return one row per chunk."""
    return standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet for the next stage.

    Pass the ``work_dir`` of an interrupted run to resume after its last completed stage; the input
    documents must be unchanged. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    work_dir = work_dir or new_folder(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = _run_or_load_stage(stage, docs, sf_dir, f"{work_dir.rstrip('/')}/{name}")
    return docs


def _run_or_load_stage(
    stage: Callable, docs: DataFrame, sf_dir: str, folder: str
) -> DataFrame:
    """Load a stage's output, running the stage first if it has not completed.

    Each attempt writes to its own directory, and a marker file records the successful attempt.
    """
    spark = docs.sparkSession
    files = Files(spark, folder)
    marker_path = f"{folder}/finished.json"
    if not files.exists(marker_path):
        attempt = f"attempt-{uuid.uuid4().hex}"
        observation = Observation()
        result = stage(spark, docs, sf_dir).observe(
            observation, count("*").alias("rows")
        )
        result.write.parquet(f"{folder}/{attempt}")
        metadata = {"data": sf_dir, "attempt": attempt, "rows": observation.get["rows"]}
        files.create_text(marker_path, json.dumps(metadata))
    marker = json.loads(files.read_text(marker_path))
    if marker["data"] != sf_dir:
        raise ValueError(
            f"{folder} holds a run over {marker['data']}; choose another folder"
        )
    return spark.read.parquet(f"{folder}/{marker['attempt']}")


def main() -> None:
    """Run the pipeline from the command line and write the padded training sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    chunks = run(builder.getOrCreate(), options.data, options.work)
    assemble_sequences(chunks).write.parquet(options.output)


if __name__ == "__main__":
    main()
