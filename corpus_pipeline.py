"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage consumes the full output of the previous one, and all but the last return the document columns.
Every stage is checkpointed to shared storage, so losing an executor only requires rerunning its tasks.
Extra columns are passed through, empty input yields empty output, and no stage truncates long texts when reading.

    spark-submit corpus_pipeline.py DATA OUTPUT

writes the stage checkpoints and final shards to OUTPUT, and resumes from there after an interruption.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastally.llm.decontamination import drop_contaminated
from gastally.llm.language_id import train_language_identifier
from gastally.llm.outputs import StageCheckpoints, fingerprint_input_files, write_shards
from gastally.llm.queries import (
    MAX_BIT_DISTANCE,
    NUM_SHARDS,
    SHINGLE_WORDS,
    WINDOW_WORDS,
    read_table,
    standard_mix,
)
from gastally.llm.sharding import shard_documents
from gastally.llm.simhash import drop_near_duplicates
from gastally.session import build_session
from gastally.storage import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labeled documents and drop texts that match no trained language.

    A text of any length is kept only if a single trained language covers a quarter of all its letters. Null
    texts, noise and texts without letters are dropped, as is every row if no document has a language label.
    Documents with a null ``lang`` are classified like any other, and duplicate rows are preserved.
    """
    return train_language_identifier(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each near-duplicate cluster.

    Null and empty texts are duplicates of each other, and null doc_ids are dropped. Long texts are compared in full.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item anywhere. Null texts, empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), WINDOW_WORDS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, excerpt or drop documents so that each source meets its target word count.

    Upsampled documents keep their doc_id. Rows with a null doc_id or no words are dropped, duplicate input
    doc_ids count once, and a null source forms its own group. A long text spans as many blocks as needed.
    ``n_chars`` is set to the length of the sampled text, and is added if missing.
    """
    mixed_df = standard_mix(docs).rows()
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including null, long and duplicate texts.

    Identical texts are assigned to the same shard and spread out within it.
    """
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    return _apply_stages(
        spark, sf_dir, StageCheckpoints(spark, ScratchSpace(spark).path, sf_dir)
    )


def build_corpus(spark: SparkSession, data_dir: str, output: str) -> dict[str, str]:
    """Write each stage checkpoint and the final ``shards`` under ``output``, and return their paths.

    Stages already completed for the same input files are skipped. Use a new output directory after
    changing the code or its configuration.
    """
    version = fingerprint_input_files(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    checkpoints = StageCheckpoints(spark, output, version)
    checkpoints.save(
        "shards", partial(write_shards, _apply_stages(spark, data_dir, checkpoints))
    )
    return checkpoints.paths


def _apply_stages(
    spark: SparkSession, data_dir: str, saved: StageCheckpoints
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved.table(name, partial(stage, spark, docs, data_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into balanced training shards."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages and the shards; a stopped run continues there",
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    paths = build_corpus(spark, arguments.data, arguments.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(paths[name]).count()} rows")
    print(f"shards: {paths['shards']}")


if __name__ == "__main__":
    main()
