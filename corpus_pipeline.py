"""Five-stage pipeline that turns raw documents into tokenised training data.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the ``documents`` schema. Extra input columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickloom.llm.bpe import load_vocabulary, round_trip
from tickloom.llm.cli import common_options, start_session
from tickloom.llm.language import UNDETERMINED, identify_languages, train_language_model
from tickloom.llm.mixing import mix_corpus
from tickloom.llm.pii import replace_personal_data
from tickloom.llm.queries import (
    TRAINING_MIX,
    is_held_out,
    read_documents,
    surrogate_secret,
    token_digests,
    with_domain,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# For reference, two 50/50 classifier decisions give a combined score of 0.25.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping texts that are null, have no letters or match no language.

    The model is trained on the labelled documents; if there are none, every text is undetermined.
    """
    predicted = identify_languages(
        docs.select(*DOCUMENT_COLUMNS), train_language_model(docs.where(~is_held_out()))
    )
    identified = predicted.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return identified.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` where the text changed. No rows are dropped."""
    replaced = replace_personal_data(
        docs.select(*DOCUMENT_COLUMNS), surrogate_secret(spark)
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, using the target weights without replacement. Drop zero-word texts."""
    sampled = mix_corpus(
        with_domain(docs.select(*DOCUMENT_COLUMNS)),
        TRAINING_MIX,
        corpus_share=0.8,
        max_epochs=1,
    )
    return sampled.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids for each row, with digests of the ids and decoded text. Null text yields no tokens."""
    encoded = round_trip(docs.select(*DOCUMENT_COLUMNS), load_vocabulary())
    return encoded.select("doc_id", *token_digests(), "lang", "source", "packed_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", hide_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def _resolve_stage_path(spark: SparkSession, stage_folder: str) -> tuple[str, bool]:
    """Return a stage's output path and whether it is complete, skipping partial output from interrupted writes."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(stage_folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for attempt in count(1):
        path = f"{stage_folder}/attempt-{attempt}"
        is_complete = fs.exists(hadoop_path(path, "_SUCCESS"))
        if is_complete or not fs.exists(hadoop_path(path)):
            return path, is_complete


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    job_run_id: str = "",
) -> DataFrame:
    """Run the stages on ``documents``, writing each result as plain Parquet for the next stage to read.

    Output goes to ``<output_dir>/run-<job_run_id>/<stage>/attempt-<n>`` and is complete once ``_SUCCESS`` exists.
    Reusing a ``job_run_id`` resumes that run from its first incomplete stage.
    If no id is given, a new one is generated with a timestamp prefix.
    """
    run_id = (
        quote(job_run_id, safe="")
        if job_run_id
        else f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    )
    run_dir = f"{resolve_output_dir(spark, output_dir)}/run-{run_id}"
    docs = read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        path, is_complete = _resolve_stage_path(spark, f"{run_dir}/{stage_name}")
        if not is_complete:
            writer = transform(spark, docs, sf_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description=__doc__.splitlines()[0], parents=[common_options()]
    )
    parser.add_argument(
        "--job-run-id", default="", help="repeat an id to resume that run"
    )
    args = parser.parse_args(argv)
    run(
        start_session("corpus pipeline", args.secret_file),
        args.data_dir,
        args.output_dir,
        args.job_run_id,
    )


if __name__ == "__main__":
    main()
