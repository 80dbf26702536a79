"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the columns
of `docs`, including extra ones. An empty input passes through every stage and yields no sequences.

Run as a job with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starmart.lake.markers import Marker
from starmart.lake.paths import StoragePath
from starmart.lake.scratch import discarding_steps, keeping_last_step
from starmart.llm.credentials import redact_secrets
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.language import drop_unidentified, fit_language_model
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.queries import SEQUENCE_LENGTH, tokenize_with_checksums, read_table
from starmart.llm.rows import checkpoint_rows
from starmart.llm.simhash import drop_near_duplicates
from starmart.session import start_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on `lang`, then drop null, letterless or ambiguous texts.

    Documents are classified by their text, so one with a null `lang` may still be kept. If `lang`
    is null everywhere, no language can be identified and all documents are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, and recompute `n_chars` for non-null texts."""
    n_chars = coalesce(length("text").cast("bigint"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` of each document chunk, with the chunk's position in a sequence.

    A null text becomes a single end-of-text token. `assemble_sequences` turns the result into one
    row per sequence.
    """
    packed = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing
    an executor recomputes at most one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    with keeping_last_step():
        for _, stage in STAGES:
            with keeping_last_step():
                docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Write each stage's result, then the training sequences, under an output directory.

    Rerun a failed job to resume it: completed stages are read back instead of recomputed.
    Different input therefore needs a different output directory.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder that every executor can reach")
    options = parser.parse_args(arguments)
    spark = spark or start_session("corpus pipeline")

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        folder = _write_stage_once(StoragePath(spark, options.output) / name, compute)
        df = spark.read.parquet(str(folder))
        print(f"{name}: {df.count()} rows in {folder}")
        return df

    docs = read_table(spark, options.data_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(name, partial(stage, spark, docs, options.data_dir))
    load_or_compute("sequences", partial(assemble_sequences, docs))


@discarding_steps()
def _write_stage_once(
    folder: StoragePath, compute: Callable[[], DataFrame]
) -> StoragePath:
    """Write a stage's output unless it is already complete, and return its path.

    Each attempt writes to its own subdirectory, so retries never overwrite earlier output.
    """
    completion_marker = Marker(folder, "complete")
    if completion_marker.value is None:
        attempt = len(folder.child_names()) + 1
        compute().write.parquet(str(folder / f"attempt-{attempt}"), compression="zstd")
        completion_marker.record(attempt)
    return folder / f"attempt-{completion_marker.value}"


if __name__ == "__main__":
    main()
