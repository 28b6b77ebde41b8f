"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the directory of the corpus
tables. Every stage except the last preserves the input columns, including any extra ones.

The first stage drops null and empty texts; later stages treat them as having no words. The second
stage deduplicates rows that share a `doc_id`. Texts are never truncated, and an empty input yields
an empty output. Nulls in other columns are allowed, but the first stage trains on the `lang` labels
and raises a ValueError if no document in the corpus has one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from retailflow.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    secret_scan,
)
from retailflow.llm.jobs import packing_report, read_corpus_table
from retailflow.sources.scratch import new_scratch_path, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labelled languages."""
    model = language.train_trigram_model(read_corpus_table(spark, sf_dir, "documents"))
    return language.drop_unidentified(docs, model, address=col("source"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`."""
    model = secret_scan.train_secret_model(secret_scan.labelled_tokens(docs))
    redacted = secret_scan.redact_secrets(docs, model)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, with_ids: bool = False
) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_report(docs, with_ids=with_ids)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the position of each chunk.

    Each stage's output is written as Parquet and read back by the next stage. If `out_folder` is
    set, the cleaned `documents.parquet` and the tokenized `sequences.parquet` are saved there.
    """

    def run_stage(name: str, stage: Callable, input_df: DataFrame) -> DataFrame:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, input_df, sf_dir)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    docs, (*cleaning_stages, (pack_name, pack)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    for name, stage in cleaning_stages:
        docs = run_stage(name, stage, docs)
    if out_folder is None:
        return run_stage(pack_name, pack, docs)
    chunks = run_stage(pack_name, partial(pack, with_ids=True), docs)
    docs.write.parquet(f"{out_folder}/documents.parquet")
    packing.assemble_sequences(chunks).write.parquet(f"{out_folder}/sequences.parquet")
    return chunks.drop("ids")
