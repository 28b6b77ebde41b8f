"""Jobs that run the corpus operators with production settings on the tables in a folder.

The folder contains `documents`, `pages`, `embeddings`, `benchmark` and `labels` as `<name>.parquet`.
Each job returns a compact report with one row per document, page, vector or chunk.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from retailflow.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language,
    near_duplicates,
    packing,
    secret_scan,
    sharding,
    substring_dedup,
    token_alignment,
    toxicity,
    warc,
    whitening,
)
from retailflow.llm.frames import unpacked
from retailflow.llm.token_pairs import TokenizerPair
from retailflow.sources.scratch import materialize, new_scratch_path

_TOKENIZER_FILE = "word_bpe_49k.json"
_ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
_ROW_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match."""
    docs = read_corpus_table(spark, folder, "documents")
    return decontamination.flag_contaminated(
        docs, read_corpus_table(spark, folder, "benchmark")
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic passages.

    A deterministic 25% of the documents are `held_out` from training to evaluate accuracy.
    """
    docs = read_corpus_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "passages",
    )


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language and `accepted` flag for each document (`doc_id`) and page (`page_id`).

    A document's `source` is used as its host; its `lang` label only trains the model for other
    texts. Pages are classified by their main text, URL and the language declared in their markup.
    """
    docs = read_corpus_table(spark, folder, "documents")
    pages = read_corpus_table(spark, folder, "pages").select(
        "page_id",
        "url",
        "html",
        language.extract_declared_language("html").alias("declared"),
    )
    tree = html_extraction.train_block_tree(
        html_extraction.build_labelled_blocks(spark)
    )
    texts = html_extraction.with_main_text(pages, tree).unionByName(
        docs.select("doc_id", "text", col("source").alias("url")),
        allowMissingColumns=True,
    )
    predictions = language.identify_languages(
        texts,
        language.train_trigram_model(docs),
        key=struct("doc_id", "page_id"),
        address=col("url"),
        declared=col("declared"),
    )
    return predictions.select("key.*", "language", "confidence", "accepted")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.9), connected component and keep flag."""
    return embedding_dedup.cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind and `kind:start:end` spans, never the values.

    `base_sha256` hashes the list of spans matched by the fixed patterns, so it does not change
    when the model is retrained.
    """
    docs = read_corpus_table(spark, folder, "documents")
    model = secret_scan.train_secret_model(secret_scan.labelled_tokens(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def shard_assignment(
    spark: SparkSession, folder: str, num_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts.

    Null text is treated as an empty string, so its size is just the row overhead.
    """
    text = coalesce("text", lit("")).cast("binary")
    doc_sizes = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("group_key"),
    )
    doc_sizes = materialize(doc_sizes)
    sharded = sharding.assign_shards(
        doc_sizes,
        num_shards,
        group=doc_sizes["group_key"],
        size=doc_sizes["size"],
        identity=doc_sizes["doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "group_key",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    tree = html_extraction.train_block_tree(
        html_extraction.build_labelled_blocks(spark)
    )
    texts = html_extraction.with_main_text(
        read_corpus_table(spark, folder, "pages"), tree
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def warc_round_trip(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back and return their record types, payload sizes and digests.

    Pages are never truncated, and null pages are written as empty. Other columns are ignored.
    """
    out_folder = out_folder or new_scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, folder, "pages"), out_folder)
    records = warc.read_warc(spark, out_folder).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        materialize(records), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in a 2,048-token training sequence."""
    return packing_report(read_corpus_table(spark, folder, "documents"))


def packing_report(
    docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return packed chunks with a checksum of their token ids, plus the ids if `with_ids` is set.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = _resolve_tokenizer_path(_TOKENIZER_FILE, tokenizer_folder)
    chunks = packing.tokenize_into_chunks(docs, tokenizer_file, word_by_word=True)
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    return packing.pack_chunks(chunks if with_ids else chunks.drop("ids"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its remaining text.

    Words are removed if they fall in a 50-word span that also occurs in an earlier document. Null
    text has no words and hashes as an empty string.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substring_dedup.remove_duplicate_substrings(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, num_components: int = 8
) -> DataFrame:
    """Return the whitened value for each finite vector and component. See `whitening_report`."""
    embeddings = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", "embedding"
    )
    return whitening_report(embeddings, num_components).drop("embedding")


def whitening_report(embeddings: DataFrame, num_components: int) -> DataFrame:
    """Explode each valid embedding into one row per 1-based `component` with its `whitened` value.

    `n` is the number of valid embeddings, `explained` is the component's explained variance ratio,
    and `identity_error` is the measured distance of the output covariance from the identity matrix.
    """
    model = whitening.fit_whitening(embeddings, num_components)
    whitened_df = whitening.with_whitened(embeddings, model)
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    report_columns = {
        "component": col("pos") + 1,
        "n": lit(model.count).cast("long"),
        "whitened": col("col"),
        "explained": get(variance_ratios, "pos"),
        "identity_error": lit(whitening.identity_error(whitened_df)),
    }
    return unpacked(
        whitened_df.select(struct("*").alias("row"), posexplode("whitened")),
        report_columns,
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's alignment metrics for two tokenizers and a hash of its token groups."""
    docs = read_corpus_table(spark, folder, "documents")
    files = (
        _resolve_tokenizer_path(name, tokenizer_folder)
        for name in _ALIGNMENT_TOKENIZER_FILES
    )
    aligned = token_alignment.align_texts(
        docs, TokenizerPair.from_files(*files, word_by_word=True)
    )
    metrics = token_alignment.compute_link_metrics(
        aligned, token_alignment.count_pairs(aligned)
    )
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    digests = token_alignment.format_groups(aligned).select(
        "text_key", digest.alias("groups_sha256")
    )
    return token_alignment.join_to_documents(
        docs, materialize(metrics.join(digests, "text_key"))
    )


def _resolve_tokenizer_path(name: str, tokenizer_folder: str | None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)
