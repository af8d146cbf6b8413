"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.byte_bpe import ByteBpe
from renewcast.llm.compression_classifier import CompressionClassifier
from renewcast.llm.corpus import read_table
from renewcast.llm.embedding_dedup import cluster_embeddings
from renewcast.llm.html_extraction import with_main_text
from renewcast.llm.line_dedup import dedup_lines
from renewcast.llm.mixing import MixConfig, build_mix_plan
from renewcast.llm.quality_rules import calibrate_cutoffs, apply_quality_rules
from renewcast.llm.simhash import cluster_by_simhash
from renewcast.llm.token_counts import with_token_counts
from renewcast.llm.token_files import read_token_files, write_token_files
from renewcast.llm.tokenizing import BatchEncoder, get_tokenizer_path
from renewcast.runtime import create_scratch_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.3


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = build_mix_plan(read_table(spark, folder, "documents"), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links, cluster and representative flag at cosine similarity 0.9."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    encoder = BatchEncoder.from_file(get_tokenizer_path(WORD_VOCABULARY_FILE))
    counts_df = with_token_counts(read_table(spark, folder, "documents"), encoder)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score quality with a compression classifier, holding out 20% of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    ).eqNullSafe(0)
    scored_df = CompressionClassifier.fit(docs, labels.filter(~is_holdout)).with_scores(
        docs
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and decoded bytes."""
    codec = ByteBpe.from_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    decoded_df = codec.round_trip(read_table(spark, folder, "documents"))
    return decoded_df.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for round-tripped rows."""
    ids_string = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    ]


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and filter result under its language's calibrated cutoffs."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return apply_quality_rules(docs, calibrate_cutoffs(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "level",
        "broken_rules",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the corpus to ``target`` as token files, then read them back and list the documents."""
    target = target or create_scratch_folder(spark, "token-files")
    encoder = BatchEncoder.from_file(get_tokenizer_path(WORD_VOCABULARY_FILE))
    write_token_files(
        read_table(spark, folder, "documents"), target, encoder, END_OF_DOCUMENT_ID
    )
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    tokens_df = read_token_files(spark, target, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )
