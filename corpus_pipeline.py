"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return exactly the columns of ``documents``. Null, empty and duplicate rows are
handled as documented by each operator, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.byte_bpe import ByteBpe
from renewcast.llm.corpus import read_table
from renewcast.llm.line_dedup import dedup_lines
from renewcast.llm.mixing import mix_documents
from renewcast.llm.quality_rules import calibrate_cutoffs, apply_quality_rules
from renewcast.llm.queries import BYTE_RANKS_FILE, TRAINING_MIX, round_trip_digests
from renewcast.llm.simhash import drop_near_duplicates
from renewcast.llm.tokenizing import get_tokenizer_path
from renewcast.runtime import materialize_as_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with cutoffs calibrated on ``labels``."""
    cutoffs = calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, cutoffs).filter("kept").select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents with all lines removed, and recompute ``n_chars``."""
    removed_count = F.size("removed_lines")
    all_lines_removed = (removed_count > 0) & (removed_count == F.col("n_lines"))
    deduped = dedup_lines(docs.select(*COLUMNS)).filter(~all_lines_removed)
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting zero to three copies of each."""
    return mix_documents(docs.select(*COLUMNS), TRAINING_MIX)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning its token ``ids`` and digests of the ids and bytes."""
    tokenizer = ByteBpe.from_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    return tokenizer.round_trip(docs).select(
        "doc_id", *round_trip_digests(), "source", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
