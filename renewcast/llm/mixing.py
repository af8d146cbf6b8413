"""Mix sources to target weights using systematic sampling.

Within each source, the documents' expected copy counts are accumulated from a single random offset,
and a document is sampled once for every integer its interval crosses. Each document therefore gets
its expected number of copies, rounded up or down. Documents are sorted by size, which keeps the
word count sampled from a source within one document's size of the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.llm.corpus import (
    WORD_PATTERN,
    document_key,
    pack_distinct_documents,
    unpack_rows,
)
from renewcast.operators.sequences import (
    RunningSum,
    Sequences,
    GroupSum,
    with_row_number,
)
from renewcast.operators.skew import find_hot_keys, join_lookup, can_broadcast
from renewcast.runtime import materialize_as_parquet

# Decimal sums are exact, so they don't depend on how a source is partitioned.
_COPIES_TYPE = "decimal(15,12)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for how much to sample from each source.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in code-point order, nulls last. The mix has ``share`` times
    the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any
    shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.share < 0
            or not 0 < self.max_epochs < 1000
        ):
            raise ValueError(
                "Needs weights and a share that aren't negative, and 1 to 999 epochs."
            )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``weight`` and ``target`` to a DataFrame with one ``source_size`` row per ``source``.

    Uses water-filling: each target is the source's weight times a common scale factor, up to the
    source's cap. Sources are sorted by the order in which they reach their caps. Each yields a
    candidate factor that assumes only the preceding sources are capped, and the largest candidate
    is the true factor.
    """
    cap = config.max_epochs * F.col("source_size")
    weight = F.col("weight")
    ranked = Sequences.few(_with_weights(source_sizes, config)).scan(
        [F.try_divide(cap, weight).asc_nulls_last(), "source"],
        limits=RunningSum(cap),
        weights=RunningSum(weight),
        all_sizes=GroupSum("source_size"),
        all_weights=GroupSum(weight),
    )
    sources = materialize_as_parquet(ranked.rows(), "sources")
    remaining_words = config.share * F.col("all_sizes") - (F.col("limits") - cap)
    remaining_weight = F.greatest(
        weight, F.col("all_weights") - (F.col("weights") - weight)
    )
    scale = (
        sources.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
    )
    target = F.least(cap.cast("double"), weight * (scale or 0.0))
    return sources.select("source", "source_size", "weight", target.alias("target"))


def build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to sample, without shuffling any text.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    and ``copies``.

    Null and empty texts have size 0, and a source without words contributes nothing. Null is
    treated as a regular source. Duplicate rows and rows without an id are each sampled as a separate
    document. Ties in size are broken by a seeded hash, so results are deterministic. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    return _systematic_sample(docs, config).select(
        "identity.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`build_mix_plan` specifies."""
    sampled = _systematic_sample(docs, config).filter(F.col("copies") > 0)
    copy_counts = materialize_as_parquet(
        sampled.groupBy("identity").agg(F.sum("copies").alias("copies")), "copies"
    )
    sampled_docs = pack_distinct_documents(docs, "source").join(copy_counts, "identity")
    return unpack_rows(
        sampled_docs.select(
            "row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
        )
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        named_weights = {
            name: float(value)
            for name, value in config.weights.items()
            if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())).cast("array<double>"),
        )
        default_weight = F.when(
            F.isnull("source"), float(config.weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], default_weight)
        )
    weight_array = F.lit([float(value) for value in config.weights])
    numbered = with_row_number(sources, [F.col("source").asc_nulls_last()], "number")
    weight_index = ((F.col("number") - 1) % len(config.weights)).cast("int")
    return numbered.withColumn("weight", weight_array[weight_index]).drop("number")


def _sampling_offset(config: MixConfig) -> Column:
    """Return a seeded uniform offset in [0, 1) for each source."""
    return (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(10**9)) / 1e9
    ).cast(_COPIES_TYPE)


def _systematic_sample(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize_as_parquet(
        docs.select(document_key("source").alias("identity"), "source", word_count),
        "sizes",
    )
    source_sizes = materialize_as_parquet(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "totals"
    )
    expected_copies = F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    ).cast(_COPIES_TYPE)
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    targets = compute_source_targets(source_sizes, config).select(
        join_key, "source_size", "target", expected_copies.alias("expected")
    )
    docs_with_targets = join_lookup(
        doc_sizes.select("*", join_key), targets, ["key"], ["identity"]
    ).drop("key")
    if can_broadcast(docs.sparkSession, source_sizes.count()):
        by_source = Sequences.few(docs_with_targets, "source")
    else:
        by_source = Sequences.by_key(
            docs_with_targets, find_hot_keys(doc_sizes, "source")
        )
    cumulative = by_source.scan(
        ["size", F.xxhash64(F.lit(config.seed), "identity"), "identity"],
        end=RunningSum("expected"),
    )
    interval_end = F.col("end") + _sampling_offset(config)
    n_copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return cumulative.rows().withColumn("copies", n_copies.cast("long"))
