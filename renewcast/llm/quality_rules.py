"""Rule-based quality filtering with statistically calibrated cutoffs, using only built-in functions.

All rules tighten together over a fixed sequence of strictness levels. In each stratum, documents
labelled good serve as a holdout set. A level is certified if an exact binomial test shows that its
false rejection rate is within the limit, and the strictest certified level is applied. Levels are
nested, so testing them in order needs no multiple-testing correction; Bonferroni correction is
applied across strata. See "Learn then Test" (Angelopoulos et al., 2021).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.llm.corpus import (
    WORD_PATTERN,
    let_bind,
    evaluate_once,
    pack_rows,
    unpack_rows,
)
from renewcast.operators.skew import join_lookup
from renewcast.runtime import materialize_as_parquet

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_NGRAM_SIZE = 3
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text if the ratio of two :data:`TEXT_METRICS` exceeds a cutoff.

    The cutoff decreases linearly from ``loosest`` at level 1 to ``strictest`` at the highest level.
    """

    name: str
    count: str
    per: str
    loosest: float
    strictest: float


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", loosest=2.0, strictest=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", loosest=0.9, strictest=0.3),
    QualityRule(
        "non_letters", "n_non_letters", "word_chars", loosest=0.9, strictest=0.35
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", loosest=0.9, strictest=0.4),
)


@dataclass(frozen=True)
class RiskControlConfig:
    """Settings for bounding the false rejection rate of the quality rules.

    With probability ``confidence``, no stratum rejects more than ``max_false_rejection`` of the
    good documents that pass the base rules, provided its labelled documents are a random sample.

    Strata are the distinct values of the ``strata`` columns, including null. Strata with fewer than
    ``min_holdout`` good documents are pooled into one.
    """

    max_false_rejection: float = 0.02
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)
    min_holdout: int = 300
    rules: Sequence[QualityRule] = QUALITY_RULES
    levels: int = 20

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.levels > 1
        ):
            raise ValueError(
                "Needs a share in (0, 1), a confidence in (0.5, 1) and two levels."
            )

    def stratum(self) -> Column:
        return F.to_json(F.struct(*self.strata)) if self.strata else F.lit("{}")

    def cutoff(self, rule: QualityRule, level: Column) -> Column:
        """Return the rule's cutoff at ``level``, or null at level 0, where the rule is disabled."""
        margin = (
            (rule.loosest - rule.strictest) * (self.levels - level) / (self.levels - 1)
        )
        return F.when(level > 0, rule.strictest + margin)

    def broken_rules(self, level: Column) -> Column:
        """Return the names of the rules that a row's metrics violate at ``level``."""
        names = [
            F.when(
                F.col(rule.count) > self.cutoff(rule, level) * F.col(rule.per),
                rule.name,
            )
            for rule in self.rules
        ]
        return F.filter(F.array(*names), lambda name: name.isNotNull())


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of :data:`TEXT_METRICS` for the full text; all are 0 if it is null or empty."""
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_ngram_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(TEXT_METRICS, values)
            ]
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let_bind(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: let_bind(
            content_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def binomial_cdf(max_successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at ``max_successes``, computing each term in log space."""
    log_odds = math.log(probability / (1 - probability))

    def make_accumulator(log_term: Column, total: Column) -> Column:
        return F.struct(log_term.alias("log_term"), total.alias("total"))

    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), max_successes.cast("long")),
        make_accumulator(trials * math.log1p(-probability), F.lit(0.0)),
        lambda acc, k: make_accumulator(
            acc["log_term"] + F.log((trials - k) / (k + 1)) + log_odds,
            acc["total"] + F.exp(acc["log_term"]),
        ),
    )["total"]


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Select each stratum's strictness level using all documents whose ``labels.quality`` is 1.

    Returns ``stratum`` (null for the pooled small strata), ``n_holdout``, ``level``, the
    ``n_rejected`` and ``p_value`` at that level, and each rule's cutoff. Level 0 means that no level
    could be certified. Null labels are ignored, an id that is also labelled 0 doesn't count as good,
    and duplicate rows count once.
    """
    levels = F.sequence(F.lit(1), F.lit(config.levels))
    levels_passed = F.size(
        F.filter(levels, lambda level: F.size(config.broken_rules(level)) == 0)
    )
    holdout = _get_holdout_metrics(docs, labels, config).filter(~_fails_base_rules())
    counts = materialize_as_parquet(
        holdout.groupBy("stratum", levels_passed.alias("passed")).count(), "holdout"
    )

    rejected_by_level = [
        F.sum(F.when(F.col("passed") < level, F.col("count")).otherwise(0))
        for level in range(config.levels + 1)
    ]
    stratum_sizes = counts.groupBy("stratum").agg(F.sum("count").alias("size"))
    effective_stratum = F.when(F.col("size") >= config.min_holdout, F.col("stratum"))
    strata = materialize_as_parquet(
        counts.join(stratum_sizes, "stratum")
        .groupBy(effective_stratum.alias("stratum"))
        .agg(
            F.sum("count").alias("n_holdout"),
            F.array(*rejected_by_level).alias("rejected"),
        ),
        "strata",
    )

    significance = (1 - config.confidence) / max(1, strata.count())
    n_rejected = F.col("n_rejected")
    trials = F.col("n_holdout")
    max_rate = config.max_false_rejection
    p_value = F.when(
        n_rejected < trials * max_rate, binomial_cdf(n_rejected, trials, max_rate)
    ).otherwise(1.0)
    cutoffs = [
        config.cutoff(rule, F.col("level")).alias(rule.name) for rule in config.rules
    ]
    return materialize_as_parquet(
        strata.select("*", F.posexplode("rejected").alias("level", "n_rejected"))
        .withColumn("p_value", p_value)
        .filter((F.col("level") == 0) | (F.col("p_value") <= significance))
        .groupBy("stratum", "n_holdout")
        .agg(*[F.max(name).alias(name) for name in ("level", "n_rejected", "p_value")])
        .select("*", *cutoffs),
        "cutoffs",
    )


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Add the :data:`TEXT_METRICS`, ``base_failed``, ``level``, ``broken_rules`` and ``kept``.

    ``cutoffs`` must come from :func:`calibrate_cutoffs` with the same ``config``. The base rules
    always apply: at least 50 words, at most half of them in repeated trigrams. A stratum without
    labels falls back to the pooled stratum's level; if there is none, only the base rules apply.

    Rows are evaluated independently, regardless of ids or duplicates. Null and empty texts fail the
    base rules. Other columns pass through unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    pooled_row = cutoffs.filter(F.isnull("stratum")).first()
    docs_with_metrics = pack_rows(
        docs,
        stratum=config.stratum(),
        measures=evaluate_once(compute_text_metrics(F.col("text"))),
    ).select("row", "stratum", "measures.*")
    evaluated = (
        join_lookup(
            docs_with_metrics,
            cutoffs.select("stratum", "level"),
            ["stratum"],
            TEXT_METRICS,
            "left",
        )
        .withColumn(
            "level",
            F.coalesce("level", F.lit(pooled_row["level"] if pooled_row else 0)),
        )
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("broken_rules", config.broken_rules(F.col("level")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
    return unpack_rows(
        evaluated, *TEXT_METRICS, "base_failed", "level", "broken_rules", "kept"
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _get_holdout_metrics(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Return metrics for documents labelled good. Text is never shuffled, at any label count."""
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good_ids = materialize_as_parquet(
        min_labels.filter(F.col("quality") == 1).select("doc_id"), "good-ids"
    )

    def select_metrics(df: DataFrame) -> DataFrame:
        metrics = evaluate_once(compute_text_metrics(F.col("text"))).alias("measures")
        return df.select("doc_id", config.stratum().alias("stratum"), metrics)

    if good_ids.count() <= _MAX_BROADCAST_IDS:
        holdout = select_metrics(docs.join(F.broadcast(good_ids), "doc_id", "semi"))
    else:
        holdout = select_metrics(docs).join(good_ids, "doc_id")
    return holdout.select("doc_id", "stratum", "measures.*").distinct()


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as integers, with a hash in the high bits and the position in the low
    bits. The few with equal hashes are then sorted again by their text, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _NGRAM_SIZE)),
        ]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    packed_ngrams = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31).bitwiseOR(start),
    )
    candidates = F.transform(
        _filter_duplicate_items(packed_ngrams, lambda packed: F.shiftright(packed, 31)),
        unpack_ngram,
    )
    covered_positions = F.transform(
        _filter_duplicate_items(candidates, lambda ngram: ngram["words"]),
        lambda ngram: F.sequence(ngram["at"], ngram["at"] + (_NGRAM_SIZE - 1)),
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > _NGRAM_SIZE, count).otherwise(0)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be their primary sort key."""
    return let_bind(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        ),
    )
