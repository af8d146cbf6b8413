"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

This is a segment-partition join (Li et al., 2011) using only built-in functions. Each line is split
into ``max_edits + 1`` segments, so a near duplicate must contain one of them unchanged, close to
its original position. Segments are indexed by text, segment number and line length. Every line
probes the index with the few substrings that could be a segment of a line of equal or slightly
shorter length, and the resulting candidates are verified by edit distance.

Exact duplicates are combined map-side, and the index and probes carry only hashes. Text is fetched
only for lines with a key collision. When many lines share a segment (a hot key, typical of
templated text), they are re-segmented at the positions where they differ. Any remaining hot keys
are salted to spread them across tasks. Removal only checks whether an earlier match exists, so it
never materializes pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.llm.corpus import (
    WORD_PATTERN,
    document_key,
    let_bind,
    evaluate_once,
    pack_rows,
    unpack_rows,
)
from renewcast.llm.edit_distance import (
    banded_levenshtein,
    bigram_parity,
    letters,
    passes_parity_filter,
)
from renewcast.operators.reshape import union_all
from renewcast.operators.skew import join_lookup
from renewcast.runtime import materialize_as_parquet

# Lines sampled per hot key to find where they vary. Affects only speed: any boundaries are valid.
_SAMPLE_LINES = 32


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for near-duplicate line matching.

    Two lines match if their edit distance is at most ``max_edits`` and at most one edit per
    ``letters_per_edit`` characters of the shorter line. The second limit stops "Yes." from matching
    "No.". A segment shared by more than ``crowd_lines`` lines is a hot key and its lines are
    re-segmented. ``block_lines`` is the target number of lines per salt bucket. Neither of these
    two settings affects results.
    """

    max_edits: int = 2
    letters_per_edit: int = 10
    crowd_lines: int = 256
    block_lines: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_edits < self.letters_per_edit:
            raise ValueError(
                "Every segment needs a letter: 0 <= max_edits < letters_per_edit."
            )

    def allowed_edits(self, length: Column) -> Column:
        return F.least(
            F.lit(self.max_edits), F.floor(length / self.letters_per_edit)
        ).cast("int")

    def even_cuts(self, length: Column) -> list[Column]:
        """Return the boundaries of segments of nearly equal length, from 0 to ``length``."""
        n_segments = self.max_edits + 1
        return [
            (length.cast("long") * n / n_segments).cast("int")
            for n in range(n_segments + 1)
        ]

    def segments(
        self, line: Column, boundaries: Sequence[Column], group_key: Column
    ) -> Column:
        """Return a line's index keys. Lines with the same ``group_key`` share ``boundaries``."""
        return F.array(
            *[
                _segment_key(line, boundaries, group_key, n, 0)
                for n in range(self.max_edits + 1)
            ]
        )

    def probes(
        self,
        line: Column,
        boundaries: Sequence[Column],
        group_key: Column,
        length_diff: int,
    ) -> Column:
        """Return the probe keys for a group whose lines are ``length_diff`` characters shorter.

        The line's own index keys are excluded. In any match, some segment n is unchanged, with at
        most n edits before it and the rest after it. This bounds its shift from either end.
        """
        max_edits = self.max_edits
        keys = [
            _segment_key(line, boundaries, group_key, n, shift)
            for n in range(max_edits + 1)
            for shift in range(
                max(-n, length_diff - (max_edits - n)),
                min(n, length_diff + (max_edits - n)) + 1,
            )
            if length_diff or shift
        ]
        return F.array(*keys).cast("array<long>")


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove each line of ``text`` that matches an earlier one, ordered by id and position.

    Lines are split on line feeds. Adds ``n_lines`` (lines containing a word, before removal),
    ``removed_lines`` (zero-based positions) and ``n_near_lines`` (the number of removed lines with
    no earlier exact duplicate). No two remaining lines match each other.

    Every row is returned. Lines without a word are always kept, so null and empty texts are
    unchanged. Rows with the same id and text count as one document and get the same result. Other
    rows that share an id are ordered by a hash of their text, and null ids sort last. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    lines = materialize_as_parquet(_index_distinct_lines(docs, matching), "lines")
    near_duplicates = _near_copies(
        _build_candidate_entries(lines, docs, matching), matching
    ).withColumn("near", F.lit(True))
    first_occurrences = (
        lines.join(near_duplicates, "line", "left")
        .groupBy("place.identity")
        .agg(
            F.collect_list(F.when(F.isnull("near"), F.col("place.position"))).alias(
                "originals"
            ),
            F.count("near").alias("n_near_lines"),
        )
    )
    doc_results = materialize_as_parquet(first_occurrences, "first-lines").hint(
        "shuffle_hash"
    )
    joined = pack_rows(docs, identity=document_key()).join(
        doc_results, "identity", "left"
    )
    keep_positions = F.coalesce("originals", F.array().cast("array<int>"))
    deduplicated = joined.select(
        "row",
        F.coalesce("n_near_lines", F.lit(0)).alias("n_near_lines"),
        evaluate_once(_remove_duplicate_lines(F.col("row.text"), keep_positions)).alias(
            "result"
        ),
    )
    text = F.when(F.isnotnull("row.text"), F.col("result.text"))
    result = deduplicated.select(
        F.col("row").withField("text", text).alias("row"),
        "result.n_lines",
        "result.removed_lines",
        "n_near_lines",
    )
    return unpack_rows(result, "n_lines", "removed_lines", "n_near_lines")


def find_matching_line_pairs(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Find all pairs of distinct matching lines, identifying each line by its first occurrence.

    Returns ``doc_id``, ``position``, ``earlier_doc_id``, ``earlier_position`` and ``distance``,
    which explain the near duplicates that :func:`dedup_lines` removes. Nulls and duplicate rows are
    handled as in that function.
    """
    entries = _build_candidate_entries(
        materialize_as_parquet(_index_distinct_lines(docs, matching), "lines"),
        docs,
        matching,
    )
    return union_all(
        pairs.select(
            "later.place.identity.doc_id",
            "later.place.position",
            F.col("earlier.place.identity.doc_id").alias("earlier_doc_id"),
            F.col("earlier.place.position").alias("earlier_position"),
            _edit_distance(matching).alias("distance"),
        )
        for pairs in _join_earlier_matches(entries, matching, "inner")
    ).distinct()


def _build_candidate_entries(
    lines: DataFrame, docs: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return candidate lines with their text, one row per key that collides with another line."""
    collisions = materialize_as_parquet(_find_key_collisions(lines), "meetings")
    candidates = materialize_as_parquet(
        _with_line_texts(lines.join(collisions, "line", "semi"), docs, matching),
        "suspects",
    )
    return _split_hot_keys(collisions, candidates, matching).join(candidates, "line")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _segment_key(
    line: Column,
    boundaries: Sequence[Column],
    group_key: Column,
    number: int,
    shift: int,
) -> Column:
    start = boundaries[number]
    end = boundaries[number + 1]
    return F.xxhash64(
        group_key, F.lit(number), F.substring(line, start + (shift + 1), end - start)
    )


def _index_distinct_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the id, first occurrence and keys of each distinct line. Short lines have no probes.

    A line's segment hashes together identify it, so its text doesn't need to be shuffled.
    """
    text, length = F.col("text"), F.col("length")
    probes = [
        matching.probes(
            text,
            matching.even_cuts(length - length_diff),
            length - length_diff,
            length_diff,
        )
        for length_diff in range(matching.max_edits + 1)
    ]
    return (
        docs.select(document_key().alias("identity"), "text")
        .select("identity", F.posexplode(_split_lines(text)).alias("position", "text"))
        .filter(text.rlike(WORD_PATTERN))
        .withColumn("length", F.length(text))
        .groupBy(
            matching.segments(text, matching.even_cuts(length), length).alias(
                "segments"
            )
        )
        .agg(
            F.min(F.struct("identity", "position")).alias("place"),
            F.first(
                F.when(matching.allowed_edits(length) > 0, F.concat(*probes))
            ).alias("probes"),
        )
        .withColumn("line", F.monotonically_increasing_id())
    )


def _find_key_collisions(lines: DataFrame) -> DataFrame:
    """Return one row per line and key on which it collides with another line.

    ``indexed`` is whether the line is indexed under that key, and ``crowd`` is how many lines are.
    """
    lines = lines.filter(F.isnotnull("probes"))
    index = materialize_as_parquet(
        lines.select("line", F.explode("segments").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("crowd"), F.min("line").alias("holder")),
        "segment-index",
    )
    probes = lines.select(
        "line",
        F.size("segments").alias("own"),
        F.posexplode(F.concat("segments", "probes")),
    ).select(
        "line",
        F.col("col").alias("key"),
        (F.col("pos") < F.col("own")).alias("indexed"),
    )
    is_singleton = F.col("crowd") == 1
    hits = probes.join(index.hint("shuffle_hash"), "key").filter(
        ~is_singleton | (F.col("line") != F.col("holder"))
    )
    # Lines that share a key find each other. A key's only indexed line is emitted by its probe hits.
    # Nesting the key gives the aggregation its own shuffle, so the join can still split a hot key.
    probe_entry = F.struct("key", "line", "indexed")
    index_entry = F.struct(
        "key", F.col("holder").alias("line"), F.lit(True).alias("indexed")
    )
    entries = F.when(is_singleton, F.array(probe_entry, index_entry)).otherwise(
        F.array(probe_entry)
    )
    return (
        hits.select("crowd", F.inline(entries))
        .groupBy("key", "crowd", "line")
        .agg(F.bool_or("indexed").alias("indexed"))
    )


def _with_line_texts(
    lines: DataFrame, docs: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    lines_by_doc = lines.groupBy("place.identity").agg(
        F.collect_list(F.struct("line", "place")).alias("wanted")
    )
    lines_with_text = let_bind(
        _split_lines(F.col("text")),
        lambda texts: F.transform(
            "wanted",
            lambda line: line.withField("text", texts[line["place"]["position"]]),
        ),
    )
    return (
        docs.select(document_key().alias("identity"), "text")
        .join(lines_by_doc.hint("shuffle_hash"), "identity")
        .select(F.inline(lines_with_text))
        .distinct()
        .withColumn("parity", bigram_parity(F.col("text")))
        .withColumn("edits", matching.allowed_edits(F.length("text")))
    )


def _split_hot_keys(
    collisions: DataFrame, candidates: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Re-index the lines under each hot key as a group with its own segment boundaries."""
    is_hot_key = F.col("crowd") > matching.crowd_lines
    if collisions.filter(is_hot_key).isEmpty():
        return collisions
    hot_lines = collisions.filter(is_hot_key).join(
        candidates.select("line", "text"), "line"
    )
    is_sampled = F.col("indexed") & (
        F.pmod(F.xxhash64("line"), "crowd") < _SAMPLE_LINES
    )
    groups = (
        hot_lines.filter("indexed")
        .groupBy("key", F.length("text").alias("length"))
        .agg(
            F.collect_list(F.when(is_sampled, letters(F.col("text")))).alias(
                "specimens"
            )
        )
        .select("key", "length", _variability_balanced_cuts(matching).alias("cuts"))
    )

    text = F.col("text")
    group_key = F.col("key")
    no_keys = F.array().cast("array<long>")
    boundaries = [F.col("cuts")[n] for n in range(matching.max_edits + 2)]
    extra_length = F.length(text) - F.col("length")
    segment_keys = matching.segments(text, boundaries, group_key)
    probes = [
        F.when(
            extra_length == length_diff,
            matching.probes(text, boundaries, group_key, length_diff),
        ).otherwise(no_keys)
        for length_diff in range(matching.max_edits + 1)
    ]
    unshifted_probes = F.when(
        ~F.col("indexed") & (extra_length == 0), segment_keys
    ).otherwise(no_keys)
    reindexed = join_lookup(
        hot_lines, materialize_as_parquet(groups, "families"), ["key"], ["line"]
    ).select(
        "line",
        F.when(F.col("indexed"), segment_keys).otherwise(no_keys).alias("segments"),
        F.concat(unshifted_probes, *probes).alias("probes"),
    )
    return collisions.filter(~is_hot_key).unionByName(
        materialize_as_parquet(_find_key_collisions(reindexed), "meetings")
    )


def _variability_balanced_cuts(matching: LineMatchConfig) -> Column:
    """Return boundaries that spread the variability of the sampled lines evenly over segments."""
    length = F.col("length")

    def repeat_per_entropy_bit(position: Column) -> Column:
        n_distinct = F.size(
            F.array_distinct(F.transform("specimens", lambda line: line[position]))
        )
        return F.array_repeat(
            position, F.log2(F.greatest(n_distinct, F.lit(1))).cast("int")
        )

    def select_boundaries(positions: Column) -> Column:
        interior = [
            F.get(positions, rank)
            for rank in matching.even_cuts(F.size(positions))[1:-1]
        ]
        return F.array(
            F.lit(0), *[F.coalesce(position, F.lit(0)) for position in interior], length
        )

    return let_bind(
        F.flatten(
            F.transform(F.sequence(F.lit(0), length - 1), repeat_per_entropy_bit)
        ),
        select_boundaries,
    )


def _near_copies(entries: DataFrame, matching: LineMatchConfig) -> DataFrame:
    return (
        union_all(_join_earlier_matches(entries, matching, "semi"))
        .select("line")
        .distinct()
    )


def _edit_distance(matching: LineMatchConfig) -> Column:
    return banded_levenshtein(
        F.col("later.text"), F.col("earlier.text"), matching.max_edits
    )


def _join_earlier_matches(
    entries: DataFrame, matching: LineMatchConfig, how: str
) -> list[DataFrame]:
    """Return salted joins of ``later`` entries to matching ``earlier`` entries on a shared key."""
    n_buckets = F.ceil(F.col("crowd") / matching.block_lines)
    index_side = entries.filter("indexed").withColumn(
        "block", F.pmod(F.xxhash64("line"), n_buckets)
    )
    probe_side = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), n_buckets - 1))
    )
    allowed_edits = F.least("later.edits", "earlier.edits")
    passes_prefilter = passes_parity_filter(
        F.col("later.parity"), F.col("earlier.parity"), allowed_edits
    ) & (F.col("earlier.place") < F.col("later.place"))
    join_condition = [
        F.col("later.key") == F.col("earlier.key"),
        F.col("later.block") == F.col("earlier.block"),
        F.when(passes_prefilter, _edit_distance(matching)).otherwise(
            matching.max_edits + 1
        )
        <= allowed_edits,
    ]
    # Join both ways: only the shorter line is found in the index, and it may be earlier or later.
    return [
        later.alias("later").join(
            earlier.alias("earlier").hint("merge"), join_condition, how
        )
        for later, earlier in [
            (probe_side, index_side),
            (index_side, probe_side.filter("not indexed")),
        ]
    ]


def _remove_duplicate_lines(text: Column, keep_positions: Column) -> Column:
    def rewrite_text(lines: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(lines) - 1)

        def drop_duplicates(content_positions: Column) -> Column:
            removed = F.array_except(content_positions, keep_positions)
            remaining = F.transform(
                F.array_except(positions, removed), lambda i: lines[i]
            )
            return F.struct(
                F.concat_ws("\n", remaining).alias("text"),
                F.size(content_positions).cast("long").alias("n_lines"),
                removed.alias("removed_lines"),
            )

        return let_bind(
            F.filter(positions, lambda i: lines[i].rlike(WORD_PATTERN)), drop_duplicates
        )

    return let_bind(_split_lines(text), rewrite_text)
