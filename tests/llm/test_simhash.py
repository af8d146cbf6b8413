import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from renewcast.llm import queries, simhash
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    reference_connected_components,
    edge_case_rows,
    prose,
)


def _reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def _expected_groups(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {
        doc_id: _reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sorted(
        (n, fingerprints[n], group)
        for n, group in reference_connected_components(fingerprints, edges).items()
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _fingerprints_df(spark, values):
    return spark.createDataFrame(
        [(_to_signed_int64(value),) for value in values], "fingerprint long"
    )


@pytest.mark.parametrize("code", [simhash.SHORT_CODE, simhash.LONG_CODE])
@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(
    spark, as_if_large, code, distance
):
    rng = random.Random(2)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted({*values, *(1 << bit for bit in range(64))}, key=_to_signed_int64)

    actual = simhash.find_fingerprint_pairs(
        _fingerprints_df(spark, values), distance, code
    ).collect()

    expected_pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    ]
    assert sorted(actual) == [
        (_to_signed_int64(a), _to_signed_int64(b)) for a, b in expected_pairs
    ]


def test_only_hot_bucket_fingerprints_need_long_code(spark):
    uniform = range(3 << 20, (3 << 20) + 200)
    skewed = [n << 40 | 7 for n in range(200)]
    assert (
        simhash.find_hot_bucket_fingerprints(_fingerprints_df(spark, uniform)).collect()
        == []
    )
    actual = simhash.find_hot_bucket_fingerprints(
        _fingerprints_df(spark, [*uniform, *skewed])
    ).collect()
    assert sorted(row.fingerprint for row in actual) == skewed


@pytest.mark.parametrize("distance", [2, 3])
def test_finds_each_pair_once_within_across_and_outside_hot_buckets(
    spark, as_if_large, distance
):
    rng = random.Random(4)
    base_fingerprint = rng.getrandbits(64)
    values = [
        base_fingerprint ^ n << 56 ^ low_bits for n in range(150) for low_bits in (0, 3)
    ]
    values += [rng.getrandbits(64) for _ in range(50)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(set(values), key=_to_signed_int64)
    fingerprints_df = _fingerprints_df(spark, values)

    actual = simhash.find_pairs_skew_aware(fingerprints_df, distance).collect()

    expected_pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    ]
    assert sorted(map(sorted, actual)) == [
        [_to_signed_int64(a), _to_signed_int64(b)] for a, b in expected_pairs
    ]
    hot_fingerprints = {
        row.fingerprint
        for row in simhash.find_hot_bucket_fingerprints(fingerprints_df).collect()
    }
    assert {len(hot_fingerprints.intersection(pair)) for pair in actual} == {0, 1, 2}


def test_sample_clusters_match_brute_force(spark, sample_folder, sample_texts):
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in _expected_groups(sample_texts)
    ]
    assert sorted(queries.simhash_dedup(spark, sample_folder).collect()) == expected


def test_transitive_near_duplicates_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    texts = [prose(rng, 600) for _ in range(5)]
    for n in range(150):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = f"edit{n}"
        texts.append(" ".join(words))
    expected = [
        (n, _to_signed_int64(fp), group)
        for n, fp, group in _expected_groups(dict(enumerate(texts)))
    ]
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})
    assert (
        sorted(simhash.cluster_by_simhash(documents(spark, enumerate(texts))).collect())
        == expected
    )


def test_clustering_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = [
        (doc_id, _to_signed_int64(_reference_fingerprint(text)))
        for doc_id, text, *_ in edge_case_rows()
    ]
    expected = [(doc_id, fp, doc_id if fp else 0) for doc_id, fp in fingerprints]
    assert Counter(simhash.cluster_by_simhash(odd_docs).collect()) == Counter(expected)
    assert simhash.cluster_by_simhash(no_docs).collect() == []


def test_keeps_exactly_one_row_per_cluster(spark, as_if_large, odd_docs):
    text = prose(random.Random(3), 4000)
    duplicates = [(100 + n, text) for n in range(40)] + [
        (99, text + " more"),
        (150, text.capitalize()),
    ]
    docs_df = odd_docs.unionByName(
        documents(spark, duplicates), allowMissingColumns=True
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    expected = [0, *range(4, 15), 40, 41, None, 50, 51, 51, 99]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)
