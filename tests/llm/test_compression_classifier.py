import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from renewcast.llm import queries
from renewcast.llm.compression_classifier import CompressionClassifier, FitSettings
from tests.llm.made_up import documents, edge_case_rows, prose


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def _labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def _noisy_uppercase_text(rng: random.Random, words: int) -> str:
    return prose(rng, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def sample_scores(spark, sample_folder):
    return sorted(queries.quality_scores(spark, sample_folder).collect())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [(n, (_noisy_uppercase_text, prose)[n % 2](rng, 150)) for n in range(200)]
    labels_df = _labels_df(spark, [(n, n % 2) for n in range(200)])
    settings = FitSettings(
        60, 40_000, good_dictionary_bytes=4096, bad_dictionary_bytes=4096
    )
    return CompressionClassifier.fit(documents(spark, texts), labels_df, settings)


def test_held_out_scores_are_accurate_and_calibrated(
    sample_scores, sample_texts, sample_quality
):
    assert [row.doc_id for row in sample_scores] == sorted(sample_texts)
    assert all(row.held_out == _is_held_out(row.doc_id) for row in sample_scores)
    assert all(row.predicted == (row.score >= 0.3) for row in sample_scores)
    held_out_rows = [
        row for row in sample_scores if row.held_out and row.doc_id in sample_quality
    ]
    num_correct = sum(
        row.predicted == sample_quality[row.doc_id] for row in held_out_rows
    )
    squared_error = sum(
        (row.score - sample_quality[row.doc_id]) ** 2 for row in held_out_rows
    )
    assert num_correct / len(held_out_rows) >= 0.97
    assert squared_error / len(held_out_rows) <= 0.02


def test_held_out_labels_do_not_affect_scores(
    spark, sample_folder, sample_scores, sample_quality, tmp_path
):
    flipped_labels = [
        1 - label if _is_held_out(doc_id) else label
        for doc_id, label in sample_quality.items()
    ]
    labels_table = pa.table({"doc_id": list(sample_quality), "quality": flipped_labels})
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    assert (
        sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sample_scores
    )


def test_end_of_long_text_affects_score(model):
    rng = random.Random(9)
    prefix = prose(rng, 2000)
    clean_score, noisy_score = model.scores(
        pa.array([prefix, prefix + _noisy_uppercase_text(rng, 9000)], pa.binary())
    )
    assert clean_score.as_py() > 0.9 and noisy_score.as_py() < 0.3
    assert max(len(model.dictionaries.good), len(model.dictionaries.bad)) <= 4096


def test_uninformative_texts_score_near_base_rate(spark):
    rng = random.Random(11)
    docs_df = documents(spark, [(n, prose(rng, 100)) for n in range(1000)])
    labels_df = _labels_df(spark, [(n, int(n % 10 > 0)) for n in range(1000)])
    model = CompressionClassifier.fit(
        docs_df, labels_df, FitSettings(100, 1 << 20, 4096, 4096)
    )
    scores = model.scores(pa.array([prose(rng, 100).encode() for _ in range(200)]))
    assert scores.to_numpy().mean() == pytest.approx(0.9, abs=0.03)


def test_edge_case_rows_get_valid_probabilities(model, odd_docs, no_docs):
    scores = [row.score for row in model.with_scores(odd_docs).collect()]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]
    assert model.with_scores(no_docs).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(41, 1), (50, 1), (0, 0), (5, None), (None, 0), (6, 0), (6, 1)], 0.75),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, labels, expected
):
    model = CompressionClassifier.fit(odd_docs, _labels_df(spark, labels))
    scored_rows = model.with_scores(odd_docs).collect()
    assert all(row.score == pytest.approx(expected) for row in scored_rows)


def test_fits_with_one_example_per_class(spark, odd_docs):
    model = CompressionClassifier.fit(odd_docs, _labels_df(spark, [(40, 1), (14, 0)]))
    assert all(0 <= row.score <= 1 for row in model.with_scores(odd_docs).collect())
