import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from renewcast.runtime import materialize_as_parquet
from tests.llm.made_up import DOCUMENTS_SCHEMA, WORD_PATTERN, documents, prose

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(
    spark, sample_folder, sample_quality
):
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    results = []
    schema = docs_df.dtypes
    for name, stage in STAGES.items():
        assert docs_df.dtypes == schema
        docs_df = materialize_as_parquet(stage(spark, docs_df, sample_folder), name)
        results.append(docs_df.collect())
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    ids = [{row.doc_id for row in rows} for rows in results]
    assert ids[0] > ids[1] >= ids[2] > ids[3] == ids[4]
    assert not any(sample_quality.get(row.doc_id) == 0 for row in filtered)
    lines = [
        line
        for row in line_deduped
        for line in row.text.split("\n")
        if WORD_PATTERN.search(line)
    ]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2, 3}
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, sample_folder).collect()) == sorted(
        encoded
    )


def test_line_dedup_removes_duplicate_passage_and_keeps_rest_of_document(
    spark, sample_folder
):
    rng = random.Random(10)
    passage = prose(rng, 60)
    unique_text = prose(rng, 30)
    docs_df = documents(
        spark, [(1, passage), (2, f"{unique_text}\n{passage}"), (3, passage), (4, "")]
    )
    deduped_df = corpus_pipeline.line_dedup(spark, docs_df, sample_folder)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: passage,
        2: unique_text,
        4: "",
    }


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample_folder, odd_docs, no_docs, name
):
    result_df = STAGES[name](spark, odd_docs, sample_folder)
    assert result_df.collect()
    if name != "byte_bpe":
        assert result_df.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
    assert STAGES[name](spark, no_docs, sample_folder).collect() == []
