import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from renewcast.llm import queries, tokenizing
from renewcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, bytes_to_unicode
from renewcast.llm.token_counts import with_token_counts
from renewcast.llm.tokenizing import BatchEncoder, SplitBoundaries, get_tokenizer_path
from renewcast.llm.workers import slices_by_size
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    get_executed_plan,
)

TRICKY_TEXTS = st.lists(st.text(" \n\t\r  ́'sSé1.日🙂", max_size=24), max_size=6)


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def word_encoder(word_library):
    return BatchEncoder(word_library)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_ranks(get_tokenizer_path(queries.BYTE_RANKS_FILE))


def _reference_encoding(name: str) -> tiktoken.Encoding:
    with open(get_tokenizer_path(name), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_library():
    return _reference_encoding(queries.BYTE_RANKS_FILE)


def test_batches_are_balanced_by_bytes_not_rows():
    sizes = np.array([4, 4, 4, 30, 0, 1, 1, 1, 7, 1])
    actual = [sizes[batch].tolist() for batch in slices_by_size(sizes, 10)]
    assert actual == [[4, 4], [4], [30], [0, 1, 1, 1, 7], [1]]


def test_splits_before_last_consecutive_space_and_after_words():
    texts = pa.array(["skipped", "a  b,,\nc ", "", " d 1, e", ","])[1:]
    segments, offsets = SplitBoundaries(spaces=b" \n", marks=b",").cut(texts)
    assert segments.to_pylist() == ["a ", " b", ",,", "\nc ", " d", " 1,", " e", ","]
    assert offsets.tolist() == [0, 4, 4, 7, 8]


def test_special_tokens_are_never_split(word_encoder):
    assert (
        b"." in word_encoder.boundaries.marks
        and b"|" not in word_encoder.boundaries.marks
    )


@settings(deadline=None, max_examples=300, database=None)
@given(TRICKY_TEXTS)
def test_segmented_encoding_matches_full_text_encoding(
    word_library, word_encoder, codec, rank_library, texts
):
    batch = pa.array(texts, pa.string())
    expected = [
        word_library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert word_encoder.encode(batch).to_pylist() == expected
    assert word_encoder.count(batch).to_pylist() == [len(ids) for ids in expected]
    assert codec.encoder.encode(batch).to_pylist() == list(
        map(rank_library.encode_ordinary, texts)
    )


def test_full_cache_does_not_change_encoding(word_library, sample_texts, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    encoder = BatchEncoder(word_library)
    for text in list(sample_texts.values())[:20]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            word_library.encode(text).ids
        ]


def test_does_not_split_on_spaces_when_tokens_span_them():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "of the": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"of the|\S+"), "removed", invert=True
    )
    tokenizer.enable_truncation(2)
    encoder = BatchEncoder(tokenizer)
    assert b" " not in encoder.boundaries.spaces
    assert encoder.encode(pa.array(["one of the few"])).to_pylist() == [[0, 1, 0]]


def test_token_counts_handle_edge_cases_without_shuffle(
    odd_docs, no_docs, word_library, word_encoder
):
    counts_df = with_token_counts(odd_docs, word_encoder, batch_bytes=100)
    expected = [
        (
            len((text or "").encode()),
            len(word_library.encode(text or "", add_special_tokens=False)),
        )
        for _, text, *_ in edge_case_rows()
    ]
    assert counts_df.select("n_bytes", "n_tokens").collect() == expected
    assert "Exchange" not in get_executed_plan(counts_df)
    assert with_token_counts(no_docs, word_encoder).collect() == []


def test_sample_token_counts_match_reference(
    spark, sample_folder, sample_texts, word_library
):
    counts = map(len, word_library.encode_batch(list(sample_texts.values())))
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(sample_texts.items(), counts)
    ]
    assert sorted(queries.token_counts(spark, sample_folder).collect()) == sorted(
        expected
    )


def test_bytes_to_unicode_matches_byte_level_alphabet():
    assert sorted(bytes_to_unicode()) == sorted(pre_tokenizers.ByteLevel.alphabet())


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(odd_docs, no_docs, name):
    codec = ByteBpe.from_ranks(get_tokenizer_path(name))
    reference = _reference_encoding(name)
    decoded_df = codec.decode(codec.encode(odd_docs)).select(
        "ids", "decoded_text", "row"
    )
    texts = [text or "" for _, text, *_ in edge_case_rows()]
    assert decoded_df.collect() == [
        (reference.encode_ordinary(text), text, "mine") for text in texts
    ]
    assert codec.decode(codec.encode(no_docs)).collect() == []


def test_offsets_match_tokenizers_library(spark, codec):
    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    for row in codec.encode(documents(spark, enumerate(EDGE_CASE_TEXTS))).collect():
        assert (
            list(zip(row.starts, row.ends)) == reference.encode(row.text or "").offsets
        )


def test_partial_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, codec, rank_library
):
    ids = rank_library.encode_ordinary("a🙂")
    id_lists = [ids[:-1], ids[-1:], [ids[0], 60_000, -1, None], [], None]
    rows = codec.decode(
        spark.createDataFrame([(x,) for x in id_lists], "ids array<int>")
    ).collect()
    assert rows[0].decoded_bytes + rows[1].decoded_bytes == "a🙂".encode()
    assert rows[0].decoded_text == "a�" and set(rows[1].decoded_text) == {"�"}
    assert [row.decoded_text for row in rows[2:]] == ["a���", "", ""]


def test_sample_round_trip_digests_match_reference(
    spark, sample_folder, sample_texts, rank_library
):
    def compute_digests(text: str) -> tuple:
        ids = rank_library.encode_ordinary(text)
        serialized_ids = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert sorted(
        queries.byte_bpe_round_trip(spark, sample_folder).collect()
    ) == sorted(expected)
