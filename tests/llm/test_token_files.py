import io
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from renewcast.llm import queries
from renewcast.llm.__main__ import main
from renewcast.llm.token_files import read_token_files, write_token_files
from renewcast.llm.token_shards import (
    DOCUMENT_DTYPE,
    CorruptShardError,
    ShardReader,
    ShardWriter,
)
from renewcast.llm.tokenizing import BatchEncoder, get_tokenizer_path
from tests.llm.made_up import documents, edge_case_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY_FILE))


class CountingFile(io.BytesIO):
    fetched = 0

    def read(self, size):
        self.fetched += size
        return super().read(size)


def _build_shard(id_bytes: int = 2) -> tuple[bytes, list[np.ndarray]]:
    rng = np.random.default_rng(0)
    ids = [
        rng.integers(0, 256**id_bytes, size)
        for size in [*rng.integers(1, 300, 400), 9000, 1]
    ]
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, id_bytes, frame_bytes=2048)
    records = np.array(
        [(10 * n, False, len(tokens)) for n, tokens in enumerate(ids)], DOCUMENT_DTYPE
    )
    for batch in (slice(150), slice(150, None)):
        writer.add(records[batch], np.concatenate(ids[batch]))
    writer.finish()
    return buffer.getvalue(), ids


def _expected_stored_rows(rows, tokenizer) -> list[tuple]:
    """Return the expected token file rows, sorted by doc_id (nulls last) and then by text."""
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    return expected


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_shard_is_valid_zstandard_and_round_trips(id_bytes):
    data, ids = _build_shard(id_bytes)
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert decompressed == np.concatenate(ids).astype(f"<u{id_bytes}").tobytes()
    actual = ShardReader(io.BytesIO(data)).read(np.arange(len(ids)))
    assert [tokens.tolist() for tokens in actual] == [tokens.tolist() for tokens in ids]


def test_single_document_lookup_reads_one_frame():
    data, ids = _build_shard()
    source = CountingFile(data)
    reader = ShardReader(source)
    source.fetched = 0
    (actual,) = reader.read(reader.find(np.array([2000, 2001])))
    assert actual.tolist() == ids[200].tolist()
    assert source.fetched < 2100 < len(data) / 50


def test_corruption_is_detected_and_isolated_to_its_frame():
    data, ids = _build_shard()

    def flip_bit(offset: int) -> io.BytesIO:
        # Deliberately corrupt a copy of the shard for this test.
        return io.BytesIO(
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
        )

    reader = ShardReader(flip_bit(100))
    assert next(reader.read(np.array([300]))).tolist() == ids[300].tolist()
    with pytest.raises(CorruptShardError):
        next(reader.read(np.array([0])))
    for corrupt_file in (
        flip_bit(len(data) - 3000),
        io.BytesIO(data[:-5]),
        io.BytesIO(b""),
    ):
        with pytest.raises(CorruptShardError):
            ShardReader(corrupt_file)


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, as_if_large, odd_docs, library, tmp_path
):
    output_dir = str(tmp_path / "with space")
    encoder = BatchEncoder(library)
    manifest_df = write_token_files(
        odd_docs, output_dir, encoder, end_id=2, frame_bytes=256
    )
    (tmp_path / "with space" / "tokens-000000-failed.zst").write_bytes(
        b"left by a lost task"
    )

    expected = _expected_stored_rows([row[:2] for row in edge_case_rows()], library)
    assert manifest_df.count() > 1
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    subset_df = read_token_files(spark, output_dir, doc_ids=[51, 0, 999]).orderBy(
        "start"
    )
    assert subset_df.collect() == [row for row in expected if row[0] in (0, 51)]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, encoder, end_id=2)


@pytest.mark.parametrize("hot_id", [30, None])
def test_hot_key_rows_are_split_across_shards(
    spark, as_if_large, library, tmp_path, hot_id
):
    rows = [(n, f"text {n}") for n in range(60)]
    rows += [(hot_id, "one and the same")] * 240 + [
        (hot_id, f"variant {n}") for n in range(100)
    ]

    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), BatchEncoder(library), 2
    )

    assert max(shard.n_documents for shard in manifest_df.collect()) < 150
    expected = _expected_stored_rows(rows, library)
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected
    subset_df = read_token_files(spark, str(tmp_path), doc_ids=[30]).orderBy("start")
    assert subset_df.collect() == [row for row in expected if row[0] == 30]


def test_empty_input_writes_empty_corpus(spark, no_docs, library, tmp_path):
    assert (
        write_token_files(no_docs, str(tmp_path), BatchEncoder(library), 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_checksums_match_reference(
    spark, as_if_large, sample_folder, sample_texts, library
):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in _expected_stored_rows(sample_texts.items(), library)
    ]
    assert sorted(queries.token_files(spark, sample_folder).collect()) == expected


def test_cli_writes_token_files_and_document_index(spark, data_root, tmp_path):
    tables_dir, tokens_dir, index_dir = map(
        str, (data_root / "sf0.001", tmp_path / "tokens", tmp_path / "list")
    )
    main(
        [
            "token_files",
            "--tables",
            tables_dir,
            "--target",
            tokens_dir,
            "--out",
            index_dir,
        ]
    )
    (index_row,) = spark.read.parquet(index_dir).filter("doc_id = 7").collect()
    (stored_row,) = read_token_files(spark, tokens_dir, doc_ids=[7]).collect()
    assert (stored_row.start, len(stored_row.ids)) == (
        index_row.start,
        index_row.n_tokens,
    )
