"""Distributed reads and writes of a tokenized corpus as a folder of seekable zstandard shards.

Each task attempt writes a uniquely named shard. The Parquet ``manifest`` is written last and lists
only the shards of successful attempts, so partial output from a lost executor is never read. The
folder can be on any file system that every executor can access through ``pyarrow.fs``.
"""

import itertools
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.llm.corpus import sanitize_text
from renewcast.llm.token_shards import DOCUMENT_DTYPE, ShardReader, ShardWriter
from renewcast.llm.tokenizing import BatchEncoder
from renewcast.llm.workers import BATCH_BYTES, slices_by_size, byte_sizes, share
from renewcast.operators.sequences import RunningSum, Sequences
from renewcast.operators.skew import find_hot_keys
from renewcast.runtime import materialize_as_parquet

_SHARD_SCHEMA = "shard long, file string, first_id long, last_id long, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: BatchEncoder,
    end_id: int,
    frame_bytes: int = 64 << 10,
) -> DataFrame:
    """Tokenize each untruncated ``text``, append ``end_id``, and write the ids in ``doc_id`` order.

    Uses one shuffle and writes one shard per shuffle partition. Token ids take two bytes if the
    vocabulary fits, otherwise four. Returns the manifest, or raises ``FileExistsError`` if the
    folder already has one.

    A null or empty text is stored as just ``end_id``. Rows with the same ``doc_id`` are all
    written, ordered by text prefix and then by hash; a hot key may span several shards. Null ids
    sort last. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, files.join(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files.")
    uri = files.qualify_path(spark, folder)
    encoder_bc = share(spark, encoder)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.zst"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}", compression=None) as out:
            writer = ShardWriter(out, id_bytes, frame_bytes)
            for batch in itertools.chain([first_batch], batches):
                for chunk in slices_by_size(byte_sizes(batch["text"]), BATCH_BYTES):
                    writer.add(*_encoded(batch[chunk], encoder_bc.value, end_id))
            documents = writer.finish()
        yield _build_manifest_row(shard_id, file_name, documents)

    shards = materialize_as_parquet(
        _range_partition_by_id(docs).mapInArrow(write_shard, _SHARD_SCHEMA), "shards"
    )
    manifest = (
        Sequences.few(shards).scan(["shard"], start=RunningSum("n_tokens")).rows()
    )
    manifest = manifest.withColumn("start", F.col("start") - F.col("n_tokens"))
    manifest.write.parquet(files.join(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its file name, ``doc_id`` range, size and token offset."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        files.join(folder, "manifest")
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids``, with one task per shard.

    If ``doc_ids`` is given, only the shards and frames containing those documents are read, and
    unknown ids are ignored. Every frame read is validated against its checksum. Token ids are
    returned as an array or, with ``as_bytes``, as packed little-endian unsigned 32-bit integers
    that a data loader can view without copying.
    """
    uri = files.qualify_path(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.asarray(doc_ids, np.int64))
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            if requested_ids is None or _shard_may_contain(shard, requested_ids):
                with fs.open_input_file(f"{path}/{shard['file']}") as source:
                    yield from _documents(
                        ShardReader(source), shard["start"], requested_ids, as_bytes
                    )

    shards = read_manifest(spark, folder)
    return shards.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(
        read_shards,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort ``doc_id`` and ``text`` by id. Only hot keys need a secondary
    partition key, so sampling the range boundaries doesn't read the text of any other rows.
    """
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    id_order = F.col("doc_id").asc_nulls_last()
    tiebreaker = F.struct(
        F.left("text", F.lit(32)).alias("opening"), F.xxhash64("text").alias("content")
    )
    if hot_keys := find_hot_keys(df.select("doc_id"), "doc_id"):
        # Duplicate rows differ only in their generated id; materialize it to keep retries stable.
        secondary_key = F.struct(
            tiebreaker.alias("tie"), F.monotonically_increasing_id().alias("number")
        )
        hot_df = materialize_as_parquet(
            df.filter(hot_keys.matches()).withColumn("place", secondary_key), "hot-ids"
        )
        df = df.filter(~hot_keys.matches()).unionByName(
            hot_df, allowMissingColumns=True
        )
        partitioned_df = df.repartitionByRange(id_order, "place")
    else:
        partitioned_df = df.repartitionByRange(id_order)
    return (
        partitioned_df.withColumn("tie", tiebreaker)
        .sortWithinPartitions(id_order, "tie")
        .select("doc_id", "text")
    )


def _encoded(
    batch: pa.RecordBatch, encoder: BatchEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids = encoder.encode(batch["text"])
    offsets = token_ids.offsets.to_numpy()
    documents = np.empty(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["unnamed"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)


def _build_manifest_row(
    shard_id: int, file_name: str, documents: np.ndarray
) -> pa.RecordBatch:
    non_null_ids = documents["doc_id"][~documents["unnamed"]]
    first_id, last_id = (
        (non_null_ids[0], non_null_ids[-1]) if len(non_null_ids) else (None, None)
    )
    return pa.record_batch(
        {
            "shard": [shard_id],
            "file": [file_name],
            "first_id": pa.array([first_id], pa.int64()),
            "last_id": pa.array([last_id], pa.int64()),
            "n_documents": [len(documents)],
            "n_tokens": [int(documents["n_tokens"].sum())],
        }
    )


def _shard_may_contain(shard: dict, sorted_ids: np.ndarray) -> bool:
    first_id = shard["first_id"]
    last_id = shard["last_id"]
    return first_id is not None and sorted_ids.searchsorted(
        first_id
    ) < sorted_ids.searchsorted(last_id, "right")


def _documents(
    reader: ShardReader,
    shard_offset: int,
    requested_ids: np.ndarray | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    indices = (
        np.arange(len(reader.documents))
        if requested_ids is None
        else reader.find(requested_ids)
    )
    for chunk in slices_by_size(
        reader.documents["n_tokens"][indices], BATCH_BYTES // 4
    ):
        records = reader.documents[indices[chunk]]
        token_arrays = reader.read(indices[chunk])
        token_ids = [
            ids.astype("<u4").tobytes() if as_bytes else ids.astype(np.int32)
            for ids in token_arrays
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    records["doc_id"].copy(), mask=records["unnamed"].copy()
                ),
                "start": shard_offset + reader.starts[indices[chunk]],
                "ids": token_ids,
            }
        )
