"""Reader and writer for a single shard of token ids in the zstandard seekable format.

::

    data frames   independent zstandard frames, each with the little-endian ids of whole documents
    index frame   skippable: bytes per id, one record per document, and a checksum of both
    seek table    skippable: compressed size, decompressed size and checksum per frame; then a footer

Any zstandard tool can decompress a shard to its raw token ids. :class:`ShardReader` reads the
metadata at the end of the file, then fetches only the frames containing the requested documents.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from renewcast.llm.workers import slices_by_size, list_offsets

# Magic numbers and checksum flag of the zstandard seekable format, plus our index frame's magic.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_INDEX_MAGIC = 0x184D2A50

_SKIPPABLE, _SKIPPABLE_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(payload)) + payload


class ShardWriter:
    """Streams documents to ``out`` in frames of at most ``frame_bytes`` before compression.

    A document larger than that gets its own frame.
    """

    def __init__(self, out: BinaryIO, id_bytes: int, frame_bytes: int):
        self._out = out
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._frames: list[tuple[int, int, int]] = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        offsets = list_offsets(documents["n_tokens"])
        token_ids = token_ids.astype(f"<u{self._id_bytes}")
        for chunk in slices_by_size(
            np.diff(offsets) * self._id_bytes, self._frame_bytes
        ):
            uncompressed = token_ids[
                offsets[chunk.start] : offsets[chunk.stop]
            ].tobytes()
            self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents.append(documents)

    def finish(self) -> np.ndarray:
        """Write the index and seek table, and return all document records."""
        documents = np.concatenate(self._documents)
        index = bytes([self._id_bytes]) + documents.tobytes()
        index += _checksum(index).to_bytes(4, "little")
        self._write_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        self._out.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))
        return documents

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._out.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class ShardReader:
    """Random-access reader for a shard in a seekable ``source``.

    ``documents`` holds the ``DOCUMENT_DTYPE`` records and ``starts`` holds their token offsets.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.seek(0, 2) - _FOOTER_BYTES
        n_frames, _, magic = struct.unpack(
            _FOOTER, self._bytes(table_end, _FOOTER_BYTES)
        )
        if magic != _FOOTER_MAGIC or not n_frames:
            raise CorruptShardError("The file doesn't end in a seek table.")
        table_size = n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._bytes(table_end - table_size, table_size), _FRAME_DTYPE
        )
        self._positions = list_offsets(self._frames["stored"])

        index_frame = self._stored_frame(n_frames - 1)
        index = index_frame[_SKIPPABLE_BYTES:-4]
        checksum = int.from_bytes(index_frame[-4:], "little")
        if _checksum(index) != checksum:
            raise CorruptShardError("The document index doesn't match its checksum.")
        self._id_bytes = index[0]
        self._frame_starts = list_offsets(self._frames["plain"][:-1]) // self._id_bytes
        self.documents = np.frombuffer(index, DOCUMENT_DTYPE, offset=1)
        self.starts = list_offsets(self.documents["n_tokens"])

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the documents matching ``doc_ids``, in file order."""
        has_id = ~self.documents["unnamed"]
        return np.flatnonzero(has_id & np.isin(self.documents["doc_id"], doc_ids))

    def read(self, doc_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each document's token ids, reusing the decompressed frame for consecutive reads."""
        frame_indices = (
            np.searchsorted(
                self._frame_starts[:-1], self.starts[doc_indices], side="right"
            )
            - 1
        )
        cached_frame_idx, token_ids = None, None
        for doc_idx, frame_idx in zip(doc_indices, frame_indices):
            if frame_idx != cached_frame_idx:
                cached_frame_idx = frame_idx
                token_ids = self._frame_ids(frame_idx)
            start, end = (
                self.starts[doc_idx : doc_idx + 2] - self._frame_starts[frame_idx]
            )
            yield token_ids[start:end]

    def _frame_ids(self, frame_idx: int) -> np.ndarray:
        try:
            decompressed = self._decompressor.decompress(self._stored_frame(frame_idx))
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"Frame {frame_idx} is damaged: {error}") from error
        if _checksum(decompressed) != self._frames["checksum"][frame_idx]:
            raise CorruptShardError(f"Frame {frame_idx} doesn't match its checksum.")
        return np.frombuffer(decompressed, f"<u{self._id_bytes}")

    def _stored_frame(self, frame_idx: int) -> bytes:
        return self._bytes(
            int(self._positions[frame_idx]), int(self._frames["stored"][frame_idx])
        )

    def _bytes(self, position: int, size: int) -> bytes:
        if position < 0:
            raise CorruptShardError("The file is cut short.")
        self._source.seek(position)
        return self._source.read(size)
