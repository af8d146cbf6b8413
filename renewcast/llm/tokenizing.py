"""Batch tokenization of arbitrarily long texts in Arrow arrays, using the ``tokenizers`` library.

Texts are split into segments at boundaries that no token can cross. Each distinct segment is
tokenized once, in size-limited batches, and the results are reassembled with array operations.
This gives the same ids as tokenizing the whole text, in a fraction of the time and memory.
"""

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from renewcast.llm.workers import slices_by_size, byte_sizes, list_offsets

_LIBRARY_BATCH_BYTES = 128 << 10
_MEMO_BYTES = 32 << 20

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f\x20\xc2\xe1\xe2\xe3"

# Covers every boundary type, to detect which are safe split points for a given tokenizer.
_PROBE_TEXT = "It's one of the  best: 12 345 (été).\nNew York,\n\nin a \n b\n's ... - ! x\t y <s> z\n1 "
_PROBE_TEXT += " ".join(
    f"word{mark} a{mark}b{mark}{mark}" for mark in string.punctuation
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SplitBoundaries:
    """Rules for splitting text: before any byte in ``spaces`` that ends a run of whitespace, and
    before any byte in ``marks`` that follows an ASCII letter."""

    spaces: bytes = b""
    marks: bytes = b""

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts, returning zero-copy segments and each text's list offsets."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = data_buffer[int(offsets[0]) : int(offsets[-1])].to_pybytes()
        relative_offsets = offsets - offsets[0]

        def byte_mask(byte_set: bytes) -> np.ndarray:
            return np.frombuffer(
                data.translate(bytes(byte in byte_set for byte in range(256))), bool
            )

        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (
            byte_mask(self.spaces)[:-1] & ~byte_mask(_WHITESPACE_LEAD_BYTES)[1:]
        )
        is_start[relative_offsets - 1] = False
        is_start[1:-1] |= (
            byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(self.marks)[1:]
        )
        is_start[relative_offsets] = True

        starts = np.flatnonzero(is_start) + offsets[0]
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), data_buffer
        )
        return segments, np.searchsorted(starts, offsets)


class _BoundedCache:
    """Caches a computed value per segment within a fixed memory budget.

    When full, it evicts the newest entries, since frequent segments tend to be seen early.
    """

    def __init__(self, compute: Callable[[list[str]], list], kind: pa.DataType):
        self._compute = compute
        self._pieces = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def lookup(self, segments: pa.Array) -> pa.Array:
        encoded = segments.dictionary_encode()
        # Build the hash table on the smaller side, the batch's distinct segments, and probe it
        # with the cached keys.
        dict_indices = (
            pc.index_in(self._pieces, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))

        computed = [
            pa.array(self._compute(misses[chunk].to_pylist()), self._values.type)
            for chunk in slices_by_size(byte_sizes(misses), _LIBRARY_BATCH_BYTES)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._values = pa.concat_arrays([self._values, *computed])
        result = self._values.take(cache_indices).take(encoded.indices)
        while self._pieces.nbytes + self._values.nbytes > _MEMO_BYTES:
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._values = (
                self._pieces[:n_retained],
                self._values[:n_retained],
            )
        return result


class BatchEncoder:
    """Tokenizes arrays of texts without adding special tokens, truncating or padding.

    Boundaries that occur inside a vocabulary token are never used. Of the rest, it picks the finest
    set that preserves the token ids of a probe text, falling back to no splitting.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer.from_str(tokenizer.to_str())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.boundaries = next(filter(self._keeps_ids, self._finest_first()))

    @classmethod
    def from_file(cls, path: str) -> "BatchEncoder":
        """Load a ``tokenizers`` JSON file, which only needs to be accessible from the driver."""
        return cls(Tokenizer.from_file(path))

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text without materializing lists of ids."""
        segments, segment_offsets = self.boundaries.cut(texts)
        return pa.array(
            np.diff(
                list_offsets(self._lengths.lookup(segments).to_numpy())[segment_offsets]
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, segment_offsets = self.boundaries.cut(texts)
        token_ids = self._ids.lookup(segments)
        offsets = list_offsets(pc.list_value_length(token_ids).to_numpy())[
            segment_offsets
        ]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), token_ids.flatten()
        )

    @cached_property
    def _lengths(self) -> _BoundedCache:
        return _BoundedCache(
            lambda segments: [len(enc) for enc in self._run(segments)], pa.int32()
        )

    @cached_property
    def _ids(self) -> _BoundedCache:
        value_type = pa.list_(pa.int32())
        return _BoundedCache(
            lambda segments: [enc.ids for enc in self._run(segments)], value_type
        )

    def _run(self, segments: list[str]) -> list[Encoding]:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.encode_batch_fast(segments, add_special_tokens=False)

    def _finest_first(self) -> list[SplitBoundaries]:
        vocab_text = "\0".join(self._tokenizer.get_vocab())
        unsafe_chars = set(
            re.findall(r"(?<=[A-Za-z])[^A-Za-z]|(?<=[^\0])[ \n]", vocab_text)
        )
        candidates = [(" \n", string.punctuation), (" \n", ""), (" ", ""), ("", "")]
        return [
            SplitBoundaries(
                *(
                    bytes(ord(c) for c in chars if c not in unsafe_chars)
                    for chars in candidate
                )
            )
            for candidate in candidates
        ]

    def _keeps_ids(self, boundaries: SplitBoundaries) -> bool:
        segments, _ = boundaries.cut(pa.array([_PROBE_TEXT]))
        full_encoding, *segment_encodings = self._run(
            [_PROBE_TEXT, *segments.to_pylist()]
        )
        return full_encoding.ids == [
            token for enc in segment_encodings for token in enc.ids
        ]
