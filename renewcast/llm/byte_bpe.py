"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids back to text.

The ``tokenizers`` library works on characters, so each byte is mapped to a printable character.
Decoding inverts that mapping. A token may hold only part of a character, so bytes are concatenated
across the whole document before they are decoded as UTF-8.
"""

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from renewcast.llm.corpus import pack_rows, unpack_rows, sanitize_text
from renewcast.llm.tokenizing import BatchEncoder
from renewcast.llm.workers import apply_in_batches, list_offsets, share
from renewcast.sources.schemas import Schema, to_ddl

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    visible = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return [
        chr(byte if is_visible else next(unused_code_points))
        for byte, is_visible in enumerate(visible)
    ]


class TokenBytesTable:
    """Lookup table from token id to bytes. Ids missing from the vocabulary map to U+FFFD."""

    def __init__(self, vocabulary: dict[str, int]):
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        tokens = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token_text, token_id in vocabulary.items():
            tokens[token_id] = bytes(char_to_byte[char] for char in token_text)
        is_continuation = [[byte & 0xC0 == 0x80 for byte in token] for token in tokens]
        self._tokens = pa.array(tokens, pa.binary())
        self._characters_begun = np.array(
            [flags.count(False) for flags in is_continuation], np.int32
        )
        self._starts_inside = np.array(
            [flags[0] for flags in is_continuation], np.int32
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Return the concatenated token bytes for each list of ids."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = list_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), b""
        )

    def spans(self, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return each token's start and exclusive end character offset, given whole texts' ids."""
        flat_ids = ids.flatten().to_numpy()
        lengths = pc.list_value_length(ids).to_numpy()
        offsets = list_offsets(lengths)
        chars_started = self._characters_begun[flat_ids]
        char_offsets = list_offsets(chars_started)
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], lengths)
        ).astype(np.int32)
        starts = ends - chars_started - self._starts_inside[flat_ids]
        return [
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), x)
            for x in (starts, ends)
        ]


class ByteBpe:
    """Encodes and decodes DataFrames with one byte-level vocabulary. Neither step shuffles.

    Rows are processed independently, including duplicates. Input columns pass through unless an
    output column of the same name replaces them. Empty input produces empty output.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.encoder = BatchEncoder(tokenizer)
        self.table = TokenBytesTable(tokenizer.get_vocab())

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line. There are no special tokens.

        The priority of a merge is the rank of the resulting token.
        """
        byte_to_char = bytes_to_unicode()
        with open(path, "rb") as lines:
            ranks = {
                "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(
                    rank
                )
                for token, rank in map(bytes.split, lines)
            }
        ranks.pop("", None)
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add token ``ids`` for the full ``text``, with ``starts`` and ``ends`` in code points.

        A character split across tokens is included in each token's span. Null and empty texts get
        empty lists.
        """
        output_schema = dict.fromkeys(("ids", "starts", "ends"), "array<int>")
        return self._encoded(
            docs, output_schema, lambda table, ids: [ids, *table.spans(ids)]
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` as in :meth:`encode` and their ``decoded_bytes`` as in :meth:`decode`.
        Uses one Python worker per task, whereas chaining the two methods would use two.
        """
        output_schema = {"ids": "array<int>", "decoded_bytes": "binary"}
        return self._encoded(
            docs, output_schema, lambda table, ids: [ids, table.decode(ids)]
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded_bytes`` and ``decoded_text`` from ``ids``, treating a null list as empty.

        Null and unknown ids decode to U+FFFD. A partial character at the start or end of a list
        also becomes U+FFFD, but only in ``decoded_text``.
        """
        shared_table = share(df.sparkSession, self.table)
        decoded_bytes = apply_in_batches(
            lambda ids: shared_table.value.decode(ids), "binary", F.col("ids")
        )
        return df.withColumn("decoded_bytes", decoded_bytes).withColumn(
            "decoded_text", sanitize_text("decoded_bytes")
        )

    def _encoded(
        self,
        docs: DataFrame,
        output_schema: Schema,
        build_columns: Callable[[TokenBytesTable, pa.ListArray], list[pa.Array]],
    ) -> DataFrame:
        shared = share(docs.sparkSession, (self.encoder, self.table))

        def encode_batch(texts: pa.Array) -> pa.Array:
            encoder, table = shared.value
            return pa.StructArray.from_arrays(
                build_columns(table, encoder.encode(texts)), list(output_schema)
            )

        encoded = pack_rows(
            docs,
            tokens=apply_in_batches(
                encode_batch, to_ddl(output_schema), sanitize_text()
            ),
        )
        return unpack_rows(encoded.select("row", "tokens.*"), *output_schema)
