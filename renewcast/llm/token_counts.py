"""Per-document token counts, for sizing a training run and finding documents that are too long."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.corpus import sanitize_text
from renewcast.llm.tokenizing import BatchEncoder
from renewcast.llm.workers import BATCH_BYTES, apply_in_batches, share


def with_token_counts(
    docs: DataFrame, encoder: BatchEncoder, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each untruncated ``text``, without a shuffle.

    Workers process about ``batch_bytes`` of text at a time regardless of row length, split texts at
    token-safe boundaries, and return only the counts.

    Rows are processed independently, including duplicates, and only ``text`` is read. Null and
    empty texts have 0 bytes and 0 tokens. Existing columns with the output names are overwritten.
    """
    encoder_bc = share(docs.sparkSession, encoder)
    n_tokens = apply_in_batches(
        lambda texts: encoder_bc.value.count(texts),
        "long",
        sanitize_text(),
        batch_bytes,
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
