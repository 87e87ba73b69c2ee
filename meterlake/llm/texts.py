"""Spark helpers for text sanitization, word splitting and fold assignment, shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace. Python's ``bytes.split()`` uses the same delimiters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DIGEST_BYTES = 16


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_bytes() -> Column:
    """Return :func:`sanitized_text` as UTF-8 bytes."""
    return sanitized_text().cast("binary")


def text_digest() -> Column:
    """Return a 128-bit digest of the text, used as the join key for results because ids may be null or duplicated."""
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, _DIGEST_BYTES).alias(
        "digest"
    )


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns. Unpack with ``row.*``."""
    return F.struct("*").alias("row")


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialize each distinct ``text`` with a compact ``text_id``, ``digest``, minimum ``doc_id`` and ``copies``.

    Partial aggregation merges duplicates before the shuffle, so even a heavily duplicated text shuffles only one row
    per input partition. The ids are arbitrary, but stable because the result is materialized.
    """
    texts = docs.groupBy(sanitized_text().alias("text")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return materialize(
        texts.select(
            F.monotonically_increasing_id().alias("text_id"), text_digest(), "*"
        )
    )


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one 0 or 1 ``quality`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return label_ranges.where("quality = highest").drop("highest")
