"""Row hashes, checksums, and a bucket key for distributing sketch merges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.quoting import quoted_name

# Sum only the top 18 bits of each hash, which cannot overflow 64 bits below 70 trillion rows.
_CHECKSUM_SHIFT_BITS = 46

NUM_MERGE_BUCKETS = 256


def row_hash(*columns: str) -> Column:
    """Compute a null-safe 64-bit hash. Plain ``xxhash64`` skips nulls, so ``(1, null)`` and ``(null, 1)`` collide."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted_name, columns))})"
    )


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum that accounts for duplicates."""
    return checksum_of_hashes(row_hash(*columns))


def checksum_of_hashes(hash_column: Column) -> Column:
    """Compute a :func:`checksum` from precomputed :func:`row_hash` values.

    XOR uses every bit of the hashes but cancels out for pairs of duplicate rows; the sum covers that case.
    """
    return F.struct(
        F.bit_xor(hash_column).alias("xor"),
        F.sum(F.shiftright(hash_column, _CHECKSUM_SHIFT_BITS)).alias("sum"),
    )


def merge_bucket() -> Column:
    """Return a grouping key for a first-stage merge, so no single task receives every input partition's sketch."""
    return F.pmod(F.spark_partition_id(), NUM_MERGE_BUCKETS).alias("merging_task")
