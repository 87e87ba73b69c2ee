"""Join a large table to a lookup table, using a broadcast join if its measured size allows and salting otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from meterlake.functions.quoting import quoted_name
from meterlake.sources.scratch import materialize_with_metric

BROADCAST_LIMIT_BYTES = 32 << 20

# A table above the broadcast limit is replicated once per core, capped by how many replicas fit in this budget.
BROADCAST_BUDGET_BYTES = 16 << 30

_SLOT_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size that can be reused across joins to large tables."""

    rows: DataFrame
    size_bytes: int
    limit_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, limit_bytes: int | None = None) -> "Lookup":
        """Materialize ``rows`` and measure their uncompressed size in the same job."""
        materialized_df, size_bytes = materialize_with_metric(
            rows, F.expr(f"sum({_row_size_sql(rows.schema)})")
        )
        return cls(
            materialized_df,
            size_bytes or 0,
            BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes,
        )

    def where(self, condition: Column) -> "Lookup":
        """Return a lookup filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, **column_mapping: str) -> "Lookup":
        """Select and rename columns, given as ``new="old"``."""
        return replace(
            self,
            rows=self.rows.select(
                *(F.col(old).alias(new) for new, old in column_mapping.items())
            ),
        )

    def join_to(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``fact_df`` to this table on equal, non-null keys.

        Above the broadcast limit, the join is salted: each input partition of ``fact_df`` joins one of several replicas
        of this table, which spreads a hot key over that many tasks. A retried task gets the same salt. Both sides then
        come directly from a shuffle, which adaptive query execution requires to split any remaining skewed partitions.
        """
        if how not in ("left", "inner"):
            raise ValueError(f"a lookup joins 'left' or 'inner', not {how!r}")
        if self.size_bytes <= self.limit_bytes:
            return fact_df.join(F.broadcast(self.rows), list(on), how)
        num_cores = fact_df.sparkSession.sparkContext.defaultParallelism
        num_salts = max(min(num_cores, BROADCAST_BUDGET_BYTES // self.size_bytes), 2)
        salted_df = fact_df.withColumn(
            "_salt", F.pmod(F.spark_partition_id(), F.lit(num_salts))
        )
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    size_exprs = [f"{_SLOT_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        column = prefix + quoted_name(field.name)
        match field.dataType:
            case StructType():
                size_exprs.append(_row_size_sql(field.dataType, f"{column}."))
            case StringType() | BinaryType():
                size_exprs.append(f"coalesce(octet_length({column}), 0)")
            case ArrayType() | MapType():
                raise TypeError(f"cannot measure the collection {field.name}")
    return " + ".join(size_exprs)
