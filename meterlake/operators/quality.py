"""Conform raw rows to typed columns and validate them against row-level data quality rules.

Everything here is a projection or a filter: no shuffle, no state, and the same behaviour on batches and streams.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.quoting import quoted_name, quote_string_literal

_UNCASTABLE_FLAG = "_has_uncastable_value"


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row fails when the SQL condition ``fails_when`` is true; a null condition passes."""

    reason: str
    fails_when: str

    def __post_init__(self) -> None:
        if not self.reason or "," in self.reason:
            raise ValueError(
                f"a reason must be non-empty and free of commas, got {self.reason!r}"
            )

    @property
    def fires(self) -> Column:
        """Whether a row fails this rule; never null."""
        return fails_any_rule([self])


@dataclass(frozen=True)
class Field:
    """A conformed column, defined by its source column and an optional type to cast to.

    A value that cannot be cast fails the job. In a ``lenient`` field it becomes null instead.
    """

    name: str
    source: str
    data_type: str | None = None
    lenient: bool = False

    @property
    def value_sql(self) -> str:
        """SQL for the conformed value."""
        source = quoted_name(self.source)
        return f"try_cast({source} AS {self.data_type})" if self.data_type else source

    @property
    def misfit_sql(self) -> str:
        """SQL predicate that is true where a non-null source value cannot be cast to the target type."""
        return f"({quoted_name(self.source)} IS NOT NULL AND {self.value_sql} IS NULL)"


UNCASTABLE_VALUE = Rule("uncastable_value", _UNCASTABLE_FLAG)
"""Rejects rows in which a failed cast set a lenient field to null."""


def fails_any_rule(rules: Sequence[Rule]) -> Column:
    """Check whether a row fails at least one rule; never null, and cheaper than building its list of reasons."""
    return F.expr(
        " OR ".join(f"({rule.fails_when}) IS TRUE" for rule in rules) or "false"
    )


def failed_rule_count(rules: Sequence[Rule]) -> Column:
    """Count the rules that a row fails."""
    return F.expr(" + ".join(f"if({rule.fails_when}, 1, 0)" for rule in rules) or "0")


def failure_reasons(rules: Sequence[Rule]) -> Column:
    """Return a row's failure reasons, in rule order, as an array without nulls.

    The array is built only for the few rows that fail. Concatenating one-element arrays supports codegen, whereas
    filtering an array with a lambda does not.
    """
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    reason_exprs = [
        f"if({rule.fails_when}, array({quote_string_literal(rule.reason)}), array())"
        for rule in rules
    ]
    return F.when(
        fails_any_rule(rules),
        F.expr(f"concat({', '.join([empty_array, *reason_exprs])})"),
    ).otherwise(F.expr(empty_array))


def failure_reasons_text(rules: Sequence[Rule]) -> Column:
    """Return a row's failure reasons, in rule order, as a comma-separated string; empty if there are none."""
    reason_exprs = [
        f"if({rule.fails_when}, {quote_string_literal(rule.reason)}, NULL)"
        for rule in rules
    ]
    return F.expr(f"concat_ws({', '.join([quote_string_literal(','), *reason_exprs])})")


def status(failed: Column) -> Column:
    """Return ``'FAIL'`` where ``failed`` is true and ``'PASS'`` otherwise."""
    return F.when(failed, "FAIL").otherwise("PASS")


def with_dq_labels(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_failures``, the array of failure reasons, and ``dq_status`` to every row."""
    return df.withColumn("dq_failures", failure_reasons(rules)).withColumn(
        "dq_status", status(F.size("dq_failures") > 0)
    )


def with_dq_text_labels(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Like :func:`with_dq_labels`, with ``dq_failures`` as the comma-separated string stored in quarantine."""
    labelled_df = df.withColumn("dq_failures", failure_reasons_text(rules))
    return labelled_df.withColumn("dq_status", status(F.col("dq_failures") != ""))


def aggregate_by_dq_label(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` per ``keys`` and combination of failed rules, labelled by :func:`with_dq_text_labels`.

    Rows are grouped by one flag per rule, so the reason string is built once per group rather than once per row.
    """
    flag_rules = [
        Rule(rule.reason, f"_breaks_{index}") for index, rule in enumerate(rules)
    ]
    grouped = df.groupBy(
        *keys,
        *(rule.fires.alias(flag.fails_when) for rule, flag in zip(rules, flag_rules)),
    )
    return with_dq_text_labels(grouped.agg(*agg_exprs), flag_rules).drop(
        *(flag.fails_when for flag in flag_rules)
    )


@dataclass(frozen=True)
class QualitySpec:
    """The field mappings, quality rules and monthly partitioning time column for one raw dataset.

    Rules are evaluated on the conformed columns. Methods take raw rows unless noted, and ``passthrough_cols`` names
    additional raw columns to retain.
    """

    fields: tuple[Field, ...]
    rules: tuple[Rule, ...]
    time_column: str
    year_column: str
    month_column: str

    def __post_init__(self) -> None:
        if len({rule.reason for rule in self.rules}) < len(self.rules):
            raise ValueError("every rule needs a reason of its own")

    @property
    def partition_columns(self) -> tuple[str, str]:
        """The columns by which passing rows are partitioned."""
        return self.year_column, self.month_column

    @property
    def source_columns(self) -> list[str]:
        """The distinct raw columns that the fields read from."""
        return list(dict.fromkeys(field.source for field in self.fields))

    @property
    def value_rules(self) -> tuple[Rule, ...]:
        """The rules that depend only on the conformed columns, and can therefore revalidate stored rows."""
        return tuple(rule for rule in self.rules if rule != UNCASTABLE_VALUE)

    def with_rules(self, *extra_rules: Rule) -> "QualitySpec":
        """Return a copy of this spec with ``extra_rules`` appended."""
        return replace(self, rules=(*self.rules, *extra_rules))

    def conform(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select, rename and cast the fields.

        Strict fields are validated in a filter, so an uncastable value fails the job regardless of
        ``spark.sql.ansi.enabled``, even if neither that column nor that row is used downstream.
        """
        cast_fields = [field for field in self.fields if field.data_type]
        select_exprs = [
            f"{field.value_sql} AS {quoted_name(field.name)}" for field in self.fields
        ]
        select_exprs += map(quoted_name, passthrough_cols)
        if guards := [
            _cast_guard_sql(field) for field in cast_fields if not field.lenient
        ]:
            raw_df = raw_df.where(" AND ".join(guards))
        if UNCASTABLE_VALUE in self.rules:
            uncastable_sql = " OR ".join(
                field.misfit_sql for field in cast_fields if field.lenient
            )
            select_exprs.append(f"{uncastable_sql or 'false'} AS {_UNCASTABLE_FLAG}")
        return raw_df.selectExpr(*select_exprs)

    def labelled(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return every conformed row with its array of failure reasons and its status."""
        return with_dq_labels(self.conform(raw_df, *passthrough_cols), self.rules).drop(
            _UNCASTABLE_FLAG
        )

    def passing(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the conformed rows that pass every rule, with their month and year."""
        return self.with_month(
            self.conform(raw_df, *passthrough_cols)
            .where(~fails_any_rule(self.rules))
            .drop(_UNCASTABLE_FLAG)
        )

    def failing(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the conformed rows that fail any rule, with their comma-separated reasons and their status."""
        return with_dq_text_labels(
            self.conform(raw_df, *passthrough_cols).where(fails_any_rule(self.rules)),
            self.rules,
        ).drop(_UNCASTABLE_FLAG)

    def with_month(self, conformed_df: DataFrame) -> DataFrame:
        """Add the month and year partition columns to rows that are already conformed."""
        return conformed_df.withColumns(
            {
                self.month_column: F.month(self.time_column),
                self.year_column: F.year(self.time_column),
            }
        )


def _cast_guard_sql(field: Field) -> str:
    error_message = quote_string_literal(
        f"{field.source} holds a value that does not fit {field.data_type}: "
    )
    return f"if({field.misfit_sql}, raise_error({error_message} || string({quoted_name(field.source)})), true)"
