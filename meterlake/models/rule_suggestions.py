"""Infer candidate data quality rules from a baseline table and evaluate them on new files.

Candidates are derived from each column's exact histogram: not-null, sign, allowed-value, range, column comparison and
null consistency checks. A rule with a near-zero baseline failure rate is suitable for rejecting rows. A rule with a
small, stable failure rate is only suitable for monitoring: a bad batch shows up as a spike in that rate.
Suggestions are ordinary rules, usable with ``operators.quality.with_dq_labels`` once the allowed-code flags have been
added by :meth:`RuleSuggestions.with_codes_looked_up`.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from meterlake.functions.numbers import finite_or_null
from meterlake.functions.quoting import quoted_name
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import exact_quantiles, magnitude_block
from meterlake.operators.profile import value_counts
from meterlake.operators.quality import Rule
from meterlake.operators.schemas import union_with_label
from meterlake.sources.dataset import YELLOW_FILES, open_landing_folder, read_raw_trips
from meterlake.sources.literals import literal_rows, literal_table
from meterlake.sources.scratch import materialize_with_metric

# Maximum baseline failure rates for suggesting a rule with the reject and watch actions.
REJECT_MAX_FAILURE_RATE = 0.02
WATCH_MAX_FAILURE_RATE = 0.1

# A range excludes this fraction at each tail, then is padded by the margin on each side to allow for unseen values.
RANGE_TAIL = Fraction(1, 1000)
RANGE_MARGIN = 0.25

# Value frequencies and excess failure rates below this threshold are treated as noise.
NOISE_SHARE = 0.001


class ColumnSummary(NamedTuple):
    """Statistics from a column's histogram. Shares are fractions of all rows; quantiles are null for strings."""

    name: str
    filled_share: float
    negative_share: float
    zero_share: float
    coded_share: float
    low: float | None
    median: float | None
    high: float | None

    @property
    def never_negative(self) -> bool:
        """Whether the column is numeric and negative values are rare enough to be treated as errors."""
        return (
            self.median is not None and self.negative_share <= REJECT_MAX_FAILURE_RATE
        )

    @property
    def holds_codes(self) -> bool:
        """Whether the column is categorical: frequent values, however many or long, cover nearly all non-null rows."""
        return self.coded_share >= (1 - REJECT_MAX_FAILURE_RATE) * self.filled_share


@dataclass(frozen=True)
class RuleSuggestions:
    """Suggested rules with their baseline failure rates, and the allowed values of the ``coded_columns``.

    ``codes`` has a row per ``column_name`` and allowed ``number`` or ``text``.
    """

    rules: Mapping[Rule, float]
    coded_columns: Sequence[str]
    codes: Lookup

    def with_codes_looked_up(self, df: DataFrame) -> DataFrame:
        """Add ``NAME_in_allowed_codes`` for each categorical column: true if the value is allowed, otherwise null."""
        flagged = df
        for name in self.coded_columns:
            is_string = isinstance(df.schema[name].dataType, StringType)
            columns = {
                "_code": "text" if is_string else "number",
                _allowed_code_flag_name(name): "listed",
            }
            allowed = self.codes.where(F.col("column_name") == name).select(**columns)
            join_key = F.col(quoted_name(name)).cast(
                "string" if is_string else "double"
            )
            flagged = allowed.join_to(
                flagged.withColumn("_code", join_key), ["_code"]
            ).drop("_code")
        return flagged


def quality_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from bronze and report their baseline failure rates and whether each new yellow file passes."""
    new_files = {
        file.name: file.read()
        for file in open_landing_folder(spark, data_dir, *YELLOW_FILES).files()
    }
    return evaluate_rules(suggest_rules(read_raw_trips(spark, data_dir)), new_files)


def suggest_rules(df: DataFrame) -> RuleSuggestions:
    """Return candidate rules with their failure rates, excluding those above ``WATCH_MAX_FAILURE_RATE``."""
    timestamp_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (TimestampNTZType, TimestampType))
    ]
    columns, frequent_values = summarise_columns(df)
    candidates = [
        *(Rule(f"null_{name}", f"{quoted_name(name)} IS NULL") for name in df.columns),
        *(
            _build_comparison_rule(earlier, later)
            for earlier, later in permutations(timestamp_cols, 2)
        ),
        *(_build_sign_rule(column) for column in columns if column.never_negative),
        *_build_code_and_range_rules(columns),
        *_build_null_consistency_rules(columns),
    ]
    coded_cols = [column.name for column in columns if column.holds_codes]
    is_error = F.col("column_name").isin(
        [c.name for c in columns if c.never_negative]
    ) & (F.col("number") < 0)
    allowed = frequent_values.where(
        F.col("column_name").isin(coded_cols) & ~is_error
    ).withColumn("listed", F.lit(True))
    suggestions = RuleSuggestions(
        dict.fromkeys(candidates, 0.0), coded_cols, Lookup.of(allowed)
    )
    row_count, failure_counts = _count_failures(df, suggestions).first()
    rates = {
        rule: failures / row_count
        for rule, failures in zip(suggestions.rules, failure_counts)
        if row_count
    }
    return replace(
        suggestions,
        rules={
            rule: rate for rule, rate in rates.items() if rate <= WATCH_MAX_FAILURE_RATE
        },
    )


def evaluate_rules(
    suggestions: RuleSuggestions, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per rule and table, with the rule's suggested ``action``: ``reject`` or ``watch``.

    ``holds`` is true unless the table's failure rate is significantly more than twice the baseline rate.
    """
    rule_metadata = literal_rows(
        [
            (
                rule.reason,
                rule.fails_when,
                "reject" if rate <= REJECT_MAX_FAILURE_RATE else "watch",
                rate,
            )
            for rule, rate in suggestions.rules.items()
        ],
        "reason string, fails_when string, action string, learnt_share double",
    )
    failure_counts = {
        name: _count_failures(df, suggestions) for name, df in tables.items()
    }
    allowed_failures = F.col("row_count") * (2 * F.col("learnt_share") + NOISE_SHARE)
    return (
        union_with_label(failure_counts, "source_table", "*")
        .select("*", F.posexplode(rule_metadata).alias("position", "rule"))
        .selectExpr(
            "rule.*", "source_table", "row_count", "failed[position] AS failed_rows"
        )
        .withColumn("failed_share", F.try_divide("failed_rows", "row_count"))
        .withColumn(
            "holds",
            F.col("failed_rows") <= allowed_failures + 3 * F.sqrt(allowed_failures),
        )
    )


def summarise_columns(df: DataFrame) -> tuple[list[ColumnSummary], DataFrame]:
    """Return a summary of each non-empty numeric or string column, and a DataFrame of their frequent values.

    A frequent value occurs more than once and meets the noise threshold. Strings and integers may be high-cardinality
    IDs, so their threshold is relative to the column's most common value. For fractional values it is relative to all
    non-null values in the column.
    """
    empty_result = [], literal_table(
        df.sparkSession, [], "column_name string, number double, text string"
    )
    if not (
        names := [
            f.name
            for f in df.schema
            if isinstance(f.dataType, (NumericType, StringType))
        ]
    ):
        return empty_result
    histogram = value_counts(df.selectExpr(*map(quoted_name, names))).select(
        F.lit(names)[F.col("position")].alias("column_name"),
        F.coalesce(F.col("whole").cast("double"), finite_or_null("fraction")).alias(
            "number"
        ),
        "text",
        "copies",
    )
    histogram, cell_count = materialize_with_metric(histogram, F.sum("copies"))
    if not cell_count:
        return empty_result

    share = F.col("copies") * len(names) / cell_count
    values = histogram.dropna(how="all", subset=["number", "text"]).withColumn(
        "share", share
    )
    shares = Lookup.of(
        values.groupBy("column_name").agg(
            F.sum("share").alias("filled_share"),
            F.expr("sum(if(number < 0, share, 0)) AS negative_share"),
            F.expr("sum(if(number = 0, share, 0)) AS zero_share"),
            F.max("share").alias("top_share"),
        )
    )
    frequent_values = shares.join_to(values, ["column_name"]).where(
        f"copies > 1 AND share >= {NOISE_SHARE} * if(number != rint(number), filled_share, top_share)"
    )
    coverage = frequent_values.groupBy("column_name").agg(
        F.sum("share").alias("coded_share")
    )
    quantiles = {"low": RANGE_TAIL, "median": Fraction(1, 2), "high": 1 - RANGE_TAIL}
    ranges = exact_quantiles(
        values,
        ["column_name"],
        "number",
        quantiles,
        magnitude_block("number", 16),
        "copies",
    )
    stats = shares.rows.join(coverage, "column_name", "left").join(
        ranges, "column_name", "left"
    )
    stats = stats.fillna({"coded_share": 0.0}).select(
        "column_name", *ColumnSummary._fields[1:]
    )
    summaries = sorted(
        (ColumnSummary(*row) for row in stats.collect()),
        key=lambda column: names.index(column.name),
    )
    return summaries, frequent_values.select("column_name", "number", "text")


def _count_failures(df: DataFrame, suggestions: RuleSuggestions) -> DataFrame:
    counts_sql = ", ".join(f"count_if({rule.fails_when})" for rule in suggestions.rules)
    agg_exprs = (
        "count(*) AS row_count",
        f"CAST(array({counts_sql}) AS ARRAY<BIGINT>) AS failed",
    )
    return suggestions.with_codes_looked_up(df).selectExpr(*agg_exprs)


def _build_sign_rule(column: ColumnSummary) -> Rule:
    if column.negative_share + column.zero_share <= WATCH_MAX_FAILURE_RATE:
        return Rule(f"{column.name}_not_positive", f"{quoted_name(column.name)} <= 0")
    return Rule(f"{column.name}_negative", f"{quoted_name(column.name)} < 0")


def _build_code_and_range_rules(columns: Sequence[ColumnSummary]) -> Iterator[Rule]:
    measures = []
    for column in columns:
        if column.holds_codes:
            is_unknown = f"{quoted_name(column.name)} IS NOT NULL AND {quoted_name(_allowed_code_flag_name(column.name))} IS NULL"
            yield Rule(f"unknown_{column.name}", is_unknown)
        elif column.median is not None:
            measures.append(column)
            yield _build_range_rule(column)

    # Comparing two columns is only informative when their ranges overlap.
    for smaller, larger in permutations(measures, 2):
        if smaller.median < larger.median < smaller.high:
            yield _build_comparison_rule(smaller.name, larger.name)


def _allowed_code_flag_name(name: str) -> str:
    return f"{name}_in_allowed_codes"


def _build_range_rule(column: ColumnSummary) -> Rule:
    """Build a range check, omitting the lower bound when a sign rule already covers it."""
    value = quoted_name(column.name)
    margin = RANGE_MARGIN * (column.high - (0 if column.never_negative else column.low))
    too_high = f"{value} > {column.high + margin:.12g}"
    too_low = f"{value} < {column.low - margin:.12g}"
    return Rule(
        f"{column.name}_out_of_range",
        too_high if column.never_negative else f"{too_low} OR {too_high}",
    )


def _build_comparison_rule(smaller_col: str, larger_col: str) -> Rule:
    return Rule(
        f"{smaller_col}_exceeds_{larger_col}",
        f"{quoted_name(smaller_col)} > {quoted_name(larger_col)}",
    )


def _build_null_consistency_rules(columns: Sequence[ColumnSummary]) -> Iterator[Rule]:
    """Require each frequently null column to be null in the same rows as the first column with a matching null rate."""
    paired_cols = set()
    for first, second in combinations(
        [
            column
            for column in columns
            if column.filled_share < 1 - REJECT_MAX_FAILURE_RATE
        ],
        2,
    ):
        if (
            second.name not in paired_cols
            and abs(first.filled_share - second.filled_share) <= NOISE_SHARE
        ):
            paired_cols.add(second.name)
            null_mismatch = f"isnull({quoted_name(first.name)}) != isnull({quoted_name(second.name)})"
            yield Rule(f"{second.name}_null_unlike_{first.name}", null_mismatch)
