"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate in every stratum.

A strictness level is eligible only if an exact binomial test rejects the null hypothesis that its false rejection rate
is too high (Angelopoulos et al., "Learn then Test", 2021). Everything runs as native Spark expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.quoting import quoted_name
from meterlake.llm.texts import (
    WORD_PATTERN,
    clean_quality_labels,
    sanitized_text,
    split_words,
)
from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``signal``, a SQL expression over its statistics, exceeds the chosen cutoff.

    ``cutoffs`` holds one value per strictness level, from least to most strict.
    """

    name: str
    signal: str
    cutoffs: tuple[float, ...]


@dataclass(frozen=True)
class RiskConfig:
    """Calibration target: with probability ``confidence``, no stratum exceeds the ``false_rejection`` rate.

    When choosing among safe cutoffs, each rejected good document offsets ``good_document_worth`` rejected bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    good_document_worth: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


RULES = (
    Rule(
        "symbols",
        "n_symbols / greatest(word_chars, 1)",
        (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.075, 0.05, 0.03, 0.02),
    ),
    Rule(
        "capitals",
        "n_capitals / greatest(word_chars, 1)",
        (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.1),
    ),
    Rule(
        "copied_lines",
        "n_dup_lines / greatest(n_lines, 1)",
        (0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.5, 0.4, 0.3),
    ),
    Rule(
        "long_words",
        "word_chars / greatest(n_words, 1)",
        (30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0, 9.0, 8.0),
    ),
)


def evaluate_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return :func:`compute_document_statistics` with each row's failed rules (``rejected_by``) and a ``kept`` flag.

    A document is kept if it passes the fixed base rules and the cutoffs calibrated for its stratum. A signal equal to
    its cutoff passes. Strata with too few labels to calibrate use only the base rules. Duplicate rows get the same
    result, other columns are ignored, and empty input returns no rows.
    """
    statistics = materialize(compute_document_statistics(docs, stratum))
    return apply_cutoffs(statistics, calibrate(statistics, labels, rules, risk), rules)


def compute_document_statistics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``.

    Null text is treated as empty: its counts are zero and it fails the base rules. A null stratum becomes ``''``.
    """
    text = F.col("text")
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col(quoted_name(stratum)).cast("string"), F.lit("")).alias(
            "stratum"
        ),
        sanitized_text().alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _let(
            _let(F.col("words"), _window_hashes), _count_words_in_repeated_windows
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    statistics = tokenized.select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return statistics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    statistics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule``, with supporting counts. A rule with no row is disabled.

    The holdout set is the deduplicated labelled documents that pass the base rules, and the guarantee applies to
    documents from that distribution. Each level is tested on the combined rejections of all rules. The significance
    level is Bonferroni-corrected across strata. Levels within a stratum need no correction because they use
    fixed-sequence testing, from least to most strict, up to the first failure. Relaxing a rule cannot add rejections,
    so each rule takes its highest-gain cutoff among the passing levels, with ties going to the least strict.
    """
    if len({len(r.cutoffs) for r in rules}) != 1 or any(
        [*r.cutoffs] != sorted(r.cutoffs)[::-1] for r in rules
    ):
        raise ValueError("all rules need the same number of cutoffs, in falling order")
    holdout = (
        statistics.where("NOT base_failed")
        .distinct()
        .join(clean_quality_labels(labels), "doc_id")
    )
    is_good = F.col("quality") == 1
    candidates = materialize(
        holdout.withColumn("level", F.explode(F.lit([*range(len(rules[0].cutoffs))])))
        .withColumn("outcomes", F.array(*map(_outcome_at_level, rules)))
        .select(
            "*",
            F.array_contains("outcomes.rejected", True).alias("lost"),
            F.inline("outcomes"),
        )
        .groupBy("stratum", "level", "rule", "cutoff")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & F.col("lost")).alias("good_lost_at_level"),
            F.count_if(is_good & F.col("rejected")).alias("good_rejected"),
            F.count_if(~is_good & F.col("rejected")).alias("bad_rejected"),
        )
    )
    n_strata = max(candidates.select("stratum").distinct().count(), 1)
    bounds = compute_tolerated_rejections(
        candidates, risk.false_rejection, (1 - risk.confidence) / n_strata
    )
    gain = F.col("bad_rejected") - risk.good_document_worth * F.col("good_rejected")
    eligible = candidates.join(bounds, "n_good").where(
        (F.col("good_lost_at_level") <= F.col("tolerated")) & (gain > 0)
    )
    evidence = F.struct(
        "cutoff",
        "level",
        "n_good",
        "good_lost_at_level",
        "tolerated",
        "good_rejected",
        "bad_rejected",
    )
    best = F.max_by(evidence, F.struct(gain, -F.col("level"))).alias("evidence")
    return (
        eligible.groupBy("stratum", "rule")
        .agg(best)
        .select("stratum", "rule", "evidence.*")
    )


def compute_tolerated_rejections(
    samples: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """For each ``n_good``, find the largest count ``tolerated`` with P(Binomial(n_good, rate) <= tolerated) <= ``alpha``.

    The count is null if even zero rejections would not be significant. The PMF is summed term by term within twelve
    standard deviations of the mean: the remaining tails are below double precision, and the cost is only O(sqrt(n)).
    """
    n, k = F.col("n_good"), F.col("k")
    half_width = 12 * F.sqrt(n * rate) + 40
    k_values = F.sequence(
        F.greatest(F.floor(n * rate - half_width), F.lit(0)),
        F.least(F.ceil(n * rate + half_width), n),
    )
    terms = samples.select("n_good").distinct().withColumn("k", F.explode(k_values))
    window = Window.partitionBy("n_good")
    log_ratio_to_previous = F.when(
        k > 0, F.log((n - k + 1) / k * rate / (1 - rate))
    ).otherwise(0.0)
    return (
        terms.withColumn(
            "log_mass", F.sum(log_ratio_to_previous).over(window.orderBy(k))
        )
        .withColumn("mass", F.exp(F.col("log_mass") - F.max("log_mass").over(window)))
        .withColumn(
            "p_value",
            F.sum("mass").over(window.orderBy(k)) / F.sum("mass").over(window),
        )
        .groupBy("n_good")
        .agg(F.max(F.when(F.col("p_value") <= alpha, k)).alias("tolerated"))
    )


def apply_cutoffs(
    statistics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``rejected_by`` and ``kept`` to document statistics, using the cutoffs from :func:`calibrate`."""
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        F.struct(
            *(
                F.max(F.when(F.col("rule") == r.name, F.col("cutoff"))).alias(r.name)
                for r in rules
            )
        ).alias("limit")
    )
    violations = (
        F.when(F.expr(rule.signal) > F.col("limit")[rule.name], rule.name)
        for rule in rules
    )
    evaluated = Lookup.of(cutoffs_by_stratum).join_to(statistics, ["stratum"])
    evaluated = evaluated.select(
        *statistics.columns, F.array_compact(F.array(*violations)).alias("rejected_by")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)
    )


def _outcome_at_level(rule: Rule) -> Column:
    cutoff = F.lit([*map(float, rule.cutoffs)])[F.col("level")]
    is_rejected = F.expr(rule.signal) > cutoff
    return F.struct(
        F.lit(rule.name).alias("rule"),
        cutoff.alias("cutoff"),
        is_rejected.alias("rejected"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(all_words: Column) -> Column:
    starts = F.slice(
        all_words, 1, F.greatest(F.size(all_words) - REPEAT_WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        starts, lambda _, i: F.xxhash64(F.slice(all_words, i + 1, REPEAT_WINDOW_WORDS))
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    by_hash = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        _let(_let(by_hash, _find_repeat_starts), _count_covered_words)
    )


def _find_repeat_starts(by_hash: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            F.get(by_hash, i - 1)["hash"], F.get(by_hash, i + 1)["hash"]
        )

    return F.sort_array(F.filter(by_hash, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda x, i: F.least(x - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
