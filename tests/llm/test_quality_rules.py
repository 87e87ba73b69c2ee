"""Test document statistics, exact binomial bounds and the false rejection guarantee of calibrated cutoffs."""

import random
from fractions import Fraction
from itertools import accumulate
from math import comb

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import quality_rules, queries
from meterlake.llm.quality_rules import (
    RiskConfig,
    Rule,
    calibrate,
    compute_document_statistics,
    evaluate_documents,
)
from tests.llm.brute_force import base_statistics
from tests.llm.corpus import (
    LABEL_SCHEMA,
    make_low_quality_text,
    make_prose,
    read_shared_rows,
    table,
)
from tests.support import assert_same_rows, get_data_dir, make_df, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force_on_shared_corpus(spark):
    docs = read_shared_rows("sf0.01", "documents", "doc_id", "text")
    expected = [(doc_id, *base_statistics(text)) for doc_id, text in docs]
    assert_same_rows(
        collect_sorted_rows(
            queries.risk_controlled_quality(spark, get_data_dir("sf0.01")),
            *BASE_COLUMNS,
        ),
        expected,
    )


def test_statistics_match_brute_force_on_overlapping_repeats_and_duplicate_lines(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "#\n", "\n", " \r\n"], k=size))
        for size in range(200)
    ]
    stats_df = compute_document_statistics(
        table(spark, enumerate(texts)).withColumn("lang", F.lit("en"))
    )
    assert collect_sorted_rows(stats_df, *BASE_COLUMNS) == [
        (doc_id, *base_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_edge_cases_fall_back_to_base_rules_with_insufficient_labels(
    spark, odd_docs, odd_rows
):
    labels_df = table(
        spark,
        [(5, 1), (5, 1), (6, 0), (6, 1), (None, 1), (9, None), (8, 7)],
        LABEL_SCHEMA,
    )
    result_df = evaluate_documents(odd_docs.withColumn("lang", F.lit(None)), labels_df)
    expected = [
        (doc_id, *base_statistics(text), not base_statistics(text)[-1])
        for doc_id, text in odd_rows
    ]
    assert_same_rows(collect_sorted_rows(result_df, *BASE_COLUMNS, "kept"), expected)


@pytest.mark.parametrize(
    "rate, level", [(Fraction(1, 100), 0.0025), (Fraction(1, 4), 0.05)]
)
def test_tolerated_rejections_match_exact_binomial_cdf(spark, rate, level):
    def compute_exact_bound(n: int) -> int | None:
        p_values = accumulate(
            comb(n, k) * rate**k * (1 - rate) ** (n - k)
            for k in range(int(n * rate) + 1)
        )
        return max(
            (k for k, p_value in enumerate(p_values) if p_value <= level), default=None
        )

    sample_sizes = [0, 1, 10, 11, 596, 597, 1500]
    result_df = quality_rules.compute_tolerated_rejections(
        make_df(spark, n_good=sample_sizes), float(rate), level
    )
    assert collect_sorted_rows(result_df) == [
        (n, compute_exact_bound(n)) for n in sample_sizes
    ]


def test_bound_matches_normal_approximation_for_ten_billion_labels(spark):
    [(_, max_rejections)] = collect_sorted_rows(
        quality_rules.compute_tolerated_rejections(
            make_df(spark, n_good=[10**10]), 0.01, 0.025
        )
    )
    assert max_rejections == pytest.approx(1e8 - 1.959964 * (1e8 * 0.99) ** 0.5, abs=3)


def test_only_strata_with_enough_labels_get_cutoffs(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 10 == 0 else make_prose(n))
        for n in range(700)
    ]
    docs_df = table(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") < 650, "large").otherwise("small")
    )
    labels_df = table(
        spark, [(n, int(n % 10 > 0)) for n in range(50, 700)], LABEL_SCHEMA
    )
    rejected_df = evaluate_documents(docs_df, labels_df).where("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (n,) for n in range(0, 650, 10)
    ]
    for doc_id, reasons in collect_sorted_rows(rejected_df, "doc_id", "rejected_by"):
        assert reasons[0] == (
            "capitals" if make_low_quality_text(doc_id).isupper() else "symbols"
        )


def test_aggressive_calibration_respects_false_rejection_limit_in_every_stratum(spark):
    rng = random.Random(2)
    rows = [
        (n, str(n % 40), False, rng.random(), int(n % 3 > 0)) for n in range(36_000)
    ]
    column_types = {
        "doc_id": "int64",
        "stratum": "string",
        "base_failed": "bool",
        "x": "double",
        "quality": "int32",
    }
    labelled_df = table(spark, rows, pa.schema(column_types))
    rule = Rule("x", "x", tuple(step / 100 for step in range(99, 70, -1)))
    aggressive_config = RiskConfig(false_rejection=0.1, good_document_worth=0)
    cutoffs = collect_sorted_rows(
        calibrate(labelled_df.drop("quality"), labelled_df, [rule], aggressive_config),
        "cutoff",
    )
    # The signal is uniformly distributed, so the true rejection rate is 1 - cutoff.
    assert len(cutoffs) == 40 and all(
        0.03 <= 1 - cutoff <= 0.1 for (cutoff,) in cutoffs
    )


def test_false_rejection_limit_holds_for_combined_rules(spark):
    rng = random.Random(2)
    rows = [
        (n, str(n % 40), False, rng.random(), rng.random(), int(n % 3 > 0))
        for n in range(36_000)
    ]
    column_types = dict(
        doc_id="int64",
        stratum="string",
        base_failed="bool",
        x="double",
        y="double",
        quality="int32",
    )
    labelled_df = table(spark, rows, pa.schema(column_types))
    rules = [
        Rule(name, name, tuple(step / 200 for step in range(199, 170, -1)))
        for name in "xy"
    ]
    cutoffs_df = calibrate(
        labelled_df.drop("quality"),
        labelled_df,
        rules,
        RiskConfig(false_rejection=0.1, good_document_worth=0),
    )
    # The signals are uniform and independent, so the true joint pass rate is the product of the cutoffs.
    rejection_rates = [
        1 - pass_rate
        for _, pass_rate in collect_sorted_rows(
            cutoffs_df.groupBy("stratum").agg(F.product("cutoff"))
        )
    ]
    assert (
        len(rejection_rates) == 40
        and max(rejection_rates) <= 0.1
        and sum(rejection_rates) / len(rejection_rates) >= 0.05
    )


def test_rejects_cutoffs_not_in_descending_order(spark):
    with pytest.raises(ValueError, match="falling order"):
        calibrate(
            table(spark, []),
            table(spark, [], LABEL_SCHEMA),
            [Rule("x", "x", (0.1, 0.2))],
        )
