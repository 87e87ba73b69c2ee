"""Test the quadratic discriminant classifier against a direct computation and check its held-out accuracy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.quality_classifier import QualityClassifier, document_statistics
from tests.llm.brute_force import assign_fold
from tests.llm.corpus import (
    LABEL_SCHEMA,
    make_low_quality_text,
    make_prose,
    read_shared_rows,
    table,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows

DOCS = [
    (n, make_prose(n, 40 + n) if n % 4 else make_low_quality_text(n))
    for n in range(160)
]
QUALITY_LABELS = [(n, int(n % 4 > 0)) for n in range(160)]


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    return QualityClassifier.fit(
        table(spark, DOCS + DOCS[:9]),
        table(spark, QUALITY_LABELS * 2, LABEL_SCHEMA),
        0.25,
        0.2,
    )


def test_log_densities_match_direct_covariance_inversion(classifier):
    features = np.array([document_statistics(text.encode()) for _, text in DOCS])
    labels = np.array(QUALITY_LABELS)[:, 1]
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)
    shrinkage_target = np.diag(
        np.where(features.var(axis=0) > 0, features.var(axis=0), 1)
    )
    for samples, density in zip(features_by_class, (classifier.bad, classifier.good)):
        covariance = (
            0.8 * (0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_covariance)
            + 0.2 * shrinkage_target
        )
        centred = features - samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        expected = (
            np.log((len(samples) + 1) / (len(features) + 2))
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
        assert density.log_density(features) == pytest.approx(expected, abs=1e-6)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    labels = dict(read_shared_rows("sf0.01", "labels", "doc_id", "quality"))
    result = collect_sorted_rows(queries.quality_scores(spark, get_data_dir("sf0.01")))
    assert all(
        held_out == (assign_fold(n, 3) == 1) and prediction == (score >= 0.5)
        for n, held_out, score, prediction in result
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        is_correct = [
            prediction == label
            for n, held_out, _, prediction in result
            if held_out and labels.get(n) == label
        ]
        assert np.mean(is_correct) >= min_recall

    flipped_labels = [
        {"doc_id": n, "quality": quality ^ (assign_fold(n, 3) == 1)}
        for n, quality in labels.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_data_dir('sf0.01')}/documents.parquet"
    )
    assert_same_rows(
        collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))), result
    )


def test_edge_case_scores_depend_only_on_text_and_accepted_rows_are_unchanged(
    classifier, odd_docs, odd_rows
):
    scores = {
        text: classifier.probabilities([(text or "").encode()])[0]
        for _, text in odd_rows
    }
    assert all(0 <= score <= 1 for score in scores.values())
    expected = [
        (doc_id, scores[text], int(scores[text] >= 0.5)) for doc_id, text in odd_rows
    ]
    assert_same_rows(collect_sorted_rows(classifier.score(odd_docs)), expected)
    assert collect_sorted_rows(classifier.accepted(odd_docs)) == [
        row for row in collect_sorted_rows(odd_docs) if scores[row[1]] >= 0.5
    ]


def test_blank_text_gets_smoothed_prior(classifier):
    assert classifier.probabilities([b"", b" \n"]).tolist() == [121 / 162] * 2


def test_fit_handles_edge_cases(spark, odd_docs):
    model = QualityClassifier.fit(
        odd_docs, table(spark, [(1, 0), (5, 1), (None, 0), (8, None)], LABEL_SCHEMA)
    )
    empty_score, prose_score = model.probabilities([b"", make_prose(5).encode()])
    assert empty_score <= 0.5 <= prose_score


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_prior_without_both_classes_and_accepts_ties(
    spark, labels, score
):
    docs_df = table(spark, DOCS[:4])
    scored_df = QualityClassifier.fit(
        docs_df, table(spark, labels, LABEL_SCHEMA)
    ).score(docs_df)
    assert_same_rows(collect_sorted_rows(scored_df), [(n, score, 1) for n in range(4)])
