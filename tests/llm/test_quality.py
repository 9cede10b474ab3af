"""Tests for the quality classifier and its components."""

import numpy as np
import pytest

from hitmill.llm import queries
from hitmill.llm.arrays import matrix_to_list_array
from hitmill.llm.kernel_ridge import (
    CalibratedRidge,
    FourierFeatures,
    fit_isotonic,
    compute_normal_equations,
)
from hitmill.llm.labels import is_held_out, get_training_labels
from hitmill.llm.quality import score_quality
from hitmill.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_to_texts,
    make_documents,
    make_edge_case_documents,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
POINTS = np.random.default_rng(0).uniform(-2, 2, (600, 2))


def features(num_features):
    return FourierFeatures.draw(
        np.zeros(2), np.ones(2), num_features, bandwidth=1.5, seed=0
    )


def make_training_examples(spark, labels):
    rows = [*zip(POINTS.tolist(), map(float, labels), strict=True)]
    return make_documents(spark, rows, "inputs array<double>, label double")


def test_text_statistics_match_hand_computed_values(spark):
    stats, *empty_stats = apply_to_texts(
        spark, text_statistics, ["Go on.\nGo on.\n12 $", None, ""]
    )
    values = dict(zip(STATISTICS, stats, strict=True))
    expected_counts = {"words": 6, "words_per_line": 2, "words_per_sentence": 3}
    assert {name: np.expm1(values[name]) for name in expected_counts} == pytest.approx(
        expected_counts
    )
    expected_ratios = {
        "capitals": 2 / 19,
        "symbols": 1 / 19,
        "words_without_letters": 2 / 6,
        "repeated_words": 2 / 6,
    }
    expected_ratios |= {
        "commonest_word": 1 / 6,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: values[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert empty_stats == [[0.0] * len(STATISTICS)] * 2


def test_inner_products_approximate_gaussian_kernel():
    vectors = features(8000)(matrix_to_list_array(POINTS[:40]))
    squared_distances = ((POINTS[:40, None] - POINTS[:40]) ** 2).sum(axis=2)
    assert vectors @ vectors.T == pytest.approx(
        np.exp(-squared_distances / (2 * 1.5**2)), abs=0.05
    )


def test_aggregates_normal_equations_across_partitions(spark):
    vectors = features(16)(matrix_to_list_array(POINTS))
    labels = POINTS[:, 0] > 0
    normal_equations = compute_normal_equations(
        make_training_examples(spark, labels).repartition(7, "label"), features(16)
    )
    assert normal_equations == pytest.approx(
        vectors.T @ np.column_stack([vectors, labels])
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, levels = fit_isotonic(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 2, 1, 4]), np.array([2.0, 2, 6, 4])
    )
    assert (knots.tolist(), levels.tolist()) == ([0, 1.75, 3], [0, 3 / 8, 1])


def test_learns_circular_boundary_and_calibrates_for_label_noise(spark):
    inside = (POINTS**2).sum(axis=1) < 2
    train_df = make_training_examples(spark, inside & (np.arange(len(POINTS)) % 10 < 7))
    model = CalibratedRidge.fit(train_df, features(128), penalty=0.05)
    probabilities = np.array(
        train_df.select(model.probability("inputs")).collect()
    ).ravel()
    assert (
        probabilities[inside].mean(),
        probabilities[~inside].mean(),
    ) == pytest.approx((0.7, 0), abs=0.1)


def test_raw_scores_approximate_exact_kernel_ridge_regression(spark):
    labels = ((POINTS**2).sum(axis=1) < 2).astype(float)
    model = CalibratedRidge.fit(
        make_training_examples(spark, labels), features(600), penalty=1.0
    )
    kernel = np.exp(-((POINTS[:, None] - POINTS) ** 2).sum(axis=2) / (2 * 1.5**2))
    exact_scores = (
        kernel
        @ np.linalg.pinv(kernel + np.eye(len(POINTS)), hermitian=True)
        @ (labels - labels.mean())
    )
    assert model.features(
        matrix_to_list_array(POINTS)
    ) @ model.weights == pytest.approx(exact_scores, abs=0.05)


def test_calibration_matches_leave_one_out_refitting(spark):
    labels = ((POINTS**2).sum(axis=1) < 1 + np.arange(len(POINTS)) % 3).astype(float)
    vectors = features(16)(matrix_to_list_array(POINTS))
    centered_labels = labels - labels.mean()

    def predict_leave_one_out(index):
        train_vectors = np.delete(vectors, index, axis=0)
        weights = (
            np.linalg.pinv(train_vectors.T @ train_vectors + 0.05 * np.eye(16))
            @ train_vectors.T
            @ np.delete(centered_labels, index)
        )
        return labels.mean() + vectors[index] @ weights

    binned_scores = np.floor(
        500 * np.array([*map(predict_leave_one_out, range(len(POINTS)))])
    ).clip(-1, 500)
    bins, bin_indices, counts = np.unique(
        binned_scores, return_inverse=True, return_counts=True
    )
    knots, levels = fit_isotonic(
        (bins + 0.5) / 500, np.bincount(bin_indices, labels), counts
    )
    model = CalibratedRidge.fit(
        make_training_examples(spark, labels), features(16), penalty=0.05
    )
    assert model.knots == pytest.approx(knots) and model.levels == pytest.approx(levels)


def test_training_labels_exclude_held_out_rows_and_average_duplicates(spark):
    labels_df = make_documents(
        spark,
        [(n, 1) for n in range(50)] + [(0, 0), (1, None), (None, 1)],
        LABEL_SCHEMA,
    )
    held_out_ids = {row.doc_id for row in labels_df.filter(is_held_out()).collect()}
    expected = {n: 1.0 for n in range(50) if n not in held_out_ids} | {0: 0.5}
    assert (
        held_out_ids
        and dict(get_training_labels(labels_df, "quality").collect()) == expected
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir(0.01)}/labels.parquet")
    rows = (
        queries.document_quality(spark, sample_dir(0.01))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.97


def test_scores_edge_case_rows_with_and_without_labels(spark):
    labels_df = make_documents(
        spark, [(0, 0), (1, 0), (2, 1), (4, 0), (None, 1), (3, None)], LABEL_SCHEMA
    )
    scores = [
        row.score
        for row in score_quality(make_edge_case_documents(spark), labels_df).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert {
        row.score
        for row in score_quality(
            make_edge_case_documents(spark), labels_df.limit(0)
        ).collect()
    } == {0.5}
    assert score_quality(make_documents(spark, []), labels_df).collect() == []
