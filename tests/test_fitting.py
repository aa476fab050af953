from __future__ import annotations

from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from twinsift.plans import fitting
from twinsift.queries.inputs import corpus, load_signed_profile
from twinsift.sources.tables import read_table
from twinsift.storage.scratch import materialize

SCORED_SCHEMA = "similarity double, is_duplicate boolean"


def test_selects_highest_threshold_on_tie(spark):
    scored_df = create_df(
        spark, [(0.25, False), (0.75, True), (1.0, None)], SCORED_SCHEMA
    )
    assert fitting.fit_threshold(scored_df, 4) == 0.75


def test_isotonic_fit_pools_violators_and_forward_fills_gaps(spark):
    rows = [(0.25, True), (0.5, False), (0.5, False), (1.0, True), (0.0, None)]
    probabilities = fitting.fit_probabilities(create_df(spark, rows, SCORED_SCHEMA), 4)
    assert probabilities == pytest.approx([1 / 3, 1 / 3, 1 / 3, 1 / 3, 1])


def test_predicts_nothing_without_labeled_pairs(spark):
    unlabeled_df = create_df(spark, [(1.0, None)], SCORED_SCHEMA)
    assert fitting.fit_threshold(unlabeled_df, 4) == 1.25
    assert fitting.fit_probabilities(unlabeled_df, 4) == [None] * 5


def test_models_generalize_to_held_out_pairs(spark, sample_dir):
    """Labels are noisy, so the baseline is the best in-sample fit on each held-out fold."""
    pairs_df = read_table(spark, sample_dir, "review_pairs").dropna(
        subset="is_duplicate"
    )
    scored_df = fitting.score_pairs(
        pairs_df, corpus(spark, sample_dir), load_signed_profile(spark, sample_dir)
    )
    scored_df = materialize(scored_df, "scored")
    folds = [
        scored_df.filter(F.pmod(F.xxhash64("pair_id"), 2) == fold_idx)
        for fold_idx in (0, 1)
    ]

    def compute_errors(train_folds: list) -> tuple[float, float]:
        misclassified, squared_errors = [], []
        for train_df, test_df in zip(train_folds, folds):
            threshold = fitting.fit_threshold(train_df, 32)
            probabilities = fitting.fit_probabilities(train_df, 32)
            for similarity, label in test_df.select(
                "similarity", "is_duplicate"
            ).collect():
                misclassified.append((similarity >= threshold) != label)
                squared_errors.append(
                    (probabilities[round(32 * similarity)] - label) ** 2
                )
        return mean(misclassified), mean(squared_errors)

    assert compute_errors(folds[::-1]) == pytest.approx(compute_errors(folds), abs=0.02)


def test_threshold_maximizes_accuracy_on_each_fold(spark, sample_dir):
    pairs_df = read_table(spark, sample_dir, "review_pairs").dropna(
        subset="is_duplicate"
    )
    scored_df = fitting.score_pairs(
        pairs_df, corpus(spark, sample_dir), load_signed_profile(spark, sample_dir)
    )
    rows = scored_df.orderBy("pair_id").select("similarity", "is_duplicate").collect()
    for fold in (rows[0::3], rows[1::3], rows[2::3]):
        _, best_threshold = max(
            (sum((similarity >= k / 32) == label for similarity, label in fold), k / 32)
            for k in range(34)
        )
        assert (
            fitting.fit_threshold(create_df(spark, fold, SCORED_SCHEMA), 32)
            == best_threshold
        )
