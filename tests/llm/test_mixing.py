from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal, create_df
from twinsift.llm import queries
from twinsift.llm.domains import fit_domains
from twinsift.llm.mixing import (
    TargetsNotMetError,
    MixConfig,
    fit_rates,
    mix_documents,
    mixing_rates,
)

LABELS = "doc_id bigint, domain string"


def members(spark, token_counts, posteriors):
    rows = zip(token_counts.tolist(), posteriors.tolist())
    return create_df(spark, rows, "n_tokens bigint, posterior array<double>")


def test_rates_meet_targets_with_high_entropy_posteriors(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 1000, 500)
    posteriors = rng.dirichlet([2, 1, 0.5], 500)
    config = MixConfig({"a": 1, "b": 1, "c": 1}, token_share=0.5, max_rate=2)
    rates = fit_rates(
        members(spark, token_counts, posteriors), ["a", "b", "c"], config
    )(posteriors)
    assert 0 == rates.min() < rates.max() <= 2
    shares = rates * token_counts @ posteriors / (0.5 * token_counts.sum())
    assert shares == pytest.approx([1 / 3] * 3, abs=config.tolerance)


def test_reports_infeasible_and_unknown_domains_without_reallocating_tokens(
    spark, caplog
):
    df = members(spark, np.array([900, 100]), np.eye(2))
    weights = {"a": 4, "b": 4, "c": 2}
    rate_curve = fit_rates(df, ["a", "b"], MixConfig(weights, max_rate=2))
    assert rate_curve(np.eye(2)) == pytest.approx([4 / 9, 2])
    expected = [("a", 400, 400, True), ("b", 400, 200, False), ("c", 200, 0, False)]
    assert_rows_equal(rate_curve.targets, expected)
    assert "domain='c'" in caplog.text
    for overrides in ({"strict": True}, {"max_steps": 1}):
        with pytest.raises(TargetsNotMetError):
            fit_rates(df, ["a", "b"], MixConfig(weights, max_rate=2, **overrides))


def test_token_totals_match_bounded_least_squares_coordinate_descent(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 1000, 60)
    posteriors = rng.dirichlet([2, 1, 0.2], 60)
    domain_tokens = token_counts[:, None] * posteriors
    targets = token_counts.sum() * np.array([0.2, 0.3, 0.5])
    rates = np.ones(len(token_counts))
    for i in [*range(len(rates))] * 500:
        domain_shares = domain_tokens[i] / domain_tokens.sum(axis=0)
        step = (
            domain_shares
            @ (targets - rates @ domain_tokens)
            / (domain_shares @ domain_tokens[i])
        )
        rates[i] = np.clip(rates[i] + step, 0, 2)
    config = MixConfig({"a": 0.2, "b": 0.3, "c": 0.5}, max_rate=2)
    rate_curve = fit_rates(
        members(spark, token_counts, posteriors), ["a", "b", "c"], config
    )
    totals = [target.expected_tokens for target in rate_curve.targets]
    assert totals == pytest.approx(rate_curve(posteriors) @ domain_tokens)
    assert totals == pytest.approx(
        rates @ domain_tokens, abs=config.tolerance * token_counts.sum()
    )


def test_breaks_domain_ties_alphabetically(spark):
    df = documents(spark, [(1, "same words"), (2, "same words")])
    classifier = fit_domains(df, create_df(spark, [(1, "b"), (2, "a")], LABELS))
    assert_rows_equal(
        mixing_rates(df, classifier, MixConfig({"a": 1, "b": 1})).select("domain"), "aa"
    )


def test_classifier_accuracy_on_held_out_data(
    spark, sample_dir, sample_documents, sample_labels
):
    df = queries.read(spark, sample_dir, "documents")
    classifier = queries.fit_domains_from_labels(
        spark, df.filter("doc_id % 3 > 0"), sample_dir
    )
    scored_df = df.select(
        "doc_id", "lang", classifier.membership(spark, "text").posterior
    )
    is_correct = []
    for doc_id, lang, posterior in scored_df.collect():
        if doc_id % 3 == 0 and (label := sample_labels.get(doc_id)):
            true_domain = (
                "toxic"
                if label["toxic"]
                else lang if label["quality"] else "low_quality"
            )
            is_correct.append(classifier.domains[np.argmax(posterior)] == true_domain)
    assert np.mean(is_correct) > 0.85


def test_expected_token_shares_match_domain_weights_on_sample_data(
    spark, sample_dir, sample_documents
):
    rows = queries.domain_mixing_rates(spark, sample_dir).collect()
    token_counts = [
        (row["doc_id"], len(row["text"].encode().split())) for row in sample_documents
    ]
    assert_rows_equal([(row.doc_id, row.n_tokens) for row in rows], token_counts)
    shares = Counter()
    n_tokens = sum(n for _, n in token_counts)
    for row in rows:
        for domain, posterior in row.posteriors:
            shares[domain] += row.rate * row.n_tokens * posterior / n_tokens
    targets = {domain: queries.DOMAIN_WEIGHTS.get(domain, 0) for domain in shares}
    assert dict(shares) == pytest.approx(targets, abs=0.005)
    reported_shares = {
        target.domain: target.expected_tokens / n_tokens for target in rows[0].targets
    }
    assert reported_shares == pytest.approx(dict(shares))
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert sum(row.n_copies for row in rows) == pytest.approx(
        sum(r.rate for r in rows), rel=0.05
    )


def test_resamples_edge_case_rows_by_mixing_rate(spark):
    texts = [
        generate_text(n, 50) if n % 4 else generate_text(n, 50).upper()
        for n in range(40)
    ]
    df = documents(spark, [*edge_case_rows(), *enumerate(texts, 100)])
    labels = [(100 + n, "calm" if n % 4 else "loud") for n in range(20)]
    labels += [*labels, (0, "calm"), (1, None), (None, "calm"), (999, "no document")]
    classifier = fit_domains(df, create_df(spark, labels, LABELS), max_labelled=18)
    assert classifier.domains == ["calm", "loud"]

    config = MixConfig({"calm": 10, "loud": 1}, token_share=0.5)
    rates_df = mixing_rates(df, classifier, config)
    mixed_df = mix_documents(df, classifier, config)
    rows = rates_df.collect()
    assert (len(rows), mixed_df.columns) == (df.count(), df.columns)
    assert {0, 1, 2} <= {row.n_copies for row in rows}
    expected_ids = [(row.doc_id,) for row in rows for _ in range(row.n_copies)]
    assert_rows_equal(mixed_df.select("doc_id"), expected_ids)


@pytest.mark.parametrize("labels", [[], [(0, "a")]], ids=["no labels", "no words"])
@pytest.mark.parametrize("rows", [[(0, None), (1, "text")], []], ids=["rows", "empty"])
def test_rates_are_uniform_without_training_data(spark, rows, labels):
    df = documents(spark, rows)
    classifier = fit_domains(df, create_df(spark, labels, LABELS))
    rates_df = mixing_rates(df, classifier, MixConfig({"a": 1}))
    assert_rows_equal(
        rates_df.select(F.col("rate"), "n_copies"), [(1.0, 1)] * len(rows)
    )
