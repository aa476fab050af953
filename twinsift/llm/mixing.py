"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected
``r * t * p`` tokens to the domains. Accelerated projected gradient descent finds rates between 0
and a maximum that minimise the squared errors against the targets, each normalised by its domain's
token count. Gradients are taken per token, so a step size of one is always safe.

Each step is one pass over the posteriors that returns one total per domain. A rate depends only on
the posterior and the gradient history, so no per-document state is stored, shuffled or collected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.blocks import flatten_lists, make_text_udf
from twinsift.llm.domains import DomainClassifier
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import EncodedWords
from twinsift.operators.skew import ensure_parallelism
from twinsift.storage.scratch import materialize

log = logging.getLogger(__name__)

# Stop early after this many consecutive steps in which no domain total changes by more than this
# fraction of the tolerance.
_STALLED_STEPS, _STALLED = 3, 0.02


class TargetsNotMetError(RuntimeError):
    """Raised when a fit reaches its step limit, or misses its targets in strict mode."""


@dataclass(frozen=True)
class MixConfig:
    """Configuration for domain mixing.

    The token budget is ``token_share`` times the corpus's token count, split across domains by
    ``weights``. A domain without a weight has a target of zero, and shortfalls are not
    redistributed. Sampling rates are capped at ``max_rate``. Fitting stops when every domain is
    within ``tolerance`` (a fraction of the budget) of its target, or when it stalls. Stalling is an
    error only if ``strict`` is set; exceeding ``max_steps`` is always an error.
    """

    weights: Mapping[str, float]
    token_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 0.002
    max_steps: int | None = None
    strict: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or not 0 < self.token_share <= self.max_rate
        ):
            raise ValueError(
                "a recipe needs weights of 0 or more and 0 < token_share <= max_rate"
            )
        if self.tolerance <= 0:
            raise ValueError(f"tolerance must be above 0, got {self.tolerance}")


class DomainTarget(NamedTuple):
    """A domain's target token count and its expected token count under the fitted rates."""

    domain: str
    target_tokens: float
    expected_tokens: float
    is_met: bool


def _momentum(step: int) -> float:
    return step / (step + 3)


@dataclass(frozen=True)
class RateCurve:
    """Maps posteriors to sampling rates by replaying the per-domain ``gradients`` of each step."""

    recipe: MixConfig
    gradients: tuple[np.ndarray, ...] = ()
    targets: tuple[DomainTarget, ...] = ()

    def __call__(self, posteriors: np.ndarray) -> np.ndarray:
        rates = previous = np.full(len(posteriors), float(self.recipe.token_share))
        for step, gradient in enumerate(self.gradients):
            lookahead = rates + _momentum(step) * (rates - previous)
            rates, previous = (
                np.clip(lookahead - posteriors @ gradient, 0, self.recipe.max_rate),
                rates,
            )
        return rates

    def column(self, posterior: Column) -> Column:
        """Return the sampling rate expression for a column of posteriors."""

        def compute_rates(posteriors: pa.Array) -> pa.Array:
            return pa.array(self(_posterior_matrix(posteriors)))

        return F.arrow_udf(compute_rates, "double")(posterior)


def _posterior_matrix(posteriors: pa.Array) -> np.ndarray:
    offsets, values = flatten_lists(posteriors)
    return values.reshape(len(posteriors), offsets[1])


def _expected_tokens(
    memberships: DataFrame, curve: RateCurve, n_domains: int
) -> np.ndarray:
    def sum_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = _posterior_matrix(batch["posterior"])
            tokens = curve(posteriors) * batch["n_tokens"].to_numpy()
            yield pa.record_batch({"tokens": [tokens @ posteriors]})

    partial_sums = memberships.select("n_tokens", "posterior").mapInArrow(
        sum_tokens, "tokens array<double>"
    )
    totals = partial_sums.agg(
        *(F.sum(F.col("tokens")[k]) for k in range(n_domains))
    ).first()
    return np.array([total or 0.0 for total in totals])


def _run_gradient_descent(
    memberships: DataFrame,
    config: MixConfig,
    totals: np.ndarray,
    targets: np.ndarray,
    abs_tol: float,
) -> tuple[RateCurve, np.ndarray]:
    """Optimise from the ``totals`` of uniform rates; return the fitted curve and final totals."""
    curve = RateCurve(config)
    previous = totals
    n_stalled = 0
    available_tokens = np.maximum(totals / config.token_share, 1)
    for step in count():
        if n_stalled == _STALLED_STEPS or np.abs(totals - targets).max() <= abs_tol:
            return curve, totals
        if step == config.max_steps:
            raise TargetsNotMetError(f"the rates were still moving after {step} steps")
        lookahead = totals + _momentum(step) * (totals - previous)
        curve = replace(
            curve,
            gradients=(*curve.gradients, (lookahead - targets) / available_tokens),
        )
        totals, previous = _expected_tokens(memberships, curve, len(targets)), totals
        n_stalled = (
            n_stalled + 1
            if np.abs(totals - previous).max() <= _STALLED * abs_tol
            else 0
        )


def fit_rates(
    memberships: DataFrame, domains: list[str], config: MixConfig
) -> RateCurve:
    """Fit rates on a materialized table of ``n_tokens`` and ``posterior`` (one entry per domain).

    The curve's ``targets`` cover every known or weighted domain. Infeasible targets are approximated
    as closely as possible and logged as a warning; unknown domains get no tokens. If no known
    domain has a weight or the table has no tokens, every rate is ``token_share``.
    """
    curve = RateCurve(config)
    names = [*domains, *sorted(config.weights.keys() - {*domains})]
    n_tokens = config.token_share * (memberships.agg(F.sum("n_tokens")).first()[0] or 0)
    weights = np.array([config.weights.get(name, 0.0) for name in names], float)
    targets = n_tokens * weights / (weights.sum() or 1)
    abs_tol = n_tokens * config.tolerance
    totals = np.zeros(len(names))
    known = slice(len(domains))
    if domains:
        totals[known] = _expected_tokens(memberships, curve, len(domains))
    if targets[known].any():
        curve, totals[known] = _run_gradient_descent(
            memberships, config, totals[known], targets[known], abs_tol
        )
    columns = targets, totals, np.abs(totals - targets) <= abs_tol
    report = tuple(map(DomainTarget, names, *(column.tolist() for column in columns)))
    if unmet := [target for target in report if not target.is_met]:
        if config.strict:
            raise TargetsNotMetError(f"no rates can meet {unmet}")
        log.warning("after %d steps the mix misses %s", len(curve.gradients), unmet)
    return replace(curve, targets=report)


def _n_copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """Apply unbiased stochastic rounding to the rate, using a hash of the id as the random draw."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 24) / 2.0**40
    return F.floor(rate + uniform)


def _classify_and_fit_rates(
    documents: DataFrame, classifier: DomainClassifier, config: MixConfig
) -> tuple[DataFrame, RateCurve]:
    membership = classifier.membership(documents.sparkSession, "text").alias(
        "membership"
    )
    classified = ensure_parallelism(documents, ["doc_id"]).select("doc_id", membership)
    memberships = materialize(classified.select("doc_id", "membership.*"), "posteriors")
    return memberships, fit_rates(memberships, classifier.domains, config)


def mixing_rates(
    documents: DataFrame, classifier: DomainClassifier, config: MixConfig
) -> DataFrame:
    """Compute the sampling rate and number of copies for each document.

    Returns ``doc_id``, ``n_tokens``, ``domain``, ``posteriors``, ``rate`` and ``n_copies``, plus the
    fit's ``targets``, with the fields of :class:`DomainTarget` for each domain.
    ``domain`` is the most likely domain, with ties broken by name, or null if none is known.
    ``n_copies`` is the rate stochastically rounded using a hash of the id. A null or empty text has
    no tokens but still gets a rate from its posterior. Duplicate rows are counted separately and
    get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    memberships, curve = _classify_and_fit_rates(documents, classifier, config)
    names = F.lit(classifier.domains).cast("array<string>")
    top_position = F.array_position("posterior", F.array_max("posterior")).cast("int")
    with_rates = memberships.select(
        "doc_id",
        "n_tokens",
        F.get(names, top_position - 1).alias("domain"),
        F.arrays_zip(names.alias("domain"), "posterior").alias("posteriors"),
        curve.column(F.col("posterior")).alias("rate"),
    )
    fields = "domain: string, target_tokens: double, expected_tokens: double, is_met: boolean"
    targets = F.array(*(F.struct(*map(F.lit, target)) for target in curve.targets))
    n_copies = _n_copies(F.col("rate"), F.col("doc_id"), config.seed).alias("n_copies")
    return with_rates.select(
        "*", n_copies, targets.cast(f"array<struct<{fields}>>").alias("targets")
    )


def mix_documents(
    documents: DataFrame, classifier: DomainClassifier, config: MixConfig
) -> DataFrame:
    """Repeat each row ``n_copies`` times (see :func:`mixing_rates`), keeping all its columns.

    Texts are classified a second time rather than joined to their rates, to avoid shuffling them.
    """
    _, curve = _classify_and_fit_rates(documents, classifier, config)
    classifier_bc = broadcast_value(documents.sparkSession, classifier)

    def compute_rates(texts: pa.Array) -> pa.Array:
        return pa.array(curve(classifier_bc.value.posteriors(EncodedWords.of(texts))))

    rate = make_text_udf(compute_rates, "double")("text")
    n_copies = _n_copies(rate, F.col("doc_id"), config.seed).cast("int")
    rows = ensure_parallelism(documents, ["doc_id"]).select(
        F.struct("*").alias("row"), n_copies.alias("n")
    )
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), "n"))).select("row.*")
