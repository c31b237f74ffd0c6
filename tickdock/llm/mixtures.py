"""Fit per-document language mixtures, vectorized over a batch of documents within a task.

Every matrix has one row per language and one column per document or phrase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickdock.llm.support.arrays import lengths_to_offsets

EM_STEPS = 10

# Cap each phrase's log-odds against a language, so a single outlier cannot add a language.
_MAX_LOG_ODDS = 8.0


class PhraseLikelihoods(NamedTuple):
    """Phrase ``likelihoods`` in document order, and the number of ``phrases`` per document."""

    likelihoods: np.ndarray
    phrases: np.ndarray

    @classmethod
    def from_logarithms(
        cls, log_likelihoods: np.ndarray, phrase_counts: np.ndarray
    ) -> PhraseLikelihoods:
        """Convert log-likelihoods to clipped likelihoods, scaled to a maximum of 1 per phrase."""
        log_odds = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -_MAX_LOG_ODDS
        )
        return cls(np.exp(log_odds), phrase_counts)

    def of(self, doc_mask: np.ndarray) -> PhraseLikelihoods:
        """Filter documents with a boolean mask."""
        return PhraseLikelihoods(
            self.likelihoods.compress(self.spread(doc_mask), 1), self.phrases[doc_mask]
        )

    def spread(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for each of its phrases."""
        return np.repeat(doc_values, self.phrases, axis=-1)

    def summed(self, phrase_values: np.ndarray) -> np.ndarray:
        """Sum phrase values per document. Every document must have at least one phrase."""
        return np.add.reduceat(
            phrase_values, lengths_to_offsets(self.phrases)[:-1], axis=-1
        )

    def responsibilities(self, shares: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each language for each phrase."""
        joint = self.likelihoods * self.spread(shares)
        return joint / joint.sum(axis=0)

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood under the given mixture."""
        return self.summed(np.log((self.likelihoods * self.spread(shares)).sum(axis=0)))


class Mixtures(NamedTuple):
    """Per-document language ``shares``, ``main`` language and its confidence (``certainty``)."""

    shares: np.ndarray
    main: np.ndarray
    certainty: np.ndarray


def estimate_shares(
    evidence: PhraseLikelihoods, language_mask: np.ndarray
) -> np.ndarray:
    """Estimate the proportions of the selected languages by expectation-maximisation."""
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(EM_STEPS):
        shares = evidence.summed(evidence.responsibilities(shares)) / evidence.phrases
    return shares


def _compute_confidence(
    evidence: PhraseLikelihoods, shares: np.ndarray, main_language: np.ndarray
) -> np.ndarray:
    """Return the probability of the main language, given the phrases attributed to it."""
    phrase_weights = np.take_along_axis(
        evidence.responsibilities(shares), evidence.spread(main_language), axis=0
    )
    log_likelihoods = evidence.summed(phrase_weights * np.log(evidence.likelihoods))
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return np.take_along_axis(odds, main_language, axis=0)[0] / odds.sum(axis=0)


def select_mixtures(
    evidence: PhraseLikelihoods, penalty: float, trained_count: int | None = None
) -> Mixtures:
    """Choose each document's languages by forward selection on penalised likelihood.

    Languages are tried in descending order of their shares in the full mixture. One is added if it
    raises the log-likelihood by more than ``penalty`` plus half the log of the phrase count, as in
    the Bayesian information criterion. Each document's search stops at the first rejection.

    Rows after the first ``trained_count`` represent unknown languages. They can be added like any
    other component, but are never the initial component or the main language.
    """
    language_count = len(evidence.likelihoods)
    doc_count = len(evidence.phrases)
    priority = estimate_shares(evidence, np.ones((language_count, doc_count), bool))
    priority[priority[:trained_count].argmax(axis=0), np.arange(doc_count)] = np.inf
    rank = np.argsort(np.argsort(-priority, axis=0, kind="stable"), axis=0)
    shares = (rank == 0).astype(float)
    log_likelihood = evidence.log_likelihood(shares)

    active_docs = np.arange(doc_count)
    active_evidence = evidence
    for component_count in range(2, language_count + 1):
        trial_shares = estimate_shares(
            active_evidence, rank[:, active_docs] < component_count
        )
        trial_log_likelihood = active_evidence.log_likelihood(trial_shares)
        improved = (
            trial_log_likelihood - log_likelihood
            > penalty + np.log(active_evidence.phrases) / 2
        )
        if not improved.any():
            break
        active_docs = active_docs[improved]
        active_evidence = active_evidence.of(improved)
        shares[:, active_docs], log_likelihood = (
            trial_shares[:, improved],
            trial_log_likelihood[improved],
        )
    main_language = shares[:trained_count].argmax(axis=0)
    return Mixtures(
        shares,
        main_language,
        _compute_confidence(evidence, shares, main_language[None]),
    )
