"""A linear-chain conditional random field (CRF) with two tags: outside and inside a span.

The score of a tag sequence is the sum of the bias and feature weights over its inside tokens, plus
`transition` for each pair of adjacent inside tokens. With two tags, this parameterization is fully general.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_LANE_TOKENS = 64
_MAX_SCORE = 30.0


class TokenSequences(NamedTuple):
    """Concatenated token sequences: feature indices (one column per token) and sequence-start flags."""

    features: np.ndarray
    opens: np.ndarray


@dataclass
class ChainCrf:
    """A two-tag linear-chain CRF model."""

    weights: np.ndarray
    bias: float = -8.0
    transition: float = 0.0

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its whole sequence."""
        return self._forward_backward(sequences)[0]

    def marginals_along(
        self, get_features: Callable[[int], np.ndarray], n_chunks: int
    ) -> Iterator[np.ndarray]:
        """Yield `marginals` chunk by chunk for a sequence that is too long to fit in memory.

        `get_features` returns a chunk's features by index. An initial backward pass stores only the
        backward odds at each chunk boundary. Chunks must not be empty.
        """

        def propagate_odds(odds: float, emissions: np.ndarray) -> np.ndarray:
            return _compute_forward_odds(
                emissions, np.full(len(emissions), np.exp(self.transition)), odds
            )

        forward_boundary, backward_boundaries = 0.0, [0.0]
        for chunk_idx in range(n_chunks - 1, 0, -1):
            backward_boundaries.append(
                propagate_odds(
                    backward_boundaries[-1],
                    self._evidence(get_features(chunk_idx))[::-1],
                )[-1]
            )
        for chunk_idx in range(n_chunks):
            emissions = self._evidence(get_features(chunk_idx))
            forward = propagate_odds(forward_boundary, emissions)
            odds = (
                forward
                * propagate_odds(backward_boundaries.pop(), emissions[::-1])[::-1]
                / emissions
            )
            forward_boundary = forward[-1]
            yield odds / (1 + odds)

    def fit(
        self,
        batches: Iterable[tuple[TokenSequences, np.ndarray]],
        learning_rate: float = 1.0,
    ) -> None:
        """Take one AdaGrad step on the conditional log-likelihood of each batch's true tags."""
        grad_squares = np.ones_like(self.weights)
        chain_grad_squares = np.ones(2)
        for sequences, labels in batches:
            marginals, prev_inside_probs = self._forward_backward(sequences)
            residuals = labels - marginals
            pair_residuals = (labels[:-1] & labels[1:]) - marginals[
                1:
            ] * prev_inside_probs
            feature_ids, inverse = np.unique(
                sequences.features.ravel(), return_inverse=True
            )
            gradient = np.bincount(inverse, np.tile(residuals, len(sequences.features)))
            grad_squares[feature_ids] += gradient**2
            self.weights[feature_ids] += (
                learning_rate * gradient / np.sqrt(grad_squares[feature_ids])
            )

            chain_gradient = np.array(
                [residuals.sum(), pair_residuals[~sequences.opens[1:]].sum()]
            )
            chain_grad_squares += chain_gradient**2
            self.bias, self.transition = [
                self.bias,
                self.transition,
            ] + learning_rate * chain_gradient / np.sqrt(chain_grad_squares)

    def _evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission odds of being inside a span, ignoring transitions."""
        scores = (
            sum(self.weights[feature_ids] for feature_ids in features).astype(
                np.float64
            )
            + self.bias
        )
        return np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))

    def _forward_backward(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(token t is inside) for all t, and P(token t-1 is inside | token t is inside) for t >= 1."""
        emissions = self._evidence(sequences.features)
        transitions = np.where(sequences.opens, 1.0, np.exp(self.transition))
        forward = _compute_forward_odds(emissions, transitions)
        backward = _compute_forward_odds(
            emissions[::-1], np.roll(transitions, -1)[::-1]
        )[::-1]
        odds = forward * backward / emissions
        prev_inside_odds = forward[:-1] * transitions[1:]
        return odds / (1 + odds), prev_inside_odds / (1 + prev_inside_odds)


def _compute_forward_odds(
    emissions: np.ndarray, transitions: np.ndarray, initial_odds: float = 0.0
) -> np.ndarray:
    """Solve `odds[t] = emissions[t] * (1 + transitions[t] * odds[t-1]) / (1 + odds[t-1])` exactly.

    Each step is a linear fractional transform, and these are closed under composition. Split the tokens
    into fixed-size lanes, compose one transform per lane, propagate `initial_odds` across the lane
    boundaries, then run the recurrence vectorized over all lanes.
    """
    n_tokens = len(emissions)
    emissions, transitions = (
        np.pad(values, (0, -n_tokens % _LANE_TOKENS), constant_values=1)
        .reshape(-1, _LANE_TOKENS)
        .T.copy()
        for values in (emissions, transitions)
    )
    numerator, denominator = np.eye(2)[:, :, None]
    for emission, transition in zip(emissions, transitions):
        numerator, denominator = (
            emission * (transition * numerator + denominator),
            numerator + denominator,
        )
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale
    transforms = np.vstack([numerator, denominator]).T.tolist()
    odds = np.array(
        list(
            accumulate(
                transforms,
                lambda x, m: (m[0] * x + m[1]) / (m[2] * x + m[3]),
                initial=initial_odds,
            )
        )[:-1]
    )
    result = np.empty_like(emissions)
    for step in range(_LANE_TOKENS):
        odds = result[step] = (
            emissions[step] * (1 + transitions[step] * odds) / (1 + odds)
        )
    return result.T.ravel()[:n_tokens]
