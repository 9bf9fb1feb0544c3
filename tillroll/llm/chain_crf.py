"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import parent_indices

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The score of a label sequence is the sum of the feature ``weights`` at positions labelled 1, plus
    ``transitions[a][b]`` for each transition from label ``a`` to label ``b``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def viterbi(self, chain: Chain) -> list[int]:
        """Return the highest-scoring label sequence, breaking ties in favour of 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers = []
        for position, features in enumerate(chain):
            if position:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += sum(self.weights.get(name, 0.0) for name in features)
        labels = [int(score_1 > score_0)] if chain else []
        for best_previous in reversed(backpointers):
            labels.append(int(best_previous[labels[-1]]))
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    prior: ChainCrf,
    penalty: float,
    n_steps: int = 80,
) -> ChainCrf:
    """Fit a CRF by maximising the mean log-likelihood per chain, with L2 regularisation towards ``prior``.

    The regularisation term is ``penalty`` times half the squared distance from ``prior``. Runs ``n_steps`` of
    resilient gradient ascent (Rprop). Features that appear in no chain keep their prior weight.
    """
    if not chains:
        return prior
    position_features = [features for chain in chains for features in chain]
    names, feature_idx = np.unique(
        [name for features in position_features for name in features],
        return_inverse=True,
    )
    position_idx = parent_indices(list(map(len, position_features)))
    lengths = np.array(list(map(len, chains)))
    mask = np.arange(lengths.max()) < lengths[:, None]
    targets = np.zeros(mask.shape, np.int64)
    targets[mask] = np.concatenate(labels)
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    prior_params = np.append(
        [prior.weights.get(name, 0.0) for name in names], prior.transitions
    )
    params = prior_params.copy()
    step_sizes = np.full(len(prior_params), 0.05)
    direction = np.zeros(len(prior_params))
    for _ in range(n_steps):
        scores = np.zeros(mask.shape)
        scores[mask] = np.bincount(
            position_idx, params[feature_idx], len(position_features)
        )
        marginals, expected_transitions = forward_backward(
            scores, mask, params[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            feature_idx, (targets - marginals)[mask][position_idx], len(names)
        )
        gradient = np.append(
            feature_gradient, observed_transitions - expected_transitions.ravel()
        ) / len(chains)
        gradient -= penalty * (params - prior_params)
        step_sizes = np.minimum(
            step_sizes * np.where(gradient * direction < 0, 0.5, 1.2), 1.0
        )
        direction = np.sign(gradient)
        params += step_sizes * direction
    fitted_weights = dict(zip(names.tolist(), params[:-4].tolist(), strict=True))
    return ChainCrf(
        {**prior.weights, **fitted_weights}, params[-4:].reshape(2, 2).tolist()
    )


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of label 1 at each position and the total expected transition counts.

    Chains are padded to the same length, and ``mask`` is False at padded positions.
    """
    trans = np.exp(transitions)
    emission = np.exp(np.stack([-scores, scores], axis=2) / 2)
    forward = emission.copy()
    backward = np.ones_like(emission)
    for t in range(1, scores.shape[1]):
        forward[:, t] *= (
            forward[:, t - 1] @ trans / forward[:, t - 1].sum(axis=1, keepdims=True)
        )
    for t in range(scores.shape[1] - 1, 0, -1):
        message = (emission[:, t] * backward[:, t]) @ trans.T
        backward[:, t - 1] = np.where(
            mask[:, t, None], message / message.sum(axis=1, keepdims=True), 1.0
        )
    unary = forward * backward
    trans_mask = mask[:, 1:]
    pairwise = (
        forward[:, :-1][trans_mask][:, :, None]
        * trans
        * (emission * backward)[:, 1:][trans_mask][:, None, :]
    )
    return unary[..., 1] / unary.sum(axis=2), (
        pairwise / pairwise.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
