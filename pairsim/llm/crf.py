"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pairsim.llm.texts import lengths_to_offsets

# Sized so that a batch's scores fit in the CPU cache.
TOKENS_PER_BATCH = 2**12

UNRESOLVED = -1


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is one vectorized NumPy call.

    `order` holds the token indices in packed order. `steps[t]` slices out token `t` of every sequence that has one.
    """

    def __init__(self, lengths: np.ndarray):
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        time_steps = np.arange(lengths.sum()) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        offsets = lengths_to_offsets(np.bincount(time_steps))
        self.place = offsets[time_steps] + np.repeat(ranks, lengths)
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(time_steps))
        self.steps = [slice(start, stop) for start, stop in pairwise(offsets.tolist())]

    @property
    def links(self) -> list[tuple[slice, slice]]:
        """Aligned (previous, current) token slices for each time step after the first."""
        return [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]

    def lay_out(self, scores: np.ndarray) -> np.ndarray:
        """Transpose `scores` from one row per token to one column per token, in packed order."""
        return np.ascontiguousarray(scores.take(self.order, axis=0).T)


@dataclass
class Crf:
    """A CRF with emission scores `weights[feature, tag]` and transition scores `transitions[tag, next_tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (tokens, tags). `features` has one row of feature ids per template."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def _settled_tags(self, features: np.ndarray) -> np.ndarray:
        """Return each token's best tag if it is optimal regardless of adjacent tags, otherwise `UNRESOLVED`."""
        trans = self.transitions
        tags = np.empty(features.shape[1], np.int64)
        # max_gain[i, j] bounds the incoming plus outgoing transition score gained by changing tag i to tag j.
        max_gain = sum(
            (mat[:, None, :] - mat[:, :, None]).max(axis=0, initial=0)
            for mat in (trans, trans.T)
        )
        for start in range(0, len(tags), TOKENS_PER_BATCH):
            batch = slice(start, start + TOKENS_PER_BATCH)
            emissions = self._emissions(features[:, batch])
            best = emissions.argmax(axis=1)
            tags[batch] = np.where(
                (emissions + max_gain.take(best, axis=0)).argmax(axis=1) == best,
                best,
                UNRESOLVED,
            )
        return tags

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for concatenated sequences of the given `lengths`.

        An optimal path includes every resolved tag, so Viterbi only runs on the unresolved segments, as one batch.
        The result is exact, and a very long sequence costs no more per token than many short ones, unless none of its
        tags resolve up front. Ties are broken by the lowest last tag, then the lowest preceding tag, and so on.
        """
        tags = self._settled_tags(features)
        is_boundary = np.zeros(features.shape[1] + 1, bool)
        is_boundary[lengths_to_offsets(lengths)] = True
        idx = np.flatnonzero(tags == UNRESOLVED)
        prev_tags, next_tags = (
            tags.take(idx + offset, mode="clip") for offset in (-1, 1)
        )
        has_prev = ~is_boundary[idx] & (prev_tags != UNRESOLVED)
        has_next = ~is_boundary[idx + 1] & (next_tags != UNRESOLVED)
        emissions = self._emissions(features[:, idx])
        emissions[has_prev] += self.transitions[prev_tags[has_prev]]
        emissions[has_next] += self.transitions.T[next_tags[has_next]]
        tags[idx] = self._viterbi(
            emissions,
            np.diff(np.flatnonzero(is_boundary[idx] | has_prev), append=len(idx)),
        )
        return tags

    def _viterbi(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        packed = PackedSequences(lengths)
        scores = packed.lay_out(emissions)
        step_pairs = packed.links
        for prev, curr in step_pairs:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        tags = np.empty(scores.shape[1], np.int64)
        last_tokens = packed.place[np.cumsum(lengths) - 1]
        tags[last_tokens] = scores[:, last_tokens].argmax(axis=0)
        for prev, curr in reversed(step_pairs):
            tags[prev] = (scores[:, prev] + self.transitions[:, tags[curr]]).argmax(
                axis=0
            )
        return tags[packed.place]

    def expectations(
        self, features: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        emissions = packed.lay_out(self._emissions(features)).astype(np.float64)
        exp_emit = np.exp(emissions - emissions.max(axis=0))
        exp_trans = np.exp(self.transitions)
        step_pairs = packed.links
        forward = exp_emit.copy()
        backward = np.ones_like(exp_emit)
        pair_sums = np.zeros(exp_trans.shape)
        scales = np.ones(exp_emit.shape[1])
        for prev, curr in step_pairs:
            forward[:, curr] *= exp_trans.T @ forward[:, prev]
            scales[curr] = forward[:, curr].sum(axis=0)
            forward[:, curr] /= scales[curr]
        for prev, curr in reversed(step_pairs):
            message = exp_emit[:, curr] * backward[:, curr] / scales[curr]
            backward[:, prev] = exp_trans @ message
            pair_sums += forward[:, prev] @ message.T
        joint = forward * backward
        return (joint / joint.sum(axis=0))[:, packed.place], pair_sums * exp_trans


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_tags: int,
    n_epochs: int = 60,
    learning_rate: float = 0.3,
    l2: float = 0.1,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of `tags` with full-batch Adam."""
    active_ids, dense_features = np.unique(features, return_inverse=True)
    crf = Crf(
        np.zeros((len(active_ids), n_tags), np.float32),
        np.zeros((n_tags, n_tags), np.float32),
    )
    packed = PackedSequences(lengths)
    observed_counts = np.zeros((n_tags, n_tags))
    for prev, curr in packed.links:
        np.add.at(
            observed_counts, (tags[packed.order[prev]], tags[packed.order[curr]]), 1
        )

    state = [
        (params, np.zeros(params.shape), np.zeros(params.shape))
        for params in (crf.weights, crf.transitions)
    ]
    for epoch in range(1, n_epochs + 1):
        errors, expected_counts = crf.expectations(dense_features, packed)
        errors[tags, np.arange(len(tags))] -= 1
        tag_grads = [
            sum(np.bincount(ids, error, len(active_ids)) for ids in dense_features)
            for error in errors
        ]
        for (params, mean, mean_sq), grad in zip(
            state, (np.column_stack(tag_grads), expected_counts - observed_counts)
        ):
            grad = grad + l2 * params
            mean += 0.2 * (grad - mean)
            mean_sq += 0.1 * (grad**2 - mean_sq)
            params -= (
                learning_rate
                * (1 - epoch / (n_epochs + 1))
                * mean
                / (np.sqrt(mean_sq) + 0.1)
            )
    weights = np.zeros((n_features, n_tags), np.float32)
    weights[active_ids] = crf.weights
    return Crf(weights, crf.transitions)
