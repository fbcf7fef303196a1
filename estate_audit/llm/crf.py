"""A linear-chain conditional random field (CRF) with BIO tags: begin, inside and outside.

Every sequence is implicitly preceded and followed by an outside tag.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

from estate_audit.llm.batches import RaggedArray
from estate_audit.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Forbid OUTSIDE -> INSIDE transitions, since a span must start with BEGIN.
_TRANSITION_MASK = np.zeros((len(TAGS), len(TAGS)))
_TRANSITION_MASK[OUTSIDE, INSIDE] = -np.inf


def fit(
    features: np.ndarray,
    tags: RaggedArray,
    size: int,
    l2_penalty: float = 0.1,
    iterations: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit per-tag feature weights and transition weights by L2-regularized maximum likelihood.

    ``features`` has one row per template and one column per token, with indices below ``size``.
    """
    if not len(tags.values):
        return np.zeros((size, len(TAGS))), _TRANSITION_MASK.copy()
    active_features, features = np.unique(features, return_inverse=True)
    one_hot_tags = np.eye(len(TAGS))[tags.values]
    observed_counts = np.zeros_like(_TRANSITION_MASK)
    prev_tags, next_tags = (
        np.insert(tags.values, offsets, OUTSIDE)
        for offsets in (tags.offsets[:-1], tags.offsets[1:])
    )
    np.add.at(observed_counts, (prev_tags, next_tags), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.split(params.reshape(-1, len(TAGS)), [len(TAGS)])
        scores = sum(weights.take(row, axis=0) for row in features)
        log_z, tag_probs, expected_counts = marginals(
            scores, tags.lengths, transitions + _TRANSITION_MASK
        )
        loss = (
            log_z
            - (scores * one_hot_tags).sum()
            - (transitions * observed_counts).sum()
        )
        weight_grads = [
            sum(np.bincount(row, errors, len(active_features)) for row in features)
            for errors in (tag_probs - one_hot_tags).T.copy()
        ]
        gradient = np.concatenate(
            [expected_counts - observed_counts, np.transpose(weight_grads)]
        ).ravel()
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    fitted_params = minimize(
        objective, (len(TAGS) + len(active_features)) * len(TAGS), iterations
    ).reshape(-1, len(TAGS))
    weights = np.zeros((size, len(TAGS)))
    weights[active_features] = fitted_params[len(TAGS) :]
    return weights, fitted_params[: len(TAGS)] + _TRANSITION_MASK


def marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, vectorized across concatenated sequences.

    Returns the sum of their log partition functions, each token's tag probabilities, and the
    expected transition count for each pair of tags.
    """
    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.exp(np.maximum(scores - max_scores, -200))
    exp_trans = np.exp(transitions)
    ends = np.cumsum(lengths)
    tokens_by_pos = [
        (ends - lengths)[lengths > pos] + pos for pos in range(lengths.max())
    ]
    last_tokens = ends[lengths > 0] - 1

    forward = np.empty_like(emissions)
    scale = np.empty_like(max_scores)
    for pos, tokens in enumerate(tokens_by_pos):
        unscaled = emissions[tokens] * (
            forward[tokens - 1] @ exp_trans if pos else exp_trans[OUTSIDE]
        )
        scale[tokens] = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / scale[tokens]
    end_scale = forward[last_tokens] @ exp_trans[:, OUTSIDE]

    backward = np.empty_like(emissions)
    expected_counts = np.zeros_like(exp_trans)
    backward[last_tokens] = exp_trans[:, OUTSIDE] / end_scale[:, None]
    for tokens in reversed(tokens_by_pos[1:]):
        message = emissions[tokens] * backward[tokens] / scale[tokens]
        backward[tokens - 1] = message @ exp_trans.T
        expected_counts += exp_trans * (forward[tokens - 1].T @ message)

    tag_probs = forward * backward
    num_empty = np.count_nonzero(lengths == 0)
    expected_counts[OUTSIDE] += tag_probs[tokens_by_pos[0]].sum(axis=0)
    expected_counts[:, OUTSIDE] += tag_probs[last_tokens].sum(axis=0)
    expected_counts[OUTSIDE, OUTSIDE] += num_empty
    log_z = max_scores.sum() + np.log(scale).sum() + np.log(end_scale).sum()
    return log_z + num_empty * transitions[OUTSIDE, OUTSIDE], tag_probs, expected_counts


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags for one sequence of any length, given per-token tag scores.

    The sequence is split into blocks that are scored in parallel for every possible preceding tag.
    The same recursion over whole blocks then resolves those boundary tags. The result is exact and
    takes O(sqrt(n)) NumPy operations for n tokens.
    """
    block_size = isqrt(len(scores)) + 1
    outside_only = np.where(np.array(TAGS) == OUTSIDE, 0, -np.inf).astype(scores.dtype)
    padded = np.concatenate(
        [scores, np.tile(outside_only, (block_size**2 - len(scores), 1))]
    )
    emissions = np.ascontiguousarray(
        padded.reshape(block_size, block_size, len(TAGS)).transpose(1, 2, 0)
    )
    transitions = transitions.astype(scores.dtype)

    # best[position, tag before the block, tag at that position, block]
    best = np.empty((block_size + 1, len(TAGS), len(TAGS), block_size), scores.dtype)
    best[0] = np.where(np.eye(len(TAGS)), 0, -np.inf)[:, :, None]
    for pos in range(block_size):
        best[pos + 1] = (best[pos][:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + emissions[pos]

    path_scores = outside_only.astype(np.float64)
    backpointers = []
    for block_scores in best[-1].transpose(2, 0, 1):
        candidates = path_scores[:, None] + block_scores
        backpointers.append(candidates.argmax(axis=0))
        path_scores = candidates.max(axis=0)
    boundary_tags = [OUTSIDE]
    for backpointer in reversed(backpointers):
        boundary_tags.append(backpointer[boundary_tags[-1]])
    boundary_tags.reverse()

    trellis = best[:, boundary_tags[:-1], :, np.arange(block_size)]
    tags = np.empty((block_size, block_size), np.int8)
    tags[:, -1] = boundary_tags[1:]
    for pos in reversed(range(block_size - 1)):
        tags[:, pos] = (trellis[:, pos + 1] + transitions.T[tags[:, pos + 1]]).argmax(
            axis=1
        )
    return tags.ravel()[: len(scores)]
