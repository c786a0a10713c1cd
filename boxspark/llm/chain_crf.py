"""A linear-chain conditional random field (CRF) over tag scores. Tag 0 is "outside any span"."""

import numpy as np

OUTSIDE = 0


def likelihood_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood of ``tags`` using forward-backward.

    ``scores`` is (time, tag, sequence), ``transitions`` (from, to) and ``tags`` (time, sequence).
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    normalizers = np.empty_like(emissions[:, :1])
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_trans.T @ forward[t - 1]
        normalizers[t] = forward[t].sum(axis=0)
        forward[t] /= normalizers[t]
    emissions /= normalizers
    for t in reversed(range(1, len(scores))):
        backward[t - 1] = exp_trans @ (emissions[t] * backward[t])
    observed = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
        scores.dtype
    )
    expected_transitions = exp_trans * (
        forward[:-1] @ (emissions * backward)[1:].mT
    ).sum(axis=0)
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    return forward * backward - observed, expected_transitions - observed_transitions


def may_be_inside(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a (time, sequence) mask, false where ``OUTSIDE`` is optimal for any adjacent tags.

    The Viterbi path is known to pass through ``OUTSIDE`` at those positions, so a text of any length
    can be split into short chains and decoded independently without losing the global optimum.
    """
    candidate_mask = np.zeros(scores[:, OUTSIDE].shape, bool)
    for tag, gain in list(enumerate(_max_transition_gains(transitions)))[1:]:
        candidate_mask |= scores[:, tag] + gain > scores[:, OUTSIDE]
    return candidate_mask


def outside_margin_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Compute the gradient of a margin loss on ``OUTSIDE`` positions that ``may_be_inside`` flags.

    The loss stops predictions on plain text from relying on transitions, which keeps chains short.
    """
    logits = scores + _max_transition_gains(transitions)[:, None]
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    probs[:, OUTSIDE] -= 1
    return probs * (tags == OUTSIDE)[:, None]


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on a batch of chains, each bounded by two ``OUTSIDE`` tags.

    ``scores`` is (position, tag), and chain i covers positions ``offsets[i]:offsets[i + 1]``.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[:-1][longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = scores[starts] + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for step, n_active in list(enumerate(active_counts))[1:]:
        candidates = best_scores[:n_active, None, :] + transitions.T
        backpointers[starts[:n_active] + step] = candidates.argmax(axis=2)
        best_scores[:n_active] = (
            candidates.max(axis=2) + scores[starts[:n_active] + step]
        )
        best_scores[:n_active] -= best_scores[:n_active, [OUTSIDE]]
    tags = np.empty(len(scores), np.int8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        tags[positions] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[positions, current_tags[:n_active]]
    return tags


def _max_transition_gains(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum gain over ``OUTSIDE`` from incoming and outgoing transitions."""
    incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    return incoming_gain + (transitions - transitions[OUTSIDE]).max(axis=1)
