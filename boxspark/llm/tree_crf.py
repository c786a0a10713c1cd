"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each DOM node is in one of three states. The potential between a parent and a child is log-linear
in the child's features, with weights for every pair of states. This lets the same element be
classified as content inside an article and as noise outside it.
"""

import numpy as np

from boxspark.llm.descent import adam

# FRAME: an ancestor of the article. CONTENT: the article or a descendant with content.
# NOISE: a node with no content.
FRAME, CONTENT, NOISE = range(3)

_LOG_ZERO = -1e9
# Indexed by (parent, child) state: CONTENT has no FRAME children, and NOISE only NOISE children.
_TRANSITION_MASK = np.array([[0, 0, 0], [_LOG_ZERO, 0, 0], [_LOG_ZERO, _LOG_ZERO, 0]])


class Forest:
    """A batch of trees processed level by level. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.split(
            depths.argsort(kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        self.roots, *self.levels = by_depth
        self.is_leaf = np.bincount(parents[depths > 0], minlength=len(parents)) == 0

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(np.float64)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive node states, taking the content leaves' lowest common ancestor as the article."""
        content_counts = self.totals(is_content)
        states = np.where(content_counts > 0, CONTENT, NOISE)
        is_common_ancestor = np.zeros(len(content_counts), bool)
        is_common_ancestor[self.roots] = content_counts[self.roots] > 0
        for nodes in self.levels:
            parents = self.parents[nodes]
            same_content = (
                content_counts[nodes] == content_counts[parents]
            ) & ~self.is_leaf[nodes]
            is_common_ancestor[nodes] = is_common_ancestor[parents] & same_content
            states[parents[is_common_ancestor[nodes]]] = FRAME
        return states


def edge_marginals(
    weights: np.ndarray, forest: Forest, features: np.ndarray
) -> np.ndarray:
    """Return joint (parent, node) state probabilities per node. A root's parent state is FRAME."""
    potentials = np.tensordot(features, weights, 1) + _TRANSITION_MASK
    potentials[forest.is_leaf, :, FRAME] = _LOG_ZERO

    # Upward pass: compute the message from each node's subtree to its parent.
    incoming = np.zeros((len(features), 3))
    conditionals = np.empty_like(potentials)
    for nodes in [*reversed(forest.levels), forest.roots]:
        joint = potentials[nodes] + incoming[nodes, None, :]
        messages = np.logaddexp.reduce(joint, axis=2)
        conditionals[nodes] = np.exp(joint - messages[:, :, None])
        np.add.at(incoming, forest.parents[nodes], messages)

    # Downward pass: multiply the parent's belief by the conditional from the upward pass.
    marginals = np.zeros_like(potentials)
    marginals[forest.roots, FRAME] = conditionals[forest.roots, FRAME]
    for nodes in forest.levels:
        beliefs = marginals[forest.parents[nodes]].sum(axis=1)
        marginals[nodes] = beliefs[:, :, None] * conditionals[nodes]
    return marginals


def content_marginals(
    weights: np.ndarray, forest: Forest, features: np.ndarray
) -> np.ndarray:
    return edge_marginals(weights, forest, features)[:, :, CONTENT].sum(axis=1)


def fit_weights(
    batches: list[tuple[Forest, np.ndarray, np.ndarray]],
    steps: int = 400,
    penalty: float = 3e-4,
) -> np.ndarray:
    """Maximise the L2-regularised likelihood over batches of (forest, features, is_content)."""
    weights = np.zeros((batches[0][1].shape[1], 3, 3))
    observed = []
    for forest, _, is_content in batches:
        states = forest.states(is_content)
        parent_states = states[forest.parents]
        parent_states[forest.roots] = FRAME
        observed.append(np.eye(9)[3 * parent_states + states].reshape(-1, 3, 3))
    step_counter = iter(range(steps))

    def compute_gradients() -> list[np.ndarray]:
        batch_index = next(step_counter) % len(batches)
        forest, features, _ = batches[batch_index]
        residuals = edge_marginals(weights, forest, features) - observed[batch_index]
        # Freeze NOISE weights at 0 so the amount of noise on a page does not affect predictions.
        residuals[:, :, NOISE] = 0
        return [
            np.tensordot(features.T, residuals, 1) / len(forest.roots)
            + penalty * weights
        ]

    adam([weights], compute_gradients, steps, rate=0.2)
    return weights
