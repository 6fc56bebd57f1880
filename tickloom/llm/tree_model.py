"""A conditional random field on trees, with exact inference by sum-product message passing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickloom.llm.arrays import run_offsets
from tickloom.llm.optimise import adam, softmax


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as flat per-node arrays.

    Each node has a ``parent`` (unless its ``depth`` is 0), the ``kind`` of its edge to that parent,
    and one row of ``features``, which are indices into the node weights.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Non-root node indices grouped by depth, so each level's messages can be batched."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, run_offsets(self.depth[order])[1:-1])[1:]


@dataclass(frozen=True)
class TreeModel:
    """Log potentials for nodes (feature, state) and edges (kind, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its joint (parent, child) state marginals."""
        evidence = sum(self.node_weights[column] for column in forest.features.T)
        conditionals = np.zeros((len(evidence), *self.edge_weights.shape[1:]))
        # Upward pass: send each parent the log score of the child's subtree per parent state.
        for nodes in reversed(forest.levels):
            scores = self.edge_weights[forest.kind[nodes]] + evidence[nodes, None, :]
            max_scores = scores.max(axis=2, keepdims=True)
            exp_scores = np.exp(scores - max_scores)
            sums = exp_scores.sum(axis=2, keepdims=True)
            conditionals[nodes] = exp_scores / sums
            np.add.at(
                evidence, forest.parent[nodes], (max_scores + np.log(sums))[:, :, 0]
            )
        # Downward pass: propagate the parent's belief, excluding the child's own message.
        beliefs = softmax(evidence)
        joint = np.zeros_like(conditionals)
        for nodes in forest.levels:
            joint[nodes] = beliefs[forest.parent[nodes], :, None] * conditionals[nodes]
            beliefs[nodes] = joint[nodes].sum(axis=1)
        return beliefs, joint

    def fitted(
        self,
        forest: Forest,
        labels: np.ndarray,
        prior_precision: float,
        steps: int = 60,
    ) -> "TreeModel":
        """Return a model fitted to the node ``labels`` by maximum a posteriori estimation.

        The prior is Gaussian, with this model's weights as its mean and ``prior_precision`` as its
        precision. Weights that the training examples do not use are unchanged.
        """
        prior = np.append(self.node_weights, self.edge_weights)
        node_targets = np.eye(self.node_weights.shape[1])[labels]
        edge_targets = node_targets[forest.parent, :, None] * node_targets[:, None, :]
        edge_targets[forest.depth == 0] = 0
        feature_indicators = np.zeros((len(self.node_weights), len(labels)), np.float32)
        np.put_along_axis(feature_indicators, forest.features.T, 1, axis=0)
        kind_indicators = np.eye(len(self.edge_weights))[forest.kind].T

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            beliefs, joint = self._with(parameters).marginals(forest)
            node_grad = feature_indicators @ (beliefs - node_targets).astype(np.float32)
            edge_grad = kind_indicators @ (joint - edge_targets).reshape(
                len(labels), -1
            )
            return np.append(node_grad, edge_grad) + prior_precision * (
                parameters - prior
            )

        return self._with(adam(compute_gradient, prior, steps, rate=0.1))

    def _with(self, parameters: np.ndarray) -> "TreeModel":
        nodes, edges = np.split(parameters, [self.node_weights.size])
        return TreeModel(
            nodes.reshape(self.node_weights.shape),
            edges.reshape(self.edge_weights.shape),
        )
