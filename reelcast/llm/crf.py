"""A conditional random field over an arbitrary token graph, using loopy belief propagation.

See Sutton and McCallum, "Collective segmentation and labeling of distant entities in information
extraction". Adjacent and long-range dependencies are both modelled as edges; all edges of the
same type share one potential table.
"""

from dataclasses import dataclass

import numpy as np

# A fixed iteration count keeps each text's result independent of the rest of its batch.
MESSAGE_PASSING_ITERATIONS = 8

_DAMPING = 0.2
_LEARNING_RATE = 1.0
_REGULARIZATION = 0.1


@dataclass(frozen=True)
class Graph:
    """Active feature indices for each node, plus the endpoints and type of each edge."""

    features: np.ndarray
    first: np.ndarray
    second: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class RandomField:
    """Log potentials: node weights by feature and label, edge weights by type and label pair."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the label marginals of each node and the pairwise marginals of each edge."""
        node_scores = self.node_weights[graph.features].sum(axis=1)
        potentials = np.exp(self.edge_weights)[graph.kinds]
        directed_potentials = np.concatenate(
            [potentials, potentials.transpose(0, 2, 1)]
        )
        connected_nodes, senders = np.unique(
            np.append(graph.first, graph.second), return_inverse=True
        )
        receivers = np.roll(senders, len(potentials))

        def compute_log_beliefs(messages: np.ndarray) -> np.ndarray:
            incoming = [
                np.bincount(receivers, label_messages, len(connected_nodes))
                for label_messages in messages.T
            ]
            return node_scores[connected_nodes] + np.column_stack(incoming)

        def compute_cavity_beliefs(messages: np.ndarray) -> np.ndarray:
            """Return each sender's belief, excluding the message from its receiver."""
            return _softmax(
                compute_log_beliefs(messages)[senders]
                - np.roll(messages, len(potentials), axis=0)
            )

        messages = np.zeros((len(senders), node_scores.shape[1]))
        for _ in range(MESSAGE_PASSING_ITERATIONS):
            new_messages = np.log(
                np.einsum(
                    "ea,eab->eb", compute_cavity_beliefs(messages), directed_potentials
                )
            )
            messages = _DAMPING * messages + (1 - _DAMPING) * new_messages

        first_cavity, second_cavity = np.split(compute_cavity_beliefs(messages), 2)
        pair_beliefs = first_cavity[:, :, None] * potentials * second_cavity[:, None, :]
        node_scores[connected_nodes] = compute_log_beliefs(messages)
        return _softmax(node_scores), pair_beliefs / pair_beliefs.sum(
            axis=(1, 2), keepdims=True
        )

    def fit(
        self, graph: Graph, labels: np.ndarray, num_steps: int = 40
    ) -> "RandomField":
        """Maximise the L2-regularised log-likelihood with AdaGrad, starting from these weights."""
        model = RandomField(self.node_weights.copy(), self.edge_weights.copy())
        node_targets = np.eye(model.node_weights.shape[1])[labels]
        edge_targets = (
            node_targets[graph.first, :, None] * node_targets[graph.second, None, :]
        )
        param_groups = [
            (model.node_weights, graph.features),
            (model.edge_weights, graph.kinds),
        ]
        squared_grad_sums = [np.full_like(weights, 0.01) for weights, _ in param_groups]
        for _ in range(num_steps):
            node_marginals, edge_marginals = model.marginals(graph)
            residuals = [
                (node_targets - node_marginals)[:, None],
                edge_targets - edge_marginals,
            ]
            for (weights, indices), residual, squared_grad_sum in zip(
                param_groups, residuals, squared_grad_sums
            ):
                gradient = -_REGULARIZATION * weights
                np.add.at(gradient, indices, residual)
                squared_grad_sum += gradient**2
                weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
