"""A skip-chain conditional random field (Sutton and McCallum, 2004), batched over many texts.

Edges between adjacent tokens share one table of potentials. All mentions of a stem connect to one
shared node, and those skip edges share another table. Skip edges create cycles, so marginals are
computed with loopy belief propagation, run to convergence.

A shared node sends each mention the maximum odds per label over its other mentions. Using the
product instead would let many uninformative mentions outweigh a contextual cue, or label a word as
an entity just because it is frequent. With two mentions, both rules reduce to a plain skip edge.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wickline.llm.arrays import changes, find_equal_runs

_TOLERANCE = 1e-3
_UNDAMPED_SWEEPS = 16
_MAX_SWEEPS = 100_000
_LEARNING_RATE = 0.7
_PRIOR_VARIANCE = 200.0
_MIN_SCORE = -40.0


class TokenGraph(NamedTuple):
    """Token features and edges for a batch of texts.

    ``features`` holds one feature id per token for each template. ``has_next`` marks tokens that
    are followed by another in the same text. ``mentions`` lists token indices grouped by shared
    node, and ``nodes`` gives the node id of each mention. Every node has at least two mentions.
    """

    features: list[np.ndarray]
    has_next: np.ndarray
    mentions: np.ndarray
    nodes: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF, stored as log potentials.

    ``weights`` has shape (n_features, n_labels); ``chain`` and ``skip`` have shape
    (n_labels, n_labels). Label 0 means no entity.
    """

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return each token's label distribution, with shape (n_labels, n_tokens).

        Raises ``ArithmeticError`` on non-convergence, since unconverged beliefs could miss an entity.
        """
        evidence, forward_msgs, backward_msgs, skip_msgs = self._propagate(graph)
        return _normalize_columns(evidence * forward_msgs * backward_msgs * skip_msgs)

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, ...]:
        """Run belief propagation and return the evidence and forward, backward and skip messages.

        Only tokens whose incoming messages changed send again, so each text converges independently.
        """
        scores = self.weights.take(graph.features[0], axis=0)
        for feature_ids in graph.features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        scores = scores.T.copy()
        evidence = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))

        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        forward_msgs, backward_msgs, skip_msgs = (
            np.ones_like(evidence) for _ in range(3)
        )
        directions = [
            (chain.T, forward_msgs, graph.has_next, 1),
            (chain, backward_msgs, np.roll(graph.has_next, 1), -1),
        ]
        is_updated = np.ones(len(graph.has_next), bool)
        for sweep in range(1, _MAX_SWEEPS):
            was_updated = is_updated
            is_updated = np.zeros_like(is_updated)
            for potential, messages, has_edge, offset in directions:
                senders = np.flatnonzero(was_updated & has_edge)
                new_msgs = _normalize_columns(
                    potential
                    @ _multiply_messages(senders, evidence, messages, skip_msgs)
                )
                is_updated[_update_messages(messages, senders + offset, new_msgs)] = (
                    True
                )

            starts, sizes = find_equal_runs(graph.nodes)
            needs_update = np.repeat(
                np.logical_or.reduceat(was_updated[graph.mentions], starts), sizes
            )
            mentions = graph.mentions[needs_update]
            nodes = graph.nodes[needs_update]
            odds = _max_other_mention_odds(
                _multiply_messages(mentions, evidence, forward_msgs, backward_msgs),
                nodes,
            )
            new_msgs = _normalize_columns(
                np.where(changes(nodes), skip @ odds, skip.T @ odds)
            )
            # Every cycle includes a shared node, so damping skip messages suppresses any oscillation.
            step_size = min((_UNDAMPED_SWEEPS / sweep) ** 0.5, 1)
            is_updated[_update_messages(skip_msgs, mentions, new_msgs, step_size)] = (
                True
            )
            if not is_updated.any():
                return evidence, forward_msgs, backward_msgs, skip_msgs
        raise ArithmeticError("belief propagation did not converge")

    def _gradients(self, graph: TokenGraph, targets: np.ndarray) -> list[np.ndarray]:
        """Return observed minus expected counts for ``weights``, ``chain`` and ``skip``."""
        evidence, forward_msgs, backward_msgs, skip_msgs = self._propagate(graph)
        feature_ids = np.concatenate(graph.features)
        weight_grads = [
            np.bincount(
                feature_ids, np.tile(residual, len(graph.features)), len(self.weights)
            )
            for residual in targets
            - _normalize_columns(evidence * forward_msgs * backward_msgs * skip_msgs)
        ]

        def expected_counts(
            log_potential: np.ndarray,
            left_beliefs: np.ndarray,
            right_beliefs: np.ndarray,
        ) -> np.ndarray:
            potential = np.exp(log_potential)
            normalizers = (left_beliefs * (potential @ right_beliefs)).sum(axis=0)
            return potential * (left_beliefs / normalizers @ right_beliefs.T)

        left = np.flatnonzero(graph.has_next)
        endpoint_beliefs = _multiply_messages(
            left, evidence, forward_msgs, skip_msgs
        ), _multiply_messages(left + 1, evidence, backward_msgs, skip_msgs)
        local_beliefs = _multiply_messages(
            graph.mentions, evidence, forward_msgs, backward_msgs
        )
        odds = _max_other_mention_odds(local_beliefs, graph.nodes)
        skip_grad = expected_counts(
            self.skip, targets[:, graph.mentions], odds
        ) - expected_counts(self.skip, local_beliefs, odds)
        return [
            np.stack(weight_grads, axis=1),
            targets[:, left] @ targets[:, left + 1].T
            - expected_counts(self.chain, *endpoint_beliefs),
            # Tie the agreement weight across labels, so repetition alone favours no label.
            np.trace(skip_grad) * np.eye(len(self.skip)),
        ]


def fit_crf(
    graph: TokenGraph,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    steps: int = 80,
) -> SkipChainCrf:
    """Fit a CRF with Adam, maximising the label likelihood under a Gaussian prior."""
    shapes = [(n_features, n_labels), (n_labels, n_labels), (n_labels, n_labels)]
    params, first_moments, second_moments = (
        [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
    )
    model = SkipChainCrf(*params)
    targets = np.eye(n_labels, dtype=np.float32)[:, labels]
    for step in range(1, steps + 1):
        grads = model._gradients(graph, targets)
        for param, first_moment, second_moment, grad in zip(
            params, first_moments, second_moments, grads
        ):
            grad = grad - param / _PRIOR_VARIANCE
            first_moment += 0.2 * (grad - first_moment)
            second_moment += 0.05 * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3
            param += (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * first_moment
                / (1 - 0.8**step)
                / denom
            )
    return model


def _multiply_messages(
    tokens: np.ndarray, first: np.ndarray, *others: np.ndarray
) -> np.ndarray:
    product = first.take(tokens, axis=1)
    for factor in others:
        product *= factor.take(tokens, axis=1)
    return product


def _max_other_mention_odds(beliefs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each mention, return each label's maximum odds against label 0 over its node's other mentions."""
    starts, sizes = find_equal_runs(nodes)

    def reduce_by_node(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reducer.reduceat(values, starts, axis=1), sizes, axis=1)

    odds = beliefs / beliefs[0].astype(np.float64)
    max_odds = reduce_by_node(np.maximum, odds)
    is_unique_max = (odds == max_odds) & (reduce_by_node(np.add, odds == max_odds) == 1)
    return np.where(
        is_unique_max, reduce_by_node(np.maximum, odds * ~is_unique_max), max_odds
    )


def _update_messages(
    messages: np.ndarray, tokens: np.ndarray, new_msgs: np.ndarray, step_size: float = 1
) -> np.ndarray:
    """Update messages in place where the change exceeds the tolerance, and return their tokens."""
    old_msgs = messages.take(tokens, axis=1)
    is_changed = (np.abs(new_msgs - old_msgs) > _TOLERANCE * old_msgs).any(axis=0)
    damped_msgs = (
        new_msgs
        if step_size == 1
        else new_msgs**step_size * old_msgs ** (1 - step_size)
    )
    tokens = tokens[is_changed]
    for label_msgs, values in zip(messages, damped_msgs):
        label_msgs[tokens] = values[is_changed]
    return tokens


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    columns *= 1 / columns.sum(axis=0)
    return columns
