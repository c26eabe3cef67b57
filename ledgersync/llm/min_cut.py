"""Minimum-cost binary labeling of graph nodes, solved as a minimum s-t cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    node_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut that maximizes that side.

    A positive score is the capacity from the source to the node, and a negative score gives the
    capacity from the node to the sink. An edge ``(a, b, capacity)`` is the cost of separating two
    nodes. The maximum flow is computed with push-relabel (Goldberg and Tarjan 1988). Each phase
    starts with a global relabel to exact sink distances, then pushes all excess toward the sink.
    """
    excess = list(node_scores)
    residuals: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residuals[a][b] = residuals[b][a] = residuals[a].get(b, 0) + capacity
    while True:
        distances = _compute_distances_to_sink(excess, residuals)
        if not any(excess[node] > 0 for node in distances):
            return [node not in distances for node in range(len(excess))]
        for node, distance in reversed(distances.items()):
            for neighbor, residual_capacity in residuals[node].items():
                if excess[node] > 0 and distances.get(neighbor) == distance - 1:
                    flow = min(excess[node], residual_capacity)
                    excess[node] -= flow
                    excess[neighbor] += flow
                    residuals[node][neighbor] -= flow
                    residuals[neighbor][node] += flow


def _compute_distances_to_sink(
    excess: list[int], residuals: list[dict[int, int]]
) -> dict[int, int]:
    """Return BFS distances of nodes that can reach the sink in the residual graph, nearest first."""
    distances = {node: 0 for node, node_excess in enumerate(excess) if node_excess < 0}
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for neighbor in residuals[node]:
            if neighbor not in distances and residuals[neighbor][node]:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances
