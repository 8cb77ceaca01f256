"""Minimum-cost binary labelling of a graph's nodes via minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(
    unary_costs: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that minimise the total cost, breaking ties towards false.

    A node incurs the magnitude of its unary cost if that is positive and the label is false, or negative and the
    label is true. An edge (a, b, cost) incurs its cost if its endpoints have different labels. Unary costs become
    the source and sink capacities, and nodes still reachable from the source after a maximum flow (Dinitz, 1970)
    are labelled true.
    """
    source = len(unary_costs)
    sink = len(unary_costs) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    terminal_edges = (
        (source if cost > 0 else sink, node, abs(cost))
        for node, cost in enumerate(unary_costs)
    )
    for a, b, capacity in (*terminal_edges, *edges):
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS depth of every node reachable from the source in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [n for n in residual[node] if levels.get(n) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[a][b] for a, b in path_edges)
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
