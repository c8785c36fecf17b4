"""Binary node labelling for small graphs using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_source_partition(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source-side node set of a minimum cut.

    A positive terminal weight is a node's capacity from the source; a negative one is its capacity
    to the sink. Edges are undirected ``(u, v, capacity)`` tuples. Flow is pushed along shortest
    augmenting paths until none remain, and the nodes still reachable from the source are returned.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            end, parents = _find_nearest_sink(start, excess, residual, source_side)
            if end is None:
                # These nodes can't reach the sink, so no later augmenting path can use them.
                source_side.update(parents)
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_nearest_sink(
    start: int, excess: list[int], residual: list[dict[int, int]], source_side: set[int]
) -> tuple[int | None, dict[int, int]]:
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return node, parents
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in parents
                and neighbour not in source_side
            ):
                parents[neighbour] = node
                queue.append(neighbour)
    return None, parents
