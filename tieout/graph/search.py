"""In-memory cycle detection for a small subgraph. Runs inside Spark tasks."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping


def find_cycle_members(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> list[tuple[Hashable, Hashable]]:
    """Pair each node on a cycle with the representative of its SCC, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)

    visited: set[Hashable] = set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(start, successors, visited)
    ]
    visited.clear()
    components = (
        _dfs_postorder(start, predecessors, visited) for start in reversed(postorder)
    )
    return [
        (node, nodes[0]) for nodes in components if len(nodes) > 1 for node in nodes
    ]


def _dfs_postorder(start: Hashable, adjacency: Mapping, visited: set) -> list[Hashable]:
    """Return the unvisited nodes reachable from `start` in depth-first postorder."""
    postorder, stack = [], [(start, False)]
    while stack:
        node, explored = stack.pop()
        if explored:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((neighbour, False) for neighbour in adjacency.get(node, ()))
    return postorder
