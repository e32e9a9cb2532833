"""Sequential reference implementations of the library's algorithms."""

import re
from collections import Counter, defaultdict, deque
from functools import reduce
from operator import or_
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np


def bfs_distances(adjacency, start) -> dict:
    """Return breadth-first distances from `start`, in discovery order."""
    hops, queue = {start: 0}, deque([start])
    while queue:
        vertex = queue.popleft()
        for neighbour in adjacency[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def ball_sizes(adjacency, hops: int) -> list[dict]:
    """Count the vertices reachable from each vertex within 0 to `hops` steps, using integer bitsets."""
    balls, sizes = {vertex: 1 << index for index, vertex in enumerate(adjacency)}, []
    for _ in range(hops + 1):
        sizes.append({vertex: ball.bit_count() for vertex, ball in balls.items()})
        balls = {
            vertex: reduce(or_, map(balls.get, adjacency[vertex]), ball)
            for vertex, ball in balls.items()
        }
    return sizes


def components(neighbours) -> dict:
    """Label each vertex with the minimum id in its connected component."""
    labels = {}
    for vertex in sorted(neighbours):
        if vertex not in labels:
            labels.update(dict.fromkeys(bfs_distances(neighbours, vertex), vertex))
    return labels


def strong_components(successors, predecessors) -> dict:
    """Label each vertex with the minimum id in its strongly connected component, using Kosaraju's algorithm."""
    postorder, visited = [], set()
    stack = [(None, iter(successors))]
    while stack:
        successor = next((v for v in stack[-1][1] if v not in visited), None)
        if successor is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(successor)
            stack.append((successor, iter(successors[successor])))
    labels = {}
    for vertex in reversed(postorder[:-1]):
        if vertex in labels:
            continue
        members, frontier = set(), {vertex}
        while frontier:
            members |= frontier
            frontier = {
                src
                for member in frontier
                for src in predecessors[member]
                if src not in labels
            } - members
        labels.update(dict.fromkeys(members, min(members)))
    return labels


def shortest_paths(ids, edges, seeds) -> dict:
    """Map each reachable id to `(cost, hops, reversed path)`, given `(src, dst, weight)` edges."""
    out_edges = defaultdict(list)
    for src, dst, weight in edges:
        out_edges[src].append((dst, weight))
    best = {}
    queue = deque((cost or 0, 0, (vertex,)) for vertex, cost in seeds)
    while queue:
        candidate = cost, hops, rev_path = queue.popleft()
        if rev_path[0] in ids and (
            rev_path[0] not in best or candidate < best[rev_path[0]]
        ):
            best[rev_path[0]] = candidate
            queue.extend(
                (cost + weight, hops + 1, (dst, *rev_path))
                for dst, weight in out_edges[rev_path[0]]
            )
    return best


def distances(ids, edges, seeds) -> dict:
    paths = shortest_paths(ids, edges, seeds)
    return {vertex: paths[vertex][0] if vertex in paths else None for vertex in ids}


def nonnegative_edges(edges) -> list[tuple]:
    """Return `(src, dst, weight)` for each edge with a non-null, non-negative weight."""
    return [edge[:3] for edge in edges if edge[2] is not None and edge[2] >= 0]


def apply_edge_changes(edges, changes) -> list[tuple]:
    weights_by_pair = defaultdict(list)
    for edge in edges:
        weights_by_pair[edge[:2]].append(edge[2])
    for change in sorted(
        changes, key=lambda change: (change.changed_at, change.change_id)
    ):
        if change.change_kind in ("put", "drop"):
            weights_by_pair[change.src, change.dst] = (
                [change.weight] if change.change_kind == "put" else []
            )
    return [
        (*pair, weight)
        for pair, weights in weights_by_pair.items()
        for weight in weights
    ]


def pagerank_supersteps(links: dict, num_vertices: int):
    """Yield `(ranks, active ids)` after each PageRank superstep; `links` maps each id to its targets."""
    ranks, inbox = dict.fromkeys(links, 1 / max(num_vertices, 1)), {}
    for superstep in range(31):
        prev_ranks, ranks = ranks, {
            v: 0.15 / num_vertices + 0.85 * inbox[v] if v in inbox else ranks[v]
            for v in links
        }
        active = [
            v
            for v in links
            if superstep < 10
            or (superstep < 30 and abs(ranks[v] - prev_ranks[v]) >= 0.01 / num_vertices)
        ]
        yield ranks, active
        if not active:
            return
        inbox = defaultdict(float)
        for vertex in active:
            for target in links[vertex]:
                inbox[target] += ranks[vertex] / len(links[vertex])


def pagerank_after_ten_updates(links: dict, num_vertices: int) -> dict:
    return next(
        (
            ranks
            for step, (ranks, _) in enumerate(pagerank_supersteps(links, num_vertices))
            if step == 10
        ),
        {},
    )


def out_links(ids, edges) -> dict:
    links = {vertex: [] for vertex in ids}
    for src, dst, *_ in edges:
        if src in links:
            links[src].append(dst)
    return links


class RandomWalk:
    """Uniform random walk over `(src, dst, ...)` edges, with probability vectors indexed like `self.ids`."""

    def __init__(self, ids, edges):
        self.ids = sorted(ids)
        self.place = {vertex: index for index, vertex in enumerate(self.ids)}
        endpoints = [
            (self.place[src], self.place[dst])
            for src, dst, *_ in edges
            if src in ids and dst in ids
        ]
        self.src, self.dst = np.array(endpoints, dtype=int).reshape(-1, 2).T
        self.degree = np.bincount(self.src, minlength=len(ids))

    def step(self, probabilities: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.dst,
            (probabilities / np.maximum(self.degree, 1))[self.src],
            len(self.ids),
        )

    def stationary(self) -> dict:
        ranks = np.zeros(len(self.ids))
        for _ in range(200):
            propagated = 0.85 * self.step(ranks)
            ranks = propagated + (1 - propagated.sum()) / max(len(self.ids), 1)
        return dict(zip(self.ids, ranks.tolist(), strict=True))

    def stopping_chances(self, start) -> np.ndarray:
        residual, stop_probabilities = np.zeros((2, len(self.ids)))
        residual[self.place[start]] = 1
        for _ in range(50):
            stop_probabilities += residual * np.where(self.degree, 0.15, 1)
            residual = 0.85 * self.step(residual)
        return stop_probabilities


def core_numbers(neighbours) -> dict:
    degree, cores, k = (
        {vertex: len(adjacent) for vertex, adjacent in neighbours.items()},
        {},
        0,
    )
    while degree:
        peeled = [vertex for vertex, count in degree.items() if count <= k]
        k += not peeled
        for vertex in peeled:
            cores[vertex] = k
            del degree[vertex]
            for neighbour in neighbours[vertex]:
                if neighbour in degree:
                    degree[neighbour] -= 1
    return cores


def modularity(neighbours, labels) -> float:
    total_degree = sum(map(len, neighbours.values()))
    volumes = Counter()
    for vertex, adjacent in neighbours.items():
        volumes[labels[vertex]] += len(adjacent)
    internal_degree = sum(
        labels[vertex] == labels[u]
        for vertex, adjacent in neighbours.items()
        for u in adjacent
    )
    return (
        internal_degree / total_degree
        - sum((volume / total_degree) ** 2 for volume in volumes.values())
        if total_degree
        else 0.0
    )


def louvain(neighbours) -> dict:
    links = {
        vertex: Counter(sorted(neighbours[vertex])) for vertex in sorted(neighbours)
    }
    total_degree, labels = sum(map(len, neighbours.values())) or 1, {
        vertex: vertex for vertex in neighbours
    }
    while True:
        community, volumes = {vertex: vertex for vertex in links}, {
            vertex: links[vertex].total() for vertex in links
        }
        for _ in range(6):
            for vertex, adjacent in links.items():
                degree = adjacent.total()
                volumes[community[vertex]] -= degree
                gains = {
                    label: -degree * volumes[label] / total_degree
                    for label in [community[vertex], *map(community.get, adjacent)]
                }
                for neighbour, weight in adjacent.items():
                    gains[community[neighbour]] += weight * (neighbour != vertex)
                community[vertex] = max(gains, key=gains.get)
                volumes[community[vertex]] += degree
        merged = defaultdict(Counter)
        for vertex, adjacent in links.items():
            merged[community[vertex]].update(
                community[neighbour] for neighbour in adjacent.elements()
            )
        if len(merged) == len(links):
            return labels
        links, labels = merged, {
            vertex: community[label] for vertex, label in labels.items()
        }


def article(line: str) -> tuple[str, str | None] | None:
    """Parse a dump line into its title and decoded body, or return None if it has too few fields."""
    fields = line.rstrip("\t").split("\t")
    if len(fields) < 4:
        return None
    return fields[1], None if fields[3] == "\\N" else fields[3].replace("\\n", "\n")


def link_targets(body: str | None) -> list[str] | None:
    """Extract link targets from an article body with a DOM parser, or return None if the XML is malformed."""
    try:
        links = (
            []
            if body is None
            else minidom.parseString(body).getElementsByTagNameNS("*", "link")
        )
    except ExpatError:
        return None
    return [
        _node_text(child)
        for link in links
        for child in link.childNodes
        if child.localName == "target"
    ]


def _node_text(node) -> str:
    return (
        node.data
        if isinstance(node, minidom.Text)
        else "".join(map(_node_text, node.childNodes))
    )


def current_articles(dump=(), edits=()) -> dict:
    """Map each title to the `(targets, update_id)` of its latest version."""
    versions = [(row.line, None) for row in sorted(dump, reverse=True)]
    versions += [
        (row.line, row.update_id)
        for row in sorted(edits, key=lambda row: (row.edited_at, row.update_id))
    ]
    valid_versions = (
        (article(line), update_id) for line, update_id in versions if article(line)
    )
    return {
        title: (link_targets(body) or [], update_id)
        for (title, body), update_id in valid_versions
    }


def article_links(dump=(), edits=()) -> dict:
    return {
        title: targets for title, (targets, _) in current_articles(dump, edits).items()
    }


def parse_graph_text(lines) -> tuple[set, list, list]:
    """Parse rows of graph text into vertex ids, edges and seeds."""
    ids, edges, seeds = set(), [], []
    for row in lines:
        if row.line.lstrip(" \t\n\v\f\r")[:1] in ("", "#"):
            continue
        fields = row.line.rstrip("\t").split("\t")
        if len(fields) in (2, 3):
            if (
                not re.fullmatch(r" *[+-]?[0-9]+ *", fields[-1])
                or not -(2**63) <= int(fields[-1]) < 2**63
            ):
                continue
            (edges if len(fields) == 3 else seeds).append(
                (*fields[:-1], int(fields[-1]))
            )
        ids.add(fields[0])
    return ids, edges, seeds
