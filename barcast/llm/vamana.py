"""Build and search the Vamana graph index (Subramanya et al., 2019) of one shard within a single task.

Points are unit vectors, so a larger dot product means a shorter distance. A graph is a matrix of each
point's out-neighbours, padded with NONE. Search and pruning are vectorized over batches of points.
"""

import numpy as np

from barcast.llm.arrays import find_run_offsets

NONE = -1
NUM_MEDOIDS = 16
INSERT_BATCH_SIZE = 256
MAX_BATCH_VALUES = 1 << 19


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Split the points into at most NUM_MEDOIDS clusters and return the index of each cluster's medoid.

    Seeds are chosen by farthest-point sampling, so a dense group of duplicates cannot contain all of them.
    """
    seeds = [(points @ points.mean(axis=0)).argmax()]
    while len(seeds) < min(NUM_MEDOIDS, len(points)):
        seeds.append((points @ points[seeds].T).max(axis=1).argmin())
    labels = (points @ points[seeds].T).argmax(axis=1)
    clusters = (np.flatnonzero(labels == label) for label in np.unique(labels))
    return np.array(
        [ids[(points[ids] @ points[ids].sum(axis=0)).argmax()] for ids in clusters]
    )


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph in batches of increasing size: search for candidates, prune them, and add reverse edges."""
    medoids = find_medoids(points)
    # Adjacency lists may grow to twice the degree before they are pruned again.
    graph = np.full((len(points), max(2 * degree, len(medoids))), NONE, np.int32)
    graph[medoids, : len(medoids)] = np.where(
        medoids[:, None] == medoids, NONE, medoids
    )
    pending = np.random.default_rng(0).permutation(
        np.setdiff1d(np.arange(len(points)), medoids)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), INSERT_BATCH_SIZE)]
        )
        candidates, _ = greedy_search(
            points, graph, np.tile(medoids, (len(batch), 1)), points[batch], beam
        )
        graph[batch, :degree] = robust_prune(points, batch, candidates, degree, alpha)
        _add_reverse_edges(points, graph, batch, degree, alpha)
    pruned = left_align(graph)[:, :degree]
    overfull = np.flatnonzero((graph != NONE).sum(axis=1) > degree)
    pruned[overfull] = robust_prune(points, overfull, graph[overfull], degree, alpha)
    return pruned


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node by repeatedly taking the nearest remaining candidate.

    Each selected neighbour prunes the candidates that are at least ``alpha`` times closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), NONE, np.int32)
    batch_size = max(1, MAX_BATCH_VALUES // (candidates.shape[1] * points.shape[1]))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    ):
        ids = candidates[batch]
        vectors = points[candidates[batch]]
        rows = np.arange(len(ids))
        # For unit vectors, one minus the dot product is half the squared distance.
        distances = 1 - _batched_dot(vectors, points[nodes[batch]])
        distances[(ids == NONE) | (ids == nodes[batch, None])] = np.inf
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            neighbours[batch, slot] = np.where(
                distances[rows, nearest] < np.inf, ids[rows, nearest], NONE
            )
            occluded = (
                alpha**2 * (1 - _batched_dot(vectors, vectors[rows, nearest]))
                <= distances
            )
            distances[occluded | (ids == ids[rows, nearest, None])] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` approximate nearest neighbours of each query and their similarity scores.

    Each search repeatedly expands the nearest unvisited point in its beam.
    """
    # NONE indexes the extra last column, which is always marked as seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NONE] = True
    beam_ids = np.full((len(queries), beam), NONE, np.int32)
    scores = np.full(beam_ids.shape, -np.inf, np.float32)
    unvisited = scores.copy()
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        candidate_scores = np.where(
            is_new, _batched_dot(points.take(candidates, 0), queries[active]), -np.inf
        )
        merged = np.hstack((scores[active], candidate_scores))
        top_k = (
            np.argpartition(merged, -beam, axis=1)[:, -beam:]
            + merged.shape[1] * np.arange(len(active))[:, None]
        )
        scores[active] = merged.take(top_k)
        beam_ids[active] = np.hstack(
            (beam_ids[active], np.where(is_new, candidates, NONE))
        ).take(top_k)
        unvisited[active] = np.hstack((unvisited[active], candidate_scores)).take(top_k)
        nearest = unvisited[active].argmax(axis=1)
        has_unvisited = unvisited[active, nearest] > -np.inf
        active = active[has_unvisited]
        nearest = nearest[has_unvisited]
        unvisited[active, nearest] = -np.inf
        candidates = graph[beam_ids[active, nearest]]
    return beam_ids, scores


class RangeSearch:
    """Find the points within a similarity threshold by greedy search, then breadth-first expansion of the matches."""

    def __init__(self, points: np.ndarray, graph: np.ndarray) -> None:
        self.points = points
        self.graph = graph
        self.starts = find_medoids(points)
        # Expansion treats edges as undirected, because the outer points of a dense cluster have no incoming edges.
        adjacency = np.zeros((len(points), len(points) + 1), bool)
        adjacency[np.arange(len(points))[:, None], graph] = True
        undirected = np.pad(
            adjacency[:, :-1] | adjacency[:, :-1].T, ((0, 0), (0, -len(points) % 64))
        )
        self.adjacent = np.packbits(undirected, axis=1).view(np.uint64)

    def __call__(
        self, queries: np.ndarray, query_nodes: np.ndarray, beam: int, threshold: float
    ) -> np.ndarray:
        """Return a query-by-point mask of the matches with a similarity of at least ``threshold``.

        A query that is itself in the graph also uses its node in ``query_nodes`` as an entry point.
        """
        entry_points = np.tile(self.starts, (len(queries), 1))
        entry_points = np.column_stack(
            (
                entry_points,
                np.where(np.isin(query_nodes, self.starts), NONE, query_nodes),
            )
        )
        beam_ids, scores = greedy_search(
            self.points, self.graph, entry_points, queries, beam
        )
        matches = np.zeros((len(queries), len(self.points)), bool)
        matches[np.nonzero(scores >= threshold)[0], beam_ids[scores >= threshold]] = (
            True
        )
        rows, frontier = np.nonzero(matches)
        while len(rows):
            run_starts = find_run_offsets(rows)[:-1]
            active = rows[run_starts]
            bitsets = np.bitwise_or.reduceat(self.adjacent[frontier], run_starts)
            reached = (
                np.unpackbits(
                    bitsets.view(np.uint8), axis=1, count=len(self.points)
                ).view(bool)
                & ~matches[active]
            )
            targets = np.flatnonzero(reached.any(axis=0))
            rows, frontier = np.nonzero(
                reached[:, targets]
                & (queries[active] @ self.points[targets].T >= threshold)
            )
            rows, frontier = active[rows], targets[frontier]
            matches[rows, frontier] = True
        return matches


def to_padded_matrix(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Arrange ``values`` by row index into a matrix padded with NONE. ``rows`` must be in ascending order."""
    cols = np.arange(len(rows)) - np.searchsorted(rows, rows)
    matrix = np.full((num_rows, cols.max(initial=0) + 1), NONE, np.int32)
    matrix[rows, cols] = values
    return matrix


def left_align(adjacency_lists: np.ndarray) -> np.ndarray:
    return -np.sort(-adjacency_lists, axis=1)


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    sources, slots = np.nonzero(graph[nodes] != NONE)
    targets, rows = np.unique(graph[nodes[sources], slots], return_inverse=True)
    order = np.argsort(rows, kind="stable")
    merged = left_align(
        np.hstack(
            (
                graph[targets],
                to_padded_matrix(rows[order], nodes[sources[order]], len(targets)),
            )
        )
    )
    width = graph.shape[1]
    lengths = (merged != NONE).sum(axis=1)
    graph[targets] = np.where(lengths[:, None] > width, NONE, merged[:, :width])
    # Prune hub nodes separately, so that their long adjacency lists do not widen the matrix for all other nodes.
    for overfull in (
        (lengths > width) & (lengths <= width + degree),
        lengths > width + degree,
    ):
        if overfull.any():
            candidates = merged[overfull, : lengths[overfull].max()]
            graph[targets[overfull], :degree] = robust_prune(
                points, targets[overfull], candidates, degree, alpha
            )


def _batched_dot(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]
