"""Find near-duplicate embeddings using a robust-pruned graph built in overlapping shards.

1. Identical vectors are deduplicated into one node, which is assigned to its nearest (home) clusters.
2. Each cluster builds a graph of its nodes (see ``vamana``), and each node's adjacency lists are merged.
3. Each node searches the merged graph from the medoids of every cluster that it probes. A search
   stays within that cluster, since following a cross-cluster edge would cost a shuffle per step.
4. Candidate pairs are verified in double precision.
5. Link counts are audited by brute force, for a sample of the nodes and for canaries. If recall is too
   low for either, the search is widened.

A canary is a synthetic vector just within the threshold of a real one. It is indexed and searched like any
node, but represents no input row. This makes recall measurable even when real duplicates are too rare to sample.

Tasks return link counts and spanning forests rather than pairs, so output is linear in the size of a
near-duplicate group. A cluster that exceeds the shard size is split into slices across multiple tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_union,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    first,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from barcast.llm.arrays import (
    lengths_to_offsets,
    columns,
    flatten_lists,
    list_array,
    offsets_to_row_indices,
    splitmix64,
    as_contiguous_array,
)
from barcast.llm.clusters import Clusters
from barcast.llm.components import connected_components, union_find
from barcast.llm.frames import lookup_join, salted_join, store, with_group_min
from barcast.llm.vamana import (
    NONE,
    RangeSearch,
    build_graph,
    left_align,
    to_padded_matrix,
)
from barcast.runtime import repartition_by_key

# The search also expands points whose cosine similarity is at most this far below the threshold.
SLACK = 0.05
QUERY_BATCH_SIZE = 256
# How far a canary's cosine similarity lies above the threshold, as a fraction of the gap to 1.
CANARY_MARGIN = 0.05


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors whose cosine similarity is at least ``min_cosine``.

    Each node is assigned to ``overlap`` home clusters. It initially searches ``probes`` clusters, or more
    when there are enough clusters to need a multi-level hierarchy. A shard holds at most about
    ``shard_size`` nodes. ``degree``, ``alpha`` and ``beam`` tune graph construction and search. Clusters
    are fitted on at most ``sample_size`` nodes. The recall audit compares ``audit_size`` nodes and as many
    canaries against all nodes.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.97
    overlap: int = 2
    probes: int = 4
    shard_size: int = 2048
    degree: int = 24
    alpha: float = 1.2
    beam: int = 24
    sample_size: int = 16_384
    audit_size: int = 2048

    def __post_init__(self) -> None:
        if not 1 <= self.overlap <= self.probes:
            raise ValueError("overlap must be at least 1 and at most probes")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return vec_id, n_links, component_id, kept and the audited ``recall`` per (vec_id, embedding) row.

        n_links counts the other directly linked rows, and component_id is the smallest vec_id in the
        connected component. Vectors that are null, empty or zero, or contain a null or non-finite value,
        have no links, and vectors of different dimensions never link. Duplicate rows link to each other.
        A null vec_id is never used to identify a component and is never kept. Other columns are ignored.
        The recall is the lower of the canary and sample recalls, and is null only if there is no valid
        vector. Empty input yields no rows.
        """
        vector = col("embedding")
        if dict(embeddings.dtypes)["embedding"] != "array<float>":
            vector = vector.cast("array<double>")
        rows = embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))
        # Identify vectors by a 128-bit hash so that later steps do not have to shuffle them as keys.
        digest = struct(
            xxhash64("vector").alias("draw"),
            xxhash64(size("vector"), "vector").alias("check"),
        )
        rows = rows.withColumn("digest", when(_is_valid_vector(col("vector")), digest))
        deduped = (
            rows.dropna(subset="digest")
            .groupBy("digest")
            .agg(first("vector"), F.count("*"))
        )
        numbered = deduped.toDF("digest", "vector", "copies").withColumn(
            "node", monotonically_increasing_id()
        )
        nodes = store(numbered, "vectors")
        ids = store(rows.drop("vector"), "vector-ids")
        results, recall = self._audited_findings(
            nodes.select("node", "vector", "copies", "digest.draw")
        )

        link_counts = results.groupBy("node").agg(F.sum("links").alias("links"))
        roots = connected_components(results.selectExpr("node AS a", "root AS b"))
        node_stats = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
        node_stats = node_stats.selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
        linked = store(
            salted_join(ids, node_stats, "digest", salt_by="vec_id", how="inner"),
            "linked-ids",
        )
        labelled = with_group_min(linked, "root", "vec_id", "component_id").select(
            "vec_id", "n_links", "component_id"
        )
        all_rows = labelled.union(
            ids.filter("digest IS NULL").select("vec_id", lit(0), "vec_id")
        )
        is_canonical = coalesce(col("vec_id") == col("component_id"), lit(False))
        return all_rows.withColumns(
            {"kept": is_canonical, "recall": lit(recall).cast("double")}
        )

    def _audited_findings(self, nodes: DataFrame) -> tuple[DataFrame, float | None]:
        """Search, doubling probes and beam width until recall reaches ``min_recall`` or the search is exhaustive."""
        num_nodes = nodes.count()
        if not num_nodes:
            return nodes.selectExpr("node", "copies AS links", "node AS root"), None
        sample = _sample_nodes(nodes, num_nodes, max(self.sample_size, self.audit_size))
        _, train_vectors = max(
            _group_by_dimension(sample["vector"][: self.sample_size]),
            key=lambda group: len(group[0]),
        )
        clusters = Clusters.fit(
            _normalize_vectors(train_vectors),
            math.ceil(1.5 * num_nodes * self.overlap / self.shard_size),
        )
        canaries = self._tracers(sample[: self.audit_size])
        ground_truth = store(
            self._true_links(
                nodes, pa.concat_tables([sample[: self.audit_size], canaries])
            ),
            "audit",
        )
        graph = store(
            self._united_graph(
                nodes.union(nodes.sparkSession.createDataFrame(canaries)), clusters
            ),
            "graph",
        )
        searcher = replace(self, probes=self.probes * len(clusters.levels) ** 2)
        while True:
            results = store(searcher._search(graph, clusters), "findings")
            recall = _estimate_recall(results, ground_truth)
            if (
                recall >= self.min_recall
                or searcher.probes >= len(clusters)
                and searcher.beam >= self.shard_size
            ):
                return results, recall
            probes = max(self.overlap, min(2 * searcher.probes, len(clusters)))
            searcher = replace(
                searcher, probes=probes, beam=min(2 * searcher.beam, self.shard_size)
            )

    def _tracers(self, originals: pa.Table) -> pa.Table:
        """Create canary nodes, with negative IDs and zero copies, by rotating each original in a random direction."""
        rng, chunks = np.random.default_rng(0), []
        cosine = self.min_cosine + CANARY_MARGIN * (1 - self.min_cosine)
        for _, vectors in _group_by_dimension(originals["vector"]):
            points = _normalize_vectors(vectors)
            noise = rng.normal(size=vectors.shape)
            orthogonal = noise - (noise * points).sum(axis=1, keepdims=True) * points
            orthogonal /= np.maximum(
                np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
            )
            rotated = cosine * points + math.sqrt(1 - cosine**2) * orthogonal
            chunks.append(
                list_array(
                    rotated.ravel(), rotated.shape[1] * np.arange(len(rotated) + 1)
                )
            )
        node_ids = -1 - np.arange(len(originals))
        arrays = [
            node_ids,
            pa.concat_arrays(chunks),
            np.zeros_like(node_ids),
            splitmix64(node_ids).view(np.int64),
        ]
        return pa.table(arrays, originals.column_names).cast(originals.schema)

    def _united_graph(self, nodes: DataFrame, clusters: Clusters) -> DataFrame:
        """Return the nodes with their home clusters (``homes``) and their ``neighbours`` merged across them."""
        assigned = nodes.withColumn("homes", _nearest_clusters(clusters, self.overlap))
        members = assigned.withColumn("cluster", explode("homes"))
        sliced = _with_slice_counts(members, {"slices": F.count("*") / self.shard_size})
        shards = repartition_by_key(
            sliced.withColumn("slice", pmod("draw", "slices")), "cluster", "slice"
        )
        schema = StructType(
            [*assigned.schema, *StructType.fromDDL("neighbours array<bigint>")]
        ).toNullable()
        adjacency = shards.groupBy("cluster", "slice").applyInArrow(
            lambda shard: self._build_shard(shard), schema
        )
        passthrough = [
            first(name, ignorenulls=True).alias(name)
            for name in assigned.drop("node").columns
        ]
        merged_neighbours = array_distinct(flatten(collect_list("neighbours")))
        return adjacency.groupBy("node").agg(
            *passthrough, merged_neighbours.alias("neighbours")
        )

    def _build_shard(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        graph = build_graph(
            _normalize_vectors(_rescale_vectors(_to_matrix(shard["vector"]))),
            self.degree,
            self.beam,
            self.alpha,
        )
        neighbours = list_array(
            shard["node"].to_numpy()[graph[graph != NONE]],
            lengths_to_offsets((graph != NONE).sum(axis=1)),
        )
        # Emit each vector only from its first home cluster; it is null in the others.
        vector_rows = pa.array(
            np.arange(len(shard)),
            mask=_to_matrix(shard["homes"])[:, 0] != shard["cluster"][0].as_py(),
        )
        result = shard.select(["node", "copies", "draw", "homes"]).append_column(
            "neighbours", neighbours
        )
        return result.add_column(1, "vector", shard["vector"].take(vector_rows))

    def _search(self, graph: DataFrame, clusters: Clusters) -> DataFrame:
        """Return (node, links, root) rows: partial link counts and the edges that connect each component.

        A tile pairs one slice of a cluster's queries with one slice of its members. A node that is both a
        query and a member of a tile is shuffled to it only once.
        """
        probed = F.slice(
            array_union("homes", _nearest_clusters(clusters, self.probes)),
            1,
            self.probes,
        )
        queries = graph.withColumn("probed", probed).withColumn(
            "cluster", explode("probed")
        )
        is_member = array_contains("homes", col("cluster"))
        loads = {
            "members": count_if(is_member) / self.shard_size,
            "queries": F.count("*") / (4 * self.shard_size),
        }
        member_slice, query_slice = (pmod("draw", name) for name in loads)
        query_tiles = transform(
            sequence(lit(0), col("members") - 1),
            lambda m: m * col("queries") + query_slice,
        )
        member_tiles = sequence(
            member_slice * col("queries"), (member_slice + 1) * col("queries") - 1
        )
        tile_ids = when(is_member, array_union(query_tiles, member_tiles)).otherwise(
            query_tiles
        )
        tiles = (
            _with_slice_counts(queries, loads)
            .withColumn("tile", explode(tile_ids))
            .select(
                *("cluster", "tile", "node", "vector", "copies", "draw", "probed"),
                when(
                    is_member & (expr("tile div queries") == member_slice),
                    col("neighbours"),
                ).alias("neighbours"),
                (pmod("tile", "queries") == query_slice).alias("asks"),
            )
        )
        return (
            repartition_by_key(tiles, "cluster", "tile")
            .groupBy("cluster", "tile")
            .applyInArrow(
                lambda tile: self._search_tile(tile),
                "node bigint, links bigint, root bigint",
            )
        )

    def _search_tile(self, tile: pa.Table) -> pa.Table:
        """Search a tile, counting each pair in only one cluster and, if both nodes are members, in one direction."""
        members = tile.filter(tile["neighbours"].is_valid()).sort_by("draw")
        if not members:
            return pa.table(dict.fromkeys(["node", "links", "root"], members["node"]))
        combined = pa.concat_tables([members, tile.filter(tile["asks"])])
        nodes, copies, hashes = columns(combined, "node", "copies", "draw")
        cluster = members["cluster"][0].as_py()
        probed = _to_matrix(combined["probed"])
        is_non_member = (probed[:, : self.overlap] != cluster).all(axis=1)
        ranks = np.unique(
            np.column_stack((hashes, nodes)), axis=0, return_inverse=True
        )[1]
        links = np.zeros(len(combined), np.int64)
        roots = np.arange(len(combined))
        for query, member in self._verified_pairs(combined, len(members)):
            is_forward = is_non_member[query] | (ranks[query] < ranks[member])
            query = query[is_forward]
            member = member[is_forward]
            is_owned = self._meeting_place(probed[query], probed[member]) == cluster
            query, member = query[is_owned], member[is_owned]
            np.add.at(links, query, copies[member])
            np.add.at(links, member, copies[query])
            is_real = (copies[query] > 0) & (copies[member] > 0)
            roots = union_find(roots, query[is_real], member[is_real])
        return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
            links > 0
        )

    def _verified_pairs(
        self, tile: pa.Table, num_members: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of verified (query, member) pairs. The first ``num_members`` rows are members."""
        vectors = _rescale_vectors(_to_matrix(tile["vector"]))
        points = _normalize_vectors(vectors)
        self_indices = _find_indices(
            tile["node"].to_numpy(), tile["node"][:num_members]
        )
        neighbours, offsets = flatten_lists(tile["neighbours"][:num_members])
        local_ids = _find_indices(neighbours, tile["node"][:num_members])
        graph = to_padded_matrix(
            offsets_to_row_indices(offsets)[local_ids != NONE],
            local_ids[local_ids != NONE],
            num_members,
        )
        search = RangeSearch(points[:num_members], left_align(graph))
        for start in range(num_members, len(tile), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            is_candidate = search(
                points[batch], self_indices[batch], self.beam, self.min_cosine - SLACK
            )
            targets = np.flatnonzero(is_candidate.any(axis=0))
            is_match = (
                _cosine_similarities(vectors[batch], vectors[targets])
                >= self.min_cosine
            )
            query_idx, target_idx = np.nonzero(is_candidate[:, targets] & is_match)
            yield start + query_idx, targets[target_idx]

    def _meeting_place(
        self, left_probes: np.ndarray, right_probes: np.ndarray
    ) -> np.ndarray:
        """Return the cluster that owns each pair: the nearest to both that one node belongs to and the other probes."""
        best = np.full(len(left_probes), -1)
        best_rank = np.full(len(left_probes), left_probes.shape[1])
        for member_probes, query_probes in (
            (left_probes, right_probes),
            (right_probes, left_probes),
        ):
            for home_rank, home in enumerate(member_probes[:, : self.overlap].T):
                is_probed = query_probes == home[:, None]
                rank = np.maximum(is_probed.argmax(axis=1), home_rank)
                is_better = is_probed.any(axis=1) & (
                    (rank < best_rank) | (rank == best_rank) & (home < best)
                )
                best[is_better], best_rank[is_better] = home[is_better], rank[is_better]
        return best

    def _true_links(self, nodes: DataFrame, audit_nodes: pa.Table) -> DataFrame:
        """Compute ground-truth link counts for the audited nodes by brute force, omitting nodes without links."""
        ids = audit_nodes["node"].to_numpy()
        queries_by_dim = {
            vectors.shape[1]: (ids[rows], vectors)
            for rows, vectors in _group_by_dimension(audit_nodes["vector"])
        }
        counts = nodes.mapInArrow(
            partial(_count_edges, queries_by_dim, self.min_cosine),
            "node bigint, links bigint",
        )
        return counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    return vector.isNotNull() & is_finite & exists(vector, lambda value: value != 0)


def _sample_nodes(nodes: DataFrame, num_nodes: int, wanted: int) -> pa.Table:
    """Collect at most ``wanted`` nodes, sampled and ordered by vector hash."""
    sampled = nodes.filter(
        col("draw") / 2.0**64 + 0.5 <= (1.1 * wanted + 64) / num_nodes
    )
    return sampled.orderBy("draw").limit(wanted).toArrow()


def _nearest_clusters(clusters: Clusters, count: int) -> Column:
    """Return each vector's nearest clusters. Vectors of different dimensions get disjoint cluster ID ranges."""

    @arrow_udf("array<bigint>")
    def nearest_clusters(vectors: pa.Array) -> pa.Array:
        cluster_ids = np.zeros((len(vectors), min(count, len(clusters))), np.int64)
        for rows, matrix in _group_by_dimension(vectors):
            cluster_ids[rows] = (
                clusters.nearest(_normalize_vectors(matrix), count)
                + len(clusters) * matrix.shape[1]
            )
        return list_array(
            cluster_ids.ravel(), cluster_ids.shape[1] * np.arange(len(cluster_ids) + 1)
        )

    # Mark as nondeterministic so that the UDF is not evaluated again in the filter Spark infers from an explode.
    return nearest_clusters.asNondeterministic()("vector")


def _with_slice_counts(df: DataFrame, loads: dict[str, Column]) -> DataFrame:
    """Add a slice count column for each per-cluster aggregate in ``loads``, rounded up and at least 1."""
    counts = df.groupBy("cluster").agg(
        *(ceil(load).alias(name) for name, load in loads.items())
    )
    large_clusters = store(
        counts.filter(array_max(array(*loads)) > 1), "large-clusters"
    )
    sliced = lookup_join(df, large_clusters, "cluster", salt_by="node")
    return sliced.withColumns({name: greatest(name, lit(1)) for name in loads})


def _estimate_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lowest of the micro- and macro-averaged link recalls for canaries and for real nodes."""
    # Safe to broadcast: the ground truth has at most 2 * audit_size rows.
    found = (
        results.join(broadcast(ground_truth), "node", "left_semi")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    links = zeroifnull("links")
    recall = least(avg(links / col("true_links")), F.sum(links) / F.sum("true_links"))
    recalls = (
        ground_truth.join(found, "node", "left")
        .groupBy(col("node") < 0)
        .agg(recall)
        .collect()
    )
    return min((group_recall for _, group_recall in recalls), default=1.0)


def _count_edges(
    wanted: dict, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 1024)
        for batch in batches
        for start in range(0, len(batch), 1024)
    )
    for chunk in chunks:
        nodes, copies = columns(chunk, "node", "copies")
        for rows, vectors in _group_by_dimension(chunk["vector"]):
            if vectors.shape[1] in wanted:
                query_ids, queries = wanted[vectors.shape[1]]
                links = (
                    (_cosine_similarities(queries, vectors) >= min_cosine)
                    & (query_ids[:, None] != nodes[rows])
                ) @ copies[rows]
                yield pa.record_batch(
                    {"node": query_ids[links > 0], "links": links[links > 0]}
                )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and rescaled vectors for each distinct vector dimension."""
    dims = as_contiguous_array(vectors).value_lengths().to_numpy()
    for rows in (np.flatnonzero(dims == dim) for dim in np.unique(dims)):
        yield rows, _rescale_vectors(_to_matrix(vectors.take(rows)))


def _find_indices(nodes: np.ndarray, value_set: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(nodes, as_contiguous_array(value_set)).fill_null(NONE).to_numpy()


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which avoids overflow and preserves cosine similarity."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
