"""Connected components by randomized contraction.

Each iteration hashes the nodes with a new seed and relabels every node with the lowest-hash node it
is known to be connected to: among its neighbours and any nodes reachable in the same edge block.
This shrinks the graph by a constant factor on average, whatever its topology, so the number of
iterations is logarithmic in its size and does not depend on its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). A task holds at most one block at a time,
and high-degree nodes only go through aggregations and joins that can split skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import lookup_join
from stallhouse.session import Iterates, materialize, scratch_folder
from stallhouse.storage.files import TemporaryFolder

MAX_EDGES_PER_BLOCK = 250_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_node_labels(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Return each `node` with its new label, `name`, after one contraction step."""

    def contract_block(block: pa.RecordBatch) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(block.columns[:2]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = pa.concat_arrays(block.columns[2:]).to_numpy()
        nodes = pa.record_batch({"draw": hashes, "node": endpoints.dictionary})
        order = pc.sort_indices(nodes, [("draw", "ascending"), ("node", "ascending")])
        a, b = np.argsort(order.to_numpy())[codes].reshape(2, -1)
        roots = np.arange(len(hashes))
        while (a != b).any():
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            a, b = roots[a], roots[b]
        nodes = nodes.take(order)
        return pa.record_batch(
            [nodes["node"], *nodes.take(roots).columns], ["node", "draw", "name"]
        )

    def generate_candidate_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_edges:
                yield contract_block(pa.concat_batches(block))
                block = []
        if block:
            yield contract_block(pa.concat_batches(block))

    node_type = edges.dtypes[0][1]
    return (
        edges.selectExpr("a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})")
        .mapInArrow(
            generate_candidate_labels,
            f"node {node_type}, draw bigint, name {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("draw", "name")).getField("name").alias("name"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labeled = lookup_join(
            edges, labels.withColumnRenamed("node", endpoint), endpoint
        )
        edges = labeled.drop(endpoint).withColumnRenamed("name", endpoint)
    return edges


def connected_components(
    edges: DataFrame,
    output_folder: TemporaryFolder | None = None,
    block_edges: int = MAX_EDGES_PER_BLOCK,
) -> DataFrame:
    """Label each `node` of a two-column edge list with a representative node of its `component`.

    Self-loops and edges with a null endpoint are ignored, as are nodes with no other edges. Only
    the result is kept in scratch space, in `output_folder` if one is given.
    """
    spark = edges.sparkSession
    with scratch_folder(spark) as scratch, Iterates(spark) as iterations:
        edges = iterations.advance(_normalize_edges(edges.toDF("a", "b")))
        label_maps = []
        while edge_count := edges.count():
            blocks = edges.coalesce(-(-edge_count // block_edges))
            label_maps.append(
                materialize(
                    _compute_node_labels(blocks, len(label_maps), block_edges), scratch
                )
            )
            edges = iterations.advance(
                _normalize_edges(_relabel_edges(edges, label_maps[-1]))
            )
        labels = (label_maps.pop() if label_maps else edges).toDF("node", "component")
        while label_maps:
            joined = lookup_join(
                label_maps.pop(), labels.withColumnRenamed("node", "name"), "name"
            )
            labels = joined.selectExpr("node", "coalesce(component, name) AS component")
            if label_maps:
                labels = iterations.advance(labels)
        return materialize(labels, output_folder)
