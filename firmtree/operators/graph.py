"""Graph traversals using iterative joins. Each iteration is materialized to truncate lineage."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.operators.joins import skew_join, with_group_aggregates
from firmtree.operators.stack import union_by_name
from firmtree.scratch import MaterializedTable, materialize, measure

# Number of Arrow batches of edges a task processes at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 64


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``node`` to ``parent`` edges (one per node).

    Returns ``node``, ``parent``, ``root`` and ``depth``; the last two are null if the path enters
    a cycle. Uses pointer jumping, so a path of length n takes about log n iterations.
    """
    reached_root = F.col("ended")
    pending = materialize(edges).select(
        "node",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("ended"),
    )
    resolved = pending.limit(0)
    while True:
        ancestors = pending.unionByName(resolved).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "ended").alias("onward"),
        )
        jumped = skew_join(pending, ancestors, ["root"]).select(
            "node",
            "parent",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        step = measure(jumped, arrived=F.count_if(reached_root))
        pending = step.frame.filter(~reached_root)
        resolved = resolved.unionByName(step.frame.filter(reached_root))
        # Depths are contiguous: if an iteration resolves no paths, all remaining ones enter cycles.
        if step.metrics["arrived"] in (0, step.rows):
            return union_by_name(
                [resolved.drop("ended"), pending.select("node", "parent")]
            )


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Group distinct ``nodes`` into components connected through shared hubs.

    ``memberships`` pairs a ``node`` with a ``hub`` that connects all of its members. Each member
    is linked only to the hub's smallest member, so a hub of n nodes needs n edges, not n squared.
    Returns ``node``, ``component`` (the component's smallest node) and ``component_size``.
    """
    members = materialize(memberships.select("node", "hub").distinct())
    hubs = members.groupBy("hub").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    edges = skew_join(members, hubs.filter(F.col("size") > 1), ["hub"], "inner")
    labels = label_components(edges)
    labelled = skew_join(nodes, labels, ["node"]).withColumn(
        "label", F.coalesce("label", "node")
    )
    return with_group_aggregates(
        materialize(labelled),
        ["label"],
        component=F.min("node"),
        component_size=F.count("*"),
    ).drop("label")


def label_components(edges: DataFrame) -> DataFrame:
    """Assign each endpoint (``node``, ``other``) its component's representative as ``label``."""
    return _label_by_contraction(materialize(_normalize_edges(edges)))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected (``node``, ``other``) edges and drop self-loops."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _label_by_contraction(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each endpoint a ``label`` that uniquely identifies its connected component.

    Each node is merged into the nearby node with the lowest hash rank, and the contracted graph
    is labelled recursively. Each iteration shrinks the graph by at least a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    representatives = _select_representatives(edges, seed)
    contracted = edges
    for col in ("node", "other"):
        contracted = skew_join(
            contracted, representatives.for_join().toDF(col, "label"), [col], "inner"
        )
        contracted = contracted.drop(col).withColumnRenamed("label", col)
    remaining_edges = measure(_normalize_edges(contracted))
    if not remaining_edges.rows:
        return representatives.frame
    merged_labels = _label_by_contraction(remaining_edges.frame, seed + 1).toDF(
        "label", "merged"
    )
    label = F.coalesce("merged", "label").alias("label")
    return skew_join(representatives.frame, merged_labels, ["label"]).select(
        "node", label
    )


def _select_representatives(edges: DataFrame, seed: int) -> MaterializedTable:
    """Label each ``node`` with the lowest-ranked node that any single task can connect it to."""
    ranks = {f"{col}_rank": F.xxhash64(F.lit(seed), col) for col in ("node", "other")}
    node_type = edges.schema["node"].dataType.simpleString()
    candidates = edges.withColumns(ranks).mapInArrow(
        _find_local_representatives, f"node {node_type}, rank BIGINT, label {node_type}"
    )
    min_rank_label = F.min(F.struct("rank", "label"))["label"].alias("label")
    return measure(candidates.groupBy("node").agg(min_rank_label))


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node connected to it within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = [
            pa.table({"node": edges[c], "rank": edges[f"{c}_rank"]})
            for c in ("node", "other")
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["node", "rank"], use_threads=False)
            .aggregate([])
        )
        nodes = nodes.sort_by("rank")
        src, dst = (
            pc.index_in(table["node"], nodes["node"]).to_numpy() for table in endpoints
        )
        roots = nodes.take(_min_component_labels(nodes.num_rows, src, dst))
        candidates = {
            "node": nodes["node"],
            "rank": roots["rank"],
            "label": roots["node"],
        }
        yield from pa.table(candidates).to_batches()


def _min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given ``src`` to ``dst`` edges."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
