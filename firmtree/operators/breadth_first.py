"""Breadth-first search through shared hubs, with cost proportional to the subgraph visited.

Nodes and hubs form a bipartite graph, and the search alternates between the two sides. A hub
propagates only its smallest member in the frontier, which avoids a pairwise join of its members.

Edges are written once, sharded and sorted by source. A small frontier becomes a filter that prunes
the scan to its outgoing edges, in one short job without a shuffle. A large frontier is joined to
the edges. A deep search consists mostly of small steps, and a broad one of a few large steps.
"""

from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from firmtree.operators.joins import skew_join
from firmtree.scratch import MaterializedTable, materialize, measure, new_folder

# Maximum edges for a frontier to be expanded on the driver. Also bounds the rows per collect.
NARROW_STEP = 4096
LINKS_PER_SHARD = 1_000_000
_MAX_SHARDS = 4096
_SHARD_DIGITS = 6


@dataclass(frozen=True)
class _Level:
    """One BFS level, with columns ``vertex``, ``node`` (null for a hub) and ``via``.

    Small levels are kept in driver memory (``held``), and large ones are materialized (``stored``).
    """

    held: pa.Table | None = None
    stored: MaterializedTable | None = None

    def __len__(self) -> int:
        return self.stored.rows if self.stored else self.held.num_rows


def breadth_first_search(start: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find every ``node`` reachable from the ``start`` nodes through shared hubs.

    ``memberships`` pairs a ``node`` with a ``hub``. Returns ``node``, ``hops`` and ``via`` (the
    smallest predecessor on a shortest path) as one materialized table, regardless of search depth.
    """
    edge_index = _EdgeIndex(memberships)
    null_via = F.lit(None).cast(start.schema["node"].dataType).alias("via")
    sources = start.select(_vertex_id("node").alias("vertex"), "node", null_via)
    frontier = _materialize_level(sources)
    writer = _ResultWriter(sources)
    previous = _Level(sources.limit(0).toArrow())
    for step in count():
        if step % 2 == 0:
            writer.add(frontier, hops=step // 2)
        if not frontier:
            return writer.read()
        previous, frontier = frontier, edge_index.advance(frontier, previous)


class _EdgeIndex:
    """Stores each membership in both directions, as (``source``, ``vertex``, ``node``) edges."""

    def __init__(self, memberships: DataFrame):
        self._spark = memberships.sparkSession
        members = materialize(memberships.select("node", "hub").dropna())
        self._shards = min(2 * members.count() // LINKS_PER_SHARD + 1, _MAX_SHARDS)
        node, hub = _vertex_id("node"), _vertex_id("hub")
        bidirectional = members.select(
            hub.alias("source"), node.alias("vertex"), "node"
        ).union(members.select(node, hub, F.lit(None)))
        shard = (
            F.conv(F.left("source", F.lit(_SHARD_DIGITS)), 16, 10).cast("int")
            % self._shards
        )
        edges = bidirectional.withColumn("shard", shard)
        path = new_folder(self._spark, "links")
        sorted_edges = edges.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "source"
        )
        sorted_edges.write.partitionBy("shard").parquet(path)
        self._links = self._spark.read.schema(edges.schema).parquet(path)

    def advance(self, frontier: _Level, previous: _Level) -> _Level:
        """Return the next level. Only ``previous`` can contain already visited neighbours."""
        edges = self._links
        if frontier.held is not None:
            edges = edges.where(self._start_at(frontier.held["vertex"].to_pylist()))
            if previous.held is not None:
                local_edges = edges.orderBy("vertex").limit(NARROW_STEP + 1).toArrow()
                if local_edges.num_rows <= NARROW_STEP:
                    return _Level(
                        _expand_small_frontier(
                            local_edges, frontier.held, previous.held
                        )
                    )
        messages = self._for_join(frontier).select("vertex", F.coalesce("node", "via"))
        candidates = skew_join(
            edges, messages.toDF("source", "via"), ["source"], "inner"
        )
        neighbours = candidates.groupBy("vertex", "node").agg(F.min("via").alias("via"))
        visited = self._for_join(previous).select("vertex")
        return _materialize_level(
            skew_join(neighbours, visited, ["vertex"], "left_anti")
        )

    def _start_at(self, sources: list[str]) -> Column:
        shards = {
            str(int(source[:_SHARD_DIGITS], 16) % self._shards) for source in sources
        }
        source_literals = ", ".join(map(repr, sources))
        return F.expr(
            f"shard IN ({', '.join(shards)}) AND source IN ({source_literals})"
        )

    def _for_join(self, level: _Level) -> DataFrame:
        if level.stored:
            return level.stored.for_join()
        return F.broadcast(self._spark.createDataFrame(level.held))


class _ResultWriter:
    """Appends search results to one directory, buffering small levels to write them in batches."""

    def __init__(self, level: DataFrame):
        self._spark = level.sparkSession
        self._schema = self._with_hops(level, 0).schema.toNullable()
        self._folder = new_folder(self._spark, "distances")
        self._unwritten: list[dict] = []

    def add(self, level: _Level, hops: int) -> None:
        if level.stored:
            self._with_hops(level.stored.frame, hops).write.mode("append").parquet(
                self._folder
            )
        else:
            self._unwritten += (row | {"hops": hops} for row in level.held.to_pylist())
        if len(self._unwritten) >= NARROW_STEP:
            self._flush()

    def read(self) -> DataFrame:
        self._flush()
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def _flush(self) -> None:
        rows = pa.Table.from_pylist(self._unwritten, to_arrow_schema(self._schema))
        self._spark.createDataFrame(rows).coalesce(1).write.mode("append").parquet(
            self._folder
        )
        self._unwritten = []

    @staticmethod
    def _with_hops(level: DataFrame, hops: int) -> DataFrame:
        return level.select("node", F.lit(hops).cast("long").alias("hops"), "via")


def _vertex_id(column: str) -> Column:
    """Hash a column's name and value to a 128-bit hex id, so nodes and hubs of any type differ."""
    return F.md5(F.to_json(F.struct(column)))


def _materialize_level(rows: DataFrame) -> _Level:
    table = measure(rows)
    return (
        _Level(table.frame.toArrow())
        if table.rows <= NARROW_STEP
        else _Level(stored=table)
    )


def _expand_small_frontier(
    edges: pa.Table, frontier: pa.Table, previous: pa.Table
) -> pa.Table:
    unvisited = edges.filter(pc.invert(pc.is_in(edges["vertex"], previous["vertex"])))
    messages = pc.coalesce(frontier["node"], frontier["via"])
    via = messages.take(pc.index_in(unvisited["source"], frontier["vertex"]))
    next_level = (
        unvisited.append_column("via", via)
        .group_by(["vertex", "node"])
        .aggregate([("via", "min")])
    )
    return next_level.rename_columns(["vertex", "node", "via"])
