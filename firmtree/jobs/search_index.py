"""An inverted index that lets a search read a few Parquet pages instead of the whole chain.

Each version under ``<warehouse>/search_index`` contains:

    terms       the substring starting at each offset of each name, with its row's ``place``
    rows        the chain's distinct rows and counts, by ``place`` (position in directory order)
    footprints  branch counts per group and head office
    edition     metadata identifying the source build; written last

Every substring of a name, up to ``TERM_WIDTH`` characters, is a prefix of some term, however long
the name is. Terms are sharded by first character and sorted, so a lookup prunes to one partition
and then, using Parquet statistics, to one range within it. The candidate rows are then checked
against the full keyword.
"""

import math
import re
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.concurrency import run_concurrently
from firmtree.filesystem import exists, latest_version_path, next_version_path
from firmtree.functions.columns import isin_bulk
from firmtree.functions.patterns import WILDCARDS, texts_to_search
from firmtree.functions.text import WHITE_SPACE
from firmtree.operators.ranking import number_rows
from firmtree.plans.chain import (
    COUNTED_CHAIN_SCHEMA,
    FOOTPRINT_COLUMNS,
    count_copies,
    directory_order,
    filter_mapped,
)
from firmtree.plans.search import (
    DEFAULT_CAP,
    SEARCHED_COLUMNS,
    SearchResult,
    build_result_from_page,
    matches_keyword,
)
from firmtree.scratch import scratch_scope
from firmtree.sources.warehouse import BRANCHES, MAPPING, Warehouse

TERM_WIDTH = 12
ROWS_PER_SHARD = 250_000
MAX_SHARDS = 4096

# An index with a different layout version is treated as stale.
_LAYOUT_VERSION = 2
_SCHEMAS = {
    "terms": "term STRING, previous STRING, place BIGINT, shard BIGINT",
    "rows": f"place BIGINT, {COUNTED_CHAIN_SCHEMA}, shard BIGINT",
    "footprints": "group_name STRING, head_name STRING, branch_count BIGINT, shard BIGINT",
    "edition": "edition STRING, layout INT, shards BIGINT, rows_per_shard BIGINT",
}


class SearchIndex:
    """An open search index. Reuse it until the next build so that files are listed only once."""

    def __init__(
        self, spark: SparkSession, folder: str, shards: int, rows_per_shard: int
    ):
        self._shards = shards
        self._rows_per_shard = rows_per_shard
        self._terms = _read(spark, folder, "terms")
        self._rows = _read(spark, folder, "rows")
        self._footprints = _read(spark, folder, "footprints")

    @classmethod
    def open(cls, warehouse: Warehouse) -> Self | None:
        """Open the warehouse's index, or return None if it is missing or stale."""
        spark = warehouse.spark
        folder = latest_version_path(spark, _folder(warehouse), last_written="edition")
        if folder is None:
            return None
        metadata = _read(spark, folder, "edition").first()
        if (metadata.edition, metadata.layout) != (
            warehouse.edition().name,
            _LAYOUT_VERSION,
        ):
            return None
        return cls(spark, folder, metadata.shards, metadata.rows_per_shard)

    @classmethod
    def refresh(cls, warehouse: Warehouse) -> Self:
        """Open the index, first building it from the published chain if it is missing or stale."""
        with scratch_scope(warehouse.spark):
            return cls.open(warehouse) or cls._build(warehouse)

    def entries(self) -> DataFrame:
        """Return the distinct ``term`` and ``place`` pairs in the index."""
        return self._terms.select("term", "place")

    def candidates(self, keyword: str | None) -> DataFrame:
        """Return the ``place`` of each row that contains the keyword's longest literal segment.

        Only the first ``TERM_WIDTH`` characters of that segment are matched.
        """
        literals = re.split(f"[{WILDCARDS}]", (keyword or "").strip(WHITE_SPACE))
        prefix = max(literals, key=len)[:TERM_WIDTH]
        if not prefix:
            return self._rows.filter(matches_keyword(keyword)).select("place")
        # Deduplicate by keeping each row's first matching term, whose predecessor lacks the prefix.
        return self._terms.filter(
            (F.col("shard") == _shard_id(F.lit(prefix[0]), self._shards))
            & F.col("term").startswith(prefix)
            & ~F.col("previous").startswith(prefix)
        ).select("place")

    def groups(self, keyword: str) -> DataFrame:
        """Return the distinct parent groups of all rows that match ``keyword``."""
        return filter_mapped(self._matches(keyword)).select("group_name").distinct()

    def search(self, keyword: str | None, cap: int = DEFAULT_CAP) -> SearchResult:
        """Return the same result as a full scan, collecting at most one page of rows per step.

        The first ``cap`` candidates usually all match. If not, the remaining ones are checked too.
        """
        positions = [
            row.place for row in self.candidates(keyword).orderBy("place").take(cap)
        ]
        shards = {position // self._rows_per_shard for position in positions}
        rows = self._rows.filter(
            isin_bulk("shard", shards) & isin_bulk("place", positions)
        )
        page = self._collect(rows.filter(matches_keyword(keyword)))
        if page.num_rows < len(positions) == cap:
            page = self._collect(self._matches(keyword).orderBy("place").limit(cap))
        shard_filter = isin_bulk("shard", page["group_shard"].unique().to_pylist())
        return build_result_from_page(
            keyword, page, cap, self._footprints.filter(shard_filter)
        )

    def _matches(self, keyword: str | None) -> DataFrame:
        rows = self._rows.filter(matches_keyword(keyword))
        candidates_df = self.candidates(keyword)
        shards = (
            candidates_df.select(F.floor(F.col("place") / self._rows_per_shard))
            .distinct()
            .collect()
        )
        return rows.filter(isin_bulk("shard", (shard for (shard,) in shards)))

    def _collect(self, rows: DataFrame) -> pa.Table:
        group_shard = _shard_id(F.col("group_name"), self._shards)
        return rows.withColumn("group_shard", group_shard).toArrow().sort_by("place")

    @classmethod
    def _build(cls, warehouse: Warehouse) -> Self:
        spark = warehouse.spark
        edition = warehouse.edition()
        folder = next_version_path(spark, _folder(warehouse))
        counts_df = count_copies(edition.table(BRANCHES), edition.table(MAPPING))
        rows = number_rows(counts_df, directory_order()).withColumnRenamed(
            "row_no", "place"
        )
        row_count = rows.count()
        rows_per_shard = max(ROWS_PER_SHARD, math.ceil(row_count / MAX_SHARDS))
        shards = row_count // rows_per_shard + 1
        write_tasks = [
            partial(table.write.partitionBy("shard").parquet, f"{folder}/{name}")
            for name, table in _build_index_tables(
                rows, edition.links(), shards, rows_per_shard
            ).items()
        ]
        run_concurrently(spark, write_tasks)
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(edition.name).alias("edition"),
            F.lit(_LAYOUT_VERSION).alias("layout"),
            F.lit(shards).cast("long").alias("shards"),
            F.lit(rows_per_shard).cast("long").alias("rows_per_shard"),
        )
        metadata_df.write.parquet(f"{folder}/edition")
        return cls(spark, folder, shards, rows_per_shard)


def refresh_index_if_present(warehouse: Warehouse) -> None:
    """Refresh the warehouse's search index if it has one."""
    if exists(warehouse.spark, _folder(warehouse)):
        SearchIndex.refresh(warehouse)


def _build_index_tables(
    rows: DataFrame, links_df: DataFrame, shards: int, rows_per_shard: int
) -> dict[str, DataFrame]:
    """Build the index tables, each with a ``shard`` column and sorted by its lookup key."""

    def extract_terms(name: Column) -> Column:
        return F.regexp_extract_all(name, F.lit(f"(?s)(?=(.{{1,{TERM_WIDTH}}}))."), 1)

    row_terms = F.flatten(
        F.transform(F.array_compact(texts_to_search(SEARCHED_COLUMNS)), extract_terms)
    )
    previous_term = F.coalesce(F.get("terms", F.col("term_no") - 1), F.lit("")).alias(
        "previous"
    )
    terms_df = (
        rows.select(
            "place", F.explode(F.array(F.sort_array(F.array_distinct(row_terms))))
        )
        .toDF("place", "terms")
        .select("*", F.posexplode("terms").alias("term_no", "term"))
        .select(
            "term",
            previous_term,
            "place",
            _shard_id(F.left("term", F.lit(1)), shards).alias("shard"),
        )
    )
    group_shard = _shard_id(F.col("group_name"), shards).alias("shard")
    footprints_df = filter_mapped(links_df).select(*FOOTPRINT_COLUMNS, group_shard)
    sharded_rows_df = rows.withColumn("shard", F.floor(F.col("place") / rows_per_shard))
    return {
        "terms": terms_df.orderBy("shard", "term", "place"),
        "rows": sharded_rows_df.sortWithinPartitions("shard", "place"),
        "footprints": footprints_df.orderBy("shard", "group_name", "head_name"),
    }


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/search_index"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}")


def _shard_id(text: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(shards))
