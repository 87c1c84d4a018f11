"""Queries that clean register text and link branches to head offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.functions import text
from firmtree.operators.ranking import number_rows
from firmtree.plans.resolution import head_priority, match_aliases, match_heads
from firmtree.queries.dataset import Dataset
from firmtree.sources.registers import RECORD_FIELDS, union_registers
from firmtree.sources.tables import read_table


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from every text column of the branch archive."""
    return text.strip_text_columns(read_table(spark, data_dir, "branch_snapshots"))


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the HTML entities in every archived branch name and address."""
    decoded = [
        text.decode_entities(column).alias(column) for column in ("name", "address")
    ]
    return read_table(spark, data_dir, "branch_snapshots").select("record_id", *decoded)


def remove_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from every archived branch name."""
    archive = read_table(spark, data_dir, "branch_snapshots")
    return archive.select("record_id", text.remove_spaces("name").alias("name"))


def fold_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize variant characters in every archived branch name to their canonical form."""
    archive = read_table(spark, data_dir, "branch_snapshots")
    return archive.select("record_id", text.normalize_variants("name").alias("name"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match key of every archived head office and branch name."""
    data = Dataset(spark, data_dir)
    return union_registers(
        data["head_snapshots"].select(
            "record_id", text.text_key("name").alias("match_key")
        ),
        data["branch_snapshots"].select(
            "record_id", text.branch_key("name").alias("match_key")
        ),
    )


def candidate_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current heads by their priority when matching a branch."""
    heads = Dataset(spark, data_dir).heads.filter(F.col("name").isNotNull())
    return number_rows(heads.select("record_id", "name"), [head_priority()])


def longest_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every archived branch to a current head by longest prefix match on the name."""
    data = Dataset(spark, data_dir)
    return match_heads(data["branch_snapshots"], data.heads)


def alias_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every archived branch to the first declared alias that is a prefix of its name."""
    data = Dataset(spark, data_dir)
    return match_aliases(data["branch_snapshots"], data["head_aliases"])


def resolve_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each current branch's head office by name, then by alias; null if neither matches."""
    resolved = Dataset(spark, data_dir).resolved
    return resolved.select(
        "record_id", "code", *RECORD_FIELDS, "head_name", "matched_by"
    )
