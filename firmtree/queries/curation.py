"""Worklists and audits for maintainers of the aliases and the mapping."""

from pyspark.sql import DataFrame, SparkSession

from firmtree.jobs.reviews import apply_reviews
from firmtree.plans import match_audit
from firmtree.plans.mapping_audit import (
    audit_mapping,
    compare_mappings,
    build_mapping_worklist,
)
from firmtree.queries.dataset import Dataset


def unmatched_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the branches without a head office by their inferred firm name prefix."""
    return match_audit.list_unmatched_stems(Dataset(spark, data_dir).resolved)


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which aliases resolve branches, and which are shadowed, unused or dangling."""
    data = Dataset(spark, data_dir)
    return match_audit.audit_aliases(data["head_aliases"], data.resolved, data.heads)


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the branches that match multiple head offices, with every candidate."""
    data = Dataset(spark, data_dir)
    return match_audit.list_ambiguous_matches(data.branches, data.heads)


def nested_head_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find head names that equal or are a prefix of another, making prefix matches ambiguous."""
    return match_audit.list_nested_names(Dataset(spark, data_dir).heads)


def heads_without_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the head offices that no search can find because no branch resolves to them."""
    data = Dataset(spark, data_dir)
    return match_audit.list_heads_without_branches(data.heads, data.resolved)


def fuzzy_head_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three head offices within one edit of each unmatched stem."""
    data = Dataset(spark, data_dir)
    return match_audit.suggest_heads(data.resolved, data.heads)


def alias_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose aliases for unmatched branches whose code previously resolved to a head office."""
    data = Dataset(spark, data_dir)
    return match_audit.mine_aliases(data.resolved, data.history)


def alias_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each proposed alias and count the unmatched branches it would resolve."""
    data = Dataset(spark, data_dir)
    proposals = match_audit.mine_aliases(data.resolved, data.history)
    return match_audit.evaluate_alias_proposals(data.resolved, proposals, data.heads)


def review_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the prefix rule against manually labeled pairs."""
    data = Dataset(spark, data_dir)
    return match_audit.score_against_reviews(data["match_reviews"], data.resolver)


def mapping_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the heads whose group is missing, conflicting or unverified, largest first."""
    data = Dataset(spark, data_dir)
    return build_mapping_worklist(data.resolved, data.mapping)


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each mapped firm matches its spelling in the head register and is mapped once."""
    data = Dataset(spark, data_dir)
    return audit_mapping(
        data.mapping, data.heads, data["head_snapshots"], data["head_aliases"]
    )


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which firms the edited mapping reassigns, and how many branches are affected."""
    data = Dataset(spark, data_dir)
    return compare_mappings(data.mapping, data.edited_mapping, data.resolved)


def apply_group_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge manually reviewed parent groups into the mapping and write the new version as CSV."""
    data = Dataset(spark, data_dir, folder)
    output_paths = data.output("mapping"), data.output("unusable_links")
    return apply_reviews(data["firm_to_group"], data["group_reviews"], *output_paths)
