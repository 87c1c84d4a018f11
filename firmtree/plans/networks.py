"""Analyze multi-hop relationships: ownership, mergers, alliances and shared premises."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.functions.text import branch_key, phone_key, text_key
from firmtree.operators.breadth_first import breadth_first_search
from firmtree.operators.graph import connected_components, find_roots
from firmtree.operators.joins import skew_join
from firmtree.operators.similarity_join import find_similar_pairs
from firmtree.plans.mapping_audit import get_valid_links
from firmtree.plans.resolution import count_branches_per_head
from firmtree.scratch import materialize


def trace_ownership(mapping: DataFrame) -> DataFrame:
    """Traverse the ownership hierarchy from each firm to its ultimate parent."""
    edges = (
        get_valid_links(mapping)
        .filter(F.col("firm") != F.col("group_name"))
        .groupBy(F.col("firm").alias("node"))
        .agg(F.min("group_name").alias("parent"))
    )
    return find_roots(edges).select(
        F.col("node").alias("firm"),
        F.col("parent").alias("direct_parent"),
        F.col("root").alias("ultimate_parent"),
        "depth",
        F.col("root").isNull().alias("looped"),
    )


def count_by_owner(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the head offices and branches under each ultimate parent, at any depth.

    Each branch is counted once. Heads with no owner or with cyclic ownership count under null.
    """
    owners = trace_ownership(mapping).withColumnRenamed("firm", "head_name")
    return (
        skew_join(count_branches_per_head(resolved), owners, ["head_name"])
        .groupBy("ultimate_parent")
        .agg(
            F.count("*").alias("head_count"),
            F.sum("branch_count").alias("branch_count"),
            F.max("depth").alias("levels"),
        )
    )


def trace_successors(
    head_archive: DataFrame, heads: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Trace each head that is no longer in ``heads`` to the firm that now owns its branches.

    A head's successor is the one that took over most of its branches, according to ``transfers``.
    """
    retired = materialize(
        skew_join(
            _build_firm_nodes(head_archive),
            _build_firm_nodes(heads),
            ["node"],
            "left_anti",
        )
    )
    transfer_edges = transfers.select(
        F.col("from_head").alias("node"), "to_head", "branch_count"
    )
    successors = (
        skew_join(transfer_edges, retired, ["node"], "left_semi")
        .groupBy("node", "to_head")
        .agg(F.sum("branch_count").alias("taken"))
        .groupBy("node")
        .agg(F.min(F.struct(-F.col("taken"), "to_head"))["to_head"].alias("parent"))
    )
    retired_roots = retired.select(
        F.col("node").alias("root"), F.lit(True).alias("dead_end")
    )
    paths = skew_join(find_roots(successors), retired_roots, ["root"])
    is_root_active = F.col("dead_end").isNull()
    return skew_join(retired, paths, ["node"]).select(
        F.col("node").alias("head_name"),
        F.col("parent").alias("successor"),
        F.when(is_root_active, F.col("root")).alias("survivor"),
        F.when(is_root_active, F.col("depth")).alias("hops"),
    )


def find_networks(heads: DataFrame, mapping: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components of heads linked by shared groups or resolved broker ``links``."""
    networks = connected_components(
        _build_firm_nodes(heads), _build_memberships(heads, mapping, links)
    )
    return networks.toDF("head_name", "network", "network_size")


def compute_distances(
    heads: DataFrame, mapping: DataFrame, links: DataFrame, source_head: str
) -> DataFrame:
    """Return the hop count and predecessor of each head reachable from ``source_head``."""
    source_node = _build_firm_nodes(heads).filter(F.col("node") == source_head)
    return breadth_first_search(
        source_node, _build_memberships(heads, mapping, links)
    ).toDF("head_name", "hops", "via")


def cluster_by_contact(archive: DataFrame) -> DataFrame:
    """Cluster the codes that ever shared an address or phone number, directly or transitively."""
    records = archive.select(F.col("code").alias("node"), "address", "phone").dropna(
        subset="node"
    )
    contact_keys = {"address": text_key("address"), "phone": phone_key("phone")}
    contacts = materialize(records.distinct().withColumns(contact_keys))
    hubs = [
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"))
        for kind in contact_keys
    ]
    memberships = contacts.select("node", F.explode(F.array(*hubs)).alias("hub"))
    clusters = connected_components(
        contacts.select("node").distinct(), memberships.filter(F.col("hub.value") != "")
    )
    return clusters.toDF("code", "cluster_code", "cluster_size")


def find_near_duplicates(branches: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pair records with name and address similarity of at least ``threshold``, ignoring codes."""
    normalized = branches.select(
        "record_id",
        branch_key("name").alias("name"),
        text_key("address").alias("address"),
    )
    texts = normalized.filter((F.col("name") != "") & (F.col("address") != "")).select(
        F.col("record_id").alias("id"),
        F.concat_ws("|", "name", "address").alias("text"),
    )
    return find_similar_pairs(texts, threshold)


def _build_firm_nodes(heads: DataFrame) -> DataFrame:
    return heads.select(F.col("name").alias("node")).dropna().distinct()


def _build_memberships(
    heads: DataFrame, mapping: DataFrame, links: DataFrame
) -> DataFrame:
    """Build node-to-hub edges for listed firms, with one hub per group and one per link."""
    group_memberships = mapping.filter(F.col("group_name") != "").select(
        F.col("firm").alias("node"), F.array("group_name").alias("hub")
    )
    endpoints = F.array("futures_head", "ib_head")
    link_memberships = links.dropna(subset=["futures_head", "ib_head"]).select(
        F.explode(endpoints).alias("node"), endpoints.alias("hub")
    )
    return skew_join(
        group_memberships.unionByName(link_memberships),
        _build_firm_nodes(heads),
        ["node"],
        "left_semi",
    )
