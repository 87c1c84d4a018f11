from collections import Counter, defaultdict
from itertools import pairwise, permutations

from tests.brute_force import archive
from tests.brute_force.basics import distinct, group_by, key, strip_row


def _path_to_root(start, parents):
    """Return the path from ``start`` to its root, or None if it reaches a cycle."""
    path = [start]
    while path[-1] in parents:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


def hop_distances(start, adjacency):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def _connected_components(nodes, adjacency, columns):
    visited = set()
    for root in sorted(nodes):
        component = {} if root in visited else hop_distances(root, adjacency)
        visited.update(component)
        yield from (
            dict(zip(columns, (node, root, len(component)))) for node in component
        )


def _build_adjacency(tables):
    firms = distinct(tables.heads, "name")
    groups = group_by(
        [row for row in tables.mapping if row["group_name"]], "group_name"
    )
    cliques = [distinct(rows, "firm") for rows in groups.values()]
    cliques += [
        {link["futures_head"], link["ib_head"]} for link in futures_ib_chain(tables)
    ]
    adjacency = defaultdict(set)
    for clique in cliques:
        for src, dst in permutations(clique & firms, 2):
            adjacency[src].add(dst)
    return adjacency


def futures_ib_chain(tables):
    valid_mapping = [
        row for row in tables.mapping if row["group_name"] and row["firm"] is not None
    ]
    by_firm = group_by(valid_mapping, "firm")
    groups = {firm: min(distinct(rows, "group_name")) for firm, rows in by_firm.items()}
    for firm, broker in group_by(
        map(strip_row, tables["futures_ib"]), "futures_firm", "ib"
    ):
        if firm and broker:
            row = {"futures_firm": firm, "ib": broker}
            for side, name in (("futures", firm), ("ib", broker)):
                row[f"{side}_head"] = tables.resolve(name)["head_name"]
                row[f"{side}_group"] = groups.get(row[f"{side}_head"])
            futures_group = row["futures_group"]
            ib_group = row["ib_group"]
            yield {
                **row,
                "same_group": futures_group and ib_group and futures_group == ib_group,
            }


def futures_reach(tables):
    branch_counts = Counter(row["head_name"] for row in tables.resolved)
    for head, links in group_by(futures_ib_chain(tables), "futures_head").items():
        brokers = distinct(links, "ib_head") - {head}
        external = distinct(
            [link for link in links if not link["same_group"]], "ib_head"
        ) - {head}
        if head is not None:
            yield {
                "futures_head": head,
                "broker_count": len(brokers),
                "branch_count": sum(branch_counts[broker] for broker in brokers),
                "outside_branches": sum(branch_counts[broker] for broker in external),
                "unresolved_links": sum(link["ib_head"] is None for link in links),
            }


def ultimate_parent(tables):
    edges = [row for row in tables.mapping if row["firm"] and row["group_name"]]
    by_firm = group_by(
        [row for row in edges if row["firm"] != row["group_name"]], "firm"
    )
    parents = {
        firm: min(distinct(rows, "group_name")) for firm, rows in by_firm.items()
    }
    for firm, parent in parents.items():
        path = _path_to_root(firm, parents)
        yield {
            "firm": firm,
            "direct_parent": parent,
            "ultimate_parent": path and path[-1],
            "depth": path and len(path) - 1,
            "looped": path is None,
        }


def ultimate_footprint(tables):
    parent_by_firm = {row["firm"]: row for row in ultimate_parent(tables)}
    null_parent = {"ultimate_parent": None, "depth": None}
    matched = [row for row in tables.resolved if row["head_name"] is not None]
    joined = [
        row | parent_by_firm.get(row["head_name"], null_parent) for row in matched
    ]
    for parent, rows in group_by(joined, "ultimate_parent").items():
        yield {
            "ultimate_parent": parent,
            "head_count": len(distinct(rows, "head_name")),
            "branch_count": len(rows),
            "levels": max(distinct(rows, "depth"), default=None),
        }


def head_succession(tables):
    retired = distinct(tables["head_snapshots"], "name") - distinct(
        tables.heads, "name"
    )
    transfers = defaultdict(Counter)
    for transfer in archive.head_transfers(tables):
        if transfer["from_head"] in retired:
            transfers[transfer["from_head"]][transfer["to_head"]] += transfer[
                "branch_count"
            ]
    successors = {
        head: max(sorted(counts), key=counts.get) for head, counts in transfers.items()
    }
    for head in retired:
        path = _path_to_root(head, successors)
        has_active_successor = path and path[-1] not in retired
        yield {
            "head_name": head,
            "successor": successors.get(head),
            "survivor": path[-1] if has_active_successor else None,
            "hops": len(path) - 1 if has_active_successor else None,
        }


def broker_networks(tables):
    columns = ("head_name", "network", "network_size")
    return _connected_components(
        distinct(tables.heads, "name"), _build_adjacency(tables), columns
    )


def relation_distance(tables):
    adjacency = _build_adjacency(tables)
    hops = (
        hop_distances("嵐嶼", adjacency)
        if "嵐嶼" in distinct(tables.heads, "name")
        else {}
    )
    for firm, distance in hops.items():
        via = min(
            (node for node in adjacency[firm] if hops[node] == distance - 1),
            default=None,
        )
        yield {"head_name": firm, "hops": distance, "via": via}


def contact_clusters(tables):
    codes_by_contact = defaultdict(set)
    for row in tables["branch_snapshots"]:
        digits = "".join(char for char in row["phone"] or "" if char in "0123456789")
        if len(digits) >= 6:
            codes_by_contact["phone", digits].add(row["code"])
        if key(row["address"]):
            codes_by_contact["address", key(row["address"])].add(row["code"])
    adjacency = defaultdict(set)
    for codes in codes_by_contact.values():
        for src, dst in pairwise(codes - {None}):
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    codes = distinct(tables["branch_snapshots"], "code")
    return _connected_components(
        codes, adjacency, ("code", "cluster_code", "cluster_size")
    )
