from collections import Counter

from tests.brute_force.basics import (
    CHAIN,
    build_chain,
    extract_city,
    distinct,
    footprint,
    group_by,
    pick,
    flatten_records,
    values,
    with_groups,
)


def commented_csv_scan(tables):
    return tables.edited_mapping


def table_replace(tables):
    return [pick(row, "firm", "group_name") for row in tables.edited_mapping]


def build_hierarchy(tables):
    return build_chain(tables.landed_branches, tables.edited_mapping)


def full_refresh(tables):
    heads = flatten_records(tables.latest_pages, "heads")
    branches = tables.landed_branches
    chain = build_hierarchy(tables)
    yield {
        "heads_date": heads[0]["snapshot_date"],
        "branches_date": branches[0]["snapshot_date"],
        "head_rows": len(heads),
        "branch_rows": len(branches),
        "mapping_rows": len(tables.edited_mapping),
        "matched": sum(row["head_name"] is not None for row in branches),
        "unmatched": sum(row["head_name"] is None for row in branches),
        "chain_rows": len(chain),
        "grouped_rows": sum(row["group_name"] is not None for row in chain),
    }


def incremental_rebuild(tables):
    old_counts = Counter(values(row, *CHAIN) for row in tables.chain)
    new_counts = Counter(values(row, *CHAIN) for row in build_hierarchy(tables))
    return [
        {
            **dict(zip(CHAIN, row)),
            "old_count": old_counts[row],
            "new_count": new_counts[row],
        }
        for row in old_counts | new_counts
        if old_counts[row] != new_counts[row]
    ]


def chain_view(tables):
    return tables.chain


def chain_project(tables):
    return tables.chain


def view_publish(tables):
    pairs = group_by(tables.chain, "head_name", "group_name")
    return [{"head_name": head, "group_name": group} for head, group in pairs]


def mapping_replace(tables):
    return build_chain(tables.resolved, tables.edited_mapping)


def group_left_join(tables):
    joined = with_groups(tables.resolved, tables.mapping)
    return [
        pick(row, "record_id", "head_name", "matched_by", "group_name")
        for row in joined
    ]


def mapped_filter(tables):
    return [row for row in tables.chain if row["group_name"] is not None]


def chain_sort(tables):
    return [{"row_no": row_no, **row} for row_no, row in enumerate(tables.chain, 1)]


def row_counts(tables):
    names = [
        "branch_snapshots",
        "head_snapshots",
        "feed_responses",
        "head_aliases",
        "futures_ib",
    ]
    names += [
        "firm_to_group",
        "mapping_lines",
        "search_log",
        "match_reviews",
        "group_reviews",
    ]
    return [{"table_name": name, "row_count": len(tables[name])} for name in names]


def _coverage_counts(rows, column):
    linked = sum(row[column] is not None for row in rows)
    return [{"row_count": len(rows), "linked": linked, "unlinked": len(rows) - linked}]


def match_coverage(tables):
    return _coverage_counts(tables.resolved, "head_name")


def group_coverage(tables):
    return _coverage_counts(tables.chain, "group_name")


def group_footprint(tables):
    return footprint(tables.chain)


def hierarchy_rollup(tables):
    def build_rollup_row(level, group, head, rows, parent_rows):
        return {
            "level": level,
            "group_name": group,
            "head_name": head,
            "branch_count": len(rows),
            "head_count": len(distinct(rows, "head_name")),
            "share": len(rows) / len(parent_rows) if parent_rows else 1.0,
        }

    yield build_rollup_row("total", None, None, tables.chain, tables.chain)
    for group, group_rows in group_by(tables.chain, "group_name").items():
        yield build_rollup_row("group", group, None, group_rows, tables.chain)
        for head, head_rows in group_by(group_rows, "head_name").items():
            yield build_rollup_row("head", group, head, head_rows, group_rows)


def group_city_share(tables):
    with_city = [{**row, "city": extract_city(row["address"])} for row in tables.chain]
    for city, rows in group_by(
        [row for row in with_city if row["city"]], "city"
    ).items():
        branch_counts = Counter(
            row["group_name"] for row in rows if row["group_name"] is not None
        )
        for group, count in branch_counts.items():
            yield {
                "city": city,
                "group_name": group,
                "branch_count": count,
                "share": count / len(rows),
                "city_rank": 1 + sum(other > count for other in branch_counts.values()),
            }
