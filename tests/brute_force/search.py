import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests.brute_force.basics import (
    CHAIN,
    NAMES,
    distinct,
    footprint,
    group_by,
    key,
    strip,
    values,
)


def _numbered_hits(tables, keyword):
    return [
        {"row_no": row_no, **row} for row_no, row in enumerate(tables.hits(keyword), 1)
    ]


def _keyword_counts(tables):
    return Counter(search["keyword"] for search in tables.searches if search["keyword"])


def search_hierarchy(tables):
    null_row = dict.fromkeys(("row_no", *CHAIN, "branch_count"))
    for keyword in ("嵐嶼", "霧汀", "金控"):
        for row in _numbered_hits(tables, keyword):
            yield {"keyword": keyword, "section": "hit", **null_row, **row}
        for row in footprint(tables.related(keyword)):
            yield {"keyword": keyword, "section": "footprint", **null_row, **row}


def keyword_filter(tables):
    keywords = ("霧汀", " 嵐_-霧 ", "Group%待核", "group", "\\二", " ", "")
    return [
        {"keyword": keyword, **row}
        for keyword in keywords
        for row in tables.matches(keyword)
    ]


def search_top_k(tables):
    return _numbered_hits(tables, "金控")


def footprint_sort(tables):
    return footprint(tables.related("金控"))


def group_semi_join(tables):
    return [
        {**row, "is_match": row in tables.matches("霧汀")}
        for row in tables.related("霧汀")
    ]


def name_autocomplete(tables):
    entries = [
        {
            "beginning": key(name)[:length],
            "name": name,
            "kind": kind,
            "branch_count": len(rows),
        }
        for kind in ("head", "group")
        for name, rows in group_by(tables.chain, f"{kind}_name").items()
        for length in range(1, 5)
        if length <= len(key(name) or "")
    ]
    for prefix, candidates in group_by(entries, "beginning").items():
        candidates.sort(
            key=lambda entry: (-entry["branch_count"], entry["name"], entry["kind"])
        )
        for row_no, entry in enumerate(candidates[:10], 1):
            yield {"beginning": prefix, "row_no": row_no, **entry}


def search_index_build(tables):
    for row_no, (row, *_) in enumerate(group_by(tables.chain, *CHAIN).values(), 1):
        terms = {
            name[start : start + 12]
            for prev_name, name in pairwise([None, *values(row, *NAMES)])
            if name is not None and (prev_name is None or name not in prev_name)
            for start in range(len(name))
        }
        yield from ({"term": term, "place": row_no} for term in terms)


def indexed_search(tables):
    return search_hierarchy(tables)


def keyword_pattern(tables):
    for keyword in group_by(tables.searches, "keyword"):
        segments = [
            segment for segment in (keyword or "").strip().split("%") if segment
        ]
        separator = "%" if "".join(segments).strip("_") else ""
        yield {
            "keyword": keyword,
            "pattern": separator.join(segments) if keyword else None,
        }


def batch_search_hits(tables):
    return [
        {"keyword": keyword, **row}
        for keyword in _keyword_counts(tables)
        for row in _numbered_hits(tables, keyword)
    ]


def batch_search_footprint(tables):
    return [
        {"keyword": keyword, **row}
        for keyword in _keyword_counts(tables)
        for row in footprint(tables.related(keyword))
    ]


def distinct_groups(tables):
    return [
        {"keyword": keyword, "group_name": group}
        for keyword in _keyword_counts(tables)
        for group in distinct(tables.hits(keyword), "group_name")
    ]


def search_match_counts(tables):
    for keyword, search_count in _keyword_counts(tables).items():
        hit_groups = distinct(tables.hits(keyword), "group_name")
        yield {
            "keyword": keyword,
            "searches": search_count,
            "match_count": len(tables.matches(keyword)),
            "hit_count": len(tables.hits(keyword)),
            "groups_shown": len(hit_groups),
            "groups_hidden": len(
                distinct(tables.matches(keyword), "group_name") - hit_groups
            ),
        }


def branch_group_lookup(tables):
    by_key = group_by(
        [{**row, "key": key(row["branch_name"])} for row in tables.chain], "key"
    )
    for search in tables.searches:
        lookup_key = key(strip(search["keyword"]))
        matches = by_key.get(lookup_key, []) if lookup_key else []
        for (head, group), rows in group_by(matches, "head_name", "group_name").items():
            yield {
                "search_id": search["search_id"],
                "head_name": head,
                "group_name": group,
                "branch_count": len(rows),
            }


def _normalize_for_matching(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), key(text) or "")


def zero_hit_keywords(tables):
    chain = [
        (row["head_name"], [_normalize_for_matching(row[name]) for name in NAMES])
        for row in tables.chain
    ]
    for keyword, search_count in _keyword_counts(tables).items():
        if tables.matches(keyword):
            continue
        term = _normalize_for_matching(keyword.strip())
        heads = [
            head
            for head, names in chain
            if term and any(term in name for name in names)
        ]
        head_counts = Counter(head for head in heads if head is not None)
        yield {
            "keyword": keyword,
            "searches": search_count,
            "loose_matches": len(heads),
            "likely_head": max(sorted(head_counts), key=head_counts.get, default=None),
        }


def keyword_corrections(tables):
    searches = [
        row
        for row in tables.searches
        if row["visitor_id"] is not None and row["keyword"]
    ]
    searches.sort(key=lambda row: values(row, "visitor_id", "searched_at", "search_id"))
    corrections = [
        {**first, "next": second["keyword"]}
        for first, second in pairwise(searches)
        if first["visitor_id"] == second["visitor_id"]
        and second["searched_at"] - first["searched_at"] <= timedelta(seconds=120)
        and not tables.matches(first["keyword"])
        and tables.matches(second["keyword"])
    ]
    return [
        {
            "failed_keyword": failed_keyword,
            "next_keyword": next_keyword,
            "corrections": len(rows),
            "visitors": len(distinct(rows, "visitor_id")),
        }
        for (failed_keyword, next_keyword), rows in group_by(
            corrections, "keyword", "next"
        ).items()
    ]
