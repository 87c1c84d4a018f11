from collections import Counter, defaultdict
from datetime import timedelta

from tests.brute_force.archive import master_rows
from tests.brute_force.basics import (
    distinct,
    footprint,
    group_by,
    pick,
    recency,
    flatten_records,
    resolve_all,
    strip,
    values,
    with_groups,
)


def _truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def _resolve_branch_pages(tables, pages):
    return resolve_all(
        flatten_records(pages, "branches"), tables.heads, tables["head_aliases"]
    )


def stream_snapshot_ingest(tables):
    columns = ("feed", "snapshot_date", "page_no", "response_id", "record_count")
    return [
        {**pick(max(versions, key=recency), *columns), "superseded": len(versions) - 1}
        for versions in group_by(tables.usable, *columns[:3]).values()
    ]


def stream_resolve_branches(tables):
    columns = ("response_id", "row_no", "code", "name", "head_name", "matched_by")
    return [pick(row, *columns) for row in _resolve_branch_pages(tables, tables.usable)]


def stream_group_footprint(tables):
    page_versions = group_by(tables.usable, "feed", "page_no")
    latest_pages = [max(versions, key=recency) for versions in page_versions.values()]
    counts = footprint(
        with_groups(_resolve_branch_pages(tables, latest_pages), tables.mapping)
    )
    return [pick(row, "group_name", "head_name", "branch_count") for row in counts]


def stream_feed_health(tables):
    with_hour = [
        {**row, "hour": _truncate_to_hour(row["fetched_at"])}
        for row in tables.responses
    ]
    for (feed, hour), rows in group_by(with_hour, "feed", "hour").items():
        verdict_counts = Counter(row["verdict"] for row in rows)
        yield {
            "feed": feed,
            "window_start": hour,
            "responses": len(rows),
            "http_errors": verdict_counts["http_error"],
            "bad_json": verdict_counts["bad_json"],
            "records": sum(row["record_count"] or 0 for row in rows),
            "failure_rate": (len(rows) - verdict_counts["ok"]) / len(rows),
        }


def stream_branch_state(tables):
    by_code = group_by(tables["branch_snapshots"], "code")
    return [
        {**row, "snapshots_seen": len(distinct(by_code[code], "snapshot_date"))}
        for code, row in master_rows(tables["branch_snapshots"]).items()
    ]


def stream_search_answers(tables):
    for keyword, searches in group_by(tables.searches, "keyword").items():
        hits = tables.hits(keyword)
        summary = {
            "hit_count": len(hits),
            "group_count": len(distinct(hits, "group_name")),
            "footprint_branches": len(tables.related(keyword)),
            "first_group": hits[0]["group_name"] if hits else None,
        }
        yield from (pick(search, "search_id") | summary for search in searches)


def stream_search_trends(tables):
    hourly_counts = defaultdict(Counter)
    for search in tables.searches:
        if keyword := strip(search["keyword"]):
            hourly_counts[_truncate_to_hour(search["searched_at"])][keyword] += 1
    for hour, counts in hourly_counts.items():
        top_keywords = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]
        for row_no, (keyword, count) in enumerate(top_keywords, 1):
            yield {
                "window_start": hour,
                "row_no": row_no,
                "keyword": keyword,
                "searches": count,
            }


def stream_search_sessions(tables):
    visitor_searches = [
        search for search in tables.searches if search["visitor_id"] is not None
    ]
    visitor_searches.sort(key=lambda search: values(search, "searched_at", "search_id"))
    for visitor_id, searches in group_by(visitor_searches, "visitor_id").items():
        sessions = [[searches[0]]]
        for search in searches[1:]:
            if search["searched_at"] - sessions[-1][-1]["searched_at"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(search)
        for session in sessions:
            yield {
                "visitor_id": visitor_id,
                "session_start": session[0]["searched_at"],
                "session_end": session[-1]["searched_at"],
                "searches": len(session),
                "last_keyword": session[-1]["keyword"],
            }
