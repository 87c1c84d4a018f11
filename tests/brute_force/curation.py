from collections import Counter

from tests.brute_force.basics import (
    distinct,
    matching_heads,
    group_by,
    key,
    newest,
    number_rows,
    pick,
    starts,
    strip_row,
)


def _unmatched_branches(tables):
    unmatched = [row for row in tables.resolved if row["head_name"] is None]
    stemmed = [
        {**row, "stem": (key(row["name"]) or "").split("-")[0]} for row in unmatched
    ]
    return [row for row in stemmed if row["stem"]]


def _count_branches_per_head(tables):
    return Counter(
        row["head_name"] for row in tables.resolved if row["head_name"] is not None
    )


def _count_prefix_matches(tables, text):
    return sum(starts(key(text), key(row["name"])) for row in tables.resolved)


def _groups_for_firm(mapping, firm):
    return sorted(
        {row["group_name"] for row in mapping if row["firm"] == firm} - {None, ""}
    )


def one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    short, long = sorted((left, right), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def unmatched_stems(tables):
    stems = [
        {
            "stem": stem,
            "branch_count": len(rows),
            "example_name": min(distinct(rows, "name")),
        }
        for stem, rows in group_by(_unmatched_branches(tables), "stem").items()
    ]
    return number_rows(stems, lambda row: (-row["branch_count"], row["stem"]))


def alias_audit(tables):
    aliases = tables["head_aliases"]
    for i, alias in enumerate(aliases):
        shadowing = [
            a for a in aliases[:i] if starts(key(a["prefix"]), key(alias["prefix"]))
        ]
        yield {
            "alias_id": alias["alias_id"],
            "match_count": _count_prefix_matches(tables, alias["prefix"]),
            "win_count": sum(
                row["alias_id"] == alias["alias_id"] for row in tables.resolved
            ),
            "shadowed_by": shadowing[0]["alias_id"] if shadowing else None,
            "target_listed": alias["head_name"] in distinct(tables.heads, "name"),
        }


def ambiguous_matches(tables):
    for row in newest(tables["branch_snapshots"]):
        names = list(group_by(matching_heads(row["name"], tables.heads), "name"))
        for priority, name in enumerate(names if len(names) > 1 else [], 1):
            yield {
                "record_id": row["record_id"],
                "priority": priority,
                "head_name": name,
                "key_length": len(key(name)),
                "overruled": len(key(name)) > len(key(names[0])),
            }


def nested_head_names(tables):
    names = distinct(tables.heads, "name")
    for short in names:
        for long in names:
            if starts(key(short), key(long)) and (
                key(short) != key(long) or short < long
            ):
                relation = "same_key" if key(short) == key(long) else "prefix"
                yield {"short_name": short, "long_name": long, "relation": relation}


def heads_without_branches(tables):
    branch_counts = _count_branches_per_head(tables)
    return [
        {
            **pick(head, "record_id", "code", "name"),
            "lost_branches": _count_prefix_matches(tables, head["name"]),
        }
        for head in tables.heads
        if head["name"] not in branch_counts
    ]


def fuzzy_head_suggestions(tables):
    counts = _count_branches_per_head(tables)
    names = distinct(tables.heads, "name")
    for stem in distinct(_unmatched_branches(tables), "stem"):
        candidates = [
            name for name in names if key(name) and one_edit_apart(stem, key(name))
        ]
        candidates.sort(key=lambda name: (-counts[name], name))
        for row_no, name in enumerate(candidates[:3], 1):
            yield {
                "stem": stem,
                "row_no": row_no,
                "head_name": name,
                "head_branches": counts[name],
            }


def alias_mining(tables):
    history = group_by(
        [row for row in tables.history if row["head_name"] is not None], "code"
    )
    last_matches = []
    for branch in _unmatched_branches(tables):
        rows = history.get(branch["code"], []) if branch["code"] is not None else []
        if earlier := [
            row for row in rows if row["snapshot_date"] < branch["snapshot_date"]
        ]:
            last_matches.append({**newest(earlier)[0], "stem": branch["stem"]})
    for stem, stem_rows in group_by(last_matches, "stem").items():
        for head, rows in group_by(stem_rows, "head_name").items():
            yield {
                "stem": stem,
                "former_head": head,
                "branch_count": len(rows),
                "last_matched": max(distinct(rows, "snapshot_date")),
                "share": len(rows) / len(stem_rows),
            }


def alias_trial(tables):
    candidates = [row for row in alias_mining(tables) if row["share"] > 0.5]
    targets = {row["stem"]: row["former_head"] for row in candidates}
    matched = []
    for row in _unmatched_branches(tables):
        if prefixes := [
            prefix for prefix in targets if starts(prefix, key(row["name"]))
        ]:
            matched.append({**row, "prefix": max(prefixes, key=len)})
    for prefix, rows in group_by(matched, "prefix").items():
        yield {
            "prefix": prefix,
            "head_name": targets[prefix],
            "gained": len(rows),
            "other_stems": sum(row["stem"] != prefix for row in rows),
            "target_listed": targets[prefix] in distinct(tables.heads, "name"),
        }


def review_accuracy(tables):
    labeled = [
        {**row, **tables.resolve(row["branch_name"]), "proposed": row["head_name"]}
        for row in tables["match_reviews"]
        if row["is_match"] is not None
    ]
    for matched_by, rows in group_by(labeled, "matched_by").items():
        counts = Counter(
            (
                row["proposed"] is not None and row["proposed"] == row["head_name"],
                row["is_match"],
            )
            for row in rows
        )
        yield {
            "matched_by": matched_by,
            "true_accepts": counts[True, True],
            "false_accepts": counts[True, False],
            "false_rejects": counts[False, True],
            "true_rejects": counts[False, False],
            "accuracy": (counts[True, True] + counts[False, False]) / len(rows),
        }


def mapping_worklist(tables):
    worklist = []
    for head, branch_count in _count_branches_per_head(tables).items():
        groups = _groups_for_firm(tables.mapping, head)
        if len(groups) != 1 or "待核" in groups[0]:
            reason = {0: "unmapped", 1: "unverified"}.get(len(groups), "conflict")
            worklist.append(
                {"head_name": head, "reason": reason, "branch_count": branch_count}
            )
    return number_rows(worklist, lambda row: (-row["branch_count"], row["head_name"]))


def mapping_audit(tables):
    listed = distinct(tables.heads, "name")
    archived = distinct(tables["head_snapshots"], "name")
    for firm, rows in group_by(
        [row for row in tables.mapping if row["firm"]], "firm"
    ).items():
        variants = [
            head["name"]
            for head in tables.heads
            if key(firm) == key(head["name"]) != ""
        ]
        findings = {
            "listed": firm in listed,
            "respelt": variants,
            "retired": firm in archived,
            "alias_target": firm in distinct(tables["head_aliases"], "head_name"),
            "group": firm in distinct(tables.mapping, "group_name"),
            "unknown": True,
        }
        finding = next(name for name, applies in findings.items() if applies)
        yield {
            "firm": firm,
            "row_count": len(rows),
            "group_count": len(_groups_for_firm(rows, firm)),
            "finding": finding,
            "suggested_name": variants[0] if finding == "respelt" else None,
        }


def mapping_change_impact(tables):
    branch_counts = _count_branches_per_head(tables)
    for firm in distinct(tables.mapping + tables.edited_mapping, "firm") - {""}:
        old = _groups_for_firm(tables.mapping, firm)
        new = _groups_for_firm(tables.edited_mapping, firm)
        if old != new:
            yield {
                "firm": firm,
                "change": "changed" if old and new else "added" if new else "removed",
                "old_groups": old,
                "new_groups": new,
                "branch_count": branch_counts[firm],
            }


def apply_group_reviews(tables):
    def is_valid(*fields):
        return all(
            field and "\n" not in field and "\r" not in field for field in fields
        )

    rows = [row for row in tables.mapping if is_valid(*row.values())]
    latest_reviews = {
        review["head_name"]: review
        for review in map(strip_row, tables["group_reviews"])
        if is_valid(review["head_name"], review["group_name"])
    }
    for row in rows:
        if row["firm"] not in latest_reviews:
            yield {**row, "review_id": None, "action": "kept"}
    for firm, review in latest_reviews.items():
        groups = {row["group_name"] for row in rows if row["firm"] == firm}
        update_action = "confirmed" if groups == {review["group_name"]} else "corrected"
        action = update_action if groups else "added"
        yield {
            "firm": firm,
            **pick(review, "group_name", "review_id"),
            "action": action,
        }
