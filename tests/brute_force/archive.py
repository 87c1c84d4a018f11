from collections import Counter
from itertools import groupby, pairwise

from tests.brute_force.basics import (
    FIELDS,
    decode,
    distinct,
    group_by,
    key,
    newest,
    pick,
    flatten_records,
    values,
    with_groups,
)


def _group_by_code(rows):
    return group_by([row for row in rows if row["code"] is not None], "code")


def _snapshots(archive):
    """Return ``(date, records by code)`` pairs in date order, keeping each code's first record."""
    return [
        (day, {code: records[0] for code, records in _group_by_code(rows).items()})
        for day, rows in sorted(group_by(archive, "snapshot_date").items())
    ]


def master_rows(archive):
    return {
        code: {
            "code": code,
            **pick(newest(rows)[0], *FIELDS),
            "first_seen": min(distinct(rows, "snapshot_date")),
            "last_seen": max(distinct(rows, "snapshot_date")),
        }
        for code, rows in _group_by_code(archive).items()
    }


def register_quality(tables):
    for register, archive in tables.registers.items():
        for day, rows in group_by(archive, "snapshot_date").items():
            names = [
                row["name"] if register == "heads" else decode(row["name"])
                for row in rows
            ]
            variant_counts = [
                len(group_by(records, *FIELDS))
                for records in _group_by_code(rows).values()
            ]
            yield {
                "register": register,
                "snapshot_date": day,
                "row_count": len(rows),
                "null_codes": sum(row["code"] is None for row in rows),
                "blank_names": sum(not key(name) for name in names),
                "encoded_names": sum(
                    decode(row["name"]) != row["name"] for row in rows
                ),
                "repeated_rows": len(rows) - len(group_by(rows, "code", *FIELDS)),
                "clashing_codes": sum(count > 1 for count in variant_counts),
            }


def snapshot_completeness(tables):
    for register, archive in tables.registers.items():
        for (previous_day, old), (day, new) in pairwise(
            [(None, {}), *_snapshots(archive)]
        ):
            retention_rate = len(old.keys() & new.keys()) / len(old) if old else None
            yield {
                "register": register,
                "snapshot_date": day,
                "code_count": len(new),
                "previous_date": previous_day,
                "kept_share": retention_rate,
                "suspect": retention_rate is not None and retention_rate < 0.9,
            }


def dedupe_branches(tables):
    for (_, code), rows in group_by(
        tables["branch_snapshots"], "snapshot_date", "code"
    ).items():
        for row in rows:
            matches_first = values(row, *FIELDS) == values(rows[0], *FIELDS)
            status = (
                "kept" if row is rows[0] else "repeat" if matches_first else "conflict"
            )
            yield {
                "record_id": row["record_id"],
                "fate": "no_code" if code is None else status,
                "kept_record_id": None if code is None else rows[0]["record_id"],
            }


def snapshot_diff(tables):
    for register, archive in tables.registers.items():
        for (_, before), (day, after) in pairwise(_snapshots(archive)):
            for code in before | after:
                old, new = before.get(code), after.get(code)
                changed = [
                    field
                    for field in FIELDS
                    if old and new and old[field] != new[field]
                ]
                if changed or not (old and new):
                    yield {
                        "register": register,
                        "snapshot_date": day,
                        "code": code,
                        "change": (
                            "changed" if changed else "opened" if new else "closed"
                        ),
                        "changed_fields": changed,
                        "old_name": old and old["name"],
                        "new_name": new and new["name"],
                    }


def branch_versions(tables):
    snapshots = _snapshots(tables["branch_snapshots"])
    next_dates = dict(pairwise(day for day, _ in snapshots))
    for code in distinct(tables["branch_snapshots"], "code"):
        states = [
            (day, code in rows and pick(rows[code], *FIELDS)) for day, rows in snapshots
        ]
        runs = [
            list(run)
            for fields, run in groupby(states, lambda state: state[1])
            if fields
        ]
        for version_no, run in enumerate(runs, 1):
            period = {"valid_from": run[0][0], "valid_to": next_dates.get(run[-1][0])}
            yield {"code": code, "version_no": version_no, **run[0][1], **period}


def branch_upsert(tables):
    master = master_rows(tables["branch_snapshots"])
    incoming = _group_by_code(flatten_records(tables.latest_pages, "branches"))
    for code in master | incoming:
        if code not in incoming:
            yield {**master[code], "action": "absent"}
            continue
        old, new = master.get(code), incoming[code][0]
        days = [
            new["snapshot_date"],
            *(values(old, "first_seen", "last_seen") if old else ()),
        ]
        is_unchanged = old and values(old, *FIELDS) == values(new, *FIELDS)
        yield {
            **pick(new, "code", *FIELDS),
            "first_seen": min(days),
            "last_seen": max(days),
            "action": "unchanged" if is_unchanged else "updated" if old else "inserted",
        }


def resolve_as_of(tables):
    columns = (
        "record_id",
        "snapshot_date",
        "code",
        "heads_date",
        "head_name",
        "matched_by",
    )
    return [pick(row, *columns) for row in tables.history]


def link_coverage(tables):
    for day, rows in group_by(tables.history, "snapshot_date").items():
        match_counts, chain = Counter(row["matched_by"] for row in rows), with_groups(
            rows, tables.mapping
        )
        yield {
            "snapshot_date": day,
            "branch_rows": len(rows),
            "by_head": match_counts["head"],
            "by_alias": match_counts["alias"],
            "unmatched": match_counts["none"],
            "chain_rows": len(chain),
            "grouped_rows": sum(row["group_name"] is not None for row in chain),
            "match_rate": (match_counts["head"] + match_counts["alias"]) / len(rows),
        }


def head_transfers(tables):
    for (_, before), (day, after) in pairwise(_snapshots(tables.history)):
        previous_counts = Counter(row["head_name"] for row in before.values())
        common_codes = before.keys() & after.keys()
        transitions = Counter(
            (before[code]["head_name"], after[code]["head_name"])
            for code in common_codes
        )
        for (old_head, new_head), count in transitions.items():
            if None not in (old_head, new_head) and old_head != new_head:
                yield {
                    "snapshot_date": day,
                    "from_head": old_head,
                    "to_head": new_head,
                    "branch_count": count,
                    "share": count / previous_counts[old_head],
                }


def footprint_trend(tables):
    chain = with_groups(tables.history, tables.mapping)
    grouped = group_by(chain, "group_name", "snapshot_date")
    days = sorted(distinct(chain, "snapshot_date"))
    for group in distinct(chain, "group_name"):
        for previous_day, day in pairwise([None, *days]):
            rows = grouped.get((group, day), [])
            yield {
                "group_name": group,
                "snapshot_date": day,
                "branch_count": len(rows),
                "head_count": len(distinct(rows, "head_name")),
                "branch_change": previous_day
                and len(rows) - len(grouped.get((group, previous_day), [])),
            }


def archive_import(tables):
    for register, archive in tables.registers.items():
        pages_by_day = group_by(
            [row for row in tables.pages if row["feed"] == register], "snapshot_date"
        )
        records = [row for row in archive if row["snapshot_date"] not in pages_by_day]
        imported = [
            row
            for day in sorted(pages_by_day)
            for row in flatten_records(pages_by_day[day], register)
        ]
        first_id = max(distinct(records, "record_id"), default=0) + 1
        records += [
            {**row, "record_id": record_id}
            for record_id, row in enumerate(imported, first_id)
        ]
        for day, rows in group_by(records, "snapshot_date").items():
            for row_no, row in enumerate(rows, 1):
                row_key = {"register": register, "snapshot_date": day, "row_no": row_no}
                yield row_key | pick(row, "record_id", "code", *FIELDS)
