from tests.brute_force.basics import (
    FIELDS,
    decode,
    matching_aliases,
    matching_heads,
    key,
    number_rows,
    pick,
    strip_row,
)


def trim_text_columns(tables):
    return [strip_row(row) for row in tables["branch_snapshots"]]


def decode_entities(tables):
    return [
        {
            **pick(row, "record_id"),
            "name": decode(row["name"]),
            "address": decode(row["address"]),
        }
        for row in tables["branch_snapshots"]
    ]


def _replace_in_names(tables, old, new):
    return [
        {
            **pick(row, "record_id"),
            "name": row["name"] and row["name"].replace(old, new),
        }
        for row in tables["branch_snapshots"]
    ]


def remove_spaces(tables):
    return _replace_in_names(tables, " ", "")


def fold_variants(tables):
    return _replace_in_names(tables, "臺", "台")


def normalize_names(tables):
    for register, snapshot_rows in tables.registers.items():
        for row in snapshot_rows:
            name = row["name"] if register == "heads" else decode(row["name"])
            yield {
                "register": register,
                "record_id": row["record_id"],
                "match_key": key(name),
            }


def candidate_priority(tables):
    heads = [
        pick(head, "record_id", "name")
        for head in tables.heads
        if head["name"] is not None
    ]
    return number_rows(heads, lambda head: (-len(head["name"]), head["record_id"]))


def longest_prefix_join(tables):
    for row in tables["branch_snapshots"]:
        head = next(iter(matching_heads(row["name"], tables.heads)), None)
        yield {
            "record_id": row["record_id"],
            "head_record_id": head and head["record_id"],
            "head_name": head and head["name"],
            "remainder": head
            and key(decode(row["name"])).removeprefix(key(head["name"])),
        }


def alias_prefix_join(tables):
    for row in tables["branch_snapshots"]:
        alias = next(iter(matching_aliases(row["name"], tables["head_aliases"])), {})
        yield pick(row, "record_id") | {
            name: alias.get(name) for name in ("alias_id", "head_name")
        }


def resolve_parent(tables):
    columns = ("record_id", "code", *FIELDS, "head_name", "matched_by")
    return [pick(row, *columns) for row in tables.resolved]
