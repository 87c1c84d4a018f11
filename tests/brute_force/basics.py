"""In-memory input tables and shared helpers for the reference query implementations."""

import html
import json
import re
from collections import defaultdict
from functools import cache, cached_property
from itertools import pairwise

import pyarrow.parquet as pq

CHAIN = ("branch_code", "branch_name", "head_name", "group_name", "address")
NAMES = ("branch_name", "head_name", "group_name")
FIELDS = ("name", "address", "phone")
SOURCE_KEYS = {
    "heads": ("Code", "Name", "Address", "Telephone"),
    "branches": ("證券商代號", "證券商名稱", "地址", "電話"),
}


def pick(row, *columns):
    return {column: row[column] for column in columns}


def values(row, *columns):
    return tuple(row[column] for column in columns)


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row[columns[0]] if len(columns) == 1 else values(row, *columns)].append(
            row
        )
    return dict(groups)


def distinct(rows, column):
    return {row[column] for row in rows} - {None}


def number_rows(rows, sort_key):
    return [
        {**row, "row_no": row_no}
        for row_no, row in enumerate(sorted(rows, key=sort_key), 1)
    ]


def decode(text):
    return text and html.unescape(text)


def strip(text):
    return text.strip() if isinstance(text, str) else text


def strip_row(row):
    return {column: strip(value) for column, value in row.items()}


@cache
def key(text):
    return text and "".join(
        "台" if char == "臺" else char for char in decode(text) if char != " "
    )


def starts(prefix_key, full_key):
    return bool(prefix_key and full_key and full_key.startswith(prefix_key))


@cache
def _regex(pattern):
    parts = [{"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern]
    return re.compile("".join(parts), re.DOTALL)


def holds(text, pattern):
    return text is not None and _regex(pattern).search(text) is not None


@cache
def _bigrams(text):
    return frozenset(pairwise(text))


def similarity(left, right):
    return len(_bigrams(left) & _bigrams(right)) / len(_bigrams(left) | _bigrams(right))


def newest(rows):
    latest_date = max(distinct(rows, "snapshot_date"), default=None)
    return [row for row in rows if row["snapshot_date"] == latest_date]


def matching_heads(raw_name, heads):
    """Return heads that prefix-match a raw branch name, longest first; ties keep source order."""
    branch_key = key(decode(raw_name))
    matches = [head for head in heads if starts(key(head["name"]), branch_key)]
    return sorted(matches, key=lambda head: -len(head["name"]))


def matching_aliases(raw_name, aliases):
    branch_key = key(decode(raw_name))
    return [alias for alias in aliases if starts(key(alias["prefix"]), branch_key)]


def resolve(raw_name, heads, aliases):
    candidates = [
        (head["name"], "head", None) for head in matching_heads(raw_name, heads)
    ]
    for alias in matching_aliases(raw_name, aliases):
        candidates.append((alias["head_name"], "alias", alias["alias_id"]))
    candidates.append((None, "none", None))
    return dict(zip(("head_name", "matched_by", "alias_id"), candidates[0]))


def resolve_all(branches, heads, aliases):
    return [
        {**row, "name": decode(row["name"]), **resolve(row["name"], heads, aliases)}
        for row in branches
    ]


def with_groups(resolved, mapping):
    by_firm = group_by([row for row in mapping if row["firm"] is not None], "firm")
    return [
        {**row, "group_name": mapping_row["group_name"]}
        for row in resolved
        for mapping_row in by_firm.get(row["head_name"], [{"group_name": None}])
    ]


def build_chain(resolved, mapping):
    columns = ("code", "name", "head_name", "group_name", "address")
    rows = [
        dict(zip(CHAIN, values(row, *columns)))
        for row in with_groups(resolved, mapping)
    ]
    return sorted(rows, key=directory_order)


def directory_order(row):
    sort_values = values(
        row, "head_name", "branch_code", "branch_name", "group_name", "address"
    )
    return [(value is None, value or "") for value in sort_values]


def footprint(chain):
    counts = [
        {"group_name": group, "head_name": head, "branch_count": len(rows)}
        for (group, head), rows in group_by(chain, "group_name", "head_name").items()
        if group is not None
    ]
    return number_rows(
        counts, lambda row: (row["group_name"], -row["branch_count"], row["head_name"])
    )


def extract_city(address):
    suffix_ends = [
        pos for pos, char in enumerate(key(address) or "", 1) if char in "市縣"
    ]
    return (
        key(address)[: suffix_ends[0]]
        if suffix_ends and 2 <= suffix_ends[0] <= 4
        else None
    )


def recency(response):
    return values(response, "fetched_at", "response_id")


def validate_response(response):
    non_finite = []
    try:
        payload = json.loads(response["body"] or "", parse_constant=non_finite.append)
    except ValueError:
        payload = None
    if response["status"] is None or 400 <= response["status"] <= 599:
        verdict = "http_error"
    else:
        verdict = (
            "ok" if isinstance(payload, list | dict) and not non_finite else "bad_json"
        )
    elements = payload if verdict == "ok" and isinstance(payload, list) else []
    return {
        **response,
        "verdict": verdict,
        "payload": payload,
        "record_count": len(payload) if verdict == "ok" else None,
        "snapshot_date": response["fetched_at"].date(),
        "snapshot_name": f"{response['feed']}_{response['fetched_at'].date()}.json",
        "objects": {
            n: item for n, item in enumerate(elements, 1) if isinstance(item, dict)
        },
    }


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def flatten_records(pages, feed):
    keys = SOURCE_KEYS[feed]
    return [
        {
            **pick(page, "response_id", "feed", "page_no", "snapshot_date"),
            "row_no": row_no,
            **{
                name: as_text(obj.get(source))
                for name, source in zip(("code", *FIELDS), keys)
            },
            "others": {
                name: as_text(value) for name, value in obj.items() if name not in keys
            },
        }
        for page in sorted(pages, key=lambda page: page["page_no"])
        if page["feed"] == feed
        for row_no, obj in page["objects"].items()
    ]


def split_line(line):
    """Parse a CSV line into fields character by character; return None on an unclosed quote."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == "#":
            break
        elif char == ",":
            fields, state = [*fields, ""], "start"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


class Tables:
    """In-memory cache of a folder's Parquet tables. Tables with an ID are sorted by it."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._tables = {}
        self._matches = {}

    def __getitem__(self, name):
        if name not in self._tables:
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            self._tables[name] = table.sort_by(table.column_names[0]).to_pylist()
        return self._tables[name]

    @property
    def registers(self):
        return {"heads": self["head_snapshots"], "branches": self["branch_snapshots"]}

    @cached_property
    def heads(self):
        return newest(self["head_snapshots"])

    @cached_property
    def mapping(self):
        return [strip_row(row) for row in self["firm_to_group"]]

    @cached_property
    def edited_mapping(self):
        na_values = "|NA|N/A|n/a|<NA>|NULL|null|NaN|nan|None".split("|")
        rows = []
        for lines in group_by(self["mapping_lines"], "file_name").values():
            content = [
                line for line in lines if line["line_text"].split("#")[0].strip(" \t")
            ]
            for line in content[1:]:
                fields = split_line(line["line_text"])
                if fields and len(fields) <= 2:
                    cells = [
                        None if text in na_values else text.strip()
                        for text in [*fields, ""]
                    ]
                    lineage = pick(line, "line_id", "file_name")
                    rows.append({**lineage, "firm": cells[0], "group_name": cells[1]})
        return rows

    @cached_property
    def resolved(self):
        return resolve_all(
            newest(self["branch_snapshots"]), self.heads, self["head_aliases"]
        )

    @cached_property
    def chain(self):
        return build_chain(self.resolved, self.mapping)

    @cached_property
    def history(self):
        heads_by_date = group_by(self["head_snapshots"], "snapshot_date")
        rows = []
        for day, branches in group_by(
            self["branch_snapshots"], "snapshot_date"
        ).items():
            heads_date = max(
                (date for date in heads_by_date if date <= day), default=None
            )
            resolved = resolve_all(
                branches, heads_by_date.get(heads_date, []), self["head_aliases"]
            )
            rows += [{**row, "heads_date": heads_date} for row in resolved]
        return rows

    @cached_property
    def responses(self):
        response_groups = group_by(self["feed_responses"], "response_id").values()
        return [validate_response(duplicates[0]) for duplicates in response_groups]

    @cached_property
    def usable(self):
        return [response for response in self.responses if response["verdict"] == "ok"]

    @cached_property
    def pages(self):
        page_versions = group_by(
            self.usable, "feed", "snapshot_date", "page_no"
        ).values()
        return [max(versions, key=recency) for versions in page_versions]

    @cached_property
    def latest_pages(self):
        return [
            page
            for pages in group_by(self.pages, "feed").values()
            for page in newest(pages)
        ]

    @cached_property
    def landed_branches(self):
        heads, branches = (
            flatten_records(self.latest_pages, feed) for feed in SOURCE_KEYS
        )
        return resolve_all(branches, heads, self["head_aliases"])

    @cached_property
    def searches(self):
        return [
            duplicates[0]
            for duplicates in group_by(self["search_log"], "search_id").values()
        ]

    def resolve(self, raw_name):
        return resolve(raw_name, self.heads, self["head_aliases"])

    def matches(self, keyword):
        """Return all chain rows that match a keyword, in directory order."""
        if keyword and keyword not in self._matches:
            pattern = keyword.strip()
            self._matches[keyword] = [
                row
                for row in self.chain
                if any(holds(row[name], pattern) for name in NAMES)
            ]
        return self._matches.get(keyword, [])

    def hits(self, keyword):
        return self.matches(keyword)[:500]

    def related(self, keyword):
        groups = distinct(self.hits(keyword), "group_name")
        return [row for row in self.chain if row["group_name"] in groups]
