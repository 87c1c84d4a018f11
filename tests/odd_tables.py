"""A tiny set of input tables in which nearly every row is an edge case.

All names, addresses, phone numbers and malformed payloads are synthetic.
"""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from firmtree.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "BOOLEAN": pa.bool_(),
}

CURRENT_HEADS = [
    *(
        "嵐嶼",
        "嵐嶼",
        "嵐嶼期貨",
        "嵐峰",
        "嵐川",
        "嵐岸",
        "霧汀",
        "臺甲",
        "台甲",
        "𠀋星",
        "￥星",
    ),
    *("ABCD", "A B C", "&#90;", "R&amp;D", "Idle", "甲-乙", " ", "", None),
]
RETIRED_HEADS = {
    5: ["舊一", "舊二", "環一", "環二", "絕一", "絕二"],
    12: ["舊二", "環一", "環二", "絕二"],
}

CURRENT_BRANCHES = [
    ("001", "嵐嶼-霧汀", "臺霄市霧汀區長長路一段100號12樓", "000-111-222"),
    ("001", "嵐嶼-霧汀", "臺霄市霧汀區長長路一段100號12樓", "000-111-222"),
    ("001", "嵐嶼-霧汀", "台霄市 霧汀區長長路一段100號13樓", None),
    ("01", " 嵐 嶼期貨-霧峰", "螢洲市一路", "(000)111222"),
    ("00a", "嵐\n-霧", "螢洲市一路", "１２３４５６７"),
    ("00A", "嵐𠀋-霧", "市場縣", "12345"),
    ("002", "&amp;#23888;嶼-\\二", "&#33274;霄市", "12345"),
    ("003", "&amp;amp;#23888;嶼-三", "一二三四市", "999-888"),
    ("004", "嵐&nbsp;嶼-四", "999888", ""),
    ("005", "ABCD-100%", "𠀋𠀋𠀋縣", None),
    ("006", "abcd-a_b", " ", None),
    ("007", "台甲", " ", None),
    ("008", "Z-1", "", None),
    ("009", "R&D.(x)[y]", None, None),
    ("010", "𠀋星-北", "螢洲市二路", None),
    ("011", "￥星-南", "螢洲市三路", None),
    ("012", "XY-1", "螢洲市四路", None),
    ("013", "空-1", "螢洲市五路", None),
    ("014", "霧汀", "螢洲市六路", None),
    ("", "-無", None, None),
    (None, "嵐-一", "螢洲市一路", None),
    (None, "嵐-一", "螢洲市一路", None),
    ("015", None, None, None),
    ("016", " ", "螢洲市", None),
    (None, None, None, None),
]

# Each branch code's name on each snapshot day, or None if the code is absent that day.
BRANCH_DAYS = (2, 5, 13, 14, 20)
BRANCH_NAME_HISTORY = {
    "m1": ("舊一-甲", "舊一-甲", "舊二-甲", "舊二-甲", "嵐嶼-甲"),
    "m2": (None, "舊一-乙", "霧汀-乙", None, "霧汀-乙"),
    "m3": ("X-丙", "環一-丙", "環二-丙", "環一-丙", "環一-丙"),
    "m4": (None, "絕一-丁", "絕二-丁", "絕二-丁", "環一-丁"),
    "m5": ("霧汀-戊", "霧汀-己", "霧汀-戊", "霧汀-戊", None),
    "m6": (None, "舊一-庚", None, None, "嵐-庚"),
}

ALIASES = [
    (7, "XY", "霧汀"),
    (1, " ", "Blank"),
    (2, "X", "Unlisted"),
    (3, "&#88;", "嵐嶼"),
    (4, "嵐嶼-霧", "霧汀"),
    (5, "空", ""),
    (6, "", "Empty"),
]

MAPPING = [
    ("　嵐嶼\t", "嵐嶼金控\xa0"),
    ("嵐嶼", "嵐嶼金控"),
    ("嵐嶼期貨", "嵐嶼金控"),
    ("霧汀", "霧汀金控"),
    ("霧汀", "Other Group(待核)"),
    ("霧汀", None),
    ("臺甲", " "),
    ("A B C", "Other Group(待核)"),
    ("Z", "Zed"),
    ("𠀋星", "𠀋"),
    ("𠀋星", "￥"),
    ("￥星", "￥星"),
    ("Unlisted", "Zed"),
    ("舊一", "嵐嶼金控"),
    ("嵐嶼金控", "Owner 1"),
    *((f"Owner {level}", f"Owner {level + 1}") for level in range(1, 9)),
    *(
        ("Tail", "Loop 1"),
        ("Loop 1", "Loop 2"),
        ("Loop 2", "Loop 3"),
        ("Loop 3", "Loop 1"),
    ),
    *(("", "Nameless"), ("&#32;", "Nameless"), (None, "Nobody"), (None, None)),
]

MAPPING_FILES = {
    "a b/甲=1%"
    * 40: [
        "# a comment before the header",
        " \t",
        "firm,group",
        '嵐嶼,"嵐嶼, ""新"" #1"金控 # a "trailing comment',
        '"霧汀" ,霧汀金控',
        "霧汀,Other Group(待核)",
        '"NA", NA',
        "　",
        "臺甲",
        'a"b,c"d',
        '"open,quote',
        '"doubled"",quote',
        "one,two,three",
        "one,two,",
        "台甲,NA\r",
        '""',
        ",",
    ],
    "_hidden.csv": ["﻿firm,group", "firm,group", "嵐嶼期貨, 行\x85#", "ABCD,007"],
    "": ['"a broken header', "Idle,None"],
    "comments.csv": ["#", ""],
    "marked comment.csv": ["\ufeff# note", "firm,group", "\ufeffA,G"],
    "marked blank.csv": ["\ufeff", "firm,group"],
}

GROUP_REVIEWS = [
    ("嵐嶼", "Overruled"),
    (" 嵐嶼　", "嵐嶼金控 "),
    *(
        ("嵐嶼", None),
        ("嵐嶼", " "),
        ("嵐嶼", "two\nlines"),
        (None, "Nobody"),
        ("a\rb", "Split"),
    ),
    ("舊一", "嵐嶼金控"),
    ("Tail", 'New, "quoted" #1'),
    ("NA", "None"),
    ('"', "\ufeff#"),
    ("firm", "group"),
]

FUTURES_LINKS = [
    (" 嵐嶼期貨", "嵐嶼證券　"),
    ("嵐嶼期貨", "嵐嶼證券"),
    ("嵐嶼期貨", "嵐嶼證券公司"),
    ("嵐嶼期貨", "嵐嶼期貨"),
    ("嵐嶼期貨", "霧汀證券"),
    ("嵐嶼期貨", "台甲證券"),
    ("嵐嶼期貨", "Nobody"),
    ("𠀋星", "台甲"),
    ("𠀋星", "霧汀"),
    ("X", "嵐峰"),
    ("X", "嵐川"),
    *(("Nobody", "嵐嶼"), (" ", "嵐嶼"), ("嵐嶼", None)),
]

KEYWORDS = [
    *(
        "嵐與",
        "嵐嶼",
        " 嵐嶼　",
        "嵐 嶼",
        "嵐_-霧",
        "%嵐%%霧%",
        "霧%嵐",
        "嵐嶼-霧汀",
        "臺甲",
        "台 甲",
    ),
    *(
        "%",
        "_",
        "__%_",
        "_" * 40,
        " ",
        "",
        None,
        "\\",
        "\\二",
        "100%",
        "A_B",
        "a_b",
        "OTHER group",
    ),
    *(
        "Other Group(待核)",
        "Other Group(待核)x",
        ".(x)[",
        "R&amp;D.(x)[y]",
        "&#32;",
        "'; --",
    ),
    *("𠀋", "金控"),
]


def april_timestamp(day: int, hour: int = 0, **offset: int) -> datetime:
    """Return a UTC timestamp in April 2025, shifted by the ``timedelta`` keyword arguments."""
    return datetime(2025, 4, day, hour, tzinfo=UTC) + timedelta(**offset)


def make_page_body(feed: str, records, **json_options) -> str:
    """Build the JSON body of a feed page from (code, name, address, phone) tuples."""
    keys = {
        "heads": ("Code", "Name", "Address", "Telephone"),
        "branches": ("證券商代號", "證券商名稱", "地址", "電話"),
    }
    return json.dumps(
        [dict(zip(keys[feed], record)) for record in records], **json_options
    )


def to_arrow(name: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table with the schema of the input table ``name``."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, tables: dict[str, list]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(to_arrow(name, tables.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def build_edge_case_tables() -> dict[str, list]:
    """Build the rows of every input table, with generated IDs in descending order."""
    lines = [(name, text) for name, texts in MAPPING_FILES.items() for text in texts]
    return {
        "head_snapshots": _with_ids(_head_rows()),
        "branch_snapshots": _with_ids(_branch_rows()),
        "feed_responses": _with_ids(_response_rows())
        + _with_ids(_response_rows())[::3],
        "head_aliases": ALIASES,
        "firm_to_group": MAPPING,
        "mapping_lines": _with_ids(lines),
        "futures_ib": FUTURES_LINKS,
        "search_log": _with_ids(_search_rows()) + _with_ids(_search_rows())[::4],
        "match_reviews": _with_ids(_review_rows()),
        "group_reviews": _with_ids(GROUP_REVIEWS),
    }


def _with_ids(rows) -> list:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)][::-1]


def _head_rows():
    for day in (20, 25, 5, 12):
        for index, name in enumerate(CURRENT_HEADS + RETIRED_HEADS.get(day, [])):
            code = None if day == 12 else f"h{index}"
            yield date(2025, 1, day), code, name, f"螢洲市{index // 2}路", None


def _branch_rows():
    for day_index, day in reversed(list(enumerate(BRANCH_DAYS))):
        for code, names in BRANCH_NAME_HISTORY.items():
            if names[day_index]:
                yield date(2025, 1, day), code, names[day_index], None, (
                    "" if day > 13 else None
                )
        if day in (13, 20):
            yield from ((date(2025, 1, day), *record) for record in CURRENT_BRANCHES)


def _response_rows():
    heads = [(f"h{index}", name) for index, name in enumerate(CURRENT_HEADS)]
    mixed_type_body = (
        '[7, null, "{\\"地址\\": \\"text\\"}", [{}], {}, {"證券商代號": 17, "證券商名稱": "old", '
        '"證券商名稱": "嵐嶼-新", "地址": {"a": [1.5, true], "a": ["臺"]}, "電話": null, "𠀋": 1, '
        '"￥": "x", "Name": "y", "": false}]'
    )
    yield "heads", 9, april_timestamp(3), 200, make_page_body("heads", heads[:8])
    yield "heads", 2, april_timestamp(3, 23, minutes=59), 304, make_page_body(
        "heads", heads[8:], indent=2
    )
    yield "heads", 3, april_timestamp(3), 200, ' {"message": 1, "message": 2}\n'
    yield "heads", 1, april_timestamp(1), 200, make_page_body("heads", [("h0", "舊一")])
    yield "branches", 1, april_timestamp(1), 200, make_page_body(
        "branches", CURRENT_BRANCHES[:4]
    )
    yield "branches", 3, april_timestamp(1), 200, make_page_body(
        "branches", [("020", "￥星-gone")]
    )
    yield "branches", 4, april_timestamp(1), 200, make_page_body(
        "branches", [("021", "霧汀-kept")]
    )
    yield "branches", 1, april_timestamp(2, 5), 200, make_page_body(
        "branches", [("022", "嵐嶼-superseded")]
    )
    yield "branches", 1, april_timestamp(2, 5), 600, make_page_body(
        "branches", CURRENT_BRANCHES[2:15], ensure_ascii=False
    )
    yield "branches", 1, april_timestamp(2, 4), 399, make_page_body(
        "branches", [("023", "嵐嶼-late")]
    )
    yield "branches", 1, april_timestamp(2, 6), 599, "[]"
    yield "branches", 2, april_timestamp(2), 200, mixed_type_body
    yield "branches", 3, april_timestamp(2), 200, "[]"
    yield "branches", 5, april_timestamp(2), 200, make_page_body(
        "branches", CURRENT_BRANCHES[16:] + CURRENT_BRANCHES[:1]
    )
    yield "notices", 1, april_timestamp(2), 200, '[{"Code": "n"}]'
    yield "", 1, april_timestamp(2), 200, "[]"
    yield "007/*", 1, april_timestamp(2), 200, "[]"
    yield "branches", 1, april_timestamp(4), None, "[]"
    yield "branches", 1, april_timestamp(4), 400, "[]"
    invalid_bodies = [
        None,
        "",
        " ",
        "<html>",
        '[{"a":',
        "[1] x",
        "[][]",
        "[1],0",
        "0",
        "null",
        '"text"',
    ]
    invalid_bodies += [
        "[NaN]",
        "[-Infinity]",
        "[{'a':1}]",
        "[1,]",
        "[01]",
        '["\t"]',
        "﻿[]",
        "\xa0[]",
    ]
    for index, body in enumerate(invalid_bodies):
        yield "branches", index, april_timestamp(4, index), 200, body


def _search_rows():
    for index, keyword in enumerate(KEYWORDS):
        yield april_timestamp(1, seconds=50 * index), 1, keyword
        yield april_timestamp(2), None if index % 2 else 2, keyword
    for visitor, offset_us in ((3, 0), (4, 1)):
        yield april_timestamp(1, minutes=9), visitor, "嵐與"
        yield april_timestamp(1, minutes=11, microseconds=offset_us), visitor, "嵐嶼"
        yield april_timestamp(
            1, minutes=41, microseconds=2 * offset_us
        ), visitor, "金控"
        yield april_timestamp(1, minutes=71, microseconds=3 * offset_us), visitor, None


def _review_rows():
    names = ["嵐嶼-霧汀", "嵐與-霧汀", "嵐&nbsp;嶼-四", "XY-1", "abcd-a_b", "", None]
    for branch in names:
        for head in ("嵐嶼", "Unlisted", None):
            for verdict in (True, False, None):
                yield branch, head, verdict
