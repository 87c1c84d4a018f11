from tests.brute_force.basics import (
    FIELDS,
    SOURCE_KEYS,
    as_text,
    group_by,
    pick,
    recency,
    flatten_records,
)


def _body_length_column(response):
    return {"body_chars": None if response["body"] is None else len(response["body"])}


def payload_validate(tables):
    columns = ("response_id", "feed", "verdict", "record_count")
    return [pick(row, *columns) | _body_length_column(row) for row in tables.responses]


def snapshot_tag(tables):
    columns = ("response_id", "snapshot_name")
    return [pick(row, *columns) | _body_length_column(row) for row in tables.responses]


def json_array_scan(tables):
    columns = ("response_id", "row_no", "feed", "page_no", "code", *FIELDS)
    return [
        {**pick(record, *columns), "other_keys": sorted(record["others"])}
        for feed in SOURCE_KEYS
        for record in flatten_records(tables.usable, feed)
    ]


def conform_columns(tables):
    return [
        {
            **pick(
                record, "feed", "snapshot_date", "page_no", "row_no", "code", *FIELDS
            ),
            "other_fields": as_text(record["others"]),
        }
        for feed in SOURCE_KEYS
        for record in flatten_records(tables.latest_pages, feed)
    ]


def fetch_snapshots(tables):
    columns = (
        "feed",
        "snapshot_date",
        "page_no",
        "response_id",
        "snapshot_name",
        "record_count",
    )
    return [pick(page, *columns) for page in tables.pages]


def snapshot_write(tables):
    snapshots = group_by(tables.pages, "feed", "snapshot_date").values()
    return [
        {
            **pick(pages[0], "feed", "snapshot_date", "snapshot_name"),
            "pages": len(pages),
            "records": sum(page["record_count"] for page in pages),
            "characters": sum(len(as_text(page["payload"])) for page in pages),
        }
        for pages in snapshots
    ]


def json_reserialize(tables):
    return [
        {
            **pick(row, "response_id", "snapshot_name"),
            "json_text": as_text(row["payload"]),
            "text_chars": len(as_text(row["payload"])),
        }
        for row in tables.usable
    ]


def snapshot_latest(tables):
    columns = ("feed", "page_no", "snapshot_date", "response_id", "record_count")
    return [pick(page, *columns) for page in tables.latest_pages]


def schema_drift(tables):
    for (feed, day), pages in group_by(tables.pages, "feed", "snapshot_date").items():
        objects = [obj for page in pages for obj in page["objects"].values()]
        for field in {field for obj in objects for field in obj}:
            field_values = [obj[field] for obj in objects if field in obj]
            yield {
                "feed": feed,
                "snapshot_date": day,
                "field_name": field,
                "present": len(field_values),
                "absent": len(objects) - len(field_values),
                "null_values": sum(value is None for value in field_values),
                "non_text_values": sum(
                    not isinstance(value, str | None) for value in field_values
                ),
                "expected": field in SOURCE_KEYS.get(feed, ()),
            }


def missing_pages(tables):
    for (feed, page_no), responses in group_by(
        tables.responses, "feed", "page_no"
    ).items():
        valid = [response for response in responses if response["verdict"] == "ok"]
        for day, attempts in group_by(responses, "snapshot_date").items():
            candidates = [
                response for response in valid if response["snapshot_date"] <= day
            ]
            fallback = max(candidates, key=recency, default=None)
            if fallback not in attempts:
                yield {
                    "feed": feed,
                    "fetch_date": day,
                    "page_no": page_no,
                    "attempts": len(attempts),
                    "last_verdict": max(attempts, key=recency)["verdict"],
                    "fallback_response_id": fallback and fallback["response_id"],
                    "fallback_age_days": fallback
                    and (day - fallback["snapshot_date"]).days,
                }
