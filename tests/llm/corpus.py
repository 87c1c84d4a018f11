"""Synthetic test documents and pure-Python reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "kept spans score report node size rank label count text_hash line line_no words digest start "
    "ids part a.b"
).split()


def random_prose(seed: int, n_words: int) -> str:
    """Generate random words, varied enough that texts with different seeds share no shingles."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmné", k=5)) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with null, empty, duplicate, extreme and unusual values."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (5, "oNE\n"),
        (6, "a\xa0b　c\x85d  e \x00 f 𠀋 é ́ İ ΟΔΟΣ. <|endoftext|> it's,  . "),
        (7, "12 34, ... !"),
        (8, random_prose(1, 80)),
        (8, random_prose(1, 80)),
        (8, random_prose(2, 60)),
        (None, random_prose(1, 80)),
        (None, random_prose(3, 70)),
        (None, None),
        (-(2**63), "same " * 3000),
        (2**63 - 1, random_prose(4, 30_000)),
        (9, "z" * 20_000),
    ]


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from (id, text) or (id, text, lang, source) rows, plus CLASHING_COLUMNS."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=row[1] and len(row[1]) or 0)
        for row in rows
    ]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(partitions)


def make_benchmark_df(spark, rows):
    """Build a benchmark DataFrame from (item_id, text) rows."""
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def repeated_positions(words: list[str], n: int) -> set[int]:
    counts = Counter(word_ngrams(words, n))
    starts = [
        start for start, ngram in enumerate(word_ngrams(words, n)) if counts[ngram] > 1
    ]
    return {start + offset for start in starts for offset in range(n)}


def shingles(text: str | None) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(word_ngrams(words, min(len(words), 5)) if words else ())


def near_duplicate_groups(rows) -> list[tuple]:
    """Return (id, shingle count, group id, kept) by comparing all pairs. Ids must be unique."""
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(sets, 2):
        sizes = len(sets[left]), len(sets[right])
        if (
            groups[left] is not groups[right]
            and 100 * min(sizes) >= 75 * max(sizes) > 0
        ):
            n_shared = len(sets[left] & sets[right])
            if 100 * n_shared >= 75 * (sum(sizes) - n_shared):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id in sets
    ]


def expected_boilerplate_removal(rows, min_sites: int) -> list[tuple]:
    """Return (id, cleaned text, removed line count) for each (id, text, lang, source) row."""
    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").encode().split(b"\n"):
            if line.strip() and source is not None:
                sites_by_line[line.strip()].add(source)
    cleaned_rows = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        cleaned_rows.append(
            (doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines))
        )
    return cleaned_rows


def expected_contamination(rows, items, min_percent: int = 75) -> list[tuple]:
    """Return (doc_id, item_id, shared_shingles, item_shingles) per match. Assumes no accents."""
    matches = []
    for item_id, item_text in set(items):
        words = re.findall(r"[^\W_]+", (item_text or "").lower())
        item_shingles = set(word_ngrams(words, min(len(words), 5)))
        for doc_id, text in {row[:2] for row in rows} if words else ():
            doc_shingles = word_ngrams(
                re.findall(r"[^\W_]+", (text or "").lower()), min(len(words), 5)
            )
            n_shared = len(item_shingles.intersection(doc_shingles))
            if 100 * n_shared >= min_percent * len(item_shingles):
                matches.append((doc_id, item_id, n_shared, len(item_shingles)))
    return matches
