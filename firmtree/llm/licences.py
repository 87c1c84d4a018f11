"""Detect licences by the digest of their normalized text.

Copies of a licence differ in case, punctuation, line wrapping, comment markers, list numbers,
copyright lines and British or American spelling. Normalization removes these differences, so copies
can be matched by joining on the digest. A text with even one changed word is treated as a different
licence and does not match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName
from firmtree.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
)
from firmtree.operators.joins import skew_join
from firmtree.operators.stack import union_by_name
from firmtree.scratch import materialize, measure

# Spellings and word stems that are equivalent in a licence, mapped to their canonical form.
EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "holder": "owner",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

_NON_WORD_CHARS = r"[^\p{L}\p{N}\n(©]*+"
_YEAR = r"(?:\d{4}|[<\[](?:year|yyyy))"
_COPYRIGHT = rf"(?:copyright[ \t:]*+(?:\(c\)|©|{_YEAR})|\(c\)[ \t]*+{_YEAR}|©)[^\n]*+"
_RIGHTS_RESERVED_PATTERN = (
    rf"(?:\n{_NON_WORD_CHARS}all rights reserved{_NON_WORD_CHARS}$)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED_LINE_START = (
    rf"(?md)^{_NON_WORD_CHARS}(?:{_COPYRIGHT}{_RIGHTS_RESERVED_PATTERN}|{_LIST_NUMBER})"
)


def normalize_lines(text: ColumnOrName) -> Column:
    """Normalize text to lowercase letters, digits and line feeds, using canonical spellings.

    Removes list numbers, copyright lines, and any "all rights reserved" directly after such a line.
    """
    normalized = F.regexp_replace(F.lower(text), _IGNORED_LINE_START, "")
    for variant, canonical in EQUIVALENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def licence_digests(catalog: DataFrame) -> DataFrame:
    """Return distinct (``licence``, ``digest``) pairs for catalog texts with at least one word."""
    normalized_df = catalog.select("licence", normalize_lines("text").alias("lines"))
    valid_df = normalized_df.filter(
        F.isnotnull("licence") & F.col("lines").rlike(r"[^\n]")
    )
    return valid_df.select(
        "licence", _digest(F.col("lines")).alias("digest")
    ).distinct()


def scan_licences(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document's full text against the licence ``catalog`` (``licence``, ``text``).

    Licences are usually embedded in a larger document, so every full paragraph and line is also
    looked up, as is each passage with the same first paragraph and paragraph count as a catalog text.

    Returns one row per input row: ``doc_id``, the sorted ``licences``, and ``matched_as``, the
    largest of ``text``, ``passage``, ``paragraph`` and ``line`` that matched. Unmatched texts,
    including null or empty ones, have no licences and a null ``matched_as``. If licences share a
    text, all are listed. Null and duplicate ids are allowed, other columns are ignored, and empty
    input gives empty output.
    """
    full_text_digests = measure(licence_digests(catalog))
    lookup_digests = measure(
        union_by_name([full_text_digests.frame, _first_paragraph_digests(catalog)])
    )
    unit_matches = materialize(
        skew_join(_unit_digests(docs), lookup_digests.for_join(), ["digest"], "inner")
    )
    passages = _passage_digests(docs, unit_matches.filter(F.isnull("licence")))
    passage_matches = skew_join(
        passages, full_text_digests.for_join(), ["digest"], "inner"
    )
    matches = union_by_name(
        [unit_matches.filter(F.isnotnull("licence")), passage_matches]
    )
    # Unit names sort alphabetically from smallest to largest, so max picks the largest unit.
    findings = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.max("unit").alias("matched_as"),
    )
    joined_df, finding_col = join_on_document_key(
        docs.select("doc_id", "text"), findings, "left"
    )
    licences = F.coalesce(F.col(finding_col)["licences"], F.array()).alias("licences")
    return joined_df.select("doc_id", licences, f"{finding_col}.matched_as")


def _first_paragraph_digests(catalog: DataFrame) -> DataFrame:
    """Return the first-paragraph ``digest`` and ``n_paragraphs`` of each multi-paragraph text."""
    paragraphs_df = catalog.select(
        _split_paragraphs(normalize_lines("text")).alias("parts")
    )
    first_digest = _digest(F.col("parts")[0]).alias("digest")
    n_paragraphs = F.size("parts").alias("n_paragraphs")
    return (
        paragraphs_df.select(first_digest, n_paragraphs)
        .filter("n_paragraphs > 1")
        .distinct()
    )


def _unit_digests(docs: DataFrame) -> DataFrame:
    """Return the ``digest`` of each text, paragraph and line, with its ``unit`` and ``position``."""
    lines = F.col("lines")
    units = F.create_map(
        *(F.lit("text"), F.array(lines)),
        *(F.lit("paragraph"), _split_paragraphs(lines)),
        *(F.lit("line"), F.split(lines, "\n")),
    )
    return (
        select_with_document_key(docs, normalize_lines("text").alias("lines"))
        .select(*DOCUMENT_KEY, F.explode(units).alias("unit", "parts"))
        .select(*DOCUMENT_KEY, "unit", F.posexplode("parts").alias("position", "part"))
        .select(
            *DOCUMENT_KEY, "unit", "position", _digest(F.col("part")).alias("digest")
        )
    )


def _passage_digests(docs: DataFrame, passage_starts: DataFrame) -> DataFrame:
    """Return the ``digest`` of each passage of ``n_paragraphs`` paragraphs starting at ``position``."""
    spans = F.collect_set(F.struct("position", "n_paragraphs")).alias("spans")
    spans_by_doc = passage_starts.groupBy(*DOCUMENT_KEY).agg(spans)
    joined_df, finding_col = join_on_document_key(
        docs.select("doc_id", "text"), spans_by_doc, "inner"
    )
    passage = F.array_join(
        F.slice("parts", F.col("position") + 1, F.col("n_paragraphs")), ""
    )
    return (
        select_with_document_key(
            joined_df,
            _split_paragraphs(normalize_lines("text")).alias("parts"),
            f"{finding_col}.spans",
        )
        .select(*DOCUMENT_KEY, "parts", F.inline("spans"))
        .select(
            *DOCUMENT_KEY,
            F.lit("passage").alias("unit"),
            _digest(passage).alias("digest"),
        )
    )


def _split_paragraphs(lines: Column) -> Column:
    return F.split(F.btrim(lines, F.lit("\n")), "\n\n+")


def _digest(lines: Column) -> Column:
    """Return a non-nullable SHA-256 digest, so joins add no null filter that would hash twice."""
    return F.coalesce(F.sha2(F.replace(lines, F.lit("\n")), 256), F.lit(""))
