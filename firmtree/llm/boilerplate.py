"""Remove boilerplate lines shared by many sites, using only built-in Spark functions.

Boilerplate is identified by its distinct site count. Raw frequency is a poor signal, since one site
may repeat a line a million times. Each line gets a HyperLogLog sketch of its sites, partially
aggregated before the shuffle, so even a line in every document costs one small row per task. Only
lines whose estimate is within the error margin of the threshold are counted exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
)
from firmtree.operators.joins import skew_join
from firmtree.scratch import materialize, measure

_WHITE_SPACE = " \t\n\v\f\r"
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line is boilerplate if it occurs on at least ``min_sites`` sites; ``site`` names the column.

    Sketches have 2 ^ ``precision`` registers. At lower precision, more lines need an exact count.
    """

    min_sites: int = 8
    site: str = "source"
    precision: int = 12

    @property
    def margin(self) -> float:
        """The error margin around the threshold within which an exact count is required."""
        return 1 + self.min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (self.precision / 2)


def find_boilerplate(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each boilerplate line's MD5 ``line_hash``, ``n_sites`` count and ``is_exact`` flag.

    Lines are split on line feeds and trimmed before comparison. Blank lines are never boilerplate.
    Null sites and duplicate rows do not add to the site count.
    """
    return _find_frequent_lines(_explode_lines(docs, config), config)


def strip_boilerplate(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with boilerplate removed, and ``n_removed_lines``.

    Null texts and texts without boilerplate are unchanged; all-boilerplate texts become empty. Null
    and duplicate ids are allowed, other columns are ignored, and empty input gives empty output.
    """
    flagged_docs, line_numbers = _flag_boilerplate_lines(docs, config)
    return flagged_docs.select(
        "doc_id",
        _remove_lines(line_numbers).alias("text"),
        F.coalesce(F.array_size(line_numbers), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )


def remove_boilerplate(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Clean ``text`` as ``strip_boilerplate`` does, preserving all input rows and columns."""
    flagged_docs, line_numbers = _flag_boilerplate_lines(docs, config)
    return flagged_docs.withColumn("text", _remove_lines(line_numbers)).drop(
        flagged_docs.columns[-1]
    )


def _explode_lines(docs: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Explode documents into one narrow row per non-blank line and materialize the result."""
    keyed_docs = select_with_document_key(
        docs, F.col(config.site).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    line_hash = F.unhex(F.md5(trimmed_line)).alias("line_hash")
    non_blank_lines = lines.filter(trimmed_line != "")
    return materialize(
        non_blank_lines.select(*DOCUMENT_KEY, "site", "line_no", line_hash)
    )


def _find_frequent_lines(lines: DataFrame, config: BoilerplateConfig) -> DataFrame:
    lines_with_site = lines.filter(F.isnotnull("site"))
    sketch = F.hll_sketch_agg(F.xxhash64("site"), config.precision)
    estimates = lines_with_site.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("n_sites")
    )
    n_sites = F.col("n_sites")
    candidates = materialize(
        estimates.filter(n_sites >= config.min_sites - config.margin)
    )
    is_above_margin = n_sites >= config.min_sites + config.margin

    borderline_hashes = measure(candidates.filter(~is_above_margin).select("line_hash"))
    exact_counts = (
        skew_join(
            lines_with_site, borderline_hashes.for_join(), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("is_exact"))
        .filter(n_sites >= config.min_sites)
    )
    return exact_counts.union(
        candidates.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    )


def _flag_boilerplate_lines(
    docs: DataFrame, config: BoilerplateConfig
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with an added struct column, and its boilerplate line numbers (or null)."""
    lines = _explode_lines(docs, config)
    boilerplate_hashes = measure(
        _find_frequent_lines(lines, config).select("line_hash")
    )
    matched_lines = skew_join(
        lines, boilerplate_hashes.for_join(), ["line_hash"], "left_semi"
    )
    findings = matched_lines.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("line_numbers")
    )
    flagged_docs, finding_col = join_on_document_key(docs, findings, "left")
    return flagged_docs, F.col(finding_col)["line_numbers"]


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per remaining line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(cleaned_text)
