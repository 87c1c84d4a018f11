"""Resolve each branch to its head office by name.

The registers share no join key, but a branch's name starts with its firm's name. Branches are
resolved by longest prefix match on head office names; manual aliases cover the exceptions.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.text import branch_key, decode_entities, text_key
from firmtree.operators.prefix_join import PrefixLookup, PrefixTable
from firmtree.sources.registers import build_date_table, snapshot_dates

_HEAD_TIER, _ALIAS_TIER, _UNMATCHED_TIER = range(3)


def head_priority(order: Sequence[str] = ("record_id",)) -> Column:
    """Build a head's sort key: longest unnormalized name first, then the ``order`` columns."""
    return F.array(F.lit(_HEAD_TIER), -F.length("name"), *order)


class HeadResolver:
    """Reusable name resolver, built once from a head register and an alias list.

    ``heads`` requires ``name`` and the integer ``order`` columns; ``aliases`` requires ``alias_id``,
    ``prefix`` and ``head_name``. Heads take precedence, followed by aliases in declaration order.
    """

    def __init__(
        self,
        heads: DataFrame,
        aliases: DataFrame,
        order: Sequence[str] = ("record_id",),
    ):
        self._lookup = PrefixLookup(_build_prefix_entries(heads, aliases, order))

    def resolve_names(self, df: DataFrame, name_col: str) -> DataFrame:
        """Add ``match_key``, ``head_name``, ``matched_by`` and ``alias_id`` for a raw name."""
        keyed = df.withColumn("match_key", branch_key(name_col))
        return _unpack_entry(self._lookup.best_match(keyed, "match_key"))

    def resolve_branches(self, branches: DataFrame) -> DataFrame:
        """Resolve the ``name`` of branch records, and decode it once for display."""
        return _unpack_entry(
            self._lookup.best_match(_normalize_branches(branches), "match_key")
        )


def match_heads(branches: DataFrame, heads: DataFrame) -> DataFrame:
    """Match branches to heads without aliases, and include the unmatched suffix of each key."""
    entry = F.struct(
        head_priority().alias("priority"),
        "record_id",
        "name",
        F.length("prefix").alias("length"),
    )
    lookup = PrefixLookup(_entries(heads, "name", entry))
    return lookup.best_match(_normalize_branches(branches), "match_key").select(
        "record_id",
        F.col("entry.record_id").alias("head_record_id"),
        F.col("entry.name").alias("head_name"),
        F.substr("match_key", F.col("entry.length") + 1).alias("remainder"),
    )


def match_aliases(branches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match each branch to the first declared alias that prefixes its name, ignoring heads."""
    lookup = PrefixLookup(
        _entries(aliases, "prefix", F.struct("alias_id", "head_name"))
    )
    return lookup.best_match(_normalize_branches(branches), "match_key").select(
        "record_id", "entry.*"
    )


def resolve_history(
    branch_archive: DataFrame, head_archive: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve each archived branch against the latest head snapshot as of its snapshot date.

    Every name matching a branch is a prefix of the longest match, so that match alone determines
    the branch's head on any date. The head archive is therefore compacted to one short timeline per
    name. All dates are resolved in one pass, by a lookup that does not grow with the date count.
    """
    lookup = PrefixLookup(_build_prefix_timelines(head_archive, aliases))
    snapshot_date = F.col("snapshot_date")
    valid_from = F.col("entry.since")
    valid_to = F.col("entry.until")
    return _unpack_entry(
        lookup.best_match(_normalize_branches(branch_archive), "match_key")
        .withColumn("entry", F.explode_outer("entry.periods"))
        .filter(
            (valid_from.isNull() | (valid_from <= snapshot_date))
            & (valid_to.isNull() | (snapshot_date < valid_to))
        )
    )


def get_as_of_head_dates(
    branch_archive: DataFrame, head_archive: DataFrame
) -> DataFrame:
    """Map each branch ``snapshot_date`` to the latest ``heads_date`` on or before it, if any."""
    branch_dates = snapshot_dates(branch_archive)
    head_dates = snapshot_dates(head_archive)
    as_of_dates = [
        [None, *head_dates][bisect_right(head_dates, day)] for day in branch_dates
    ]
    return build_date_table(
        branch_archive.sparkSession, snapshot_date=branch_dates, heads_date=as_of_dates
    )


def count_branches_per_head(resolved: DataFrame) -> DataFrame:
    """Return ``head_name`` and ``branch_count`` for every head that has resolved branches."""
    matched = resolved.filter(F.col("head_name").isNotNull())
    return matched.groupBy("head_name").agg(F.count("*").alias("branch_count"))


def _normalize_branches(branches: DataFrame) -> DataFrame:
    return branches.withColumns(
        {"match_key": branch_key("name"), "name": decode_entities("name")}
    )


def _entry_fields(
    priority: Column, head_name: Column, alias_id: Column
) -> list[Column]:
    return [
        priority.cast("array<long>").alias("priority"),
        head_name.cast("string").alias("head_name"),
        alias_id.cast("long").alias("alias_id"),
    ]


def _entries(
    df: DataFrame, text_col: str, entry: Column, extra_cols: Sequence[str] = ()
) -> DataFrame:
    return df.withColumn("prefix", text_key(text_col)).select(
        *extra_cols, "prefix", entry.alias("entry")
    )


def _build_prefix_entries(
    heads: DataFrame,
    aliases: DataFrame,
    order: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the lookup ``prefix`` and prioritized ``entry`` for each head and alias."""
    head_fields = _entry_fields(head_priority(order), F.col("name"), F.lit(None))
    alias_fields = _entry_fields(
        F.array(F.lit(_ALIAS_TIER), "alias_id"), F.col("head_name"), F.col("alias_id")
    )
    return _entries(heads, "name", F.struct(*head_fields), extra_cols).union(
        _entries(aliases, "prefix", F.struct(*alias_fields), extra_cols)
    )


def _unpack_entry(matched: DataFrame) -> DataFrame:
    matched_by = (
        F.when(F.col("entry.alias_id").isNotNull(), "alias")
        .when(F.col("entry.head_name").isNotNull(), "head")
        .otherwise("none")
    )
    result_cols = "entry.head_name", matched_by.alias("matched_by"), "entry.alias_id"
    return matched.select("*", *result_cols).drop("entry")


def _build_prefix_timelines(head_archive: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the validity ``periods`` of the best match among each prefix and its own prefixes.

    A period spans the head snapshot dates ``[since, until)``; the first and last are open-ended.
    Intermediate arrays hold at most one candidate per snapshot date and name length.
    """
    dates = F.lit([None, *snapshot_dates(head_archive)]).cast("array<date>")
    dated_heads = head_archive.withColumnRenamed("snapshot_date", "since")
    candidates = PrefixTable(
        _build_prefix_entries(
            dated_heads,
            aliases.withColumn("since", F.explode(dates)),
            ["record_id"],
            ["since"],
        )
        .groupBy("prefix", "since")
        .agg(F.min("entry").alias("entry"))
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("since", "entry.*")).alias("steps"))
    )
    unmatched_fields = _entry_fields(
        F.array(F.lit(_UNMATCHED_TIER)), F.lit(None), F.lit(None)
    )
    unmatched_steps = F.transform(
        dates, lambda day: F.struct(day.alias("since"), *unmatched_fields)
    )

    def get_match(step: Column) -> Column:
        return step.dropFields("since", "priority")

    def build_period(step: Column, index: Column) -> Column:
        return step.dropFields("priority").withField(
            "until", F.get("steps", index + 1)["since"]
        )

    longest_first_entry = F.struct(
        -F.length("key"), F.transform("steps", build_period).alias("periods")
    )
    return (
        candidates.all_matches(
            candidates.rows.select(F.col("prefix").alias("key")), "key"
        )
        .groupBy("key")
        .agg(
            F.sort_array(
                F.concat(F.flatten(F.collect_list("steps")), unmatched_steps)
            ).alias("steps")
        )
        .withColumn(
            "steps", _drop_consecutive_duplicates("steps", lambda step: step["since"])
        )
        .withColumn("steps", _drop_consecutive_duplicates("steps", get_match))
        .select(F.col("key").alias("prefix"), longest_first_entry.alias("entry"))
    )


def _drop_consecutive_duplicates(
    array_col: str, key_func: Callable[[Column], Column]
) -> Column:
    """Drop array elements whose ``key_func`` value equals that of the previous element."""

    def is_run_start(element: Column, index: Column) -> Column:
        return (index == 0) | ~key_func(element).eqNullSafe(
            key_func(F.get(array_col, index - 1))
        )

    return F.filter(array_col, is_run_start)
