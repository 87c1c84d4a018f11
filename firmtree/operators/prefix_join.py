"""Joins that match keys by prefix.

Spark would plan ``startswith`` as a nested loop join. Prefix tables have few distinct lengths, so
each key is instead truncated to each of those lengths and equi-joined on the hash of the result.
Null and empty prefixes match nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.operators.joins import skew_join, join_by_digest
from firmtree.scratch import measure

# Beyond this many joins, whole-stage codegen produces code that is too large to compile well.
MAX_CHAINED_PROBES = 32


class PrefixTable:
    """A table with a ``prefix`` column, materialized once with statistics for reuse in joins."""

    def __init__(self, prefixes: DataFrame):
        non_empty = prefixes.filter(F.col("prefix") != "").withColumn(
            "digest", F.xxhash64("prefix")
        )
        self._table = measure(non_empty, lengths=F.collect_set(F.length("prefix")))
        self._lengths = sorted(self._table.metrics["lengths"]) or [1]

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, excluding null and empty prefixes."""
        return self._table.frame.drop("digest")

    def all_matches(self, rows: DataFrame, key: str) -> DataFrame:
        """Join each row to every table row whose ``prefix`` its ``key`` starts with or equals."""
        key_prefixes = (
            rows.withColumn("_length", F.explode(F.lit(self._lengths)))
            .filter(F.col("_length") <= F.length(key))
            .select(*rows.columns, F.xxhash64(F.left(key, "_length")).alias("digest"))
        )
        return join_by_digest(key_prefixes, self._table).filter(
            F.startswith(key, "prefix")
        )


class PrefixLookup(PrefixTable):
    """A prefix table that returns the single best match for each key.

    ``entries`` has the columns ``prefix`` and ``entry``. The minimum ``entry`` is selected, so it
    is usually a struct whose first field is a priority.
    """

    def __init__(self, entries: DataFrame):
        super().__init__(entries.groupBy("prefix").agg(F.min("entry").alias("entry")))

    def best_match(self, rows: DataFrame, key: str) -> DataFrame:
        """Add the best matching ``entry``, or null, without dropping or duplicating rows."""
        if self._table.is_small and len(self._lengths) <= MAX_CHAINED_PROBES:
            return self._probe(rows, key)
        return self._shuffle(rows, key)

    def _probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Join to a shared broadcast once per prefix length, in one scan and without a shuffle."""
        entry_cols = ", ".join(f"p{length}.entry" for length in self._lengths)
        join_clauses = " ".join(
            f"LEFT JOIN {{prefixes}} p{length} ON startswith(r.`{key}`, p{length}.prefix) "
            f"AND p{length}.digest = "
            f"IF(r._length >= {length}, xxhash64(substring(r.`{key}`, 1, {length})), NULL)"
            for length in self._lengths
        )
        return rows.sparkSession.sql(
            f"SELECT r.*, least({entry_cols}, NULL) AS entry FROM {{rows}} r {join_clauses}",
            rows=rows.withColumn("_length", F.length(key)),
            prefixes=self._table.for_join(),
        ).drop("_length")

    def _shuffle(self, rows: DataFrame, key: str) -> DataFrame:
        """Match each distinct key once, so that only narrow rows are exploded and shuffled."""
        matches = self.all_matches(rows.select(key).distinct(), key)
        return skew_join(
            rows, matches.groupBy(key).agg(F.min("entry").alias("entry")), [key]
        )
