"""Suggest parent groups for head offices whose mapping is missing or unverified.

Candidates come from features that firms share: a name fragment, an address, a phone number or a
broker link. A feature supports the groups that account for a large enough share of the other
verified firms with that feature. A name fragment also supports the groups whose names contain it,
if there are only a few. Very common features therefore yield no candidates, and firms are never
compared pairwise.

Scoring is leave-one-out: a firm's own votes, and group names that no other firm uses, are excluded.
This prevents an unverified mapping row from serving as evidence for itself. The weight of each
feature type is learned from the verified firms in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName, as_column
from firmtree.functions.text import phone_key, text_key
from firmtree.learning.evaluation import HOLD_OUT_EVERY, TrainingResult, report_accuracy
from firmtree.learning.name_features import normalize_name
from firmtree.learning.token_model import TokenModel, feature_token
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import top_k
from firmtree.plans.mapping_audit import get_valid_links, with_verification_status
from firmtree.scratch import materialize

# Name fragments: the two- and three-character prefixes, and every character 4-gram.
_NAME_FRAGMENT_PATTERNS = (r"\A(..)", r"\A(...)", r"(?=(....)).")

# The minimum share of a feature's votes that a group needs to become a candidate.
_MIN_SHARE = 0.25


def suggest_groups(
    heads_df: DataFrame,
    mapping_df: DataFrame,
    links_df: DataFrame,
    max_suggestions: int = 3,
    min_score: float = 0.1,
) -> TrainingResult:
    """Rank up to ``max_suggestions`` groups per unverified head, with ``score`` and ``evidence``.

    A head with no group reaching ``min_score`` is kept with a null ``group_name``. Reports top-1
    accuracy on the held-out verified firms whose group has another firm, since no other group can
    be suggested. Those without a suggestion count as incorrect.
    """
    names_df = heads_df.select(F.col("name").alias("head_name")).dropna().distinct()
    firms_df = materialize(
        with_verification_status(names_df, mapping_df).withColumn(
            "firm", _name_id("head_name")
        )
    )
    sole_firm = F.when(F.min("firm") == F.max("firm"), _name_id(F.min("firm"))).alias(
        "sole_firm"
    )
    group_names_df = get_valid_links(mapping_df).groupBy("group_name").agg(sole_firm)
    groups_df = materialize(group_names_df.withColumn("group", _name_id("group_name")))
    is_verified = F.col("reason").isNull()
    is_held_out = F.pmod("firm", F.lit(HOLD_OUT_EVERY)) == 0
    candidates_df = materialize(
        _candidates(firms_df, _extract_firm_features(heads_df, links_df), groups_df)
    )
    model = TokenModel.fit(candidates_df.dropna(subset="label").filter(~is_held_out))
    scored_df = (
        model.score(candidates_df).filter(F.col("score") >= min_score).drop("tokens")
    )
    scored_groups_df = skew_join(scored_df, groups_df, ["group"], "inner")
    ranked_df = top_k(
        scored_groups_df, ["firm"], [F.desc("score"), "group_name"], max_suggestions
    )
    suggestions_df = materialize(
        skew_join(firms_df, ranked_df, ["firm"]).fillna({"row_no": 1})
    )
    multi_firm_groups_df = groups_df.filter(F.isnull("sole_firm")).select(
        F.col("group_name").alias("verified_group")
    )
    top_suggestions_df = suggestions_df.filter(is_held_out & (F.col("row_no") == 1))
    test_df = skew_join(
        top_suggestions_df, multi_firm_groups_df, ["verified_group"], "left_semi"
    )
    return TrainingResult(
        model,
        suggestions_df.filter(~is_verified).select(
            "head_name", "reason", "row_no", "group_name", "score", "evidence"
        ),
        report_accuracy("Group suggestions", test_df, F.col("label")),
    )


def _name_id(name: ColumnOrName) -> Column:
    """Hash a name to a surrogate key, to avoid copying the name for each of its fragments."""
    return F.when(F.isnotnull(name), F.xxhash64(name))


def _feature_struct(kind: str, value: ColumnOrName) -> Column:
    return F.struct(F.lit(kind).alias("kind"), as_column(value).alias("value"))


def _explode_name_fragments(df: DataFrame, name_col: str) -> DataFrame:
    fragments = F.concat(
        *(
            F.regexp_extract_all("loose", F.lit(regex), 1)
            for regex in _NAME_FRAGMENT_PATTERNS
        )
    )
    return df.withColumn("loose", normalize_name(name_col)).withColumn(
        "piece", F.explode(fragments)
    )


def _extract_firm_features(heads_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each firm's features as distinct rows of ``firm``, ``kind`` and ``value``."""
    name_features_df = _explode_name_fragments(heads_df, "name").select(
        _name_id("name").alias("firm"),
        F.inline(
            F.array(_feature_struct("name", "piece"), _feature_struct("label", "piece"))
        ),
    )
    contact_features_df = heads_df.withColumn("address", text_key("address")).select(
        _name_id("name"),
        F.inline(
            F.array(
                _feature_struct("address", "address"),
                _feature_struct("phone", phone_key("phone")),
            )
        ),
    )
    endpoint_cols = ["futures_head", "ib_head"]
    bidirectional_links = F.array(
        F.array(*endpoint_cols), F.array(*reversed(endpoint_cols))
    )
    broker_features_df = (
        links_df.filter(F.col("futures_head") != F.col("ib_head"))
        .select(F.explode(bidirectional_links).alias("link"))
        .select(_name_id(F.col("link")[0]), F.lit("broker"), F.col("link")[1])
    )
    return (
        name_features_df.union(contact_features_df)
        .union(broker_features_df)
        .filter(F.col("value") != "")
        .distinct()
    )


def _build_group_votes(
    firms_df: DataFrame, features_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return each feature's votes for a ``group``, with the sole source ``firm``, if any."""
    verified_df = firms_df.dropna(subset="own_group")
    attribute_features_df = features_df.filter(
        F.col("kind").isin("name", "address", "phone")
    )
    group_fragments_df = _explode_name_fragments(groups_df, "group_name")
    return (
        attribute_features_df.dropna(subset="own_group")
        .select("kind", "value", F.col("own_group").alias("group"), "firm")
        .union(verified_df.select(F.lit("broker"), "head_name", "own_group", "firm"))
        .union(
            group_fragments_df.select(
                F.lit("label"), "piece", "group", "sole_firm"
            ).distinct()
        )
    )


def _candidates(
    firms_df: DataFrame, features_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Generate candidate groups from each firm's features; ``label`` is null if unverified."""
    feature_key = ["kind", "value"]
    kind = F.col("kind")
    firms_df = firms_df.withColumn("own_group", _name_id("verified_group"))
    features_df = materialize(
        skew_join(features_df, firms_df.select("firm", "own_group"), ["firm"], "inner")
    )
    votes_df = materialize(_build_group_votes(firms_df, features_df, groups_df))
    own_votes_df = materialize(
        votes_df.groupBy(*feature_key, "firm").agg(F.count("*").alias("own_votes"))
    )
    vote_totals_df = own_votes_df.groupBy(*feature_key).agg(
        F.sum("own_votes").alias("voters"),
        F.max(F.when(F.isnotnull("firm"), F.col("own_votes")).otherwise(0)).alias(
            "most_own"
        ),
    )
    # Prune groups that cannot reach the minimum share once a firm's own votes are excluded.
    eligible_groups_df = skew_join(
        votes_df.groupBy(*feature_key, "group").count(), vote_totals_df, feature_key
    ).filter(F.col("count") >= (F.col("voters") - F.col("most_own")) * _MIN_SHARE)
    candidates_df = skew_join(
        skew_join(features_df, own_votes_df, [*feature_key, "firm"]),
        eligible_groups_df,
        feature_key,
        "inner",
    )
    candidates_df = skew_join(
        candidates_df,
        votes_df.withColumn("own_vote", F.lit(1)),
        [*feature_key, "group", "firm"],
    )
    support = F.col("count") - F.col("own_vote")
    other_votes = F.col("voters") - F.col("own_votes")
    fragment_length = F.when(kind.isin("name", "label"), F.length("value"))
    strength_token = feature_token(
        "clue", kind, fragment_length, support > 1, support == other_votes
    )
    return (
        candidates_df.fillna(0, ["own_vote", "own_votes"])
        .filter((support > 0) & (support >= other_votes * _MIN_SHARE))
        .groupBy("firm", "group", (F.col("own_group") == F.col("group")).alias("label"))
        .agg(
            F.sort_array(F.collect_set(strength_token)).alias("tokens"),
            F.sort_array(F.collect_set(kind)).alias("evidence"),
        )
    )
