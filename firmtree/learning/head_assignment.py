"""Assign a head office from the full register to names that the prefix rule leaves unmatched.

Candidates are generated with equi-joins, avoiding a cross join of names and heads:

- heads within one edit of a prefix of the name, either in full or without a suffix that the
  reviews show branches omit;
- heads that reviews confirmed for a large enough share of the other names with the same stem.

A model trained on the names with a confirmed head then selects the best candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.functions.text import stem
from firmtree.learning.evaluation import TrainingResult, report_accuracy, review_split
from firmtree.learning.name_features import normalize_name, with_pair_tokens
from firmtree.learning.token_model import TokenModel, feature_token
from firmtree.operators.edit_join import edit_join
from firmtree.operators.joins import skew_join, with_group_aggregates
from firmtree.operators.ranking import top_k
from firmtree.plans.resolution import HeadResolver
from firmtree.scratch import materialize, measure

# Any two single characters are within one edit, so shorter variants would match anything.
_MIN_VARIANT_LENGTH = 2

# Heads below this share of a stem's confirmations are treated as review errors.
_MIN_STEM_SHARE = 0.1


def assign_heads(
    branches_df: DataFrame,
    reviews_df: DataFrame,
    head_archive_df: DataFrame,
    resolver: HeadResolver,
    min_score: float = 0.1,
) -> TrainingResult:
    """Predict a ``head_name`` and ``score`` for each unmatched ``branch_name``.

    Both are null if no candidate reaches ``min_score``.
    """
    names_df = _get_unmatched_names(branches_df, reviews_df, resolver)
    heads_df = _get_known_heads(head_archive_df)
    reviewed_df = skew_join(
        reviews_df.withColumn("split", review_split()),
        names_df,
        ["branch_name"],
        "inner",
    )
    confirmed_df = materialize(
        reviewed_df.filter((F.col("split") == "train") & F.col("head_name").isNotNull())
        .groupBy("branch_name", "stem", "head_name")
        .agg((2 * F.count_if("is_match") > F.count("*")).alias("label"))
        .filter("label")
    )
    candidates_df = materialize(
        _build_candidate_features(names_df, heads_df, confirmed_df)
    )
    train_df = skew_join(
        candidates_df, confirmed_df.select("branch_name"), ["branch_name"], "left_semi"
    )
    model = TokenModel.fit(train_df)
    scored_df = model.score(candidates_df).filter(F.col("score") >= min_score)
    best_matches_df = top_k(
        scored_df, ["branch_name"], [F.desc("score"), "head_name"], 1
    )
    predictions_df = materialize(
        skew_join(names_df, best_matches_df, ["branch_name"]).select(
            "branch_name", "head_name", "score"
        )
    )
    ground_truth_df = reviewed_df.filter((F.col("split") == "test") & F.col("is_match"))
    test_df = skew_join(
        ground_truth_df.select("branch_name", F.col("head_name").alias("truth")),
        predictions_df,
        ["branch_name"],
    )
    is_correct = F.col("head_name") == F.col("truth")
    return TrainingResult(
        model, predictions_df, report_accuracy("Head assignment", test_df, is_correct)
    )


def _get_unmatched_names(
    branches_df: DataFrame, reviews_df: DataFrame, resolver: HeadResolver
) -> DataFrame:
    names_df = (
        reviews_df.select("branch_name")
        .union(branches_df.select("name"))
        .dropna()
        .distinct()
    )
    return materialize(
        resolver.resolve_names(names_df, "branch_name")
        .filter(F.col("head_name").isNull())
        .select("branch_name", normalize_name("branch_name").alias("branch"))
        .withColumn("stem", stem("branch"))
    )


def _get_known_heads(head_archive_df: DataFrame) -> DataFrame:
    heads = measure(
        head_archive_df.dropna(subset="name")
        .groupBy(F.col("name").alias("head_name"))
        .agg(F.max("snapshot_date").alias("last_listed"))
        .withColumn("head", normalize_name("head_name")),
        today=F.max("last_listed"),
    )
    is_listed = F.col("last_listed") == F.lit(heads.metrics["today"])
    return heads.frame.select("head_name", "head", is_listed.alias("is_listed"))


def _build_candidate_features(
    names_df: DataFrame, heads_df: DataFrame, confirmed_df: DataFrame
) -> DataFrame:
    """Build ``branch_name`` and ``head_name`` pairs, with ``tokens`` and a training ``label``."""
    pair_key = ["branch_name", "head_name"]
    votes_df = confirmed_df.groupBy("stem", "head_name").count()
    eligible_heads_df = with_group_aggregates(
        votes_df, ["stem"], votes=F.sum("count")
    ).filter(F.col("count") >= F.col("votes") * _MIN_STEM_SHARE)
    stem_matches_df = skew_join(names_df, eligible_heads_df, ["stem"], "inner")
    candidates_df = (
        stem_matches_df.select(*pair_key, "count")
        .unionByName(
            _find_similar_names(names_df, heads_df, confirmed_df).withColumn(
                "count", F.lit(0)
            )
        )
        .groupBy(*pair_key)
        .agg(F.max("count").alias("confirmations"))
    )
    candidates_df = skew_join(
        candidates_df, confirmed_df.drop("stem"), pair_key
    ).fillna({"label": False})
    candidates_df = skew_join(
        skew_join(candidates_df, names_df, ["branch_name"], "inner"),
        heads_df,
        ["head_name"],
        "inner",
    )
    # Exclude the name's own review to avoid leaking the label into the features.
    other_confirmations = F.least(
        F.col("confirmations") - F.col("label").cast("int"), F.lit(2)
    )
    context_tokens = F.array(
        feature_token("listed", "is_listed"),
        feature_token("confirmed", other_confirmations),
    )
    return with_pair_tokens(candidates_df, "branch", "head").select(
        *pair_key, "label", F.concat("tokens", context_tokens).alias("tokens")
    )


def _find_similar_names(
    names_df: DataFrame, heads_df: DataFrame, confirmed_df: DataFrame
) -> DataFrame:
    variants = measure(
        _build_head_name_variants(heads_df, confirmed_df),
        lengths=F.collect_set(F.length("form")),
    )
    prefix_lengths = sorted(
        {
            length + delta
            for length in variants.metrics["lengths"]
            for delta in (-1, 0, 1)
        }
    )
    prefixes_df = (
        names_df.withColumn(
            "length", F.explode(F.lit(prefix_lengths).cast("array<int>"))
        )
        .filter(F.col("length") <= F.length("branch"))
        .select("branch_name", F.left("branch", "length").alias("beginning"))
    )
    fuzzy_matches_df = edit_join(
        prefixes_df.select("beginning").distinct(), "beginning", variants.frame, "form"
    )
    fuzzy_matches_df = fuzzy_matches_df.select("beginning", "head_name").distinct()
    return skew_join(prefixes_df, fuzzy_matches_df, ["beginning"], "inner").drop(
        "beginning"
    )


def _build_head_name_variants(
    heads_df: DataFrame, confirmed_df: DataFrame
) -> DataFrame:
    """Return each head name in full and without any suffix omitted by branches of multiple heads.

    These suffixes, such as 證券 or Securities, have few distinct lengths, so names are split
    only at those lengths.
    """
    suffixes = measure(
        skew_join(confirmed_df, heads_df, ["head_name"], "inner")
        .filter(F.startswith("head", "stem") & (F.col("head") != F.col("stem")))
        .groupBy(F.substr("head", F.length("stem") + 1).alias("ending"))
        .agg((F.min("head") != F.max("head")).alias("is_common"))
        .filter("is_common"),
        lengths=F.collect_set(F.length("ending")),
    )
    eligible_heads_df = heads_df.filter(F.length("head") >= _MIN_VARIANT_LENGTH)
    suffix_lengths = F.lit(sorted(suffixes.metrics["lengths"])).cast("array<int>")
    splits_df = (
        eligible_heads_df.withColumn("length", F.explode(suffix_lengths))
        .withColumn("cut", F.length("head") - F.col("length"))
        .filter(F.col("cut") >= _MIN_VARIANT_LENGTH)
        .withColumn("ending", F.right("head", "length"))
    )
    suffix_matches_df = skew_join(
        splits_df, suffixes.for_join(), ["ending"], "left_semi"
    )
    return eligible_heads_df.select("head_name", F.col("head").alias("form")).union(
        suffix_matches_df.select("head_name", F.left("head", "cut"))
    )
