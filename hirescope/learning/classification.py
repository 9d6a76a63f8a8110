"""Naive Bayes classification of a listing's role group or seniority.

The model is a table of counts. Subtracting a listing's own contribution from those counts gives
the model that would have been fitted without it, so a single fit yields leave-one-out predictions
for every listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    inline_outer,
    isnotnull,
    lit,
    ln,
    log1p,
    nullif,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from hirescope.functions.expressions import array_literal, rounded_sort_key
from hirescope.functions.text import WORD_CHARS, normalize_text
from hirescope.operators.frames import union_by_name
from hirescope.operators.partitioning import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    compute_num_partitions,
)
from hirescope.operators.ranking import value_counts
from hirescope.operators.skill_lists import SkillSets
from hirescope.scratch import freeze
from hirescope.settings import UNCLASSIFIED

# A feature needs about this many listings before its own counts outweigh the class priors.
_SMOOTHING = 20.0

# Skills mostly depend on the role and are correlated, so they predict seniority less well than
# title words.
_SKILL_WEIGHT_FOR_SENIORITY = 0.5

# Target number of (listing, feature, label) combinations scored per task.
_EVIDENCE_PER_TASK = 4_000_000
# Counts for the most frequent features are broadcast; all others go through a shuffle join.
_BROADCAST_FEATURES = 20_000


def predict_role(listings: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Return the `predicted_group` for each listing that has skills, classified or not."""
    label = nullif("job_group", lit(UNCLASSIFIED)).alias("label")
    labelled = listings.select("posting_id", label)
    pairs = SkillSets.of(skill_rows).join(labelled).frozen().pairs()
    features = pairs.withColumnRenamed("skill", "feature").withColumn(
        "weight", lit(1.0)
    )
    return predict_held_out(features).select(
        "posting_id",
        coalesce("label", lit(UNCLASSIFIED)).alias("job_group"),
        col("predicted").alias("predicted_group"),
    )


def predict_seniority(listings: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Return each listing's stated `seniority`, if any, and its `predicted_seniority`."""
    words = regexp_extract_all(
        normalize_text(col("job_title")), lit(f"[{WORD_CHARS}]+"), 0
    )
    label = col("seniority").alias("label")
    labelled = freeze(listings.select("posting_id", label, words.alias("words")))
    # The first word captures titles with no seniority prefix and gives every listing a feature.
    first_word_feature = concat_ws(" ", lit("opens with"), get("words", 0))
    title_features = labelled.select(
        "posting_id",
        "label",
        explode(array_append(array_distinct("words"), first_word_feature)).alias(
            "feature"
        ),
        lit(1.0).alias("weight"),
    )
    skill_sets = (
        SkillSets.of(skill_rows).join(labelled.select("posting_id", "label")).frozen()
    )
    skill_features = skill_sets.pairs().select(
        "posting_id",
        "label",
        concat(lit("asks for "), "skill").alias("feature"),
        lit(_SKILL_WEIGHT_FOR_SENIORITY).alias("weight"),
    )
    predictions = predict_held_out(title_features.union(skill_features))
    return predictions.toDF("posting_id", "seniority", "predicted_seniority")


def predict_held_out(features: DataFrame) -> DataFrame:
    """Return `posting_id`, `label` and the leave-one-out `predicted` label for each listing.

    `features` has one row per listing and `feature`, with the listing's `label` (null if unknown)
    and the feature's `weight`.
    """
    listings = freeze(features.select("posting_id", "label").distinct())
    class_sizes = freeze(value_counts(listings, "label").toDF("candidate", "size"))
    counts = features.groupBy("feature", col("label").alias("candidate")).count()
    class_count = when(isnotnull("candidate"), struct("candidate", "size", "count"))
    model = freeze(
        counts.join(broadcast_if_small(class_sizes), "candidate", "left")
        .groupBy("feature")
        .agg(F.sum("count").alias("uses"), collect_list(class_count).alias("tallies"))
    )

    own_count = col("label").eqNullSafe(col("candidate")).cast("int")
    num_labelled = class_sizes.agg(F.sum("size")).first()[0] or 0
    prior = try_divide(
        col("size") - own_count, num_labelled - isnotnull("label").cast("int")
    )
    feature_score = col("weight") * log1p(
        try_divide(col("count") - own_count, prior) / _SMOOTHING
    )

    # A label that shares no feature with a listing is scored on its prior alone, so it can win only
    # if it is the largest class, or the second largest when leaving the listing out changes the order.
    top_classes = class_sizes.sort(desc("size"), desc("candidate")).take(2)
    default_counts = array_literal(
        (row.asDict() | {"count": row.size} for row in top_classes),
        "struct<candidate: string, size: bigint, count: bigint>",
    )
    defaults = listings.withColumns({"weight": lit(0.0), "tallies": default_counts})
    scores = (
        _join_feature_counts(features, model, defaults)
        .groupBy("posting_id", "label", "candidate", "size")
        .agg((ln(prior) + F.sum(feature_score)).alias("score"))
    )
    sort_key = when(
        isnotnull("score"), struct(rounded_sort_key(col("score")), "candidate")
    )
    return scores.groupBy("posting_id", "label").agg(
        F.max(sort_key)["candidate"].alias("predicted")
    )


def accuracy_report(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """Return the `accuracy` and number of labelled `listings` per label and overall (null label)."""
    correct = col(label).eqNullSafe(col(predicted)).cast("int")
    labelled = predictions.where(isnotnull(label)).withColumn("correct", correct)
    return labelled.rollup(label).agg(
        count("*").alias("listings"), avg("correct").alias("accuracy")
    )


def _join_feature_counts(
    features: DataFrame, model: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Return one row per class count of each feature and of `defaults`, partitioned by listing.

    Rows are exploded by label only after the last shuffle. Frequent features are broadcast-joined
    at that point too, to avoid skew from partitioning on them.
    """
    num_rows = model.agg(F.sum(col("uses") * (size("tallies") + 1))).first()[0] or 0
    num_partitions = compute_num_partitions(
        features.sparkSession, num_rows, _EVIDENCE_PER_TASK
    )
    common = _common_features(model)
    common_keys = broadcast(common.select("feature"))
    rare = features.join(common_keys, "feature", "anti").repartition(
        num_partitions, "feature"
    )
    rare = rare.join(
        model.drop("uses").repartition(num_partitions, "feature").hint("merge"),
        "feature",
    )
    return (
        union_by_name(
            features.join(common_keys, "feature", "semi"),
            rare.drop("feature"),
            defaults,
        )
        .repartition(num_partitions, "posting_id")
        .join(broadcast(common), "feature", "left")
        .select(
            "posting_id", "label", "weight", inline_outer(coalesce("tallies", "common"))
        )
    )


def _common_features(model: DataFrame) -> DataFrame:
    """Return the most frequent features that fit in a broadcast, with class counts as `common`."""
    order = desc("uses"), "feature"
    row_bytes = octet_length(to_json(struct("feature", "tallies")))
    return freeze(
        model.orderBy(*order)
        .limit(_BROADCAST_FEATURES)
        .withColumn("bytes", F.sum(row_bytes).over(Window.orderBy(*order)))
        .where(col("bytes") <= MAX_BROADCAST_BYTES)
        .select("feature", col("tallies").alias("common"))
    )
