"""Normalise and compare skill frequency profiles of groups of listings.

Profiles are sparse: a table of `owner`, `skill` and `count`, with zero counts omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from hirescope.operators.partitioning import join_aggregate


def with_normalized_weights(profiles: DataFrame) -> DataFrame:
    """Add `weight`: the counts, L2-normalised per owner."""
    norms = profiles.groupBy("owner").agg(
        sqrt(F.sum(F.pow("count", 2))).alias("length")
    )
    weight = col("count") / col("length")
    return join_aggregate(profiles, norms, "owner").select(
        *profiles.columns, weight.alias("weight")
    )


def with_cosine_similarity(
    pairs: DataFrame, left_col: str, right_col: str, profiles: DataFrame
) -> DataFrame:
    """Return distinct owner pairs that share a skill, with the `cosine` of their normalised profiles."""

    def alias_profiles(owner_col: str) -> DataFrame:
        return profiles.select("owner", "skill", "weight").toDF(
            owner_col, "skill", f"{owner_col}_weight"
        )

    joined = (
        pairs.distinct()
        .join(alias_profiles(left_col), left_col)
        .join(alias_profiles(right_col), [right_col, "skill"])
    )
    product = col(f"{left_col}_weight") * col(f"{right_col}_weight")
    return joined.groupBy(*pairs.columns).agg(F.sum(product).alias("cosine"))
