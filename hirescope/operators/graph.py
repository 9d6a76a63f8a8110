"""Iterative graph algorithms that use aggregations and joins to avoid collecting high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from hirescope.kernels.components import as_stars
from hirescope.operators.partitioning import join_aggregate, choose_join_hint
from hirescope.operators.skill_lists import SkillSets
from hirescope.scratch import freeze

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that has an edge to another node with the minimum node of its `component`.

    Components are first computed locally within each partition. The large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), then merge the partial
    components and shorten long paths geometrically.
    """
    oriented = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    star_edges = freeze(
        oriented.hint("rebalance").mapInArrow(as_stars, oriented.schema)
    )
    while not _is_star_forest(star_edges):
        star_edges = freeze(_small_star(_large_star(star_edges)))
    roots = star_edges.select("low", "low").distinct()
    return star_edges.union(roots).toDF("node", "component")


def cooccurrence_pagerank(
    skill_sets: SkillSets, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each co-occurring `skill`, weighting edges by shared listings.

    The edge list is never materialised. A skill contributes the same amount per shared listing on
    every edge, so it receives each listing's total contribution minus its own. An iteration
    therefore costs one pass over the listings' skills rather than over all skill pairs.
    """
    multi_skill_sets = skill_sets.with_sizes().where("size > 1")
    nodes = freeze(
        multi_skill_sets.pairs()
        .groupBy("skill")
        .agg(F.sum(col("size") - 1).alias("strength"))
        .withColumn("id", monotonically_increasing_id())
    )
    num_nodes = max(nodes.count(), 1)
    join_hint = choose_join_hint(nodes)

    def encode_skills(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes.hint(join_hint), "skill").select("posting_id", "id")

    regular_df = encode_skills(SkillSets(multi_skill_sets.gathered).pairs())
    regular_df = (
        regular_df.repartition("posting_id")
        .sortWithinPartitions("posting_id")
        .persist()
    )
    skewed_df = (
        None
        if multi_skill_sets.scattered is None
        else freeze(encode_skills(multi_skill_sets.scattered))
    )
    scores = nodes.select("id", "strength", lit(1 / num_nodes).alias("score"))
    try:
        for step in range(1, steps + 1):
            contributions = _sum_contributions(
                scores.hint(join_hint), regular_df, skewed_df
            )
            score = (1 - damping) / num_nodes + damping * col("received")
            scores = contributions.select("id", "strength", score.alias("score"))
            # With skewed listings each iteration reads the scores three times, so always truncate the plan.
            if skewed_df is not None or (steps - step) % _CHECKPOINT_INTERVAL == 0:
                scores = freeze(scores)
    finally:
        regular_df.unpersist()
    return scores.join(nodes, "id").select("skill", "score")


def _sum_contributions(
    scores: DataFrame, regular_df: DataFrame, skewed_df: DataFrame | None
) -> DataFrame:
    """Sum each skill's incoming PageRank contributions into `received`."""

    def with_contribution(pairs: DataFrame) -> DataFrame:
        return pairs.join(scores, "id").withColumn(
            "sent", col("score") / col("strength")
        )

    listing_window = Window.partitionBy("posting_id")
    contributions = with_contribution(regular_df).withColumn(
        "pool", F.sum("sent").over(listing_window)
    )
    if skewed_df is not None:
        skewed_contributions = with_contribution(skewed_df)
        totals = skewed_contributions.groupBy("posting_id").agg(
            F.sum("sent").alias("pool")
        )
        contributions = contributions.unionByName(
            join_aggregate(skewed_contributions, totals, "posting_id")
        )
    return contributions.groupBy("id").agg(
        F.max("strength").alias("strength"),
        F.sum(col("pool") - col("sent")).alias("received"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_aggregate(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_aggregate(edges, min_neighbours, "high")
        .select(child, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("busy")
    )
    return nodes.where("busy").count() == 0
