"""Exact co-occurrence counts of skills in job postings.

The counts are the Gram matrix of the posting-by-skill matrix. Each task multiplies its own
postings and emits the partial sums as one stripe per skill (Lin and Dyer, "Data-Intensive Text
Processing with MapReduce", 2010), so a pair becomes a row only if it qualifies for the result.

Three optimisations limit the cost of very large skill sets without changing any count:

* Skills too rare to reach the threshold are pruned first.
* A pair that needs `t` postings must also occur outside the `t - 1` largest sets. Those sets are
  excluded from the product; a per-skill membership bitmask completes the counts afterwards.
* Any other large set is split into tiles, which are multiplied in separate tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from hirescope.kernels.stripes import SPARED_BITS, link_counts, multiply, strong_links
from hirescope.operators.partitioning import broadcast_if_small
from hirescope.operators.skill_lists import SkillSets
from hirescope.scratch import freeze
from hirescope.session import get_shuffle_partitions

TILE_SIZE = 512


def frequent_pairs(
    skill_sets: SkillSets,
    min_together: int,
    min_jaccard: float = 0.0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs `skill_a` < `skill_b` with their joint (`together`) and per-skill posting counts.

    `min_jaccard` is the minimum fraction of postings with either skill that must have both.
    `skill_sets` is read several times and should be materialized with `freeze`.
    """
    max_excluded = min(min_together - 1, SPARED_BITS)
    skills, stripes = _build_stripes(
        skill_sets, min_together, max_excluded, min_jaccard, tile_size
    )
    pairs = stripes.mapInArrow(
        partial(strong_links, min_together=min_together),
        "a long, b long, together long",
    )
    skills = broadcast_if_small(skills)
    for side in ("a", "b"):
        details = struct("skill", "postings").alias(f"details_{side}")
        pairs = pairs.join(skills.select(col("id").alias(side), details), side)
    first = least("details_a", "details_b")
    second = greatest("details_a", "details_b")
    union_size = col("postings_a") + col("postings_b") - col("together")
    return pairs.select(
        first["skill"].alias("skill_a"),
        second["skill"].alias("skill_b"),
        "together",
        first["postings"].alias("postings_a"),
        second["postings"].alias("postings_b"),
    ).where(col("together") >= min_jaccard * union_size)


def neighbour_counts(skill_sets: SkillSets, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the distinct co-occurring skills (`neighbours`) of each `skill` that has any.

    The largest set can be excluded from the product because its members form a clique.
    """
    skills, stripes = _build_stripes(
        skill_sets, min_postings=1, spare=1, min_ratio=0.0, tile_size=tile_size
    )
    stripe_degrees = (
        stripes.mapInArrow(link_counts, "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("elsewhere"))
    )
    clique_degree = col("spared") * (skills.agg(F.sum("spared")).scalar() - 1)
    neighbours = coalesce("elsewhere", lit(0)) + clique_degree
    degrees = skills.join(stripe_degrees, "id", "left").select(
        "skill", neighbours.alias("neighbours")
    )
    return degrees.where(col("neighbours") > 0)


def _build_stripes(
    skill_sets: SkillSets,
    min_postings: int,
    spare: int,
    min_ratio: float,
    tile_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the skills (`skill`, `postings`, `spared`, `id`) and their stripes, partitioned by id.

    Up to `spare` sets larger than a tile are excluded; the `spared` bitmask has one bit for each.
    """
    large_sets = skill_sets.sizes().where(col("size") > tile_size)
    largest = large_sets.orderBy(desc("size"), "posting_id").limit(spare + 1).collect()
    bits = (
        when(col("posting_id") == row.posting_id, 1 << bit_index)
        for bit_index, row in enumerate(largest[:spare])
    )
    members = skill_sets.pairs().withColumn("bit", coalesce(*bits, lit(0)).cast("long"))
    id_prefix = shiftleft(monotonically_increasing_id(), SPARED_BITS)
    skills = freeze(
        members.groupBy("skill")
        .agg(count("*").alias("postings"), bit_or("bit").alias("spared"))
        .where(col("postings") >= min_postings)
        .withColumn("id", id_prefix + col("spared"))
    )
    encoded = members.where("bit = 0").join(broadcast_if_small(skills), "skill")
    blocks = _build_blocks(
        encoded, large_sets if len(largest) > spare else None, tile_size
    )
    stripes = blocks.mapInArrow(
        partial(multiply, min_ratio=min_ratio),
        "id long, partners array<long>, counts array<int>",
    )
    return skills, stripes.repartition("id").sortWithinPartitions("id")


def _build_blocks(
    members: DataFrame, large_sets: DataFrame | None, tile_size: int
) -> DataFrame:
    """Build the `left` and `right` factors: a set paired with itself, or two tiles of a large set."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    tile_count = lit(1)
    if large_sets is not None:
        members = members.join(large_sets, "posting_id", "left")
        tile_count = coalesce(ceil(col("size") / tile_size), tile_count)
    tiles = (
        members.withColumn("tiles", tile_count)
        .withColumn("tile", pmod(xxhash64("id"), "tiles"))
        .repartition(num_partitions, "posting_id", "tile")
        .groupBy("posting_id", "tile", "tiles")
        .agg(collect_list(struct("id", "postings")).alias("members"))
    )
    single_tile_blocks = (
        tiles.where("tiles = 1").select("members", "members").toDF("left", "right")
    )
    if large_sets is None:
        return single_tile_blocks
    large_set_tiles = tiles.where("tiles > 1")
    replicated_tiles = large_set_tiles.select(
        "posting_id",
        col("tile").alias("origin"),
        col("members").alias("visitors"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    tile_pairs = replicated_tiles.join(large_set_tiles, ["posting_id", "tile"])
    repartitioned = tile_pairs.repartition(
        num_partitions, "posting_id", "origin", "tile"
    )
    return single_tile_blocks.union(repartitioned.select("visitors", "members"))
