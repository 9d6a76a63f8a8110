"""Near-neighbour search over sparse unit vectors using locality-sensitive hashing (LSH).

Vectors are hashed into one bucket (`cell`) per band and compared only within that bucket, one tile
at a time. A comparison returns the best match per vector rather than all pairs, so a large cluster
of near-duplicates is resolved in linear time.

The number of bands, and hence the number of times a vector is shuffled, does not grow with the
dataset. Bucket sizes do, and each task prunes a large bucket locally without losing matches.

Boilerplate fills a bucket with vectors that overlap but fall below the similarity threshold. If such
a bucket still has unmatched vectors, it is rehashed on the terms that are rare within it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from hirescope.kernels.vectors import BLOCK_SIZE, add_band_keys, find_partners
from hirescope.operators.frames import union_by_name
from hirescope.operators.partitioning import (
    broadcast_if_small,
    join_aggregate,
    compute_num_partitions,
)
from hirescope.operators.ranking import top_k
from hirescope.scratch import freeze

TILE_SIZE = 16 * BLOCK_SIZE

# Small buckets are compared together in batches; this many batches fit in `BLOCK_SIZE`.
_PACKS_PER_BLOCK = 8
_BAND_LENGTH = 3
_VECTORS_PER_TASK = 500_000
# A term is common in a bucket if it occurs in more than this fraction of the bucket's vectors.
_COMMON_SHARE = 1 / 16
_BANDS_WITHIN_CELL = 8


def find_similar_pairs(
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
    recall: float = 0.95,
    tile_size: int = TILE_SIZE,
    idf: Sequence[float] | None = None,
) -> DataFrame:
    """Return at most one `partner` per `id` whose exact dot product, `similarity`, meets `threshold`.

    `vectors` has a unique `id`, `term_ids` and `weights`; it is read repeatedly and should be
    materialised first. A pair exactly at the threshold is found with a probability of about
    `recall`, and more similar pairs with a higher one.

    For TF-IDF vectors, optionally provide a `term_counts` column and `idf`. The counts are then
    shuffled instead of the weights, which are several times larger.
    """
    count_cols = [] if idf is None else [col("term_counts").cast("array<int>")]
    vectors = vectors.select("id", "term_ids", "weights", *count_cols)
    hashed = _assign_lsh_buckets(vectors, dimensions, threshold, recall)
    match_fn = partial(find_partners, threshold=threshold, idf=idf)
    batch_size = max(min(tile_size, BLOCK_SIZE) // _PACKS_PER_BLOCK, 2)
    matches = []
    while True:
        members, num_members, max_bucket_size = _get_bucket_members(
            hashed, vectors, batch_size
        )
        members = members.withColumn("tiles", ceil(col("size") / tile_size))
        search = _SearchPlan(
            match_fn,
            compute_num_partitions(
                vectors.sparkSession, num_members, _VECTORS_PER_TASK
            ),
        )
        batch_id = pmod("cell", lit(num_members // batch_size + 1))
        block_key = when(col("size") < batch_size, batch_id).otherwise(
            xxhash64("cell", _tile_index())
        )
        matches.append(
            _compare(_assign_to_block(members, block_key, col("seeks"), True), search)
        )
        if max_bucket_size <= tile_size:
            break
        matches = [freeze(union_by_name(*matches))]
        oversized = _split_rare_and_common_terms(members.where("tiles > 1"), matches[0])
        matches.append(
            _compare(
                _build_common_term_blocks(oversized, tile_size, batch_size), search
            )
        )
        hashed = freeze(_rebucket_by_rare_terms(oversized))

    best_match = F.max(struct("similarity", "partner")).alias("best")
    best_matches = union_by_name(*matches).groupBy("id").agg(best_match)
    return best_matches.select("id", "best.partner", "best.similarity")


class _SearchPlan(NamedTuple):
    """The matching function run on each comparison block (`find`) and the partition count (`tasks`)."""

    find: Callable[[pa.Table], pa.Table]
    tasks: int


def _assign_lsh_buckets(
    vectors: DataFrame, dimensions: int, threshold: float, recall: float
) -> DataFrame:
    """Return each `id` with one bucket per band in `cells`. A small dataset uses a single bucket."""
    num_bands, band_length = 1, 0
    if vectors.count() * _PACKS_PER_BLOCK // BLOCK_SIZE > 1:
        band_length = _BAND_LENGTH
        # The MinHash collision probability of two vectors is roughly their squared dot product.
        miss_probability = 1 - min(threshold ** (2 * band_length), recall)
        num_bands = math.ceil(math.log(1 - recall) / math.log(miss_probability))
    add_keys = partial(
        add_band_keys, dimensions=dimensions, bands=num_bands, band_length=band_length
    )
    weighted = vectors.select("id", "term_ids", "weights")
    keyed = weighted.mapInArrow(add_keys, "id long, band_keys array<long>")
    buckets = transform("band_keys", lambda key, band: xxhash64(band, key))
    return freeze(keyed.select("id", buckets.alias("cells"))).withColumn(
        "seeks", lit(True)
    )


def _get_bucket_members(
    hashed: DataFrame, vectors: DataFrame, batch_size: int
) -> tuple[DataFrame, int, int]:
    """Return the vectors to compare, their row count and the largest bucket size.

    Each row has its bucket (`cell`) and the bucket's `size`. A `size` below `batch_size` may be
    reported as 1.
    """
    assignments = _explode_buckets(hashed)
    buckets = assignments.groupBy("cell").agg(
        count("*").alias("size"), F.max("seeks").alias("open")
    )
    buckets = freeze(buckets.where("size > 1"))
    sizes = buckets.where("open").drop("open")
    num_members, max_size = sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    if num_members <= TILE_SIZE or 2 * num_members <= (
        num_assignments := assignments.count()
    ):
        # Shuffle only IDs until the buckets with something to compare are known.
        return (
            assignments.join(sizes, "cell").join(vectors, "id"),
            num_members,
            max_size,
        )

    # When most vectors share a bucket, shuffling the singletons is cheaper than filtering them out.
    large_buckets = broadcast_if_small(buckets.where(col("size") >= batch_size))
    members = _explode_buckets(hashed.join(vectors, "id")).join(
        large_buckets, "cell", "left"
    )
    return (
        members.fillna({"size": 1, "open": True}).where("open").drop("open"),
        num_assignments,
        max_size,
    )


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    return hashed.withColumn("cell", explode("cells")).drop("cells")


def _split_rare_and_common_terms(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the buckets that have unmatched vectors, and add `rare` and `central` to their members.

    `rare` holds a vector's terms that are not common in the bucket. `central` is its dot product
    with the bucket's summed common-term weights.
    """
    matched_ids = matches.select("id", lit(False).alias("seeks")).distinct()
    members = (
        members.drop("seeks").join(matched_ids, "id", "left").fillna(True, ["seeks"])
    )
    unresolved_buckets = members.where("seeks").select("cell").distinct()
    members = freeze(join_aggregate(members, unresolved_buckets, "cell"))

    entries = arrays_zip(col("term_ids").alias("term"), col("weights").alias("weight"))
    common_terms = (
        members.select("cell", "size", inline(entries))
        .groupBy("cell", "size", "term")
        .agg(count("*").alias("holders"), F.round(F.sum("weight"), 3).alias("weight"))
        .where(col("holders") > greatest(_COMMON_SHARE * col("size"), lit(2)))
        .groupBy("cell")
        .agg(map_from_entries(collect_list(struct("term", "weight"))).alias("common"))
    )

    def common_term_score(entry: Column) -> Column:
        return try_element_at("common", entry["term"]) * entry["weight"]

    centrality = aggregate(
        entries, lit(0.0), lambda acc, x: acc + zeroifnull(common_term_score(x))
    )
    rare_terms = F.filter(entries, lambda entry: common_term_score(entry).isNull())
    joined = join_aggregate(members, common_terms, "cell", "left")
    return freeze(
        joined.withColumns({"central": centrality, "rare": rare_terms}).drop("common")
    )


def _rebucket_by_rare_terms(members: DataFrame) -> DataFrame:
    """Assign new buckets keyed by a rare term, so that each is a small subset of the original."""

    def bucket_for_band(band: Column) -> Column:
        def weighted_hash(entry: Column) -> Column:
            term_hash = xxhash64("cell", band, entry["term"])
            return struct(
                -log(term_hash / 2.0**64 + 0.5) / F.pow(entry["weight"], 2),
                entry["term"],
            )

        return xxhash64("cell", array_min(transform("rare", weighted_hash))["term"])

    buckets = transform(sequence(lit(1), lit(_BANDS_WITHIN_CELL)), bucket_for_band)
    return members.where(size("rare") > 0).select(
        "id", array_distinct(buckets).alias("cells"), "seeks"
    )


def _build_common_term_blocks(
    members: DataFrame, tile_size: int, num_central: int
) -> DataFrame:
    """Build comparison blocks for matches on common terms alone, which rare-term hashing misses.

    Every unmatched vector is compared with the `num_central` most central members of its bucket.
    Those with no rare terms are also compared with every tile.
    """
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    unmatched = members.where("seeks").withColumn("tile", _tile_index())
    most_central = top_k(
        members, [desc("central"), "id"], num_central, "place", by=["cell"]
    )

    common_only = unmatched.where(size("rare") == 0)
    shard_counts = common_only.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("parties")
    )
    queries = join_aggregate(common_only, shard_counts, "cell").withColumn(
        "tile", all_tiles
    )
    queries = queries.withColumn("party", pmod(xxhash64("id"), "parties"))
    candidates = join_aggregate(members, shard_counts, "cell").withColumn(
        "tile", _tile_index()
    )
    candidates = candidates.withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )

    tile_key = xxhash64("cell", "tile")
    shard_key = xxhash64("cell", "tile", "party")
    return union_by_name(
        _assign_to_block(unmatched, tile_key, seeks=True, offered=False),
        _assign_to_block(
            most_central.withColumn("tile", all_tiles),
            tile_key,
            seeks=False,
            offered=True,
        ),
        _assign_to_block(queries, shard_key, seeks=True, offered=False),
        _assign_to_block(candidates, shard_key, seeks=False, offered=True),
    )


def _tile_index() -> Column:
    return pmod(xxhash64("id", "cell"), "tiles")


def _assign_to_block(
    df: DataFrame, meeting: Column, seeks: Column | bool, offered: bool
) -> DataFrame:
    block_cols = {"meeting": meeting, "seeks": lit(seeks), "offered": lit(offered)}
    value_col = "term_counts" if "term_counts" in df.columns else "weights"
    return df.withColumns(block_cols).select("id", "term_ids", value_col, *block_cols)


def _compare(attendees: DataFrame, search: _SearchPlan) -> DataFrame:
    match_fn, num_partitions = search
    partitioned = attendees.repartition(num_partitions, "meeting")
    return partitioned.groupBy("meeting").applyInArrow(
        lambda block: match_fn(block), "id long, partner long, similarity double"
    )
