"""Exact frequent itemset mining.

Itemsets are extended one item at a time. Each task counts the current candidates in its own baskets
and only the counts are aggregated (Agrawal and Shafer, "Parallel Mining of Association Rules", 1996).
Baskets are not shuffled, and memory use depends on the number of candidates, not of baskets. Falls
back to Spark's FP-growth when there are too many candidates to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, groupby, islice

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sort_array

from hirescope.kernels.bitmaps import count_candidates, to_bitmaps
from hirescope.operators.frames import literal_df
from hirescope.operators.skill_lists import SkillSets
from hirescope.scratch import freeze

MAX_CANDIDATES = 200_000

_Itemset = tuple[int, ...]


def find_frequent_itemsets(
    skill_sets: SkillSets, min_baskets: int, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Return the sorted `items` and `baskets` count of each frequent set of two or more skills.

    `skill_sets` is read several times and should be materialised first.
    """
    frequent_skills = (
        skill_sets.pairs().groupBy("skill").count().where(col("count") >= min_baskets)
    )
    baskets = skill_sets.gathered.select("skills")
    if skill_sets.scattered is not None:
        # Once filtered to frequent skills, even the largest set is small enough to collect into an array.
        skewed_groups = skill_sets.scattered.join(frequent_skills, "skill").groupBy(
            "posting_id"
        )
        baskets = baskets.union(
            skewed_groups.agg(collect_list("skill")).drop("posting_id")
        )

    items = [
        row.skill
        for row in frequent_skills.orderBy("skill").limit(max_candidates + 2).collect()
    ]
    support_counts = _run_apriori(baskets, items, min_baskets, max_candidates)
    if support_counts is None:
        return _run_fp_growth(baskets, min_baskets)
    rows = (
        ([items[index] for index in itemset], count)
        for itemset, count in support_counts.items()
    )
    return literal_df(baskets.sparkSession, rows, "items array<string>, baskets bigint")


def _run_apriori(
    baskets: DataFrame, items: Sequence[str], min_baskets: int, candidate_budget: int
) -> dict[_Itemset, int] | None:
    """Return each frequent itemset's support count, or None if `candidate_budget` is exceeded."""
    support_counts: dict[_Itemset, int] = {}
    itemsets = [(index,) for index in range(len(items))]
    bitmaps = None
    while candidates := list(
        islice(_generate_candidates(itemsets), candidate_budget + 1)
    ):
        candidate_budget -= len(candidates)
        if candidate_budget < 0:
            return None
        if bitmaps is None:
            encode_fn = partial(to_bitmaps, items=items)
            bitmaps = freeze(baskets.mapInArrow(encode_fn, "bitmaps binary"))
        count_fn = partial(
            count_candidates, item_count=len(items), candidates=np.array(candidates)
        )
        totals = (
            bitmaps.mapInArrow(count_fn, "candidate long, baskets long")
            .groupBy("candidate")
            .agg(F.sum("baskets").alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        frequent = {candidates[row.candidate]: row.baskets for row in totals.collect()}
        support_counts.update(frequent)
        itemsets = sorted(frequent)
    return support_counts


def _generate_candidates(itemsets: Sequence[_Itemset]) -> Iterator[_Itemset]:
    """Yield the (k+1)-itemsets whose k-subsets are all in `itemsets`, which must be sorted."""
    frequent = set(itemsets)
    for prefix, group in groupby(itemsets, key=lambda itemset: itemset[:-1]):
        for suffix in combinations([itemset[-1] for itemset in group], 2):
            candidate = prefix + suffix
            if frequent.issuperset(combinations(candidate, len(candidate) - 1)):
                yield candidate


def _run_fp_growth(baskets: DataFrame, min_baskets: int) -> DataFrame:
    # FP-growth rounds fractional support up to a count; subtracting 0.5 keeps the threshold exact.
    min_support = (min_baskets - 0.5) / baskets.count()
    itemsets = (
        FPGrowth(itemsCol="skills", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.where(size("items") > 1).select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
