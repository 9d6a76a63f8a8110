"""Operators on the job board's skills rows: `posting_id` and the comma-separated `job_skills`.

A listing may have several rows. *Mentions* count every item of every row, while a listing's *skill
set* contains its distinct skills.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    bit_get,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    posexplode_outer,
    shiftright,
    size,
    when,
)

from hirescope.functions.expressions import array_literal, lookup
from hirescope.functions.skills import parse_skill_list
from hirescope.operators.partitioning import join_aggregate, split_skewed_keys
from hirescope.operators.ranking import with_row_index
from hirescope.scratch import freeze
from hirescope.session import get_shuffle_partitions

# Maximum number of skills rows per listing to collect in a single task.
MAX_COLLECTED_ROWS = 200


class ColumnNameConflictError(ValueError):
    """Raised when a skill name conflicts with an existing column name."""


@dataclass(frozen=True)
class SkillSets:
    """The distinct skills of every listing, with skewed listings stored separately.

    Nearly all listings have one or two rows. Their lists are shuffled once as unparsed strings and
    stored as one array per listing in `gathered`. Skewed listings are never collected into an array:
    they are stored in `scattered`, one row per skill, partitioned by listing and skill.
    """

    gathered: DataFrame
    scattered: DataFrame | None = None

    @classmethod
    def of(cls, skill_rows: DataFrame) -> SkillSets:
        regular_df, skewed_df = split_skewed_keys(
            skill_rows, "posting_id", MAX_COLLECTED_ROWS
        )
        combined_skills = concat_ws(",", collect_list("job_skills"))
        # Use a fixed partition count because the rows are exploded after this shuffle.
        gathered = (
            regular_df.repartition(
                get_shuffle_partitions(skill_rows.sparkSession), "posting_id"
            )
            .groupBy("posting_id")
            .agg(array_distinct(parse_skill_list(combined_skills)).alias("skills"))
        )
        return cls(
            gathered,
            None if skewed_df is None else explode_mentions(skewed_df).distinct(),
        )

    def pairs(self) -> DataFrame:
        """Return one row per listing and `skill`, including any added columns."""
        # With a plain explode, Spark would parse each list a second time to filter out empty ones.
        pairs = self.gathered.withColumn("skill", explode_outer("skills")).drop(
            "skills"
        )
        pairs = pairs.where(col("skill").isNotNull())
        return pairs if self.scattered is None else pairs.unionByName(self.scattered)

    def sizes(self) -> DataFrame:
        """Return the `size` of each set by `posting_id`. Empty sets may be omitted."""
        sizes = self.gathered.select(
            "posting_id", size("skills").cast("long").alias("size")
        )
        if self.scattered is None:
            return sizes
        return sizes.union(self.scattered.groupBy("posting_id").count())

    def with_sizes(self) -> SkillSets:
        """Add a `size` column with the number of skills in each set."""
        gathered = self.gathered.withColumn("size", size("skills").cast("long"))
        if self.scattered is None:
            return SkillSets(gathered)
        sizes = self.scattered.groupBy("posting_id").agg(count("*").alias("size"))
        return SkillSets(gathered, join_aggregate(self.scattered, sizes, "posting_id"))

    def where(self, condition: Column | str) -> SkillSets:
        """Filter the sets by a condition on their added columns."""
        return self._each(lambda df: df.where(condition))

    def join(self, listings: DataFrame) -> SkillSets:
        """Inner join the sets to `listings`, which must have one row per `posting_id`."""
        return self._each(lambda df: df.join(listings, "posting_id"))

    def lacking(self, skills: Sequence[str]) -> SkillSets:
        """Return the sets that contain none of `skills`."""
        gathered = self.gathered.where(~arrays_overlap("skills", array_literal(skills)))
        if self.scattered is None:
            return SkillSets(gathered)
        excluded_ids = self.scattered.where(col("skill").isin(list(skills))).select(
            "posting_id"
        )
        return SkillSets(
            gathered, self.scattered.join(excluded_ids, "posting_id", "left_anti")
        )

    def frozen(self) -> SkillSets:
        """Materialise the sets for reuse."""
        return self._each(freeze)

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> SkillSets:
        scattered = None if self.scattered is None else transform(self.scattered)
        return SkillSets(transform(self.gathered), scattered)


def explode_mentions(skill_rows: DataFrame) -> DataFrame:
    """Return one (`posting_id`, `skill`) row per mention."""
    skills = parse_skill_list(col("job_skills"))
    return skill_rows.select("posting_id", explode(skills).alias("skill"))


def count_mentions(skill_rows: DataFrame) -> DataFrame:
    """Count the `mentions` of each `skill`."""
    mentions = skill_rows.select(
        explode(parse_skill_list(col("job_skills"))).alias("skill")
    )
    return mentions.groupBy("skill").agg(count("*").alias("mentions"))


def top_skills(skill_rows: DataFrame, k: int = 10) -> list[str]:
    """Return the `k` most mentioned skills in descending order, breaking ties alphabetically."""
    top_skills = count_mentions(skill_rows).orderBy(desc("mentions"), "skill").limit(k)
    return [row.skill for row in top_skills.collect()]


def to_long_format(skill_rows: DataFrame) -> DataFrame:
    """Return one row per mention with its source `row_id`; an empty list yields one null row."""
    indexed = with_row_index(
        skill_rows, ["posting_id", "job_skills"], "row_id", start=0
    )
    exploded_skills = posexplode_outer(parse_skill_list(col("job_skills"))).alias(
        "item_pos", "skill"
    )
    return indexed.select("*", exploded_skills).select(
        "row_id", "item_pos", "posting_id", "skill"
    )


def one_hot_encode(
    df: DataFrame,
    column: str,
    skills: Sequence[str],
    prefix: str | None = None,
    prefix_all: bool = False,
) -> DataFrame:
    """Add a 0/1 column named after each skill, indicating whether the array `column` contains it.

    A name that conflicts with an existing column is prefixed with `prefix`; if there is no prefix
    that makes it unique, `ColumnNameConflictError` is raised. With `prefix_all`, every indicator
    column is prefixed and replaces any existing column of that name.
    """
    if prefix_all:
        df = df.drop(*(prefix + skill for skill in skills))
    existing_cols = {name.lower() for name in df.columns}

    def resolve_column_name(skill: str) -> str:
        if prefix_all:
            return prefix + skill
        if skill.lower() not in existing_cols:
            return skill
        if not prefix or (prefix + skill).lower() in existing_cols.union(skills):
            raise ColumnNameConflictError(
                f"The skill {skill!r} needs a prefix that makes its name unique"
            )
        return prefix + skill

    indicators = {
        resolve_column_name(skill): array_contains(column, skill) for skill in skills
    }
    return df.select(
        "*",
        *(has_skill.cast("int").alias(name) for name, has_skill in indicators.items()),
    )


def with_skill_labels(
    listings: DataFrame, skill_rows: DataFrame, label_by_skill: Mapping[str, str]
) -> DataFrame:
    """Add `labels`: the sorted, distinct labels of a listing's skills, taken from a small mapping.

    The skills rows are reduced to one bitmask per listing before the shuffle, so this is cheaper
    than `SkillSets` when only a few skills matter.
    """
    labels = sorted(set(label_by_skill.values()))
    bit_positions = {
        skill: labels.index(label) for skill, label in label_by_skill.items()
    }
    mapped_skills = array_intersect(
        parse_skill_list(col("job_skills")), array_literal(bit_positions)
    )
    skill_bits = skill_rows.select(
        "posting_id", explode(mapped_skills).alias("skill")
    ).withColumn("place", lookup(col("skill"), bit_positions, "int"))
    # One bit per label and 64 bits per word; shift amounts are taken modulo 64.
    bit = expr("shiftleft(1L, place)")
    word_index = shiftright("place", 6)
    words = (
        bit_or(when(word_index == index, bit)) for index in range(len(labels) // 64 + 1)
    )
    masks = skill_bits.groupBy("posting_id").agg(array(*words).alias("_mask"))
    matched_labels = F.filter(
        array_literal(labels),
        lambda _, pos: bit_get(get("_mask", shiftright(pos, 6)), pos % 64) == 1,
    )
    return (
        listings.join(masks, "posting_id", "left")
        .withColumn("labels", matched_labels)
        .drop("_mask")
    )
