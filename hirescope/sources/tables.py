"""Reader for a directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Row, SparkSession

from hirescope.operators.partitioning import spread
from hirescope.operators.titles import classified_listings, deduplicate_listings
from hirescope.schemas import TABLE_SCHEMAS
from hirescope.session import apply_defaults
from hirescope.settings import Skill, TitleRule
from hirescope.sources.files import read_landing_stream

# Settings are inlined into query plans as literals, so their tables must stay small.
MAX_SETTING_ROWS = 10_000


class Tables:
    """Reads large tables as DataFrames and settings tables as Python values."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to use every core for expensive per-row work."""
        return spread(self.read(name))

    def listings(self, *columns: str) -> DataFrame:
        """Return deduplicated job board listings with `posting_id` and the given columns."""
        return deduplicate_listings(self.read("job_postings"), *columns)

    def classified_listings(self, *columns: str) -> DataFrame:
        """Return `listings` with a `job_group` assigned by this directory's title rules."""
        return classified_listings(
            self.read("job_postings"), self.title_rules(), *columns
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream."""
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        return read_landing_stream(
            self.spark, f"{escaped_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
        )

    def search_terms(self) -> dict[int, str]:
        """Return the search terms keyed by their position in the search order."""
        return dict(sorted(self._setting("search_terms")))

    def state_regions(self) -> dict[str, str]:
        """Return a state-to-region mapping for the states that postings are filtered to."""
        return dict(sorted(self._setting("us_states")))

    def states(self) -> list[str]:
        return list(self.state_regions())

    def title_rules(self, table: str = "title_rules") -> list[TitleRule]:
        return sorted(TitleRule(*row) for row in self._setting(table))

    def skill_dictionary(self) -> list[Skill]:
        rows = sorted(
            self._setting("skill_dictionary"),
            key=lambda row: (row.skill_pos, row.skill),
        )
        return [Skill(row.skill, row.skill_cluster, row.boosted) for row in rows]

    def skill_names(self) -> list[str]:
        return [skill.name for skill in self.skill_dictionary()]

    def stop_words(self) -> list[str]:
        return sorted(row.word for row in self._setting("stop_words"))

    def fits_in_plan(self, name: str) -> bool:
        """Return whether a settings table is small enough to collect as Python values."""
        return len(self.read(name).take(MAX_SETTING_ROWS + 1)) <= MAX_SETTING_ROWS

    def _setting(self, name: str) -> list[Row]:
        rows = self.read(name).take(MAX_SETTING_ROWS + 1)
        if len(rows) > MAX_SETTING_ROWS:
            raise ValueError(
                f"The settings table {name} has more than {MAX_SETTING_ROWS} rows"
            )
        return rows
