"""Paginate searches and write their responses to the landing zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from hirescope.etl.staging import with_item_count
from hirescope.functions.expressions import array_literal
from hirescope.operators.frames import union_by_name
from hirescope.schemas import SEARCH_KEY, SEARCH_PAGES
from hirescope.scratch import freeze
from hirescope.sources.files import HadoopPath, write_to_landing, read_landing
from hirescope.sources.search_service import SearchService

LANDED_PAGES = StructType([*SEARCH_PAGES, StructField("items", IntegerType())])


def plan_searches(runs: DataFrame, terms: Mapping[int, str]) -> DataFrame:
    """Return one search (`run_id`, `term_pos`, `role`) per distinct run and search term."""
    term_map = map_from_arrays(
        array_literal(terms, "bigint"), array_literal(terms.values())
    )
    distinct_runs = runs.select("run_id").distinct()
    return distinct_runs.select("run_id", explode(term_map).alias("term_pos", "role"))


def land_pages(
    searches: DataFrame, service: SearchService, folder: str, pages_per_wave: int = 100
) -> DataFrame:
    """Paginate each search until its first empty or failed page, and land the preceding pages.

    Returns the searches with their `stop_page`, `outcome` and count of landed `items`. All searches
    are fetched together in batches (waves). Each wave is twice the size of the previous one and is
    written as one delivery. A search starts after its last landed page, so a rerun resumes it.
    """
    spark = searches.sparkSession
    HadoopPath(spark, folder).make_folder()

    def with_progress(df: DataFrame) -> DataFrame:
        landed = read_landing(spark, folder, LANDED_PAGES).groupBy(*SEARCH_KEY)
        progress = landed.agg(
            F.max("page").alias("last_landed"), F.sum("items").alias("items")
        )
        return df.join(progress, list(SEARCH_KEY), "left").fillna(
            0, ["last_landed", "items"]
        )

    pending = with_progress(searches).select(
        *SEARCH_KEY, "role", (col("last_landed") + 1).alias("first_page")
    )
    finished = []
    while True:
        requests = pending.withColumn(
            "last_page", col("first_page") + (pages_per_wave - 1)
        )
        responses = freeze(with_item_count(service.fetch(requests)))
        stop_pages = freeze(_find_stop_pages(requests, responses))
        valid_pages = responses.join(stop_pages.drop("role"), list(SEARCH_KEY)).where(
            "page < stop_page"
        )
        write_to_landing(valid_pages.select(*LANDED_PAGES.names), folder)

        finished.append(stop_pages.where(col("outcome").isNotNull()))
        pending = stop_pages.where(isnull("outcome")).select(
            *SEARCH_KEY, "role", col("stop_page").alias("first_page")
        )
        if pending.isEmpty():
            return with_progress(union_by_name(*finished)).drop("last_landed")
        pages_per_wave *= 2


def _find_stop_pages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each search's first page without results; `outcome` is null if it is past the wave.

    A page with no response has no row. However, the stop page is either the first page of the wave
    or follows a non-empty page, so those expected pages are generated and matched to the responses.
    """
    search_columns = [*SEARCH_KEY, "role"]
    expected_and_received = union_by_name(
        requests.select(*search_columns, col("first_page").alias("page"), "last_page"),
        responses.where(col("items") > 0).select(
            *search_columns, (col("page") + 1).alias("page")
        ),
        responses.select(*search_columns, "page", "items"),
    )
    pages = expected_and_received.groupBy(*search_columns, "page").agg(
        F.max("items").alias("items"), F.max("last_page").alias("last_page")
    )
    empty_page = when(coalesce("items", lit(0)) == 0, col("page"))
    outcome = when(min_by("items", empty_page) == 0, "complete").otherwise("failed")
    return pages.groupBy(*search_columns).agg(
        F.min(empty_page).alias("stop_page"),
        when(F.min(empty_page) <= F.max("last_page"), outcome).alias("outcome"),
    )
