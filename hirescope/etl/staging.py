"""Flatten JSON result pages into one row per returned posting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode_outer,
    try_variant_get,
    when,
)

from hirescope.functions.expressions import let
from hirescope.functions.json_values import (
    as_json,
    as_text,
    first_or_self,
    parse_document,
)
from hirescope.functions.text import is_true_text
from hirescope.operators.partitioning import build_range_filter
from hirescope.schemas import PAGE_KEY, PAY_PERIOD_COLUMN, POSITION, RAW_POSTINGS
from hirescope.sources.store import Transaction

STAGING_TABLE = "staged_postings"
PAGE_PROBLEMS_TABLE = "page_problems"

_ITEMS_PATH = "$.SearchResult.SearchResultItems"

# Schema of the fields read from a result item. A type mismatch nulls only the affected field.
# Variant is used where the type varies, or where a missing key differs from a JSON null.
_ITEM_SCHEMA = """struct<MatchedObjectDescriptor: struct<
    PositionTitle: string,
    PositionLocationDisplay: string,
    UserArea: struct<Details: struct<JobSummary: variant>>,
    PublicationStartDate: string,
    ApplicationCloseDate: string,
    JobGrade: variant,
    PositionRemuneration: array<struct<
        MinimumRange: variant, MaximumRange: variant, RateIntervalCode: string>>,
    PositionSchedule: variant,
    RemoteIndicator: string
>>"""


def with_item_count(pages: DataFrame) -> DataFrame:
    """Add `items`, the number of results on the page; null if the request or parsing failed."""

    def count_items(document: Column) -> Column:
        items = try_variant_get(document, _ITEMS_PATH, "array<variant>")
        return when(document.isNotNull(), coalesce(array_size(items), lit(0)))

    item_count = let(parse_document(col("body")), count_items)
    return pages.withColumn("items", when(col("status") == 200, item_count))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into rows with the `RAW_POSTINGS` columns, pay period, `status` and `problem`.

    `problem` is null for a valid posting. An item without a descriptor, an unparseable page and an
    error response each produce a row with the reason in `problem` instead.
    """
    page_columns = [*PAGE_KEY, "fetched_at", "role", "status"]
    parsed = pages.withColumn("document", parse_document(col("body"))).select(
        *page_columns,
        isnull("document").alias("unreadable"),
        try_variant_get("document", _ITEMS_PATH, f"array<{_ITEM_SCHEMA}>").alias(
            "items"
        ),
    )
    items = parsed.select(
        *page_columns,
        "unreadable",
        posexplode_outer("items.MatchedObjectDescriptor").alias("item_pos", "posting"),
    )
    is_item = col("item_pos").isNotNull()
    problem = (
        when(col("unreadable"), "unreadable_page")
        .when(~is_item & ~col("status").eqNullSafe(200), "error_response")
        .when(is_item & isnull("posting"), "no_descriptor")
    )
    return items.where(is_item | problem.isNotNull()).select(
        *page_columns,
        "item_pos",
        *_posting_fields(col("posting")),
        problem.alias("problem"),
    )


def stage_pages(txn: Transaction, pages: DataFrame, append: bool = False) -> DataFrame:
    """Write the staging and page problems tables in one pass, and return the staged postings."""
    written = txn.route(
        flatten_pages(pages),
        when(isnull("problem"), STAGING_TABLE).otherwise(PAGE_PROBLEMS_TABLE),
        {
            STAGING_TABLE: [*RAW_POSTINGS.names, PAY_PERIOD_COLUMN],
            PAGE_PROBLEMS_TABLE: [*POSITION, "role", "fetched_at", "status", "problem"],
        },
        append,
    )
    return written[STAGING_TABLE]


def append_staged_pages(txn: Transaction, pages: DataFrame) -> DataFrame:
    """Append to the staging table and return all staged rows for the affected runs.

    Deduplication is per run, so a run that lands incrementally must be cleaned as a whole.
    """
    existing = txn.read(STAGING_TABLE) if STAGING_TABLE in txn else None
    staged = stage_pages(txn, pages, append=True)
    if existing is None:
        return staged
    in_range = existing.where(build_range_filter(staged, "run_id"))
    return staged.unionByName(
        in_range.join(staged.select("run_id").distinct(), "run_id", "semi")
    )


def _posting_fields(posting: Column) -> list[Column]:
    summary = posting["UserArea"]["Details"]["JobSummary"]
    pay = get(posting["PositionRemuneration"], 0)
    return [
        posting["PositionTitle"].alias("title"),
        posting["PositionLocationDisplay"].alias("location"),
        when(summary.isNull(), "")
        .otherwise(summary.try_cast("string"))
        .alias("description"),
        posting["PublicationStartDate"].alias("posted_date"),
        posting["ApplicationCloseDate"].alias("close_date"),
        as_json(posting["JobGrade"]).alias("job_grade"),
        as_text(pay["MinimumRange"]).alias("salary_min"),
        as_text(pay["MaximumRange"]).alias("salary_max"),
        pay["RateIntervalCode"].alias(PAY_PERIOD_COLUMN),
        let(first_or_self(posting["PositionSchedule"]), as_json).alias(
            "employment_type"
        ),
        is_true_text(posting["RemoteIndicator"]).alias("is_remote"),
    ]
