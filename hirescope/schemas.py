"""Table schemas and their key columns."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when data does not match the schema that a table or job requires."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A search is one term in one extract run. Its results are ordered by page and position on the page.
SEARCH_KEY = ("run_id", "term_pos")
PAGE_KEY = (*SEARCH_KEY, "page")
RUN_POSITION_COLUMNS = ("term_pos", "page", "item_pos")
POSITION = ("run_id", *RUN_POSITION_COLUMNS)

# Deduplication keys for postings, before and after cleaning.
RAW_DEDUP_KEY = ("title", "location", "description", "posted_date")
MERGE_KEY = ("title", "city", "state", "description", "posted_date")

SEARCH_PAGES = _schema(
    run_id=_LONG,
    term_pos=_LONG,
    page=_INT,
    role=_TEXT,
    fetched_at=_TIME,
    status=_INT,
    body=_TEXT,
)
RAW_POSTINGS = _schema(
    run_id=_LONG,
    term_pos=_LONG,
    page=_INT,
    item_pos=_INT,
    fetched_at=_TIME,
    role=_TEXT,
    title=_TEXT,
    location=_TEXT,
    description=_TEXT,
    posted_date=_TEXT,
    close_date=_TEXT,
    job_grade=_TEXT,
    salary_min=_TEXT,
    salary_max=_TEXT,
    employment_type=_TEXT,
    is_remote=_FLAG,
)
POSTINGS = _schema(
    role=_TEXT,
    title=_TEXT,
    city=_TEXT,
    state=_TEXT,
    description=_TEXT,
    posted_date=_DATE,
    close_date=_DATE,
    job_grade=_TEXT,
    salary_min=_TEXT,
    salary_max=_TEXT,
    employment_type=_TEXT,
    is_remote=_FLAG,
)
POSTING_COLUMNS = tuple(POSTINGS.names)
CLEAN_POSTINGS = StructType([*(RAW_POSTINGS[name] for name in POSITION), *POSTINGS])
STORED_POSTINGS = StructType([StructField("stored_id", _LONG), *POSTINGS])

# The search API's pay period code. Only set for postings loaded from its response pages.
PAY_PERIOD_COLUMN = "pay_period"
MERGED_POSTINGS = StructType(
    [*STORED_POSTINGS, *_schema(pay_period=_TEXT, run_id=_LONG)]
)

JOB_POSTINGS = _schema(
    posting_id=_LONG,
    job_title=_TEXT,
    company=_TEXT,
    job_location=_TEXT,
    region=_TEXT,
    seniority=_TEXT,
    job_type=_TEXT,
    first_seen=_DATE,
    last_processed_time=_TEXT,
)
JOB_SKILLS = _schema(posting_id=_LONG, job_skills=_TEXT)

# Source file and 1-based record number of each CSV row.
PROVENANCE = _schema(source_file=_TEXT, record_no=_LONG)

_TITLE_RULES = _schema(rule_pos=_LONG, pattern=_TEXT, job_group=_TEXT)

TABLE_SCHEMAS = {
    "search_pages": SEARCH_PAGES,
    "raw_postings": RAW_POSTINGS,
    "stored_postings": STORED_POSTINGS,
    "job_postings": JOB_POSTINGS,
    "job_skills": JOB_SKILLS,
    "csv_drops": _schema(file_id=_LONG, dataset=_TEXT, content=_TEXT),
    "search_terms": _schema(term_pos=_LONG, role=_TEXT),
    "us_states": _schema(state=_TEXT, region=_TEXT),
    "title_rules": _TITLE_RULES,
    "proposed_title_rules": _TITLE_RULES,
    "skill_dictionary": _schema(
        skill=_TEXT, skill_pos=_LONG, skill_cluster=_TEXT, boosted=_FLAG
    ),
    "stop_words": _schema(word=_TEXT),
}


def require_columns(
    actual: StructType, expected: StructType, context: str, exact: bool = False
):
    """Raise `SchemaMismatchError` listing any missing, mistyped or (if `exact`) extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {data_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if exact:
        errors += [
            f"{name} is not expected"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatchError(f"{context}: {'; '.join(errors)}")
