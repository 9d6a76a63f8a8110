"""The library's basic definitions in DuckDB SQL, shared by the statements beside the queries."""

SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"

POSTING_COLUMNS = """role, title, city, state, description, posted_date, close_date, job_grade,
    salary_min, salary_max, employment_type, is_remote"""
MERGE_KEY = "title, city, state, description, posted_date"
RAW_DEDUP_KEY = "title, location, description, posted_date"
POSITION_COLUMNS = "run_id, term_pos, page, item_pos"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def parse_iso_date(text: str) -> str:
    time = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)?"
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d([T ]{time})?')
        THEN try_cast(left({text}, 10) AS DATE) END"""


def parse_amount(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{1,12}}(\.\d\d?)?')
        THEN try_cast({text} AS DECIMAL(15, 2)) END"""


def mentions_skill(text: str, skill: str) -> str:
    # Swapping the skill for a capital, which lower-cased text lacks, keeps the pattern constant.
    return f"""coalesce(regexp_matches(replace(lower({text}), {skill}, 'X'),
        '(^|{NON_WORD_CHAR})X($|{NON_WORD_CHAR})'), false)"""


def job_group(title: str, rules: str = "title_rules") -> str:
    return f"""coalesce((SELECT arg_min(rules.job_group, rule_pos) FROM {rules} rules
        WHERE contains(lower({title}), pattern)), 'Other')"""


def deduplicate_staged(staged: str) -> str:
    return f"""SELECT * FROM {staged} QUALIFY row_number() OVER (
        PARTITION BY run_id, {RAW_DEDUP_KEY} ORDER BY term_pos, page, item_pos) = 1"""


def clean_staged(staged: str) -> str:
    return f"""SELECT {POSITION_COLUMNS}, {POSTING_COLUMNS} FROM (
        SELECT * REPLACE ({DECODED_FIELDS}), {CITY_AND_STATE} FROM ({deduplicate_staged(staged)})
    ) WHERE state IN (SELECT state FROM us_states)"""


def upsert_postings(incoming: str) -> str:
    return f"""SELECT * FROM (SELECT * FROM stored_postings UNION ALL BY NAME ({incoming}))
    QUALIFY row_number() OVER (PARTITION BY {MERGE_KEY} ORDER BY
        run_id DESC NULLS LAST, term_pos DESC, page DESC, item_pos DESC, stored_id DESC) = 1"""


SALARY_MIDPOINT = (
    f"(({parse_amount('salary_min')}) + ({parse_amount('salary_max')}))::DOUBLE / 2"
)

RAW_STATE = strip_whitespace("substr(location, nullif(instr(location, ','), 0) + 1)")
_RAW_CITY = strip_whitespace("regexp_extract(location, '^[^,]*')")
CITY_AND_STATE = f"""
    CASE {_RAW_CITY} WHEN 'Multiple Locations' THEN 'Various Cities'
        ELSE {_RAW_CITY} END AS city,
    coalesce({RAW_STATE}, 'Multiple Locations') AS state"""

_SCHEDULE_CODE = """CASE json_type(try_cast(employment_type AS JSON))
    WHEN 'OBJECT' THEN try_cast(employment_type AS JSON) ->> '$.Code'
    WHEN 'ARRAY' THEN employment_type
    ELSE try_cast(employment_type AS JSON) ->> '$' END"""
DECODED_FIELDS = f"""
    CASE json_type(try_cast(job_grade AS JSON))
        WHEN 'ARRAY' THEN try_cast(job_grade AS JSON) ->> '$[0].Code'
        WHEN 'OBJECT' THEN job_grade
        ELSE try_cast(job_grade AS JSON) ->> '$' END AS job_grade,
    CASE {_SCHEDULE_CODE}
        WHEN '1' THEN 'Full-Time' WHEN '2' THEN 'Part-Time' WHEN '3' THEN 'Shift Work'
        WHEN '4' THEN 'Intermittent' WHEN '5' THEN 'Job Share' WHEN '6' THEN 'On-Call'
        ELSE {_SCHEDULE_CODE} END AS employment_type,
    {parse_iso_date("posted_date")} AS posted_date,
    {parse_iso_date("close_date")} AS close_date"""

# Each page once, with its number of items; null if it failed.
PAGES_WITH_ITEM_COUNTS = """SELECT DISTINCT run_id, term_pos, page, role, fetched_at,
    CASE WHEN status = 200 AND json_valid(body) THEN coalesce(
        json_array_length(try_cast(body AS JSON), '$.SearchResult.SearchResultItems'), 0)
    END::BIGINT AS items FROM search_pages"""

SKILL_ITEMS = f"""list_filter(
    list_transform(string_split(coalesce(job_skills, ''), ','),
        lambda item: lower({strip_whitespace("item")})),
    lambda item: item <> '')"""
MENTIONS = f"SELECT posting_id, unnest({SKILL_ITEMS}) AS skill FROM job_skills"
SKILL_SETS = f"SELECT DISTINCT * FROM ({MENTIONS})"
LISTINGS = f"""SELECT *, {job_group("job_title")} AS job_group
    FROM (SELECT DISTINCT * FROM job_postings)"""

DESCRIPTION_SKILLS = f"""SELECT stored_id, skill, skill_pos FROM stored_postings JOIN skill_dictionary
    ON {mentions_skill("description", "skill")}"""
