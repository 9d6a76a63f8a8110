"""Job market queries on roles, titles, employers and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators.ranking import value_counts
from hirescope.plans import sql_terms as sql
from hirescope.reports import postings, roles
from hirescope.sources.tables import Tables


def role_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job group's count and share of job board listings."""
    return roles.compute_market_share(Tables(spark, data_dir).classified_listings())


ROLE_SHARE_SQL = f"""
SELECT job_group, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share
FROM ({sql.LISTINGS}) GROUP BY job_group
"""


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing rows by raw job title, without normalization."""
    return value_counts(Tables(spark, data_dir).read("job_postings"), "job_title")


TITLE_COUNTS_SQL = """
SELECT job_title, count(*) AS row_count FROM job_postings WHERE job_title IS NOT NULL GROUP BY ALL
"""


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent titles, the usual starting point for writing title rules."""
    return roles.get_top_titles(Tables(spark, data_dir).read("job_postings"))


TOP_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY row_count DESC, job_title)::INT AS title_rank, *
FROM ({TITLE_COUNTS_SQL}) QUALIFY title_rank <= 20
"""


def posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listing counts, market share and month-over-month change per job group."""
    return roles.compute_trend(
        Tables(spark, data_dir).classified_listings("first_seen")
    )


POSTING_TREND_SQL = f"""
WITH dated AS (
    SELECT posting_id, job_group, date_trunc('month', first_seen)::DATE AS month
    FROM ({sql.LISTINGS}) WHERE first_seen IS NOT NULL),
calendar AS (
    SELECT job_group, unnest((
        SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS month
    FROM (SELECT DISTINCT job_group FROM dated))
SELECT *, postings / nullif(sum(postings) OVER (PARTITION BY month), 0) AS share,
    postings - lag(postings) OVER (PARTITION BY job_group ORDER BY month) AS change
FROM (
    SELECT job_group, month, count(posting_id) AS postings
    FROM calendar LEFT JOIN dated USING (job_group, month) GROUP BY ALL)
"""


def forecast_role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each job group's listing count for the next three months from its linear trend."""
    return roles.forecast_demand(
        Tables(spark, data_dir).classified_listings("first_seen")
    )


FORECAST_ROLE_DEMAND_SQL = f"""
WITH lines AS (
    SELECT job_group, max(month) AS last_month, max(x) AS last_x, unnest([1, 2, 3]) AS ahead,
        if(count(*) = 1, 0, regr_slope(postings, x)) AS slope,
        if(count(*) = 1, max(postings), regr_intercept(postings, x)) AS intercept
    FROM (SELECT *, dense_rank() OVER (ORDER BY month) AS x FROM ({POSTING_TREND_SQL}))
    GROUP BY job_group)
SELECT job_group, (last_month + to_months(ahead))::DATE AS month,
    greatest(intercept + slope * (last_x + ahead), 0) AS forecast
FROM lines
"""


def top_employers_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 employers in each job group by listing count."""
    return roles.get_top_employers(
        Tables(spark, data_dir).classified_listings("company")
    )


TOP_EMPLOYERS_BY_ROLE_SQL = f"""
SELECT job_group, row_number() OVER (
        PARTITION BY job_group ORDER BY postings DESC, employer)::INT AS employer_rank,
    employer, postings, share
FROM (
    SELECT job_group, lower({sql.strip_whitespace("company")}) AS employer, count(*) AS postings,
        count(*) / sum(count(*)) OVER (PARTITION BY job_group) AS share
    FROM ({sql.LISTINGS}) GROUP BY job_group, employer)
WHERE employer <> '' QUALIFY employer_rank <= 10
"""


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure employer concentration (Herfindahl index) per job group and world region."""
    listings = Tables(spark, data_dir).classified_listings("region", "company")
    return roles.compute_hiring_concentration(listings)


EMPLOYER_CONCENTRATION_SQL = f"""
SELECT job_group, region, sum(n)::BIGINT AS postings, count(*) AS employers,
    max(share) AS largest_share, sum(share * share) AS herfindahl
FROM (
    SELECT job_group, region, lower({sql.strip_whitespace("company")}) AS employer, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY job_group, region) AS share
    FROM ({sql.LISTINGS}) WHERE employer <> '' GROUP BY job_group, region, employer)
GROUP BY ALL
"""


def title_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts per title rule to identify unused and shadowed rules."""
    tables = Tables(spark, data_dir)
    return roles.compute_rule_coverage(
        tables.read("job_postings"), tables.title_rules()
    )


TITLE_RULE_COVERAGE_SQL = f"""
SELECT rule_pos, pattern, job_group, count(posting_id) AS matched,
    count(posting_id) FILTER (rule_pos = decider) AS decided,
    count(posting_id) FILTER (job_group <> winner) AS lost_to_other_group
FROM (
    SELECT r.*, posting_id, l.job_group AS winner,
        min(rule_pos) OVER (PARTITION BY posting_id) AS decider
    FROM title_rules r LEFT JOIN ({sql.LISTINGS}) l ON contains(lower(job_title), r.pattern))
GROUP BY ALL
"""


def reclassify_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that the proposed title rules would move between job groups."""
    tables = Tables(spark, data_dir)
    current = tables.title_rules()
    proposed = tables.title_rules("proposed_title_rules")
    return roles.compute_group_transitions(
        tables.read("job_postings"), current, proposed
    )


RECLASSIFY_AFTER_RULE_CHANGE_SQL = f"""
SELECT from_group, to_group, from_group <> to_group AS moved, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY from_group) AS share
FROM (
    SELECT job_group AS from_group, {sql.job_group("job_title", "proposed_title_rules")} AS to_group
    FROM ({sql.LISTINGS}))
GROUP BY from_group, to_group
"""


def unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent titles that match no rule."""
    tables = Tables(spark, data_dir)
    return roles.get_unmatched_titles(tables.read("job_postings"), tables.title_rules())


UNCLASSIFIED_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY postings DESC, title)::INT AS title_rank, *
FROM (
    SELECT trim(regexp_replace(lower(job_title), '{sql.SPACE}+', ' ', 'g')) AS title,
        count(DISTINCT posting_id) AS postings, count(DISTINCT job_title) AS spellings
    FROM job_postings ANTI JOIN title_rules ON contains(lower(job_title), pattern) GROUP BY title)
WHERE title <> '' QUALIFY title_rank <= 20
"""


def search_term_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job group distribution of the postings returned by each search term."""
    tables = Tables(spark, data_dir)
    return postings.count_by_job_group(
        tables.read("stored_postings"), "role", tables.title_rules()
    )


_CLASSIFIED_POSTINGS_SQL = (
    f"SELECT *, {sql.job_group('title')} AS job_group FROM stored_postings"
)
SEARCH_TERM_TITLE_GROUPS_SQL = f"""
SELECT role, job_group, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY role) AS share
FROM ({_CLASSIFIED_POSTINGS_SQL}) GROUP BY role, job_group
"""


def state_role_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's job group shares with the national shares (location quotient)."""
    tables = Tables(spark, data_dir)
    return postings.compute_role_concentration(
        tables.read("stored_postings"), tables.title_rules()
    )


STATE_ROLE_CONCENTRATION_SQL = f"""
SELECT *, postings / sum(postings) OVER (PARTITION BY state) AS state_share,
    state_share * sum(postings) OVER () / sum(postings) OVER (PARTITION BY job_group)
        AS concentration
FROM (SELECT state, job_group, count(*) AS postings FROM ({_CLASSIFIED_POSTINGS_SQL}) GROUP BY ALL)
"""


def postings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored postings by state and by city for map visualizations."""
    return postings.count_by_location(Tables(spark, data_dir).read("stored_postings"))


POSTINGS_BY_LOCATION_SQL = """
SELECT 'city' AS level, state, city, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM stored_postings GROUP BY state, city
UNION ALL
SELECT 'state', state, NULL, count(*), count(*) / sum(count(*)) OVER ()
FROM stored_postings GROUP BY state
"""


def work_terms_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize employment type, remote share and mean days open by region and role."""
    tables = Tables(spark, data_dir)
    return postings.summarize_work_terms(
        tables.read("stored_postings"), tables.state_regions()
    )


WORK_TERMS_BY_REGION_SQL = """
SELECT region, role, employment_type, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY region, role) AS type_share,
    avg(is_remote::INT) AS remote_share,
    avg(close_date - posted_date) FILTER (close_date >= posted_date) AS mean_days_open
FROM stored_postings LEFT JOIN us_states USING (state) GROUP BY region, role, employment_type
"""


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings open for applications per role and day."""
    return postings.count_open_by_day(Tables(spark, data_dir).read("stored_postings"))


OPEN_POSTINGS_DAILY_SQL = """
WITH periods AS (SELECT * FROM stored_postings WHERE close_date >= posted_date)
SELECT role, day, count(*) AS open_postings, count(*) FILTER (day = posted_date) AS opened,
    count(*) FILTER (day = close_date) AS closing
FROM (
    SELECT *, unnest(generate_series(posted_date, close_date, INTERVAL 1 DAY))::DATE AS day
    FROM periods)
WHERE day <= (SELECT max(posted_date) FROM periods) GROUP BY ALL
"""


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs posted on multiple dates, which inflate apparent demand."""
    return postings.find_reposts(Tables(spark, data_dir).read("stored_postings"))


REPOSTED_JOBS_SQL = """
SELECT min(stored_id) AS first_stored_id, title, city, state,
    count(DISTINCT posted_date) AS times_posted, min(posted_date) AS first_posted,
    max(posted_date) AS last_posted, max(gap)::INT AS longest_gap_days
FROM (
    SELECT *, posted_date - lag(posted_date) OVER (
        PARTITION BY title, city, state, description ORDER BY posted_date) AS gap
    FROM stored_postings WHERE posted_date IS NOT NULL)
GROUP BY title, city, state, description HAVING times_posted > 1
"""


def cross_posted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs cross-posted to multiple cities, which location reports count once per city."""
    return postings.find_cross_posts(Tables(spark, data_dir).read("stored_postings"))


CROSS_POSTED_JOBS_SQL = """
WITH RECURSIVE described AS (
    SELECT *, dense_rank() OVER (ORDER BY title, description) AS text_no,
        dense_rank() OVER (ORDER BY title, replace(description, city, chr(1))) AS template_no
    FROM stored_postings WHERE description <> ''),
links AS (
    SELECT DISTINCT one.text_no, other.text_no AS job
    FROM described one JOIN described other USING (template_no)),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.text_no, links.job FROM reached JOIN links ON reached.job = links.text_no)
SELECT min(stored_id) AS first_stored_id, title, count(*) AS postings,
    count(DISTINCT row(city, state)) AS cities, count(DISTINCT state) AS states
FROM described JOIN (SELECT text_no, min(job) AS job FROM reached GROUP BY ALL) USING (text_no)
GROUP BY title, job HAVING cities > 1
"""
