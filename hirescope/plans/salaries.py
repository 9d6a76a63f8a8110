"""Queries on advertised pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.etl import loads
from hirescope.plans import sql_terms as sql
from hirescope.plans.extraction import STAGED_PAGES_SQL
from hirescope.plans.loading import MERGED_PAGES_SQL
from hirescope.reports import pay
from hirescope.scratch import create_scratch_dir
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables

_PAYS_SQL = f"SELECT *, {sql.SALARY_MIDPOINT} AS pay FROM stored_postings"
_AMOUNTS_SQL = """min(pay) AS min_pay, quantile_cont(pay, 0.25) AS q1_pay,
    median(pay) AS median_pay, quantile_cont(pay, 0.75) AS q3_pay, max(pay) AS max_pay,
    avg(pay) AS mean_pay"""
_SUMMARY_SQL = f"count(stored_id) AS postings, count(pay) AS with_pay, {_AMOUNTS_SQL}"


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay summary statistics for each search role."""
    return pay.summarize_pay(Tables(spark, data_dir).read("stored_postings"), ["role"])


SALARY_BY_ROLE_SQL = f"SELECT role, {_SUMMARY_SQL} FROM ({_PAYS_SQL}) GROUP BY role"


def yearly_pay_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search pages, annualize pay by pay period and summarize it for each search role."""
    tables = Tables(spark, data_dir)
    extract_path = f"{create_scratch_dir(spark, 'extract')}/postings"
    target = Store.temporary(spark, "postings")
    postings_df = loads.run_etl(
        tables.read_spread("search_pages"), extract_path, target, tables.states()
    )
    return pay.summarize_annual_pay(postings_df, ["role"])


YEARLY_PAY_BY_ROLE_SQL = f"""
SELECT role, count(*) AS postings, count(pay) AS with_pay,
    count(pay) FILTER (pay_period = 'PH') AS hourly, count(stated) - count(pay) AS unknown_period,
    {_AMOUNTS_SQL}
FROM (
    SELECT role, pay_period, {sql.SALARY_MIDPOINT} AS stated,
        stated * CASE pay_period WHEN 'PA' THEN 1 WHEN 'PH' THEN 2080 END AS pay
    FROM ({MERGED_PAGES_SQL})
    JOIN (SELECT {sql.POSITION_COLUMNS}, pay_period FROM ({STAGED_PAGES_SQL})) USING ({sql.POSITION_COLUMNS}))
GROUP BY role
"""


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay summary statistics for the postings that mention each dictionary skill."""
    tables = Tables(spark, data_dir)
    return pay.summarize_pay_by_skill(
        tables.read_spread("stored_postings"), tables.skill_names()
    )


SALARY_BY_SKILL_SQL = f"""
SELECT skill, {_SUMMARY_SQL}
FROM skill_dictionary LEFT JOIN ({sql.DESCRIPTION_SKILLS}) USING (skill)
LEFT JOIN ({_PAYS_SQL}) USING (stored_id) GROUP BY skill
"""


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median pay with and without each skill, controlling for role."""
    tables = Tables(spark, data_dir)
    return pay.compute_skill_premium(
        tables.read_spread("stored_postings"), tables.skill_names()
    )


SKILL_SALARY_PREMIUM_SQL = f"""
SELECT role, skill, count(skill_pos) AS with_skill, count(*) - count(skill_pos) AS without_skill,
    median(pay) FILTER (skill_pos IS NOT NULL) AS median_with,
    median(pay) FILTER (skill_pos IS NULL) AS median_without,
    median_with / nullif(median_without, 0) AS pay_ratio
FROM (
    SELECT stored_id, role, pay, unnest((SELECT list(skill) FROM skill_dictionary)) AS skill
    FROM ({_PAYS_SQL}) WHERE pay IS NOT NULL)
LEFT JOIN ({sql.DESCRIPTION_SKILLS}) USING (stored_id, skill) GROUP BY role, skill
"""


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median pay by role, region and quarter, with the year-over-year ratio."""
    tables = Tables(spark, data_dir)
    return pay.compute_quarterly_trend(
        tables.read("stored_postings"), tables.state_regions()
    )


SALARY_TREND_SQL = f"""
WITH medians AS (
    SELECT role, region, date_trunc('quarter', posted_date)::DATE AS quarter, count(*) AS postings,
        median(pay) AS median_pay
    FROM ({_PAYS_SQL}) LEFT JOIN us_states USING (state)
    WHERE pay IS NOT NULL AND posted_date IS NOT NULL GROUP BY ALL)
SELECT later.*, later.median_pay / nullif(earlier.median_pay, 0) AS year_ratio
FROM medians later LEFT JOIN medians earlier ON later.role = earlier.role
    AND later.region IS NOT DISTINCT FROM earlier.region
    AND later.quarter = earlier.quarter + INTERVAL 1 YEAR
"""


def pay_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's pay percentile rank within its role, nationally and in its state."""
    return pay.compute_percentile_ranks(Tables(spark, data_dir).read("stored_postings"))


PAY_STANDING_SQL = f"""
SELECT stored_id, role, state, pay,
    cume_dist() OVER (PARTITION BY role ORDER BY pay) AS role_fraction,
    cume_dist() OVER (PARTITION BY role, state ORDER BY pay) AS state_fraction
FROM ({_PAYS_SQL}) WHERE pay IS NOT NULL
"""
