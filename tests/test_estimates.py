"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from hirescope.plans import sketches
from hirescope.plans import sql_terms as sql
from hirescope.reports import estimates
from tests.support import run_sql, to_tuples


def test_approx_salary_quartiles_within_one_percent_rank_error(spark, data_dir):
    query = f"""SELECT role, state, list(pay)
        FROM (SELECT *, {sql.SALARY_MIDPOINT} AS pay FROM stored_postings)
        WHERE pay IS NOT NULL GROUP BY ROLLUP (role, state) HAVING count(*) > 0"""
    exact = {
        (role, state): salaries
        for role, state, salaries in to_tuples(run_sql(query, data_dir))
    }
    approx = to_tuples(sketches.approx_salary_quartiles(spark, data_dir))
    assert len(approx) == len(exact)
    for role, state, count, *quartiles in approx:
        salaries = exact[role, state]
        assert count == len(salaries) and quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                sum(salary < estimate for salary in salaries)
                <= (quantile + 0.01) * count
            )
            assert (
                sum(salary <= estimate for salary in salaries)
                >= (quantile - 0.01) * count
            )


def test_approx_employers_per_skill_within_tolerance(spark, data_dir):
    query = f"""SELECT skill, count(DISTINCT posting_id),
            count(DISTINCT nullif(lower({sql.strip_whitespace("company")}), ''))
        FROM job_postings JOIN ({sql.SKILL_SETS}) USING (posting_id) GROUP BY skill"""
    exact = sorted(to_tuples(run_sql(query, data_dir)))
    assert sorted(to_tuples(sketches.approx_employers_per_skill(spark, data_dir))) == [
        (skill, posting_count, pytest.approx(employer_count, rel=0.03))
        for skill, posting_count, employer_count in exact
    ]


def test_approx_distinct_postings_from_daily_sketches_within_tolerance(spark, data_dir):
    query = f"""SELECT role, date_trunc('month', fetched_at)::DATE AS month, count(*) AS n,
            count(DISTINCT row({sql.RAW_DEDUP_KEY}))
        FROM raw_postings GROUP BY CUBE (role, month) HAVING n > 0"""
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(query, data_dir))}
    approx = {
        row[:3]: row[3]
        for row in to_tuples(sketches.approx_distinct_postings(spark, data_dir))
    }
    assert approx == pytest.approx(exact, rel=0.03)


def test_approx_frequent_skills_within_error_bounds(spark, data_dir):
    query = f"SELECT skill, count(*) FROM ({sql.MENTIONS}) GROUP BY skill"
    exact = dict(to_tuples(run_sql(query, data_dir)))
    total = sum(exact.values())
    approx = to_tuples(sketches.approx_frequent_skills(spark, data_dir))
    assert {skill for skill, _, _ in approx} >= {
        s for s, n in exact.items() if n >= 0.005 * total
    }
    for skill, mentions, total_mentions in approx:
        assert total_mentions == total and exact[skill] >= 0.003 * total
        assert abs(mentions - exact[skill]) <= 0.001 * total


def test_frequent_skills_are_found_when_long_tail_exceeds_sketch_size(spark):
    skill_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 400 = 1 THEN 'out' ELSE string(id) END"
    skills_df = spark.range(400_000).selectExpr(
        "id AS posting_id", f"{skill_expr} AS job_skills"
    )
    approx = to_tuples(estimates.estimate_frequent_skills(skills_df))
    assert approx == [("in", pytest.approx(2000, abs=400), 400_000)]
