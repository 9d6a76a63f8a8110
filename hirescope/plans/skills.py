"""Queries on skill demand and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans import sql_terms as sql
from hirescope.reports import skill_demand, skill_network
from hirescope.sources.tables import Tables


def skill_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all skills by mention count."""
    return skill_demand.rank_by_mentions(
        Tables(spark, data_dir).read_spread("job_skills")
    )


SKILL_MENTION_COUNTS_SQL = f"""
SELECT skill, count(*) AS mentions, row_number() OVER (ORDER BY count(*) DESC, skill) AS skill_rank
FROM ({sql.MENTIONS}) GROUP BY skill
"""


def skill_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listings that require SQL, Python, at least one of them, and both."""
    tables = Tables(spark, data_dir)
    return skill_demand.compute_prevalence(
        tables.listings(), tables.read_spread("job_skills")
    )


SKILL_PREVALENCE_SQL = f"""
WITH flags AS (
    SELECT posting_id, bool_or(skill = 'sql') AS s, bool_or(skill = 'python') AS p
    FROM job_postings LEFT JOIN ({sql.SKILL_SETS}) USING (posting_id) GROUP BY posting_id)
SELECT measure, postings, postings / nullif(total, 0) AS share
FROM (
    SELECT count(*) AS total, unnest(['sql', 'python', 'any', 'all']) AS measure,
        unnest([count(*) FILTER (s), count(*) FILTER (p), count(*) FILTER (s OR p),
            count(*) FILTER (s AND p)]) AS postings
    FROM flags)
"""


def skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills within each role group by the share of its listings that require them."""
    tables = Tables(spark, data_dir)
    return skill_demand.rank_skills_by_role(
        tables.classified_listings(), tables.read("job_skills")
    )


SKILLS_BY_ROLE_SQL = f"""
SELECT job_group, skill, count(*) AS postings, count(*) / min(size) AS share,
    row_number() OVER (PARTITION BY job_group ORDER BY count(*) DESC, skill) AS skill_rank
FROM (SELECT *, count(*) OVER (PARTITION BY job_group) AS size FROM ({sql.LISTINGS}))
JOIN ({sql.SKILL_SETS}) USING (posting_id) GROUP BY job_group, skill
"""


def role_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills by gain in listing share for each (from, to) role group pair."""
    tables = Tables(spark, data_dir)
    return skill_demand.compute_role_skill_gaps(
        tables.classified_listings(), tables.read("job_skills")
    )


ROLE_SKILL_GAPS_SQL = f"""
WITH shares AS ({SKILLS_BY_ROLE_SQL}),
targets AS (
    SELECT job_group AS to_group, skill, share AS to_share,
        unnest((SELECT list(DISTINCT job_group) FROM ({sql.LISTINGS}))) AS from_group
    FROM shares),
gaps AS (
    SELECT t.*, coalesce(share, 0) AS from_share, round(to_share - from_share, 9) AS gap
    FROM targets t LEFT JOIN shares s ON s.job_group = from_group AND s.skill = t.skill)
SELECT from_group, to_group,
    row_number() OVER (PARTITION BY from_group, to_group ORDER BY gap DESC, skill)::INT AS gap_rank,
    skill, from_share, to_share
FROM gaps WHERE gap > 0 QUALIFY gap_rank <= 10
"""


def skills_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overrepresented skills per seniority level, relative to overall share."""
    tables = Tables(spark, data_dir)
    listings_df = tables.listings("seniority")
    return skill_demand.find_distinctive_skills(
        listings_df, tables.read("job_skills"), "seniority"
    )


SKILLS_BY_SENIORITY_SQL = f"""
WITH levels AS (
    SELECT *, count(*) OVER (PARTITION BY seniority) AS size, count(*) OVER () AS total
    FROM (SELECT DISTINCT posting_id, seniority FROM job_postings WHERE seniority IS NOT NULL)),
shares AS (
    SELECT seniority, skill, count(*) AS postings, count(*) / min(size) AS share,
        sum(count(*)) OVER (PARTITION BY skill) / min(total) AS overall_share
    FROM levels JOIN ({sql.SKILL_SETS}) USING (posting_id) GROUP BY seniority, skill)
SELECT *, row_number() OVER (
    PARTITION BY seniority ORDER BY round(share - overall_share, 9) DESC, skill)::INT AS skill_rank
FROM shares WHERE round(share - overall_share, 9) > 0 QUALIFY skill_rank <= 10
"""


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each skill's share of listings quarter over quarter."""
    tables = Tables(spark, data_dir)
    return skill_demand.compute_quarterly_trend(
        tables.listings("first_seen"), tables.read("job_skills")
    )


SKILL_TREND_SQL = f"""
WITH dated AS (
    SELECT DISTINCT posting_id, date_trunc('quarter', first_seen)::DATE AS quarter
    FROM job_postings WHERE first_seen IS NOT NULL),
sizes AS (SELECT quarter, count(*) AS size FROM dated GROUP BY quarter),
counts AS (
    SELECT skill, quarter, count(*) AS postings
    FROM dated JOIN ({sql.SKILL_SETS}) USING (posting_id) GROUP BY ALL)
SELECT c.*, c.postings / sizes.size AS share,
    coalesce(p.postings, 0) / earlier.size AS previous_share
FROM counts c JOIN sizes ON sizes.quarter = c.quarter
LEFT JOIN sizes earlier ON earlier.quarter + INTERVAL 3 MONTH = c.quarter
LEFT JOIN counts p ON p.skill = c.skill AND p.quarter = earlier.quarter
"""


def skill_demand_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand for each dictionary skill between search postings and job board listings."""
    tables = Tables(spark, data_dir)
    return skill_demand.compare_demand_by_source(
        tables.read_spread("stored_postings"),
        tables.listings(),
        tables.read_spread("job_skills"),
        tables.skill_names(),
    )


SKILL_DEMAND_BY_SOURCE_SQL = f"""
WITH searched AS (SELECT skill, count(*) AS n FROM ({sql.DESCRIPTION_SKILLS}) GROUP BY skill),
listed AS (
    SELECT skill, count(*) AS n
    FROM ({sql.SKILL_SETS}) SEMI JOIN job_postings USING (posting_id) GROUP BY skill)
SELECT skill, coalesce(searched.n, 0) AS search_postings,
    search_postings / (SELECT nullif(count(*), 0) FROM stored_postings) AS search_share,
    coalesce(listed.n, 0) AS board_postings,
    board_postings / (SELECT nullif(count(DISTINCT posting_id), 0) FROM job_postings) AS board_share
FROM skill_dictionary LEFT JOIN searched USING (skill) LEFT JOIN listed USING (skill)
"""


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of listing counts by seniority, region and skill cluster for dashboard filters."""
    tables = Tables(spark, data_dir)
    return skill_demand.build_listing_cube(
        tables.listings("seniority", "region"),
        tables.read_spread("job_skills"),
        tables.skill_dictionary(),
    )


SLICE_METRICS_SQL = f"""
SELECT grouping(seniority, region, skill_cluster)::INT AS rolled_up,
    seniority, region, skill_cluster, count(DISTINCT posting_id) AS postings
FROM job_postings
LEFT JOIN (SELECT * FROM ({sql.SKILL_SETS}) JOIN skill_dictionary USING (skill)) USING (posting_id)
GROUP BY CUBE (seniority, region, skill_cluster) HAVING postings > 0
"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for skill pairs."""
    return skill_network.compute_pair_lift(Tables(spark, data_dir).read("job_skills"))


_LINKS_SQL = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY skill) AS n FROM ({sql.SKILL_SETS}))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together,
    a.n AS postings_a, b.n AS postings_b
FROM members a JOIN members b ON a.posting_id = b.posting_id AND a.skill <> b.skill GROUP BY ALL
"""
_LISTING_COUNT_SQL = "(SELECT count(DISTINCT posting_id) FROM job_skills)"
SKILL_PAIRS_SQL = f"""
SELECT *, together * {_LISTING_COUNT_SQL} / (postings_a * postings_b) AS lift
FROM ({_LINKS_SQL}) WHERE skill_a < skill_b AND together >= 5
"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or more skills with a minimum support of 1% of listings."""
    return skill_network.find_frequent_skill_sets(
        Tables(spark, data_dir).read("job_skills")
    )


FREQUENT_SKILL_SETS_SQL = f"""
WITH RECURSIVE needed AS (SELECT greatest(5, {_LISTING_COUNT_SQL} / 100) AS n),
members AS MATERIALIZED (
    SELECT * FROM ({sql.SKILL_SETS})
    QUALIFY count(*) OVER (PARTITION BY skill) >= (SELECT n FROM needed)),
grown AS (
    SELECT posting_id, skill AS skills, skill AS last_skill, 1 AS set_size FROM members
    UNION ALL
    SELECT posting_id, skills || ',' || skill AS extended, skill, set_size + 1
    FROM grown JOIN members USING (posting_id) WHERE skill > last_skill
    QUALIFY count(*) OVER (PARTITION BY extended) >= (SELECT n FROM needed))
SELECT skills, set_size, count(*) AS postings, count(*) / {_LISTING_COUNT_SQL} AS share
FROM grown WHERE set_size > 1 GROUP BY skills, set_size
"""


def skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills into connected components of the Jaccard-thresholded co-occurrence graph."""
    return skill_network.cluster_skills(Tables(spark, data_dir).read("job_skills"))


SKILL_CLUSTERS_SQL = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT skill_a, skill_b FROM ({_LINKS_SQL})
    WHERE together >= 3 AND 4 * together >= postings_a + postings_b - together),
reachable AS (
    SELECT skill_a AS skill, skill_a AS other FROM strong
    UNION
    SELECT skill, skill_b FROM reachable JOIN strong ON other = skill_a)
SELECT skill, min(other) AS cluster, count(DISTINCT other) AS cluster_size,
    (SELECT count(*) FROM strong WHERE skill_a = skill) AS links
FROM reachable GROUP BY skill
"""


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centrality in the skill co-occurrence graph to identify core skills."""
    return skill_network.compute_centrality(Tables(spark, data_dir).read("job_skills"))


def skill_learning_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten skills to learn, ordered to increase listing coverage as early as possible."""
    return skill_network.suggest_learning_order(
        Tables(spark, data_dir).read("job_skills")
    )
