"""Text analysis queries on posting descriptions: TF-IDF, keywords and skill matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, size

from hirescope.etl import loads
from hirescope.operators.dictionary import collect_matched_skills
from hirescope.operators.tfidf import TfidfModel, build_vocabulary, count_terms
from hirescope.plans import sql_terms as sql
from hirescope.plans.loading import CLEAN_PAGES_SQL
from hirescope.reports import keywords
from hirescope.schemas import MERGE_KEY, POSITION
from hirescope.scratch import create_scratch_dir
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables


def description_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each description, excluding stop words."""
    tables = Tables(spark, data_dir)
    documents_df = tables.read_spread("stored_postings").select(
        "stored_id", "description"
    )
    return count_terms(documents_df, "description", tables.stop_words())


def _term_counts_sql(key: str, table: str) -> str:
    tokens_expr = r"regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}')"
    return f"""
    SELECT {key}, term, count(*) AS occurrences
    FROM (SELECT {key}, unnest({tokens_expr}) AS term FROM {table})
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL"""


DESCRIPTION_TERM_COUNTS_SQL = _term_counts_sql("stored_id", "stored_postings")


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the 1,000 most frequent terms, with their index and IDF."""
    tables = Tables(spark, data_dir)
    stored_df = tables.read_spread("stored_postings")
    return build_vocabulary(stored_df, "description", tables.stop_words())


def _vocabulary_sql(key: str, table: str) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
        total AS occurrences, documents,
        ln((1 + (SELECT count(*) FROM {table})) / (1 + documents)) + 1 AS idf
    FROM (
        SELECT term, sum(occurrences)::BIGINT AS total, count(*) AS documents
        FROM ({_term_counts_sql(key, table)}) GROUP BY term ORDER BY total DESC, term LIMIT 1000)"""


DESCRIPTION_VOCABULARY_SQL = _vocabulary_sql("stored_id", "stored_postings")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero TF-IDF weights of each description, with and without skill boosting."""
    stored_df, model = _fit_tfidf(Tables(spark, data_dir))
    return keywords.compute_term_weights(stored_df, model, "stored_id")


def _weights_sql(
    key: str, table: str, vocabulary_sql: str = DESCRIPTION_VOCABULARY_SQL
) -> str:
    return f"""
    SELECT *, weight * if(term IN (SELECT skill FROM skill_dictionary WHERE boosted), 3, 1)
        AS boosted_weight
    FROM (
        SELECT {key}, term, c.occurrences * idf
            / sqrt(sum(pow(c.occurrences * idf, 2)) OVER (PARTITION BY {key})) AS weight
        FROM ({_term_counts_sql(key, table)}) c JOIN ({vocabulary_sql}) USING (term))"""


TFIDF_WEIGHTS_SQL = _weights_sql("stored_id", "stored_postings")


def extract_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords of each stored posting by skill-boosted TF-IDF weight."""
    tagged_df = keywords.with_keywords(*_fit_tfidf(Tables(spark, data_dir)))
    return tagged_df.select(
        "stored_id", concat_ws(",", "top_keywords").alias("top_keywords")
    )


_BEST_TERMS_SQL = "list(term ORDER BY round(boosted_weight, 9) DESC, term)[:10]"
EXTRACT_TOP_KEYWORDS_SQL = f"""
SELECT stored_id, coalesce(array_to_string({_BEST_TERMS_SQL}, ','), '') AS top_keywords
FROM stored_postings LEFT JOIN ({TFIDF_WEIGHTS_SQL}) USING (stored_id) GROUP BY stored_id
"""


def keywords_for_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from staged postings using a saved vocabulary; count out-of-vocabulary tokens."""
    tables = Tables(spark, data_dir)
    stop_words = tables.stop_words()
    vocabulary_df = build_vocabulary(
        tables.read_spread("stored_postings"), "description", stop_words
    )
    with Store.temporary(spark, "vocabulary").update() as txn:
        saved_vocabulary_df = txn.replace("vocabulary", vocabulary_df)
    model = TfidfModel.from_vocabulary(saved_vocabulary_df, _get_boosted_skills(tables))
    staged_df = tables.read("raw_postings").select(*POSITION, "description").distinct()
    return keywords.with_keywords_and_drift(staged_df, model, stop_words).select(
        *POSITION,
        concat_ws(",", "top_keywords").alias("top_keywords"),
        "unknown_tokens",
    )


_STAGED_SQL = "(SELECT DISTINCT * FROM raw_postings)"
KEYWORDS_FOR_NEW_POSTINGS_SQL = f"""
WITH best AS (
    SELECT {sql.POSITION_COLUMNS}, {_BEST_TERMS_SQL} AS terms
    FROM ({_weights_sql(sql.POSITION_COLUMNS, _STAGED_SQL)}) GROUP BY {sql.POSITION_COLUMNS}),
missed AS (
    SELECT {sql.POSITION_COLUMNS}, sum(occurrences)::BIGINT AS tokens
    FROM ({_term_counts_sql(sql.POSITION_COLUMNS, _STAGED_SQL)})
    WHERE term NOT IN (SELECT term FROM ({DESCRIPTION_VOCABULARY_SQL})) GROUP BY ALL)
SELECT {sql.POSITION_COLUMNS}, coalesce(array_to_string(terms, ','), '') AS top_keywords,
    coalesce(tokens, 0) AS unknown_tokens
FROM {_STAGED_SQL} LEFT JOIN best USING ({sql.POSITION_COLUMNS}) LEFT JOIN missed USING ({sql.POSITION_COLUMNS})
"""


def load_postings_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert search pages with stable ids and enrich the loaded postings with keywords and skills."""
    tables = Tables(spark, data_dir)
    merged_df = loads.load_with_keywords(
        tables.read_spread("search_pages"),
        f"{create_scratch_dir(spark, 'extract')}/postings",
        Store.temporary(spark, "postings"),
        tables.states(),
        loads.Tagger(tables.skill_dictionary(), tables.stop_words()),
        history=tables.read("stored_postings"),
    )
    tag_cols = (
        array_join(name, ",").alias(name) for name in ("top_keywords", "skills_found")
    )
    return merged_df.select("stored_id", "role", *MERGE_KEY, "origin", *tag_cols)


# The id assigned to a new merge key is not deterministic, so this query leaves it null.
LOADED_POSTINGS_SQL = f"""
WITH incoming AS ({CLEAN_PAGES_SQL}),
best AS (
    SELECT {sql.POSITION_COLUMNS}, {_BEST_TERMS_SQL} AS terms
    FROM ({_weights_sql(sql.POSITION_COLUMNS, "incoming", _vocabulary_sql(sql.POSITION_COLUMNS, "incoming"))})
    GROUP BY {sql.POSITION_COLUMNS}),
named AS (
    SELECT {sql.POSITION_COLUMNS}, string_agg(skill, ',' ORDER BY skill_pos) AS skills
    FROM incoming JOIN skill_dictionary ON {sql.mentions_skill("description", "skill")} GROUP BY ALL),
ids AS (SELECT row({sql.MERGE_KEY}) AS key, max(stored_id) AS id FROM stored_postings GROUP BY ALL)
SELECT id AS stored_id, role, {sql.MERGE_KEY},
    CASE WHEN run_id IS NULL THEN 'stored' WHEN id IS NULL THEN 'new' ELSE 'both' END AS origin,
    if(run_id IS NULL, NULL, coalesce(array_to_string(terms, ','), '')) AS top_keywords,
    if(run_id IS NULL, NULL, coalesce(skills, '')) AS skills_found
FROM ({sql.upsert_postings("SELECT * FROM incoming")})
LEFT JOIN best USING ({sql.POSITION_COLUMNS}) LEFT JOIN named USING ({sql.POSITION_COLUMNS})
LEFT JOIN ids ON key IS NOT DISTINCT FROM row({sql.MERGE_KEY})
"""


def keywords_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms for each search role by mean boosted TF-IDF weight."""
    return keywords.top_keywords_by_role(*_fit_tfidf(Tables(spark, data_dir)))


KEYWORDS_BY_ROLE_SQL = f"""
SELECT role, row_number() OVER (
        PARTITION BY role ORDER BY round(mean_weight, 9) DESC, term)::INT AS term_rank,
    term, mean_weight, postings
FROM (
    SELECT role, term, sum(boosted_weight) / min(size) AS mean_weight, count(*) AS postings
    FROM (SELECT stored_id, role, count(*) OVER (PARTITION BY role) AS size FROM stored_postings)
    JOIN ({TFIDF_WEIGHTS_SQL}) USING (stored_id) GROUP BY ALL)
QUALIFY term_rank <= 10
"""


def match_dictionary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole-word matches of dictionary skills in each description."""
    tables = Tables(spark, data_dir)
    stored_df = tables.read_spread("stored_postings")
    if tables.fits_in_plan("skill_dictionary"):
        matched_df = keywords.with_skills_found(stored_df, tables.skill_names())
    else:
        matched_df = collect_matched_skills(
            stored_df, "stored_id", "description", tables.read("skill_dictionary")
        )
    return matched_df.select(
        "stored_id",
        concat_ws(",", "skills_found").alias("skills_found"),
        size("skills_found").alias("skill_count"),
    )


MATCH_DICTIONARY_SKILLS_SQL = f"""
SELECT stored_id, coalesce(string_agg(skill, ',' ORDER BY skill_pos), '') AS skills_found,
    count(skill)::INT AS skill_count
FROM stored_postings LEFT JOIN ({sql.DESCRIPTION_SKILLS}) USING (stored_id) GROUP BY stored_id
"""


def description_skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build binary features for mentions of Python, SQL, AWS and machine learning in descriptions."""
    stored_df = Tables(spark, data_dir).read("stored_postings")
    flagged_df = keywords.with_skill_flags(
        stored_df.select("stored_id", "role", "description")
    )
    return flagged_df.drop("description")


DESCRIPTION_SKILL_FLAGS_SQL = f"""
SELECT stored_id, role,
    {sql.mentions_skill("description", "'python'")}::INT AS has_python,
    {sql.mentions_skill("description", "'sql'")}::INT AS has_sql,
    {sql.mentions_skill("description", "'aws'")}::INT AS has_aws,
    {sql.mentions_skill("description", "'machine learning'")}::INT AS has_machine_learning
FROM stored_postings
"""


def keyword_skill_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-skill recall of keyword extraction, using dictionary matches as ground truth."""
    tables = Tables(spark, data_dir)
    return keywords.compute_skill_agreement(*_fit_tfidf(tables), tables.skill_names())


KEYWORD_SKILL_AGREEMENT_SQL = f"""
WITH naming AS (SELECT skill, count(*) AS n FROM ({sql.DESCRIPTION_SKILLS}) GROUP BY skill),
ranking AS (
    SELECT skill, count(*) AS n
    FROM (SELECT unnest(string_split(top_keywords, ',')) AS skill FROM ({EXTRACT_TOP_KEYWORDS_SQL}))
    GROUP BY skill)
SELECT skill, coalesce(naming.n, 0) AS named, coalesce(ranking.n, 0) AS as_keyword,
    as_keyword / naming.n AS recall
FROM skill_dictionary LEFT JOIN naming USING (skill) LEFT JOIN ranking USING (skill)
"""


def _get_boosted_skills(tables: Tables) -> list[str]:
    return [skill.name for skill in tables.skill_dictionary() if skill.boosted]


def _fit_tfidf(tables: Tables) -> tuple[DataFrame, TfidfModel]:
    stored_df = tables.read_spread("stored_postings")
    return stored_df, TfidfModel.fit(
        stored_df, "description", tables.stop_words(), _get_boosted_skills(tables)
    )
