"""Queries that train and apply machine learning models."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirescope.learning import (
    classification,
    descriptions,
    salary,
    skill_phrases,
    spellings,
    title_groups,
)
from hirescope.operators.tfidf import TfidfModel
from hirescope.settings import UNCLASSIFIED
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables

log = logging.getLogger(__name__)


def learn_role_from_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's job group from its skills, even if its title matches no rule."""
    tables = Tables(spark, data_dir)
    return _materialize_and_log_report(
        classification.predict_role(
            tables.classified_listings(), tables.read("job_skills")
        ),
        lambda df: classification.accuracy_report(
            df.where(col("job_group") != UNCLASSIFIED), "job_group", "predicted_group"
        ),
    )


def learn_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict seniority from title and skills to impute missing values."""
    tables = Tables(spark, data_dir)
    listings = tables.listings("job_title", "seniority")
    return _materialize_and_log_report(
        classification.predict_seniority(listings, tables.read("job_skills")),
        lambda df: classification.accuracy_report(
            df, "seniority", "predicted_seniority"
        ),
    )


def learn_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual pay for every stored posting, including those without a valid salary."""
    postings = Tables(spark, data_dir).read_spread("stored_postings")
    return _materialize_and_log_report(
        salary.estimate_pay(postings), salary.error_report
    )


def cluster_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored postings into 10 topic segments and save a profile of each segment."""
    postings, model = _fit_tfidf(Tables(spark, data_dir))
    clustered = descriptions.segment(postings, model)
    with Store.temporary(spark, "segments").update() as txn:
        _log_report(
            txn.replace("segments", descriptions.describe_segments(clustered, model))
        )
    return clustered.select("stored_id", "segment")


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored posting to a near-duplicate with a differently worded description."""
    return descriptions.find_similar_postings(*_fit_tfidf(Tables(spark, data_dir)))


def discover_skill_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate phrases for the skill dictionary from job descriptions."""
    tables = Tables(spark, data_dir)
    return skill_phrases.discover_skills(
        tables.read("stored_postings"),
        tables.read_spread("job_skills"),
        tables.skill_names(),
        tables.stop_words(),
    )


def merge_skill_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each skill to a canonical spelling so that counts are not split across variants."""
    return spellings.canonical_skills(Tables(spark, data_dir).read("job_skills"))


def propose_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose title rules and group names for listings that match none of the current rules."""
    tables = Tables(spark, data_dir)
    return title_groups.propose_rules(
        tables.read("job_postings"),
        tables.read_spread("job_skills"),
        tables.title_rules(),
    )


def _fit_tfidf(tables: Tables) -> tuple[DataFrame, TfidfModel]:
    postings = tables.read_spread("stored_postings")
    return postings, TfidfModel.fit(postings, "description", tables.stop_words())


def _materialize_and_log_report(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with Store.temporary(predictions.sparkSession, "model").update() as txn:
        materialized = txn.replace("predictions", predictions)
        _log_report(txn.replace("held_out_report", evaluate(materialized)))
    return materialized


def _log_report(report: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        for row in report.toLocalIterator():
            log.info("%s", row.asDict())
