"""Tests for the generic operators, including brute-force comparisons and skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from hirescope.operators import (
    dedup,
    joins,
    partitioning,
    quantiles,
    ranking,
    skill_lists,
)
from hirescope.operators.frames import conform_to_schema
from hirescope.operators.tfidf import TfidfModel, build_vocabulary
from hirescope.operators.titles import with_job_group
from hirescope.reports import keywords
from hirescope.schemas import JOB_SKILLS
from hirescope.settings import TitleRule
from tests.support import assert_rows, make_df, to_tuples


def test_keep_first_and_last_treat_null_keys_as_equal_and_keep_whole_rows(spark):
    rows = [
        (None, 2, None),
        (None, 1, "a"),
        ("", 3, "b"),
        ("k", 5, "c"),
        ("k", 4, None),
    ]
    df = make_df(spark, rows, "key string, place int, value string").repartition(3)
    assert_rows(dedup.keep_first(df, ["key"], ["place"]), [rows[1], rows[2], rows[4]])
    assert_rows(dedup.keep_last(df, ["key"], ["place"]), [rows[0], rows[2], rows[3]])


def test_upsert_reports_change_type_per_key(spark):
    schema = "key string, run int, value string"
    existing = [
        ("same", 1, None),
        ("new value", 1, "a"),
        ("alone", 1, "a"),
        ("newer", 9, "a"),
    ]
    incoming = [
        ("same", 2, None),
        ("new value", 1, None),
        (None, 2, "b"),
        ("newer", 2, "b"),
    ]
    input_dfs = make_df(spark, existing, schema), make_df(spark, incoming, schema)
    merged_df = dedup.upsert(*input_dfs, ["key"], ["run"])
    assert_rows(
        merged_df,
        [
            ("same", 2, None, "unchanged"),
            ("new value", 1, None, "updated"),
            ("alone", 1, "a", "kept"),
            ("newer", 9, "a", "kept"),
            (None, 2, "b", "inserted"),
        ],
    )


def test_conform_to_schema_normalizes_names_and_adds_missing_columns(spark):
    df = make_df(spark, [("x", 1)], "other string, id int").toDF(
        "other", " Posting_ID "
    )
    assert to_tuples(conform_to_schema(df, JOB_SKILLS)) == [(1, None)]


def test_row_index_is_consecutive_in_sort_order(spark, many_partitions):
    skewed_value = when(col("id") % 2 == 0, 500).otherwise(col("id"))
    df = spark.range(0, 4000, 1, 8).select(skewed_value.alias("v"))
    indexed_df = ranking.with_row_index(df, ["v"], "n")
    rows = sorted(to_tuples(indexed_df.select("n", "v")))
    assert [n for n, _ in rows] == list(range(1, 4001))
    assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_row_index_restarts_per_group_across_range_partitions(spark, many_partitions):
    group = nullif(col("id") % 3, lit(0)).alias("g")
    df = spark.range(0, 900, 1, 5).select("id", group)
    indexed_df = ranking.with_row_index(df, [desc("id")], "n", start=0, by=["g"])
    assert_rows(indexed_df.select("id", "n"), [(i, (899 - i) // 3) for i in range(900)])


def test_row_index_splits_skewed_value_across_partitions(spark, many_partitions):
    df = spark.range(0, 4000, 1, 8).select(least("id", lit(10)).alias("v"))
    indexed_df = ranking.with_row_index(df, ["v"], "n")
    assert sorted(n for _, n in to_tuples(indexed_df)) == list(range(1, 4001))
    assert (
        max(
            size
            for _, size in to_tuples(indexed_df.groupBy(spark_partition_id()).count())
        )
        <= 1500
    )


@pytest.mark.parametrize("band_width", [0.5, 7.0, 1e9])
def test_quantiles_match_numpy_for_any_band_width(spark, band_width):
    rng = random.Random(1)
    groups = {
        "spread": [rng.randint(-200, 900) / 4 for _ in range(301)],
        "heavy": [5.0] * 200 + [rng.random() * 20 for _ in range(100)],
        "one": [3.0],
        None: [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, [*rows, ("none", None)], "name string, value double")
    fractions = {"p0": 0.0, "p25": 0.25, "p90": 0.9, "p100": 1.0}
    result_df = quantiles.describe_by_group(
        df, ["name"], "value", fractions, band_width=band_width
    )
    expected = [
        (name, len(values), *map(float, np.quantile(values, list(fractions.values()))))
        for name, values in groups.items()
    ]
    expected.append(("none", 0, None, None, None, None))
    assert_rows(result_df.select("name", "valued_rows", *fractions), expected)


def test_split_skewed_keys_isolates_all_rows_of_skewed_keys(spark, monkeypatch):
    df = make_df(spark, zip([1] * 5 + [2] * 4 + [3]), "key long")
    assert partitioning.split_skewed_keys(df, "key", 5)[1] is None
    regular_df, skewed_df = partitioning.split_skewed_keys(df, "key", 3)
    assert (regular_df.count(), skewed_df.count()) == (1, 9)

    monkeypatch.setattr(partitioning, "_MAX_LISTED_KEYS", 1)
    regular_df, skewed_df = partitioning.split_skewed_keys(df, "key", 3)
    assert (regular_df.count(), skewed_df.count()) == (0, 10)


def test_group_share_treats_null_key_as_a_group(spark):
    df = make_df(spark, [(None, 1), (None, 3), ("a", 4)], "name string, n long")
    shares_df = joins.with_group_share(df, "n", ["name"])
    assert_rows(shares_df, [(None, 1, 0.25), (None, 3, 0.75), ("a", 4, 1.0)])


def test_job_group_uses_highest_priority_rule_regardless_of_match_position(spark):
    titles = [
        "Data Analyst / Data Engineer",
        "SENIOR DATA ANALYST",
        "MLOps Engineer",
        None,
    ]
    df = make_df(spark, zip(titles), "job_title string")
    groups = ["Data Engineer", "Data Analyst", "Other", "Other"]
    assert_rows(with_job_group(df), zip(titles, groups))

    custom_rules = [
        TitleRule(2, "analyst", "Wide"),
        TitleRule(1, "senior data analyst", "Narrow"),
    ]
    groups = ["Wide", "Narrow", "Other", "Other"]
    assert_rows(with_job_group(df, rules=custom_rules), zip(titles, groups))


def test_one_hot_encode_raises_on_name_conflict_unless_prefixed(spark):
    df = make_df(
        spark, [(1, ["id", "nosql", "node.js"])], "ID int, items array<string>"
    )
    with pytest.raises(skill_lists.ColumnNameConflictError):
        skill_lists.one_hot_encode(df, "items", ["id"])
    encoded_df = skill_lists.one_hot_encode(
        df, "items", ["node.js", "id", "sql"], prefix="has_"
    )
    assert encoded_df.columns[2:] == ["node.js", "has_id", "sql"]
    assert to_tuples(encoded_df)[0][2:] == (1, 1, 0)


def test_skill_labels_support_more_than_64_labels(spark):
    labels = {f"s{i}": f"label {i:03}" for i in range(130)}
    skills_df = make_df(
        spark, [(1, "s0, s63"), (1, "S64,s129,other"), (3, "s1")], JOB_SKILLS
    )
    listings_df = make_df(spark, [(1,), (2,)], "posting_id long")
    labelled_df = skill_lists.with_skill_labels(listings_df, skills_df, labels)
    assert_rows(
        labelled_df,
        [(1, ["label 000", "label 063", "label 064", "label 129"]), (2, [])],
    )


def test_tfidf_matches_worked_example(spark):
    texts = ["report report python", "The data team data", "Power BI data", None]
    documents_df = make_df(spark, enumerate(texts), "id int, description string")
    model = TfidfModel.fit(
        documents_df, "description", ["the"], boosted=["python", "power bi"]
    )
    weights_df = keywords.compute_term_weights(documents_df, model, "id").where(
        "id < 2"
    )
    assert_rows(
        weights_df.select("term", F.round("weight", 6)),
        [
            ("report", 0.894427),
            ("python", 0.447214),
            ("data", 0.844493),
            ("team", 0.535566),
        ],
    )
    assert_rows(
        keywords.with_keywords(documents_df, model).drop("description"),
        enumerate(
            [["python", "report"], ["data", "team"], ["bi", "power", "data"], []]
        ),
    )


def test_vocabulary_keeps_most_frequent_terms_with_alphabetical_tie_break(spark):
    documents_df = make_df(spark, zip(["zz zz zz cc", "bb aa cc", "bb"]), "text string")
    vocabulary_df = build_vocabulary(documents_df, "text", [], max_terms=2)
    assert_rows(vocabulary_df.drop("idf"), [("bb", 0, 2, 2), ("zz", 1, 3, 1)])
