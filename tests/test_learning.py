"""The models, by held-out accuracy, against brute force, and on planted patterns."""

import math
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from hirescope.learning import (
    classification,
    salary,
    skill_phrases,
    spellings,
    title_groups,
)
from hirescope.operators import partitioning, similarity
from hirescope.operators.titles import with_job_group
from hirescope.plans import models
from hirescope.plans.text import TFIDF_WEIGHTS_SQL
from hirescope.schemas import JOB_POSTINGS, JOB_SKILLS, STORED_POSTINGS
from hirescope.scratch import freeze
from hirescope.settings import TITLE_RULES, TitleRule
from hirescope.sources.tables import Tables
from tests.rows import make_listing, make_stored_posting
from tests.support import assert_rows, make_df, read_rows, run_sql, to_tuples

FEATURES_SCHEMA = "posting_id long, label string, feature string, weight double"


def read_term_vectors(data_dir: str) -> pd.DataFrame:
    weights = run_sql(TFIDF_WEIGHTS_SQL, data_dir).to_pandas()
    return weights.pivot(index="stored_id", columns="term", values="weight").fillna(0.0)


def accuracy_gain_over_baseline(labels: pd.Series, predictions: pd.Series) -> float:
    return (labels == predictions).mean() - labels.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "query",
    [
        models.learn_role_from_skills,
        models.learn_seniority,
        models.learn_salary,
        models.cluster_descriptions,
        models.discover_skill_phrases,
        models.merge_skill_spellings,
        models.propose_title_groups,
    ],
)
def test_models_cope_with_awkward_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    result = query(spark, awkward_dir)
    nothing = query(spark, empty_dir)
    keys = [row[0] for row in to_tuples(result)]
    assert keys and len(keys) == len(set(keys))
    assert nothing.dtypes == result.dtypes and nothing.count() == 0


def test_roles_are_learnt_from_skills(spark, sample_dir):
    rows = models.learn_role_from_skills(spark, sample_dir).toPandas()
    labelled = rows[rows.job_group != "Other"]
    assert set(rows.predicted_group) <= set(labelled.job_group)
    assert (
        accuracy_gain_over_baseline(labelled.job_group, labelled.predicted_group) > 0.4
    )


def test_seniority_is_learnt_for_every_listing(spark, sample_dir):
    rows = models.learn_seniority(spark, sample_dir).toPandas()
    assert len(rows) == len(
        {row["posting_id"] for row in read_rows(sample_dir, "job_postings")}
    )
    assert rows.predicted_seniority.notna().all()
    labelled = rows.dropna()
    assert (
        accuracy_gain_over_baseline(labelled.seniority, labelled.predicted_seniority)
        > 0.3
    )


def test_a_listing_never_sees_its_own_label(spark):
    def predictions(*labels):
        rows = [
            (number, label, f"only {number}", 1.0)
            for number, label in enumerate(labels)
        ]
        found = classification.predict_held_out(make_df(spark, rows, FEATURES_SCHEMA))
        return [predicted for _, _, predicted in sorted(to_tuples(found))]

    assert predictions("a", "b") == ["b", "a"]
    assert predictions("a", None) == [None, "a"]
    assert predictions(None, None) == [None, None]


def test_leaving_out_equals_fitting_without_the_label(spark):
    pick = random.Random(2)
    traits = {number: pick.sample("pqrstuvw", 3) for number in range(30)}
    labels = {number: pick.choice("abc") for number in traits}

    def predictions(hidden):
        rows = [
            (number, None if number == hidden else labels[number], trait, 8.0)
            for number in traits
            for trait in traits[number]
        ]
        found = classification.predict_held_out(make_df(spark, rows, FEATURES_SCHEMA))
        return {number: predicted for number, _, predicted in to_tuples(found)}

    left_out = predictions(hidden=None)
    assert all(predictions(hidden)[hidden] == left_out[hidden] for hidden in range(4))


def test_each_of_many_labels_can_be_predicted(spark):
    rows = [(n, f"label {n % 120}", f"sign {n % 120}", 1.0) for n in range(1_200)]
    found = classification.predict_held_out(make_df(spark, rows, FEATURES_SCHEMA))
    assert_rows(found, [(number, label, label) for number, label, _, _ in rows])


def test_scoring_takes_more_tasks_for_more_listings_when_the_model_is_large(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(classification, "_BROADCAST_FEATURES", 3)
    monkeypatch.setattr(classification, "_EVIDENCE_PER_TASK", 600)
    for count in (1_000, 4_000):
        labels = [(n, f"label {n % 3}") for n in range(count)]
        rows = [
            (n, label, sign, 1.0)
            for n, label in labels
            for sign in ("all", f"sign {n % 30}")
        ]
        found = classification.predict_held_out(make_df(spark, rows, FEATURES_SCHEMA))
        placed = found.withColumn("task", spark_partition_id()).toPandas()
        assert sorted(zip(placed.posting_id, placed.predicted)) == labels
        assert placed.task.value_counts().max() < 150


def test_a_rare_city_with_a_premium_moves_its_estimate(spark):
    rows = [
        make_stored_posting(number, city=f"Town {number % 1_100}")
        for number in range(11_000)
    ]
    rich = {"city": "Goldvale", "salary_min": "160000", "salary_max": "160000"}
    rows += [make_stored_posting(-number, **rich) for number in range(1, 10)]
    estimates = salary.estimate_pay(
        make_df(spark, rows, STORED_POSTINGS).repartition(2)
    ).toPandas()
    assert (estimates.predicted_pay / estimates.pay).between(0.85, 1.15).all()


def test_pay_estimates_beat_the_median(spark, sample_dir):
    rows = models.learn_salary(spark, sample_dir).toPandas()
    assert np.isfinite(rows.predicted_pay).all() and (rows.predicted_pay > 0).all()
    yearly = rows[rows.pay >= salary.MIN_YEARLY_PAY]
    error = (yearly.predicted_pay - yearly.pay).abs().mean()
    assert error < 0.6 * (yearly.pay - yearly.pay.median()).abs().mean()


@pytest.mark.parametrize("others", [1, 90])
def test_a_posting_never_sees_its_own_pay(spark, others):
    rows = [make_stored_posting(number) for number in range(1, others + 1)]
    rows.append(
        make_stored_posting(0, title="Unique", salary_min="900000", salary_max="900000")
    )
    estimates = salary.estimate_pay(make_df(spark, rows, STORED_POSTINGS))
    assert estimates.where("stored_id = 0").first().predicted_pay == pytest.approx(
        80_000
    )


def test_the_only_posting_with_pay_gets_no_estimate(spark):
    rows = make_df(
        spark,
        [
            make_stored_posting(1),
            make_stored_posting(2, salary_min="20", salary_max="30"),
        ],
        STORED_POSTINGS,
    )
    assert_rows(salary.estimate_pay(rows), [(1, 80_000.0, None), (2, 25.0, 80_000.0)])


def test_segments_are_tight_and_settled(spark, sample_dir):
    vectors = read_term_vectors(sample_dir)
    found = (
        models.cluster_descriptions(spark, sample_dir)
        .toPandas()
        .set_index("stored_id")
        .segment
    )
    assert set(found.dropna().index) == set(vectors.index)
    segments = found[vectors.index].astype(int).to_numpy()
    centres = vectors.groupby(segments).mean().to_numpy()
    distances = 1 - 2 * vectors.to_numpy() @ centres.T + (centres**2).sum(axis=1)
    assert set(segments) == set(range(10))
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    within = distances[np.arange(len(segments)), segments].sum()
    assert within < 0.93 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_similar_postings_against_all_pairs(spark, data_dir):
    vectors = read_term_vectors(data_dir)
    texts = {
        row["stored_id"]: row["description"]
        for row in read_rows(data_dir, "stored_postings")
    }
    text_ids, _ = pd.factorize(vectors.index.map(texts))
    products = np.where(
        text_ids[:, None] == text_ids, 0.0, vectors.values @ vectors.values.T
    )
    found = to_tuples(models.similar_postings(spark, data_dir))
    place = vectors.index.get_loc
    for one, other, cosine in found:
        assert cosine >= 0.8 and cosine == pytest.approx(
            products[place(one), place(other)]
        )
    findable = (products >= 0.8).any(axis=1).sum()
    assert len({one for one, _, _ in found}) == len(found) >= 0.95 * findable


def test_partners_in_other_tiles_of_a_crowded_cell_are_found(spark):
    weights = [0.5, math.sqrt(0.75)]
    twins = [(number, [0, 1 + number // 2], weights) for number in range(120)]
    vectors = make_df(
        spark, twins, "id long, term_ids array<int>, weights array<double>"
    )
    found = similarity.find_similar_pairs(
        vectors, dimensions=61, threshold=0.8, tile_size=16
    )
    assert_rows(found, [(number, number ^ 1, 1.0) for number in range(120)])


def make_vectors_with_boilerplate(spark, count: int):
    """Vectors with a cosine of about 0.7, of which every tenth is nearly the same as the next."""
    pick, rows, own = random.Random(count), [], []
    for number in range(count):
        fresh = [term for term in pick.sample(range(2, 1_000), 20) if term not in own]
        own = own[:8] + fresh[:2] if number % 10 == 1 else fresh[:10]
        rows.append(
            (number, [0, 1, *own], [math.sqrt(0.35)] * 2 + [math.sqrt(0.03)] * 10)
        )
    return make_df(spark, rows, "id long, term_ids array<int>, weights array<double>")


def test_comparisons_grow_in_proportion_to_the_rows_that_share_boilerplate(
    spark, monkeypatch
):
    compare, comparisons = similarity._compare, {}

    def counting(attendees, threshold):
        meetings = attendees.groupBy("meeting").agg(count_if("seeks") * F.count("*"))
        comparisons[count] += sum(pairs for _, pairs in to_tuples(meetings))
        return compare(attendees, threshold)

    monkeypatch.setattr(similarity, "_compare", counting)
    for count in (1_000, 4_000):
        comparisons[count] = 0
        vectors = freeze(make_vectors_with_boilerplate(spark, count))
        found = similarity.find_similar_pairs(vectors, 1_000, 0.8, tile_size=128)
        assert found.where("id % 10 < 2").count() >= 0.95 * count / 5
    assert comparisons[4_000] < 5.5 * comparisons[1_000]


def test_a_vector_is_sent_to_no_more_cells_in_a_larger_collection(spark, monkeypatch):
    vectors = freeze(make_vectors_with_boilerplate(spark, 20))
    bands = []

    def recording(function, **settings):
        if function is similarity.add_band_keys:
            bands.append(settings["bands"])
        return partial(function, **settings)

    monkeypatch.setattr(similarity, "partial", recording)
    for size in (10**4, 10**9):
        monkeypatch.setattr(type(vectors), "count", lambda _, size=size: size)
        similarity.find_similar_pairs(vectors, 1_000, 0.8)
    assert bands == [10, 10]


@pytest.mark.parametrize("tile_size", [16, 4_096])
def test_counts_travel_in_place_of_weights_and_give_the_same_cosine(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 0)
    twins = [(n, [0, 1 + n // 2], [3.0, 2.0], [0.6, 0.8]) for n in range(0, 120, 2)]
    twins += [
        (n, [0, 1 + n // 2], [5.0, 6.0], [5 / 13, 12 / 13]) for n in range(1, 120, 2)
    ]
    columns = (
        "id long, term_ids array<int>, term_counts array<double>, weights array<double>"
    )
    found = similarity.find_similar_pairs(
        make_df(spark, twins, columns),
        61,
        0.8,
        tile_size=tile_size,
        idf=[1.0] + [2.0] * 60,
    )
    assert_rows(found, [(number, number ^ 1, 63 / 65) for number in range(120)])


def test_the_bare_boilerplate_is_found_as_the_partner_of_all_who_share_it(spark):
    vectors = make_vectors_with_boilerplate(spark, 1_000)
    vectors = vectors.union(
        make_df(spark, [(-1, [0, 1], [math.sqrt(0.5)] * 2)], vectors.schema)
    )
    assert (
        similarity.find_similar_pairs(
            freeze(vectors), 1_000, 0.8, tile_size=128
        ).count()
        >= 950
    )


def test_a_rare_board_skill_is_an_example_and_sets_the_length_of_phrases(spark):
    common = ", ".join(f"skill{number}" for number in range(250))
    board = enumerate([common] * 5 + ["finite element stress analysis"] * 3)
    texts = [
        "Versed in Finite element stress analysis.",
        "Versed in Gas turbine blade design.",
    ]
    postings = [
        make_stored_posting(number, description=texts[number < 9])
        for number in range(30)
    ]
    found = skill_phrases.discover_skills(
        make_df(spark, postings, STORED_POSTINGS),
        make_df(spark, board, JOB_SKILLS),
        [],
        ["in"],
    )
    assert_rows(found.select("phrase", "mentions"), [("gas turbine blade design", 9)])


def test_skills_hidden_from_the_examples_are_rediscovered(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    hidden = {"tableau", "databricks", "regression", "machine learning", "etl"}
    known = [skill for skill in tables.skill_names() if skill not in hidden]
    no_board = make_df(spark, [], JOB_SKILLS)
    postings = tables.read("stored_postings")
    found = skill_phrases.discover_skills(
        postings, no_board, known, tables.stop_words()
    )
    new = {row.phrase for row in found.collect() if not row.in_dictionary}
    assert hidden <= new and len(new) <= 2 * len(hidden)


def test_spellings_merge_only_where_the_listings_bear_it_out(spark):
    lists = {
        "python, machine learning, statistics, sql": 40,
        "pyhton, machine learning, statistics, sql": 2,
        "python, ML, statistics, sql": 5,
        "Power BI, excel, project management": 30,
        "PowerBI, power-bi, excel": 2,
        "PM, cooking, baking": 12,
        "mysql, sql": 20,
        "mssql, sql, classql, mss": 1,
        "C, C++, C#, .NET, net, études": 2,
        "etudes": 1,
    }
    rows = enumerate(text for text, copies in lists.items() for _ in range(copies))
    mapping = spellings.canonical_skills(make_df(spark, rows, JOB_SKILLS))
    assert_rows(
        mapping.where("skill != canonical"),
        [
            ("pyhton", "python", "typo", 2, 47),
            ("ml", "machine learning", "abbreviation", 5, 47),
            ("powerbi", "power bi", "formatting", 2, 32),
            ("power-bi", "power bi", "formatting", 2, 32),
            ("etudes", "études", "formatting", 1, 3),
        ],
    )


def test_typos_merge_beside_lookalikes_in_niches_and_at_any_length(spark):
    long = "computational fluid dynamics for turbomachinery design"
    slipped = long.replace("tional", "toinal").replace("dynamics", "dinamics")
    lists = {
        ", ".join(f"skill{number}" for number in range(40)): 50,
        "python, sql": 30,
        "pyhton, sql": 2,
        "pyhton scripting": 1,
        f"{long}, meshing": 10,
        f"{slipped}, meshing": 1,
    }
    rows = enumerate(text for text, copies in lists.items() for _ in range(copies))
    mapping = spellings.canonical_skills(make_df(spark, rows, JOB_SKILLS))
    merged = mapping.where("skill != canonical").select("skill", "canonical")
    assert_rows(merged, [("pyhton", "python"), (slipped, long)])


def test_hundreds_of_cores_are_grouped_by_skills_that_are_all_rare(spark):
    copies = {"Fitter": 4, "Mechanic": 3}
    jobs = [
        (trade, kind)
        for trade in range(130)
        for kind in copies
        for _ in range(copies[kind])
    ]
    listings = [
        make_listing(n, f"T{trade} {kind}") for n, (trade, kind) in enumerate(jobs)
    ]
    wanted = [
        (n, f"tool {trade}, method {trade}, safety")
        for n, (trade, _) in enumerate(jobs)
    ]
    proposals = title_groups.propose_rules(
        make_df(spark, listings, JOB_POSTINGS),
        make_df(spark, wanted, JOB_SKILLS),
        TITLE_RULES,
    )
    expected = [
        (f"t{trade} {kind.lower()}", f"T{trade} Fitter") for trade, kind in set(jobs)
    ]
    assert_rows(proposals.select("pattern", "job_group"), expected)


def test_proposed_rules_group_titles_by_their_skills_and_can_be_applied(spark):
    jobs = [
        ("Sr. BI Developer II (remote)", "sql, power bi"),
        ("BI Developer", "sql, power bi"),
        ("Lead Insights Analyst - Retail", "sql, power bi"),
        ("Records Clerk, Nights", "typing, filing"),
        ("Data Analyst", "sql, power bi, excel"),
    ] * 4
    listings = [make_listing(n, title) for n, (title, _) in enumerate(jobs)]
    listing_rows = make_df(spark, listings, JOB_POSTINGS)
    skill_rows = make_df(
        spark, ((n, wanted) for n, (_, wanted) in enumerate(jobs)), JOB_SKILLS
    )
    proposals = title_groups.propose_rules(listing_rows, skill_rows, TITLE_RULES)
    assert_rows(
        proposals.select("pattern", "job_group", "postings"),
        [
            ("bi developer", "BI Developer", 8),
            ("insights analyst", "BI Developer", 4),
            ("records clerk", "Records Clerk", 4),
        ],
    )
    extended = [*TITLE_RULES, *(TitleRule(*row[:3]) for row in to_tuples(proposals))]
    assert_rows(
        with_job_group(listing_rows, rules=extended).groupBy("job_group").count(),
        [("BI Developer", 12), ("Records Clerk", 4), ("Data Analyst", 4)],
    )
