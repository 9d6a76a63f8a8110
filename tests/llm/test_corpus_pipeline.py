"""Stage-by-stage tests of the corpus pipeline on sample documents with injected synthetic cases."""

import pytest

import corpus_pipeline
from hirescope.scratch import materialize_as_table
from hirescope.sources.store import Store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    with_extra_columns,
    words,
    write_corpus,
)
from tests.llm.test_jaccard_join import brute_force_join
from tests.support import make_df, read_rows


def test_each_stage_applies_and_preserves_clean_documents(spark, data_root, tmp_path):
    documents = read_rows(data_root / "sf0.001", "documents")
    benchmark = read_rows(data_root / "sf0.001", "benchmark")
    # Reverse the document with the most distinct words to get unseen text in a known language.
    reversed_words = words(
        max((row["text"] for row in documents), key=lambda t: len(set(words(t))))
    )[::-1]
    text_a, text_b, text_c = (
        " ".join(reversed_words[start : start + 200]) for start in (0, 200, 400)
    )
    injected = {
        1000: "12345 !!!",
        1001: "Совсем другой язык и другая письменность.",
        1002: text_a,
        1003: text_a,
        1004: f"{text_a} extra",
        1005: f"{text_b} {benchmark[0]['text'].upper()}",
        1006: f"{text_c} password=made-up-for-the-test",
    }
    documents += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    corpus_dir = write_corpus(tmp_path, documents=documents, benchmark=benchmark)

    docs, stage_outputs = make_df(spark, documents, TABLE_SCHEMAS["documents"]), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == make_df(spark, [], TABLE_SCHEMAS["documents"]).dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    lang_filtered, deduplicated, decontaminated, redacted = stage_outputs

    assert (
        lang_filtered.keys() & injected == injected.keys() - {1000, 1001}
        and len(lang_filtered) > 200
    )
    assert set(deduplicated) == {
        row[2] for row in brute_force_join(lang_filtered.items(), 5, 0.8)
    }
    leaked_ids = {
        n
        for n, text in deduplicated.items()
        if any(item["text"] in text for item in benchmark)
    }
    assert deduplicated.keys() - decontaminated == {*leaked_ids, 1005}
    assert redacted.keys() == decontaminated.keys()
    assert (redacted[1002], redacted[1006]) == (text_a, f"{text_c} password=[REDACTED]")
    assert docs.where("n_chars != length(text)").isEmpty()

    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(redacted)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in result
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 4]),
        ("jaccard_join", [3]),
        ("decontamination", [7]),
        ("secret_scan", []),
        ("bpe", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    corpus_dir = write_corpus(tmp_path, benchmark=[(None, "same line"), (1, None)])
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "x x")]
    docs = make_df(
        spark, [(*row, "en", None, None) for row in rows], TABLE_SCHEMAS["documents"]
    )
    docs = with_extra_columns(
        docs, "row", "rejected", "score", "text_hash", "token_ids", "decoded"
    )

    result = stage(spark, docs, corpus_dir)
    expected_ids = [doc_id for doc_id, _ in rows]
    for doc_id in dropped:
        expected_ids.remove(doc_id)
    assert sorted(str(row.doc_id) for row in result.collect()) == sorted(
        map(str, expected_ids)
    )
    assert name == "bpe" or result.columns == docs.columns
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


@pytest.fixture
def started(monkeypatch):
    """Patch in three stages that each drop one id and return their call log. The second call fails."""
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if len(calls) == 2:
                raise InterruptedError
            return docs.where(docs.doc_id != doc_id)

        return stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"drop_{n}", make_drop_stage(n)) for n in range(3)]
    )
    return calls


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, started, capsys
):
    corpus_dir = write_corpus(tmp_path, documents=[{"doc_id": n} for n in range(5)])
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(store, corpus_dir)
    assert "drop_0" in store.latest() and "drop_1" not in store.latest()

    corpus_pipeline.main([corpus_dir, str(store.root)])
    assert capsys.readouterr().out.split() == [
        "drop_0",
        "4",
        "drop_1",
        "3",
        "drop_2",
        "2",
    ]
    assert sorted(
        row.doc_id for row in corpus_pipeline.run_pipeline(store, corpus_dir).collect()
    ) == [3, 4]
    assert started == [0, 1, 1, 2]


@pytest.mark.parametrize("table", corpus_pipeline.INPUT_TABLES)
def test_resume_fails_if_input_changed(spark, tmp_path, started, table):
    corpus_dir = write_corpus(tmp_path, documents=[{"doc_id": 7}])
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(store, corpus_dir)

    (tmp_path / f"{table}.parquet").touch()
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_pipeline(store, corpus_dir)
