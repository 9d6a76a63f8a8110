"""Pipeline that turns raw documents into the token IDs of a clean training corpus.

Each stage takes the session, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    xxhash64,
)

from hirescope.llm import bpe
from hirescope.llm.decontamination import (
    to_completion_tasks,
    drop_contaminated,
    find_leaks,
)
from hirescope.llm.jaccard_join import drop_near_duplicates
from hirescope.llm.language_id import fit_language_model, identify_languages
from hirescope.llm.queries import read_table
from hirescope.llm.secret_scan import redact_secrets
from hirescope.operators.partitioning import spread
from hirescope.session import apply_defaults, build_session
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables

INPUT_TABLES = ("documents", "benchmark")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the `lang` labels and drop documents it rejects, e.g. texts without letters.

    Unlabeled documents can pass the filter, but if no document has a label, the model knows no
    languages and every row is dropped.
    """
    apply_defaults(spark)
    model = fit_language_model(docs)
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return predictions.where(~col("rejected")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest ID in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a `benchmark` item. Null and empty texts are kept."""
    benchmark_tasks = to_completion_tasks(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, find_leaks(docs, benchmark_tasks))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` (null for null text). No rows are dropped."""
    apply_defaults(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` (empty for null text) and whether they decode to the input."""
    apply_defaults(spark)
    return bpe.round_trip(docs).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared scratch directory."""
    return run_pipeline(Store.temporary(spark, "corpus"), sf_dir)


def run_pipeline(store: Store, sf_dir: str) -> DataFrame:
    """Commit each stage's output to a table named after the stage, and return the last table.

    An interrupted run resumes after its last completed stage. A store built from different input
    files is rejected, because its tables would no longer be consistent with each other.
    """
    spark = store.spark
    fingerprint = _input_fingerprint(spark, sf_dir)
    if store.latest().notes.get("inputs", fingerprint) != fingerprint:
        raise ValueError(
            f"{store.root} was built from other input files; use a new store"
        )
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        if name not in store.latest():
            with store.update() as txn:
                txn.replace(name, stage(spark, docs, sf_dir))
                txn.notes["inputs"] = fingerprint
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build or resume a corpus, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="folder for the tables of the stages")
    args = parser.parse_args(argv)
    store = Store(build_session(), args.store)
    run_pipeline(store, args.data_dir)
    for name, _ in STAGES:
        print(f"{name:16} {store.read(name).count()}")


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their content."""
    paths = [Tables(spark, sf_dir).path(name) for name in INPUT_TABLES]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


if __name__ == "__main__":
    main()
