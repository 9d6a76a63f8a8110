"""Small test corpora and pure-Python reference implementations for the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Synthetic edge cases: null, blank, non-alphabetic, non-Latin and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 -- 6.7 !!",
    "NUL\x00inside and no\u00a0break\u2003space\x1cor\x85these",
    "İstanbul ΟΔΟΣ straße 漢字かな 😀😀 e\u0301",
    "same line\nsame line\n\n\nsame line\r\n",
    "a" * 70_000,
    "again and " * 30_000,
]


def write_corpus(corpus_dir: Path, **tables: Iterable) -> str:
    """Write every corpus table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        arrow_table = make_arrow_table(
            tables.get(name, []), StructType.fromDDL(schema_ddl)
        )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, plus one whose name needs quoting."""
    return docs.select("*", *(lit(name).alias(name) for name in (*names, "odd.`name")))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int = 5_000
) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    tokens = words(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = words(
            random_text(rng, rng.randrange(2), vocab_size)
        )
    return " ".join(tokens)
