from collections import Counter

from hirescope.llm.training import bounded_sample
from tests.support import assert_rows, make_df, to_tuples

ROWS = [(f"text {n:05}", "rare" if n < 30 else "common") for n in range(3_000)]
ROWS += [("text 00000", "rare")] * 1_000
ROWS += [(None, "rare"), ("no label", None), ("x" * 9_000, "rare")]


def test_sample_respects_row_and_byte_limits(spark):
    examples = make_df(spark, ROWS, "text string, label string")
    row_limited_sample = to_tuples(
        bounded_sample(examples, max_rows=200, max_bytes=5_000)
    )
    assert len(row_limited_sample) == len(set(row_limited_sample)) == 200
    assert_rows(
        bounded_sample(examples.repartition(5), max_rows=900, max_bytes=2_005),
        row_limited_sample,
    )


def test_balanced_sample_reserves_quota_for_rare_labels(spark):
    sample = bounded_sample(
        make_df(spark, ROWS, "text string, label string"), 100, 5_000, True
    )
    assert Counter(row.label for row in sample.collect()) == {"common": 50, "rare": 30}
