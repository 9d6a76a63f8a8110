"""Yearly pay estimation from a posting's non-salary features."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    isnotnull,
    lit,
    ln,
    pmod,
    transform,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from hirescope.functions.pay import salary_midpoint
from hirescope.functions.text import tokenize
from hirescope.operators.frames import union_by_name
from hirescope.scratch import freeze
from hirescope.session import run_concurrently

# Lower values are hourly rates or placeholders and are excluded from training.
MIN_YEARLY_PAY = 1_000

_CATEGORICAL_COLUMNS = (
    "role",
    "state",
    "city",
    "job_grade",
    "employment_type",
    "is_remote",
)

# The lasso selects a feature once its effect on log pay, times the square root of the number of
# postings that have it, exceeds this threshold. Its relative frequency does not matter.
_MIN_EVIDENCE = 0.2
_SOLVER_ITERATIONS = 30


def estimate_pay(
    postings: DataFrame, folds: int = 3, buckets: int = 2**17
) -> DataFrame:
    """Return `stored_id`, the stated `pay` and an out-of-fold `predicted_pay`.

    In log space, the estimate is the mean pay of all other postings plus the effect of the
    posting's features. All features are used, hashed into `buckets`. Their effects come from a
    lasso regression that is fitted once per fold, on all the other folds.
    """
    pay = col("pay")
    hasher = HashingTF(
        numFeatures=buckets, binary=True, inputCol="traits", outputCol="features"
    )
    examples = freeze(
        hasher.transform(
            postings.withColumns(
                {"pay": salary_midpoint(), "traits": _build_features()}
            )
        )
        .withColumn("label", when(pay >= MIN_YEARLY_PAY, ln(pay)))
        .withColumn("fold", pmod(xxhash64("stored_id"), lit(folds)))
        .select("stored_id", "pay", "features", "label", "fold")
    )
    labelled = examples.where(isnotnull("label"))
    totals = labelled.groupBy("fold").agg(
        count("*").alias("rows"), F.sum("label").alias("sum")
    )
    fold_stats = totals.collect()

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.where(col("fold") == fold)
        train_count = sum(row.rows for row in fold_stats if row.fold != fold)
        if not train_count:
            return held_out.withColumn("effect", lit(0.0))
        train_mean = (
            sum(row.sum for row in fold_stats if row.fold != fold) / train_count
        )
        lasso = LinearRegression(
            solver="l-bfgs",
            maxIter=_SOLVER_ITERATIONS,
            regParam=_MIN_EVIDENCE / math.sqrt(train_count),
            elasticNetParam=1,
        )
        model = lasso.fit(labelled.where(col("fold") != fold))
        return model.transform(held_out).withColumn(
            "effect", col("prediction") - train_mean
        )

    fold_jobs = (partial(predict_fold, fold) for fold in range(folds))
    others_count = sum(row.rows for row in fold_stats) - isnotnull("label").cast("int")
    others_sum = sum(row.sum for row in fold_stats) - coalesce("label", lit(0.0))
    predicted_pay = exp(try_divide(others_sum, others_count) + col("effect")).alias(
        "predicted_pay"
    )
    estimates = union_by_name(*run_concurrently(postings.sparkSession, *fold_jobs))
    return estimates.select("stored_id", "pay", predicted_pay)


def error_report(estimates: DataFrame) -> DataFrame:
    """Return the mean absolute and relative error of `estimate_pay` where yearly pay is stated."""
    error = F.abs(col("predicted_pay") - col("pay"))
    return estimates.where(col("pay") >= MIN_YEARLY_PAY).agg(
        count("*").alias("postings"),
        avg(error).alias("mean_absolute_error"),
        avg(error / col("pay")).alias("mean_relative_error"),
    )


def _build_features() -> Column:
    def format_feature(name: str, value: Column) -> Column:
        return concat_ws("=", lit(name), value.cast("string"))

    return concat(
        array(*(format_feature(name, col(name)) for name in _CATEGORICAL_COLUMNS)),
        array(format_feature("quarter", trunc("posted_date", "quarter"))),
        transform(tokenize(col("title")), lambda word: format_feature("title", word)),
        array_distinct(tokenize(col("description"))),
    )
