"""Predict the base pay for a job to detect mistyped amounts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
)

from tramita.functions.text import fold
from tramita.functions.values import amount
from tramita.models.training import (
    build_constant_model,
    build_feature_hasher,
    train_and_score,
)
from tramita.operators.joins import lookup_join
from tramita.operators.shaping import with_computed_columns
from tramita.plans.authority.filings import HIRE, contract_filings, filter_dated_filings
from tramita.sources.scratch import materialize
from tramita.sources.store import Store
from tramita.sources.tables import read_table

# An amount is an outlier if it differs from the expected pay by more than this factor.
OUTLIER_FACTOR = 3

# Fallback prediction when there is no training data: roughly the minimum wage, in pesos.
DEFAULT_BASE_PAY = 500_000

# The time trend feature is clipped to this many years on either side of the training cutoff.
TREND_YEARS = 2

CATEGORICAL_FEATURES = ("cargo", "turnos", "faena_comuna")
FEATURES = (*CATEGORICAL_FEATURES, "years")


def base_pay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 5, 1),
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict base pay for each hire on or after ``train_before`` and flag outliers.

    Job, shift, work district and date have multiplicative effects, so the model fits log pay.
    """
    contracts_df = filter_dated_filings(
        contract_filings(read_table(spark, data_dir, "contract_report"), [HIRE])
    )
    years = floor(datediff("event_date", lit(train_before)) / 91) / 4
    hires_df = materialize(
        with_computed_columns(contracts_df, pay=amount(col("sueldo_base")))
        .filter(col("pay") > 0)
        .select(
            "filing_id",
            col("pay").alias("sueldo_base"),
            (col("event_date") < train_before).alias("is_past"),
            greatest(least(years, lit(TREND_YEARS)), lit(-TREND_YEARS)).alias("years"),
            *[lower(fold(name)).alias(name) for name in CATEGORICAL_FEATURES],
        )
    )
    return train_and_score(
        Store(spark, output),
        model,
        lambda: _train(hires_df.filter("is_past")),
        lambda fitted_model: _score(fitted_model, hires_df.filter(~col("is_past"))),
        _evaluate,
    )


def _train(hires_df: DataFrame) -> PipelineModel:
    """Fit on mean log pay per feature combination, excluding outliers as likely typos."""
    examples_df = hires_df.select(*FEATURES, log("sueldo_base").alias("label"))
    medians_df = examples_df.groupBy("cargo").agg(
        percentile_approx("label", 0.5, 100).alias("typical")
    )
    aggregated_df = materialize(
        lookup_join(examples_df, medians_df, ["cargo"], null_safe=True)
        .filter(F.abs(col("label") - col("typical")) <= math.log(OUTLIER_FACTOR))
        .groupBy(*FEATURES)
        .agg(avg("label").alias("label"), count("*").alias("count"))
    )
    if aggregated_df.isEmpty():
        return build_constant_model("prediction", f"ln({DEFAULT_BASE_PAY})")
    regression = LinearRegression(
        weightCol="count", solver="l-bfgs", regParam=0.005, maxIter=20, tol=1e-3
    )
    return Pipeline(stages=[build_feature_hasher(FEATURES), regression]).fit(
        aggregated_df
    )


def _score(fitted_model: PipelineModel, hires_df: DataFrame) -> DataFrame:
    pay = col("sueldo_base")
    expected = col("expected_pay")
    is_outlier = (pay > OUTLIER_FACTOR * expected) | (pay < expected / OUTLIER_FACTOR)
    return (
        fitted_model.transform(hires_df)
        .groupBy("filing_id", "sueldo_base")
        .agg(exp(F.max("prediction")).alias("expected_pay"))
        .withColumn("suspect", is_outlier)
    )


def _evaluate(scores: DataFrame) -> DataFrame:
    relative_error = F.abs(col("expected_pay") - col("sueldo_base")) / col(
        "sueldo_base"
    )
    return scores.agg(
        count("*").alias("scored"),
        count_if("suspect").alias("suspects"),
        percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    )
