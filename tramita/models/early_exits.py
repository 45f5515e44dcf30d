"""Predict which hires will leave within their first months."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, floor, lit, lower, when

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import loose_date
from tramita.functions.text import fold
from tramita.models.training import (
    fit_risk_model,
    compute_ranking_metrics,
    train_and_score,
    with_risk,
)
from tramita.operators.joins import lookup_join
from tramita.operators.timelines import join_nearest_facts
from tramita.operators.workers import with_worker_key
from tramita.plans.authority.filings import ENDED_ON, HIRE, STARTS_ON
from tramita.sources.scratch import materialize
from tramita.sources.store import Store
from tramita.sources.tables import read_table

EARLY_EXIT_DAYS = 90

# A hire's label is known this many months after the start date.
LABEL_DELAY_MONTHS = 3

# Inclusive upper bounds of the buckets for agreed contract length (days) and age (years).
TERM_BUCKET_BOUNDS = (30, 60, EARLY_EXIT_DAYS, 120, 180, 365)
AGE_BUCKET_BOUNDS = (21, 25, 30, 40, 50, 70)

CATEGORICAL_FEATURES = ("cargo", "turnos", "tipo_contrato")
FEATURES = (*CATEGORICAL_FEATURES, "term", "age")


def early_exit_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    train_before: date = date(2025, 1, 1),
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the 90-day exit risk of each hire on or after ``train_before``, to plan exit filings.

    Uses only features known on the start date: job, shift, contract type, agreed contract length
    and age. ``left_early`` is the actual outcome, or null if it is not yet known.
    """
    start_date = col("start_date")
    is_label_known = start_date <= add_months(lit(run_date), -LABEL_DELAY_MONTHS)
    examples_df = materialize(_load_labelled_hires(spark, data_dir)).withColumn(
        "left_early", when(is_label_known, col("left_early"))
    )
    train_df = examples_df.filter(is_label_known & (start_date < train_before))

    def score(fitted_model: PipelineModel) -> DataFrame:
        return (
            with_risk(fitted_model, examples_df.filter(start_date >= train_before))
            .groupBy("worker_key", "start_date", "left_early")
            .agg(F.max("risk").alias("risk"))
        )

    return train_and_score(
        Store(spark, output),
        model,
        lambda: fit_risk_model(train_df, FEATURES, "left_early"),
        score,
        lambda scores: compute_ranking_metrics(scores, "left_early"),
    )


def _load_labelled_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per distinct version of each hire's features."""
    contracts_df = read_table(spark, data_dir, "contract_report").filter(
        col("flow") == HIRE
    )
    term_days = datediff(loose_date(col("fecha_fin_relaboral")), "day")
    hires_df = materialize(
        with_worker_key(contracts_df, "rut_trabajador", day=loose_date(col(STARTS_ON)))
        .withColumns({name: lower(fold(name)) for name in CATEGORICAL_FEATURES})
        .select("worker_key", "day", *CATEGORICAL_FEATURES, term_days.alias("term"))
        .distinct()
    )
    exits_df = with_worker_key(
        read_table(spark, data_dir, "termination_report"), day=loose_date(col(ENDED_ON))
    ).select("worker_key", "day", lit(True).alias("exit"))
    outcomes_df = join_nearest_facts(
        hires_df, exits_df, ["worker_key"], days_before=0, days_after=EARLY_EXIT_DAYS
    )
    employees_df = read_table(spark, data_dir, "employee_report")
    birth_dates_df = (
        with_worker_key(
            employees_df, "rut_dv", born=loose_date(col("fecha_nacimiento"))
        )
        .groupBy("worker_key")
        .agg(F.max("born").alias("born"))
    )
    hire_details_df = outcomes_df.join(birth_dates_df, "worker_key", "left")
    return lookup_join(hires_df, hire_details_df, ["worker_key", "day"]).select(
        "worker_key",
        col("day").alias("start_date"),
        *CATEGORICAL_FEATURES,
        _bucketize(col("term"), TERM_BUCKET_BOUNDS).alias("term"),
        _bucketize(floor(datediff("day", "born") / 365.25), AGE_BUCKET_BOUNDS).alias(
            "age"
        ),
        col("exit").isNotNull().alias("left_early"),
    )


def _bucketize(value: Column, upper_bounds: tuple[int, ...]) -> Column:
    bucket = when(value.isNull(), "unknown")
    for bound in upper_bounds:
        bucket = bucket.when(value <= bound, f"up to {bound}")
    return bucket.otherwise("more")
