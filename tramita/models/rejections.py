"""Predict which hire and annex records the authority will reject on the first attempt."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tramita.models.training import (
    fit_risk_model,
    compute_ranking_metrics,
    train_and_score,
    with_risk,
)
from tramita.plans.authority.checks import DEFECTS, read_defects
from tramita.plans.authority.filings import FILING_KEY
from tramita.plans.results.ledger import read_attempts
from tramita.sources.scratch import materialize
from tramita.sources.store import Store


def filing_rejection_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 5, 1),
    ledger: str | None = None,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the rejection risk of each filing dated on or after ``train_before``.

    The model learns the weight of each detectable form defect from the ledger, so that risky
    filings can be fixed before submission. ``rejected`` is the actual outcome of the first attempt,
    if any, and is not used for scoring.
    """
    is_before_cutoff = col("event_date") < train_before
    outcomes_df = _get_first_attempt_outcomes(read_attempts(spark, data_dir, ledger))
    defects_df = read_defects(spark, data_dir, known_before=train_before)
    defects_df = defects_df.dropna(subset=["filing_id", "event_date"])
    examples_df = materialize(defects_df.join(outcomes_df, FILING_KEY, "left"))
    train_df = examples_df.filter(is_before_cutoff).dropna(subset=["rejected"])

    def score(fitted_model: PipelineModel) -> DataFrame:
        return with_risk(fitted_model, examples_df.filter(~is_before_cutoff)).select(
            *FILING_KEY, "rejected", "risk"
        )

    return train_and_score(
        Store(spark, output),
        model,
        lambda: fit_risk_model(train_df, ["flow", *DEFECTS], "rejected"),
        score,
        lambda scores: compute_ranking_metrics(scores, "rejected"),
    )


def _get_first_attempt_outcomes(attempts_df: DataFrame) -> DataFrame:
    first_success_at = F.min(when(col("success"), col("fecha_carga")))
    return attempts_df.groupBy("flow", col("ledger_key").alias("filing_id")).agg(
        (~F.min("fecha_carga").eqNullSafe(first_success_at)).alias("rejected")
    )
