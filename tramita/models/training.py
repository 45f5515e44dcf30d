"""Shared feature, training, persistence and evaluation helpers for the supervised jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

from tramita.operators.quantiles import with_ranks
from tramita.session import run_concurrently
from tramita.sources.scratch import materialize
from tramita.sources.store import Store, Table

log = logging.getLogger(__name__)

# Categories are hashed into this many features to avoid collecting a vocabulary.
NUM_HASHED_FEATURES = 1 << 14

# Number of risk score bins used to compute the area under the ROC curve.
NUM_RISK_BINS = 10_000


def train_and_score(
    store: Store,
    model_path: str | None,
    train: Callable[[], PipelineModel],
    score: Callable[[PipelineModel], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Train or load a pipeline, and publish it with its scores and their quality report."""
    fitted_model = load_model(Store(store.spark, model_path)) if model_path else train()
    scores_df = score(fitted_model)
    scores_table = Table("scores", scores_df.schema)
    with store.new_load() as load:
        save_path = (load.folder / "model").path
        run_concurrently(
            store.spark,
            [
                lambda: fitted_model.save(save_path),
                lambda: load.write({scores_table: scores_df}),
            ],
        )
        metrics_df = evaluate(load.read(scores_table))
        quality_table = Table("quality", metrics_df.schema, format="json")
        load.write({quality_table: metrics_df})
    for row in load.read(quality_table).collect():
        log.info("held-out quality: %s", row.asDict())
    return load.read(scores_table)


def load_model(store: Store) -> PipelineModel:
    """Load the pipeline saved by the store's latest run."""
    model_dirs = [load.folder / "model" for load in store.loads()]
    if not model_dirs or not model_dirs[-1].exists():
        raise FileNotFoundError(f"no model has been saved in {store.folder.path}")
    return PipelineModel.load(model_dirs[-1].path)


def build_constant_model(column: str, sql_value: str) -> PipelineModel:
    """Build a fallback model that predicts a constant, for use when there is no training data."""
    log.warning(
        "there are no training examples; %s is %s for all rows", column, sql_value
    )
    statement = f"SELECT *, {sql_value} AS {column} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def build_feature_hasher(feature_cols: Sequence[str]) -> FeatureHasher:
    """Build a hasher that one-hot encodes string and boolean columns and keeps numeric values."""
    return FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def fit_risk_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression of a boolean label on categorical features.

    Identical examples are first aggregated into count-weighted rows. Training then iterates over
    distinct feature combinations, whose number barely grows with data volume.
    """
    label = col(label_col).cast("double").alias("label")
    aggregated_df = materialize(train_df.groupBy(*feature_cols, label).count())
    if aggregated_df.isEmpty():
        return build_constant_model("risk", "0.5D")
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[build_feature_hasher(feature_cols), regression]).fit(
        aggregated_df
    )


def with_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk``, the positive-class probability under a model from ``fit_risk_model``."""
    scored_df = model.transform(df)
    if "risk" in scored_df.columns:
        return scored_df
    return scored_df.withColumn("risk", vector_to_array(col("probability"))[1])


def compute_ranking_metrics(scores_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the labelled row count, the positive count and the ROC AUC.

    AUC is the probability that a positive row has a higher risk than a negative one, with ties
    counting as half.
    """
    bins_df = (
        scores_df.dropna(subset=[label_col])
        .groupBy(
            lit(label_col).alias("outcome"),
            floor(col("risk") * NUM_RISK_BINS).alias("step"),
        )
        .agg(
            count_if(~col(label_col)).alias("n"), count_if(label_col).alias("positives")
        )
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("n") / 2))
    positives = F.sum("positives")
    negatives = F.sum("n")
    return with_ranks(bins_df, ["outcome"], "step").agg(
        coalesce(positives + negatives, lit(0)).alias("labelled"),
        coalesce(positives, lit(0)).alias("positives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )
