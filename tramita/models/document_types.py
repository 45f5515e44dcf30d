"""Predict a folder document's endpoint from its file name."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tramita.functions.dates import stamp
from tramita.functions.text import fold
from tramita.functions.values import map_value
from tramita.models.training import (
    NUM_HASHED_FEATURES,
    build_constant_model,
    train_and_score,
)
from tramita.plans.portal.documents import FOLDERS
from tramita.sources.scratch import materialize
from tramita.sources.store import Store
from tramita.sources.tables import read_table

# Label for documents that no portal requires.
OTHER_LABEL = "otro"


def document_type_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 9, 1),
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the endpoint for each file name, to recover documents whose type is missing.

    Trains Naive Bayes on the file name tokens of labelled documents logged before
    ``train_before``. All other documents are scored, once per distinct name and true ``label``.
    """
    doc_type = col(FOLDERS.type_column)
    endpoint = map_value(doc_type, FOLDERS.endpoint_by_type())
    label = when(doc_type.isNotNull(), coalesce(endpoint, lit(OTHER_LABEL)))
    is_before_cutoff = (stamp(col("flog")).cast("date") < train_before).eqNullSafe(True)
    is_train = doc_type.isNotNull() & is_before_cutoff
    names_df = materialize(
        read_table(spark, data_dir, FOLDERS.table)
        .dropna(subset=["nombre_documento"])
        .groupBy("nombre_documento", label.alias("label"), is_train.alias("is_past"))
        .agg(count("*").alias("n_rows"))
    )

    def score(fitted_model: PipelineModel) -> DataFrame:
        scored_df = fitted_model.transform(
            _tokenize_names(names_df.filter(~col("is_past")))
        )
        return scored_df.select("nombre_documento", "label", "n_rows", "predicted")

    return train_and_score(
        Store(spark, output),
        model,
        lambda: _train(names_df.filter("is_past")),
        score,
        _evaluate,
    )


def _tokenize_names(names_df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(fold("nombre_documento")), lit(r"\p{L}+"), 0)
    return names_df.withColumn("words", words)


def _train(names_df: DataFrame) -> PipelineModel:
    labels = sorted(row.label for row in names_df.select("label").distinct().collect())
    if not labels:
        return build_constant_model("predicted", "CAST(NULL AS STRING)")
    label_index = map_value(
        col("label"), {label: float(i) for i, label in enumerate(labels)}
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="index", weightCol="n_rows", smoothing=0.01),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    return Pipeline(stages=stages).fit(
        _tokenize_names(names_df).withColumn("index", label_index)
    )


def _evaluate(scores: DataFrame) -> DataFrame:
    num_correct = F.sum(
        when(col("predicted") == col("label"), col("n_rows")).otherwise(0)
    )
    return (
        scores.dropna(subset=["label"])
        .groupBy("label")
        .agg(
            F.sum("n_rows").alias("documents"),
            (num_correct / F.sum("n_rows")).alias("accuracy"),
        )
    )
