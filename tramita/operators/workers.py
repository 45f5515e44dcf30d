"""Add the worker key, the join key shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tramita.functions.identifiers import worker_key
from tramita.operators.shaping import with_computed_columns


def with_worker_key(
    df: DataFrame, rut_column: str = "rut", **required_columns: Column
) -> DataFrame:
    """Add ``worker_key`` and ``required_columns``, dropping rows where any of them is null."""
    keyed_df = with_computed_columns(
        df, worker_key=worker_key(rut_column), **required_columns
    )
    for name in ("worker_key", *required_columns):
        keyed_df = keyed_df.filter(col(name).isNotNull())
    return keyed_df
