"""Helpers for renaming, selecting, adding and validating columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, nanvl, struct
from pyspark.sql.types import DoubleType, FloatType, StructType

from tramita.functions.text import normalize_column_name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize raw report headers into column names. Raises if any of the results collide."""
    names = [normalize_column_name(header) for header in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"different headers normalise to the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Upper-case all column names."""
    return df.toDF(*[name.upper() for name in df.columns])


def select_in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly these columns in order, avoiding the planning cost of a wide no-op select."""
    return df if df.columns == list(columns) else df.select(*columns)


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, ignoring any that don't exist."""
    existing = set(df.columns)
    return select_in_order(df, [name for name in columns if name in existing])


def column_or_default(df: DataFrame, name: str, absent: str | None = None) -> Column:
    """Return the named string column, or the literal ``absent`` if the column is missing."""
    return col(name) if name in df.columns else lit(absent).cast("string")


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add a literal column for each entry in ``values``."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream operations.

    With ``withColumn``, the optimizer inlines the expression into every downstream filter and join
    null check, so the same text is parsed repeatedly. A generator acts as an optimization barrier,
    and a single-row generator has negligible overhead.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    return spark.range(1).limit(0).select().to(schema.toNullable())


def listed(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from literals and generators, for keys a report shows even without data."""
    return spark.range(1, numPartitions=1).select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since JSON can't represent NaN."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns({name: nanvl(name, lit(None)) for name in float_columns})


def filter_by_values(
    df: DataFrame, column: str, values: Iterable[object] | None
) -> DataFrame:
    """Keep the rows where ``column`` is in ``values``, or all rows if ``values`` is None."""
    return df if values is None else df.filter(col(column).isin(list(values)))


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` if any of the given columns is missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")


def validate_choices(
    selected: Sequence[str], allowed: Iterable[str], option_name: str
) -> None:
    """Raise ``ValueError`` unless ``selected`` is a non-empty subset of ``allowed``."""
    allowed = list(allowed)
    if not selected or any(name not in allowed for name in selected):
        raise ValueError(
            f"{option_name} must be some of {', '.join(allowed)}; got {list(selected)}"
        )
