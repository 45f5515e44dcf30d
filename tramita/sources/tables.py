"""Readers for input tables, each a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tramita.operators.shaping import select_in_order, require_columns, union_by_name
from tramita.sources.files import Folder, escape_glob
from tramita.sources.schemas import SCHEMAS

# Sentinel values, by data type, that mark a column as missing from a file. No report contains them.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "date": "DATE '+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
}

# Maximum number of files listed in a missing-column error.
MAX_REPORTED_FILES = 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without triggering a Spark job."""
    return _read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read an input table, keeping the declared columns that are present in at least one file.

    Raises if any file lacks a ``required`` column (all declared columns by default). Applying the
    declared schema alone would fill missing columns with nulls and produce blank filings.
    """
    path = table_path(data_dir, name)
    declared_schema = SCHEMAS[name]
    required = declared_schema.names if required is None else list(required)
    source_df = spark.read.parquet(escape_glob(path), mergeSchema=True)
    require_columns(source_df, required, name)
    if not Folder(spark, path).is_file():
        _require_columns_in_all_files(
            spark, path, [declared_schema[column] for column in required]
        )
    source_columns = set(source_df.columns)
    return _read_parquet(
        spark,
        path,
        StructType(
            [field for field in declared_schema if field.name in source_columns]
        ),
    )


def _require_columns_in_all_files(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> None:
    """Raise if any file lacks one of ``fields``, using sentinel defaults to detect missing columns.

    Parquet statistics rule out the sentinel wherever the column exists, so only footers are read.
    Spark doesn't push this filter down for timestamps, so they get a separate, narrow scan.
    """
    partition_columns = (
        spark.read.schema(StructType()).parquet(escape_glob(path)).columns
    )
    fields = [field for field in fields if field.name not in partition_columns]
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in fields
    }

    def find_missing_columns(group: list[StructField]) -> DataFrame:
        schema = StructType()
        for field in group:
            schema.add(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": sentinels[field.name]},
            )
        is_missing = {name: col(name) == expr(sentinels[name]) for name in schema.names}
        missing_names = concat_ws(
            ", ", *(when(is_missing[name], name) for name in is_missing)
        ).alias("names")
        df = spark.read.schema(schema).parquet(escape_glob(path))
        return df.filter(reduce(or_, is_missing.values())).select(
            "_metadata.file_path", missing_names
        )

    timestamp_fields = [
        field for field in fields if field.dataType == TimestampNTZType()
    ]
    other_fields = [field for field in fields if field not in timestamp_fields]
    groups = [group for group in (other_fields, timestamp_fields) if group]
    if groups and (
        invalid_files := union_by_name(map(find_missing_columns, groups))
        .distinct()
        .take(MAX_REPORTED_FILES)
    ):
        errors = (
            f"{file} lacks required columns: {names}" for file, names in invalid_files
        )
        raise ValueError("; ".join(errors))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive."""
    pattern = escape_glob(table_path(data_dir, name))
    if Folder(spark, table_path(data_dir, name)).is_file():
        # The file source treats a plain path as a directory, so a single file needs a glob pattern.
        pattern = table_path(escape_glob(data_dir), f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return select_in_order(reader.parquet(pattern), SCHEMAS[name].names)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return select_in_order(
        spark.read.schema(schema).parquet(escape_glob(path)), schema.names
    )
