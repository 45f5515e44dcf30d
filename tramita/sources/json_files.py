"""Readers for reports and posted results stored as raw JSON files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, xxhash64
from pyspark.sql.types import StructType

from tramita.operators.shaping import empty_frame, normalize_columns, require_columns
from tramita.sources.files import Folder, escape_glob
from tramita.sources.schemas import SCHEMAS, text_schema


def read_json_report(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a JSON report as string columns with normalized names.

    Each file must contain an array of objects or a single object. Anything else raises, as do
    column names that collide after normalization. If ``schema`` is given, the result has exactly
    its columns, even for an empty report. Otherwise the columns are inferred from the files.
    """
    options = {"multiLine": True, "primitivesAsString": True, "mode": "FAILFAST"}
    df = normalize_columns(spark.read.json(path, **options))
    return df if schema is None else df.to(schema)


def read_report_files(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str]
) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>``, keeping the declared columns in its JSON files.

    Raises if a ``required`` column is missing. An empty report gets the full declared schema.
    """
    df = read_json_report(spark, escape_glob(f"{data_dir}/{name}"))
    if not df.columns:
        return empty_frame(spark, SCHEMAS[name])
    require_columns(df, required, name)
    source_columns = set(df.columns)
    return df.to(
        StructType([field for field in SCHEMAS[name] if field.name in source_columns])
    )


def read_pull_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tenant=<tenant>/report=<report>/*.json`` files into the ``report_pulls`` schema.

    Unlike ``read_json_report``, landing these pulls tolerates schema drift between files and
    quarantines bad files. Filters on tenant or report benefit from partition pruning.
    """
    files_df = _read_whole_files(spark, path, "tenant", "report")
    return files_df.toDF(*SCHEMAS["report_pulls"].names)


def read_post_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``route=<route>/*.json`` files into the ``result_posts`` schema.

    Each file contains ``{"datos": [...]}``. Missing result fields are null. An unparseable file
    yields a post with no results, which is rejected like any other empty post.
    """
    post_schema = SCHEMAS["result_posts"]
    results = from_json("body", StructType([post_schema["datos"]]))["datos"]
    return (
        _read_whole_files(spark, path, "route")
        .withColumn("body", results)
        .toDF(*post_schema.names)
    )


def _read_whole_files(
    spark: SparkSession, path: str, *partition_columns: str
) -> DataFrame:
    """Return one row per file with its ID, partition values, modification time and content.

    The ID is a hash of the file's content and its path relative to ``path``, so it is stable when
    the file is touched or the directory is restored elsewhere.
    """
    schema = text_schema(["value", *partition_columns])
    files_df = spark.read.schema(schema).text(
        path, wholetext=True, pathGlobFilter="*.json"
    )
    modified_at = col("_metadata.file_modification_time")
    return files_df.select(
        xxhash64(Folder(spark, path).relative(col("_metadata.file_path")), "value"),
        *partition_columns,
        modified_at.cast("timestamp_ntz"),
        col("value").alias("body"),
    )
