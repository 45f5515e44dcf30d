"""Output storage with atomic publishing, so readers never see partial writes.

A job's output is a series of numbered loads, each containing the tables written by one run::

    <output>/load=000002/table=ledger/flow=alta/fecha_contrato=2025-09-03/part-....parquet

A load is written to a hidden staging directory and published with a single rename, so its tables
appear together or not at all. Published files are never modified or deleted. The read method
determines whether a later load appends to a table or replaces it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import StringType, StructType

from tramita.operators.shaping import empty_frame, select_in_order, nan_to_null
from tramita.session import run_concurrently, session_defaults
from tramita.sources.files import DATA_FILES_ONLY_OPTIONS, Folder, escape_glob
from tramita.sources.schemas import text_schema
from tramita.sources.scratch import scratch_path

log = logging.getLogger(__name__)

# The placeholder Spark uses in a partition directory name when the value is an empty string.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """An output table definition. Partition columns must not contain nulls.

    Spark splits a partition across write tasks by compressed size, which stays small even with
    many identical rows. ``lanes`` sets the number of salt buckets, spreading each partition across
    up to that many tasks regardless of size. This produces more files, so it suits tables with few
    partitions.
    """

    name: str
    schema: StructType | str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    lanes: int = 1

    @cached_property
    def struct(self) -> StructType:
        """The schema as a ``StructType``, parsed from DDL if given as a string."""
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @property
    def folder_name(self) -> str:
        """The name of the table's directory within a load."""
        return f"table={self.name}"

    @property
    def sources(self) -> Table:
        """The companion table that tracks this table's ingested files by ``source_file`` ID."""
        return Table(f"{self.name}_sources", "file string")


@dataclass
class Load:
    """The tables written by one run, or by the streaming micro-batch with ID ``batch``."""

    folder: Folder
    number: int
    batch: int | None = None

    def folder_of(self, table: Table) -> Folder:
        """Return the table's directory within this load."""
        return self.folder / table.folder_name

    def write(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write the tables concurrently. JSON output includes null fields."""
        writes = [partial(self._write_table, table, df) for table, df in tables.items()]
        with ExitStack() as stack:
            # Streaming micro-batches have their own SparkSession.
            for spark in {df.sparkSession for df in tables.values()}:
                stack.enter_context(_many_partitions_settings(spark))
            run_concurrently(self.folder.spark, writes)

    def write_routed(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write several Parquet tables in one pass, routing each row by its ``table`` column."""
        partition_columns = ["table", *partition_by]
        if not partition_by:
            _save(df.hint("rebalance"), self.folder, "parquet", partition_columns)
            return
        with _many_partitions_settings(df.sparkSession):
            _save(
                _rebalance_for_write(df, partition_columns),
                self.folder,
                "parquet",
                partition_columns,
            )

    def read(self, table: Table, values: Collection[str] | None = None) -> DataFrame:
        """Read a table from this load, optionally only the top-level partitions in ``values``."""
        folder = self.folder_of(table)
        if values is None:
            return _read(folder, table, [folder] if folder.exists() else [])
        return _read(folder, table, self._partitions(table, values))

    def append(
        self,
        table: Table,
        df: DataFrame,
        extra_columns: Mapping[str, Column],
        values: Collection[str] | None = None,
        apart: Sequence[str] = (),
    ) -> DataFrame:
        """Append to a table with one partition column and read back only the appended rows.

        ``extra_columns`` are added last to keep them out of the shuffle and sort. Passing the
        rows' partition ``values`` limits file listing to those partitions. Rows are also clustered
        by the ``apart`` columns, so different values usually land in separate files that filters
        on those columns can skip.
        """

        def list_data_files() -> set[str]:
            partitions = self._partitions(table, values)
            return {
                (part / name).path
                for part in partitions
                for (name,) in part.find("part-*")
            }

        folder = self.folder_of(table)
        existing_files = list_data_files()
        # A write also commits files left by a killed attempt, so tag rows with an attempt ID.
        attempt_id = lit(uuid4().hex)
        rebalanced_df = _rebalance_for_write(df, [*table.partition_by, *apart])
        df = rebalanced_df.sortWithinPartitions(*table.partition_by)
        df = df.withColumns({**extra_columns, "attempt": attempt_id})
        with _many_partitions_settings(df.sparkSession):
            _save(df, folder, table.format, table.partition_by)
        new_files = [
            Folder(folder.spark, path)
            for path in sorted(list_data_files() - existing_files)
        ]
        written_df = _read(folder, replace(table, schema=df.schema), new_files)
        return written_df.filter(col("attempt") == attempt_id).drop("attempt")

    def _partitions(self, table: Table, values: Collection[str] | None) -> list[Folder]:
        folder = self.folder_of(table)
        partitions = [
            (_parse_partition_value(name), folder / name)
            for (name,) in folder.find("*=*")
        ]
        return [part for value, part in partitions if values is None or value in values]

    def _write_table(self, table: Table, df: DataFrame) -> None:
        df = select_in_order(df, table.struct.names)
        if table.partition_by:
            df = _rebalance_for_write(df, table.partition_by, table.lanes)
        _save(df, self.folder_of(table), table.format, table.partition_by)


class Store:
    """The loads in one output directory. Defaults to a new scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or scratch_path(spark, "output"))

    def loads(self, table: Table | None = None) -> list[Load]:
        """List published loads, oldest first, optionally only those that wrote to ``table``."""
        matches = self.folder.find("load=*", *([table.folder_name] if table else []))
        loads = [
            Load(self.folder / name, _parse_load_number(name)) for name, *_ in matches
        ]
        return sorted(loads, key=lambda load: load.number)

    @contextmanager
    def new_load(self) -> Iterator[Load]:
        """Stage the next load and publish it if the block exits without an error.

        The load number is chosen up front for optimistic concurrency control: if two runs overlap,
        the second to finish fails instead of publishing rows computed from stale state.
        """
        number = 1 + max((load.number for load in self.loads()), default=0)
        load = Load(self.folder / f"_unfinished-{uuid4().hex}", number)
        load.folder.create()
        yield load
        published = self.folder / f"load={number:06d}"
        load.folder.rename(published)
        load.folder = published
        log.info("published %s", published.path)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish a single table as a new load and read it back."""
        with self.new_load() as load:
            load.write({table: df})
        return load.read(table)

    def read_all(self, table: Table, after: int = 0) -> DataFrame:
        """Read an append-only table from all loads numbered higher than ``after``."""
        folders = [
            load.folder_of(table) for load in self.loads(table) if load.number > after
        ]
        return _read(self.folder, table, folders)

    def read_partitions(self, table: Table, values: Collection[str]) -> DataFrame:
        """Read the given top-level partitions of an append-only table across all loads."""
        folders = [
            folder for value, folder in self.partitions(table) if value in values
        ]
        return _read(self.folder, table, folders)

    def read_latest(self, table: Table) -> DataFrame:
        """Read the latest snapshot of a table that each load rewrites in full."""
        return _read(
            self.folder,
            table,
            [load.folder_of(table) for load in self.loads(table)[-1:]],
        )

    def read_current(
        self, table: Table, values: Collection[str] | None = None
    ) -> DataFrame:
        """Read each top-level partition from the latest load that wrote it.

        If ``values`` is given, only those partitions are listed and read.
        """
        latest_partitions = dict(self.partitions(table))
        folders = [
            folder
            for value, folder in latest_partitions.items()
            if values is None or value in values
        ]
        return _read(self.folder, table, folders)

    def stream_all(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read an append-only table as a stream over the published loads."""
        # Partition columns must come last in the schema, in directory order.
        data_fields = [
            field for field in table.struct if field.name not in table.partition_by
        ]
        partition_fields = [
            *text_schema("load table"),
            *[table.struct[name] for name in table.partition_by],
        ]
        pattern = f"{escape_glob(self.folder.path)}/load=*/{table.folder_name}"
        options = {"basePath": self.folder.path, "maxFilesPerTrigger": files_per_batch}
        reader = self.spark.readStream.schema(
            StructType(data_fields + partition_fields)
        ).options(**options)
        return select_in_order(reader.load(pattern, table.format), table.struct.names)

    def not_taken(self, table: Table, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``file`` the table has already ingested, without opening those files."""
        if not self.loads(table.sources):
            return df
        ingested_files = self.read_all(table.sources).toArrow()["file"].to_pylist()
        return df.filter(~col("file").isin(ingested_files))

    def partitions(self, table: Table) -> list[tuple[str, Folder]]:
        """List the string value and directory of each top-level partition, oldest load first."""
        matches = self.folder.find(
            "load=*", table.folder_name, f"{table.partition_by[0]}=*"
        )
        matches.sort(key=lambda names: _parse_load_number(names[0]))
        return [
            (_parse_partition_value(names[-1]), self.folder / "/".join(names))
            for names in matches
        ]


def partition_values(df: DataFrame, table: Table) -> set[str]:
    """Collect the distinct values of the table's top-level partition column in ``df``, as strings."""
    value = col(table.partition_by[0]).cast("string")
    return {row[0] for row in df.select(value).distinct().collect()}


def _parse_load_number(name: str) -> int:
    return int(name.removeprefix("load="))


def _parse_partition_value(name: str) -> str:
    value = unquote(name.partition("=")[2])
    return "" if value == EMPTY_PARTITION else value


def _many_partitions_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune the session for heavily partitioned tables, where per-file overhead dominates.

    By default, Spark would write all partitions of a small table from a single task and launch one
    listing task per directory.
    """
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
    }
    return session_defaults(spark, settings)


def _rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str], salt_buckets: int = 1
) -> DataFrame:
    """Rebalance for evenly sized files by coalescing small partitions and splitting large ones."""
    if salt_buckets == 1:
        return df.hint("rebalance", *partition_by)
    salted_df = df.withColumn("_lane", spark_partition_id() % salt_buckets)
    return salted_df.hint("rebalance", *partition_by, "_lane").drop("_lane")


def _save(
    df: DataFrame, folder: Folder, file_format: str, partition_by: Sequence[str]
) -> None:
    options = dict(DATA_FILES_ONLY_OPTIONS)
    if file_format == "json":
        df, options["ignoreNullFields"] = nan_to_null(df), "false"
    df.write.save(folder.path, file_format, "append", list(partition_by), **options)


def _read(base: Folder, table: Table, folders: Sequence[Folder]) -> DataFrame:
    spark, schema = base.spark, table.struct
    if not folders:
        return empty_frame(spark, schema)
    paths = [escape_glob(folder.path) for folder in folders]
    with _many_partitions_settings(spark):
        df = spark.read.load(paths, table.format, schema, basePath=base.path)
    # Spark reads empty-string partition values back as null, so restore them.
    for name in table.partition_by:
        if schema[name].dataType == StringType():
            df = df.withColumn(name, coalesce(name, lit("")))
    return select_in_order(df, schema.names)
