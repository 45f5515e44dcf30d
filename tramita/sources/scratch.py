"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tramita.session import is_local, session_defaults
from tramita.sources.files import DATA_FILES_ONLY_OPTIONS, Folder, escape_glob

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


class _ScratchFolder(Folder):
    """A unique scratch directory for one intermediate result."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, scratch_path(spark, "step"))

    def release(self) -> None:
        self._files.delete(self._path, True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared ``spark.checkpoint.dir``, below one folder per Spark application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tramita-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tramita-{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in its own session or in ``spark``.

    This truncates the lineage and gives the optimizer accurate size statistics. A micro-batch read
    back in the main session can be reused without touching the stream's state, and benefits from
    adaptive query execution, which stateful streams don't support.

    The ``partition_by`` column is returned last, and filters on it benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    scratch_dir = _ScratchFolder(spark)
    rows.write.options(**DATA_FILES_ONLY_OPTIONS).parquet(
        scratch_dir.path, partitionBy=partition_by
    )
    if stack := _cleanup_stack.get():
        stack.callback(scratch_dir.release)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir.path))


@contextmanager
def releasing_steps() -> Iterator[None]:
    """On exit, delete the scratch data that ``materialize`` wrote in this block and thread.

    Results derived from that data must be written or collected before the block exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_defaults(rows.sparkSession, coalesce_settings):
        try:
            # Populate the cache eagerly, or concurrent actions would each compute the DataFrame.
            rows.persist().count()
            yield rows
        finally:
            rows.unpersist()
