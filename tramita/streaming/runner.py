"""Helpers for writing a stream to a store, with one load per micro-batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tramita.session import is_local, session_defaults, session_settings
from tramita.sources.scratch import materialize, releasing_steps
from tramita.sources.store import Load, Store

_STATE = "spark.sql.streaming.stateStore"
_STREAMING = "org.apache.spark.sql.execution.streaming"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}

CHECKPOINT = "_checkpoint"

# Maximum files per micro-batch. Limits the work lost when a query is interrupted.
FILES_PER_BATCH = 1000

# Maximum rows per file and compressed bytes per task for a staged batch.
# Sorting and hashing report rows takes about 20 times their compressed size.
ROWS_PER_FILE = 250_000
TASK_BYTES = 8 << 20


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Load], None],
    mode: str = "append",
) -> None:
    """Process all available data, calling ``write_batch(batch, load)`` for each micro-batch.

    Each load gets a marker with its batch ID. If the query stops after a load is published but
    before Spark commits the batch, the batch is replayed: it is recomputed to update the streaming
    state, but not written again. The store can be shared with batch jobs, but not other streams.
    """
    spark = stream_df.sparkSession
    checkpoint = store.folder / CHECKPOINT
    if not checkpoint.exists() and store.folder.find("load=*", "_batch-*"):
        raise ValueError(
            f"{store.folder.path} holds a stream's loads but not its checkpoint"
        )

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        marker = f"_batch-{batch_id}"
        if _get_latest_batch_marker(store) == marker:
            batch.write.format("noop").mode("append").save()
            return
        with releasing_steps(), store.new_load() as load:
            load.batch = batch_id
            write_batch(batch, load)
            (load.folder / marker).create()

    with session_defaults(spark, STATE_SETTINGS), session_settings(
        spark, _get_local_spark_conf(spark)
    ):
        query = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(availableNow=True)
            .foreachBatch(write_idempotently)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_latest_batch_marker(store: Store) -> str | None:
    """Return the latest batch marker, if any. Earlier batches are never replayed."""
    markers = (
        name
        for load in reversed(store.loads())
        for (name,) in load.folder.find("_batch-*")
    )
    return next(markers, None)


def _get_local_spark_conf(spark: SparkSession) -> dict[str, object]:
    sc = spark.sparkContext
    if not is_local(sc.master):
        return {}
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        # Each shuffle partition has its own state store, and 200 is excessive on a single machine.
        "spark.sql.shuffle.partitions": min(num_partitions, sc.defaultParallelism),
        # On a local disk, the default manager starts several processes for each checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def staged(
    batch: DataFrame, spark: SparkSession, flag: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a micro-batch in ``spark`` and scale parallelism to its size within the context.

    A single batch may contain a table's full history. By default, Spark would assign millions of
    rows to each task and shuffle them into a fixed number of partitions.

    Rows are partitioned by the boolean column ``flag`` so each partition can be read separately.
    """
    file_size_conf = {"spark.sql.files.maxRecordsPerFile": ROWS_PER_FILE}
    # Allow more concurrent writers than the flag has values to avoid a sort before the write.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": 4}
    with session_settings(batch.sparkSession, file_size_conf | writer_conf):
        staged_df = materialize(batch, spark, partition_by=flag)
    file_counts = Counter(path.rpartition("/")[0] for path in staged_df.inputFiles())
    num_partitions = max(
        [*file_counts.values(), int(spark.conf.get("spark.sql.shuffle.partitions"))]
    )
    task_size_conf = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    with session_settings(spark, file_size_conf | task_size_conf):
        yield staged_df


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows with the same key to one task. Deduplicating
    within each Arrow batch first limits the skew caused by a retry storm.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {"_row": np.arange(batch.num_rows), **{k: batch[k] for k in keys}}
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
