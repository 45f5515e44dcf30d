"""Upserts into stored tables, at a cost proportional to the affected partitions.

A table's first partition column must be derived from its key, so that each key maps to exactly one
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tramita.operators.shaping import select_in_order
from tramita.sources.scratch import materialize
from tramita.sources.store import Store, Table, partition_values


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where the key is every column not in ``measures``.

    Each measure maps to the aggregate function that combines its stored value with new ones. With
    min and max, merges are idempotent and order-independent.
    """

    table: Table
    measures: Mapping[str, Callable[[str], Column]]

    def merged(self, store: Store, updates: DataFrame) -> DataFrame:
        """Return the affected partitions with ``updates`` upserted, to be written as a load.

        Existing keys are updated and new keys are inserted. Other partitions are not read.
        """
        columns = self.table.struct.names
        df = select_in_order(updates, columns)
        if store.loads(self.table):
            df = materialize(df, store.spark)
            df = store.read_current(self.table, partition_values(df, self.table)).union(
                df
            )
        keys = [name for name in columns if name not in self.measures]
        aggregations = [
            agg_fn(name).alias(name) for name, agg_fn in self.measures.items()
        ]
        return df.groupBy(keys).agg(*aggregations)

    def merge(self, store: Store, updates: DataFrame) -> None:
        """Upsert ``updates`` and commit. Readers see the previous version until that succeeds."""
        with store.new_load() as load:
            load.write({self.table: self.merged(store, updates)})

    def merge_new_files(self, store: Store, df: DataFrame) -> None:
        """Upsert only the rows whose ``file`` has not been ingested by an earlier merge."""
        new_rows = store.not_taken(self.table, df)
        with store.new_load() as load:
            new_files = new_rows.select("file").distinct()
            load.write(
                {
                    self.table: self.merged(store, new_rows),
                    self.table.sources: new_files,
                }
            )

    def read(self, store: Store) -> DataFrame:
        """Read the current state of the table."""
        return store.read_current(self.table)
