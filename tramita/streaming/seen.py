"""Deduplicate a micro-batch against all previous batches, with no time limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, trunc

from tramita.operators.joins import equi_join
from tramita.sources.scratch import materialize
from tramita.sources.store import Load, Store, Table
from tramita.streaming.runner import CHECKPOINT


class SeenRowStore:
    """Index of a stream's distinct rows, partitioned by week and stored with its checkpoint.

    Each batch reads only the weeks, days and tenants it contains, so its cost doesn't grow with
    the number of previous batches. Rows are tagged with their batch ID: rows from an incomplete
    attempt are ignored when the batch is replayed and remain as harmless duplicates.

    ``kinds`` defines low-cardinality columns derived from the rows and returned with them.
    Filtering on these columns skips most non-matching new rows without reading them.
    """

    def __init__(
        self, store: Store, day: Column, kinds: Mapping[str, Column] | None = None
    ):
        self.store = store
        self.day = day
        self.kinds = dict(kinds or {})
        self.week = trunc(day, "week")
        self.index = Load(store.folder / CHECKPOINT / "seen", number=0)

    def add(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
        """Store distinct unseen rows and return them with the previous rows for the batch's days.

        Rows are compared with null-safe equality. New rows are written once and read back from
        the index. The previous rows are None if nothing has been stored yet.
        """
        metadata = {"batch": lit(batch_id).cast("long"), "day": self.day}
        table = Table(
            "rows", df.withColumns(metadata | {"week": self.week}).schema, ("week",)
        )
        new_df = df.distinct()
        previous_df = None
        weeks = None
        if self.index.folder_of(table).exists():
            new_df = materialize(new_df, self.store.spark)
            weeks, in_scope = self._extent(new_df)
            stored_df = self.index.read(table, weeks).filter(
                in_scope & (F.col("batch") < batch_id)
            )
            seen_df = stored_df.select(df.columns)
            new_df = equi_join(new_df, seen_df, df.columns, "left_anti", null_safe=True)
            previous_df = seen_df.distinct().withColumns(self.kinds)
        enriched_df = new_df.withColumns(self.kinds | {"week": self.week})
        added_df = self.index.append(
            table, enriched_df, metadata, weeks, apart=list(self.kinds)
        )
        return added_df.select(*df.columns, *self.kinds), previous_df

    def _extent(self, df: DataFrame) -> tuple[list[str], Column]:
        """Return the week partitions in ``df`` and a predicate matching its days and tenants."""
        week = coalesce(self.week.cast("string"), lit(""))
        aggs = (
            collect_set(col.cast("string")) for col in (week, self.day, F.col("tenant"))
        )
        weeks, days, tenants = df.agg(*aggs).first()
        day_filter = F.col("day").isin([lit(day).cast("date") for day in days])
        return weeks, day_filter & F.col("tenant").isin(tenants)
