"""Tenant report inputs for the filing jobs: stored tables combined with landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tramita.functions.identifiers import worker_key
from tramita.operators.joins import anti_join
from tramita.operators.shaping import union_by_name
from tramita.operators.workers import with_worker_key
from tramita.plans.landing.pulls import REPORT_BY_TABLE, read_landed
from tramita.sources.scratch import materialize
from tramita.sources.store import Store
from tramita.sources.tables import read_validated_table


def read_report(
    spark: SparkSession, data_dir: str, table: str, landed: str | None = None
) -> DataFrame:
    """Read a report table, including the rows that a landing job wrote under ``landed``.

    Documents and transfers are events, so their landed rows are appended. The roster holds current
    state, so its landed rows are upserted by tenant, worker and site.
    """
    stored = read_validated_table(spark, data_dir, table)
    if landed is None:
        return stored
    store = Store(spark, landed)
    if not store.loads():
        raise FileNotFoundError(f"nothing has been landed in {landed}")
    updates = read_landed(store, REPORT_BY_TABLE[table]).withColumn(
        "landed_at", col("pulled_at")
    )
    if table == "roster_report":
        return materialize(_upsert_roster_rows(stored, updates).select(stored.columns))
    return union_by_name([stored, updates]).select(stored.columns)


def _upsert_roster_rows(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest pulled row per tenant, worker and site into the roster.

    Rows without a worker key or a site can't match an existing row, so they are appended.
    """
    merge_keys = ["tenant", "worker_key", "instalacion"]
    entry = struct(
        "pulled_at", "pull_id", "pos", "rut", "cliente", "cecos", "faceid_enrolado"
    )
    keyed = with_worker_key(updates.dropna(subset=["instalacion"]))
    latest = (
        keyed.groupBy(merge_keys)
        .agg(F.max(entry).alias("entry"))
        .select(*merge_keys, "entry.*")
    )
    unchanged = anti_join(
        roster.withColumn("worker_key", worker_key("rut")), keyed, merge_keys
    )
    unkeyed = updates.filter(isnull("instalacion") | isnull(worker_key("rut")))
    return union_by_name([unchanged, latest, unkeyed])
