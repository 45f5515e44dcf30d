"""Incremental upserts of newly pulled attendance reports into the stored roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tramita.operators.shaping import empty_frame, union_by_name
from tramita.operators.upsert import KeyedTable
from tramita.operators.workers import with_worker_key
from tramita.plans.landing.pulls import (
    LANDING_TABLES,
    REPORT_BY_TABLE,
    land_pulls,
    filter_new_pulls,
)
from tramita.sources.files import source_file
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_table

ATTENDANCE_REPORT = REPORT_BY_TABLE["roster_report"]

# Entry fields are in order of precedence. Rows that predate the first pull have null pull metadata,
# so any pulled row supersedes them, and ties between them are broken by the remaining fields.
ENTRY_FIELDS = ("pulled_at", "pull_id", "pos", "faceid_enrolado", "cecos", "cliente")
ROSTER = KeyedTable(
    Table(
        "roster",
        "tenant string, worker_key string, instalacion string, entry struct<pulled_at: "
        "timestamp_ntz, pull_id: bigint, pos: int, faceid_enrolado: string, cecos: string, "
        "cliente: string>",
        ("tenant",),
    ),
    {"entry": F.max},
)


def merge_roster_pulls(store: Store, pulls: DataFrame) -> None:
    """Land attendance pulls and upsert their rows into the roster. Workers are never deleted.

    The latest row per worker and site is kept, regardless of merge order. Pulls already in the
    store are skipped, and invalid ones are written to the load's quarantine table.
    """
    with store.new_load() as load:
        land_pulls(
            load,
            filter_new_pulls(store, pulls.filter(col("report") == ATTENDANCE_REPORT)),
        )
        changes = _build_roster_entries(load.read(LANDING_TABLES[ATTENDANCE_REPORT]))
        load.write({ROSTER.table: ROSTER.merged(store, changes)})


def read_roster(store: Store) -> DataFrame:
    """Return one row per tenant, worker and site; ``updated_at`` is null until seen in a pull."""
    return ROSTER.read(store).select(
        "tenant",
        "worker_key",
        "instalacion",
        "entry.cliente",
        "entry.cecos",
        "entry.faceid_enrolado",
        col("entry.pulled_at").alias("updated_at"),
    )


def roster_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new ``roster_report`` files, then the attendance pulls, into the stored roster."""
    store = Store(spark, output)
    roster_report = read_table(spark, data_dir, "roster_report").select(
        "*", source_file()
    )
    baseline = union_by_name(
        [roster_report, empty_frame(spark, LANDING_TABLES[ATTENDANCE_REPORT].struct)]
    )
    ROSTER.merge_new_files(store, _build_roster_entries(baseline))
    merge_roster_pulls(store, read_table(spark, data_dir, "report_pulls"))
    return read_roster(store)


def _build_roster_entries(df: DataFrame) -> DataFrame:
    keyed = with_worker_key(df.dropna(subset=["instalacion"]))
    return keyed.withColumn("entry", struct(*ENTRY_FIELDS))
