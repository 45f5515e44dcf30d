"""Outcome metrics and status tracking for portal uploads."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    struct,
)

from tramita.functions.dates import truncate_to_month
from tramita.functions.identifiers import worker_key
from tramita.operators.upsert import KeyedTable
from tramita.plans.results.posts import (
    PORTAL_ROUTE,
    portal_results,
    read_portal_results,
    read_posts,
)
from tramita.plans.results.recording import validate_new_posts, build_receipt_tables
from tramita.sources.store import Store, Table

# Minimum hourly sample size needed to assess a portal's health.
OUTAGE_MIN_RESULTS = 10

# Upload ids are not unique, so the key also includes the site and file columns.
UPLOAD_KEY = ("id", "instalacion", "cecos", "nombre_documento", "nombre_archivo")
UPLOAD_STATUS = KeyedTable(
    Table(
        "status",
        "month date, id string, instalacion string, cecos string, nombre_documento string, "
        "nombre_archivo string, posts bigint, latest struct<fecha_carga: timestamp_ntz, "
        "post_id: bigint, pos: int, estado: string, detalle: string>",
        ("month",),
    ),
    {"posts": F.sum, "latest": F.max},
)


def is_outage(result_count: Column, failure_count: Column) -> Column:
    """Return whether an hour meets the minimum sample size and over half its results failed."""
    return (result_count >= OUTAGE_MIN_RESULTS) & (2 * failure_count > result_count)


def portal_outcome_rollup(
    spark: SparkSession, data_dir: str, *, recorded: str | None = None
) -> DataFrame:
    """Roll up upload success by portal, tenant and endpoint, with subtotals and a grand total.

    ``depth`` is the number of those three columns that a row is grouped by.
    """
    rollup_cols = ["dominio", "cliente", "endpoint"]
    results = read_portal_results(spark, data_dir, recorded=recorded)
    # Pre-aggregate by worker, since the rollup replicates its input once per grouping set.
    per_worker = results.groupBy(
        *rollup_cols, worker_key("rut").alias("worker_key")
    ).agg(count("*").alias("results"), count_if("success").alias("successes"))
    return (
        per_worker.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("results").alias("results"),
            F.sum("successes").alias("successes"),
            count_distinct("worker_key").alias("workers"),
        )
        .select("depth", *rollup_cols, "results", "successes", "workers")
        .withColumn("success_rate", col("successes") / col("results"))
    )


def merge_upload_status(store: Store, posts: DataFrame) -> None:
    """Upsert portal posts into the upload status table.

    Loads may arrive out of order: the most recently received result is kept. Posts that were
    already processed are skipped, so the merge is idempotent.
    """
    with store.new_load() as load, validate_new_posts(
        store, posts, [PORTAL_ROUTE]
    ) as validated:
        latest = F.max(struct("fecha_carga", "post_id", "pos", "estado", "detalle"))
        per_post = (
            portal_results(validated)
            .groupBy(
                truncate_to_month(col("fecha_referencia")).alias("month"),
                *UPLOAD_KEY,
                "post_id",
            )
            .agg(latest.alias("latest"), lit(1).cast("long").alias("posts"))
        )
        merged = UPLOAD_STATUS.merged(store, per_post)
        load.write({UPLOAD_STATUS.table: merged, **build_receipt_tables(validated)})


def read_upload_status(store: Store) -> DataFrame:
    """Return each upload's latest outcome and the number of posts that have reported it."""
    return UPLOAD_STATUS.read(store).select(
        *UPLOAD_KEY, "latest.estado", "latest.detalle", "latest.fecha_carga", "posts"
    )


def portal_status_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert the latest outcome of each portal upload from the posted results.

    Posts are split by received date into at most ``loads`` batches and merged oldest first, so
    that processing a large backlog doesn't depend on a single commit.
    """
    store = Store(spark, output)
    posts = read_posts(spark, data_dir, [PORTAL_ROUTE], files)
    received_date = col("received_at").cast("date")
    dates = sorted(row[0] for row in posts.select(received_date).distinct().collect())
    batch_size = max(1, math.ceil(len(dates) / loads))
    for start in range(0, len(dates), batch_size):
        batch = dates[start : start + batch_size]
        merge_upload_status(
            store, posts.filter(received_date.between(batch[0], batch[-1]))
        )
    return read_upload_status(store)
