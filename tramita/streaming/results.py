"""Streaming jobs over the posted results and the filing ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    window,
)

from tramita.functions.dates import truncate_to_month
from tramita.functions.values import is_success
from tramita.operators.shaping import (
    filter_by_values,
    union_by_name,
    with_computed_columns,
)
from tramita.operators.timelines import merge_sessions
from tramita.operators.upsert import KeyedTable
from tramita.plans.portal.uploads import is_outage
from tramita.plans.results.ledger import APPENDED_LEDGER, attempts
from tramita.plans.results.posts import (
    AUTHORITY_ROUTES,
    PORTAL_ROUTE,
    is_accepted,
    with_verdict,
)
from tramita.plans.results.recording import write_results
from tramita.sources.scratch import materialize
from tramita.sources.store import Load, Store, Table
from tramita.sources.tables import stream_table
from tramita.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    deduplicate_stream,
)

# An upload robot's session ends when it is inactive for longer than this.
SESSION_GAP_SECONDS = 30 * 60

# A filing is stuck after this many attempts without a success.
STUCK_ATTEMPTS_THRESHOLD = 3

# Window counts never decrease, so the maximum is always the latest value.
WINDOW_COUNTS = KeyedTable(
    Table(
        "window_counts",
        "month date, dominio string, cliente string, window_start timestamp_ntz, results bigint, "
        "failures bigint",
        ("month",),
    ),
    {"results": F.max, "failures": F.max},
)
SESSIONS = Table(
    "sessions",
    "cliente string, start timestamp_ntz, end timestamp_ntz, posts bigint, results bigint, "
    "successes bigint",
)
STUCK_FILINGS = Table(
    "stuck",
    "flow string, ledger_key string, attempts bigint, first_load timestamp_ntz, "
    "last_load timestamp_ntz, last_detalle string",
)


def stream_post_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int, *group_fields: str
) -> DataFrame:
    """Count ``results`` and ``successes`` by ``group_fields`` for each unique accepted portal post.

    Each post is pre-aggregated to keep individual results out of shuffles, state and windows.
    """

    def to_outcome(result: Column) -> Column:
        success = is_success(result["estado"], result["detalle"])
        group_key = struct(*(result[name] for name in group_fields))
        return struct(group_key.alias("place"), success.alias("success"))

    def count_outcomes(group_key: Column) -> Column:
        success_flags = F.filter("outcomes", lambda x: x["place"] == group_key)[
            "success"
        ]
        results = size(success_flags).alias("results")
        successes = size(array_remove(success_flags, False)).alias("successes")
        return struct(*(group_key[name] for name in group_fields), results, successes)

    posts_df = stream_table(spark, data_dir, "result_posts", files_per_batch)
    validated_df = with_verdict(
        filter_by_values(posts_df, "route", [PORTAL_ROUTE]), [PORTAL_ROUTE]
    )
    accepted_df = with_computed_columns(
        validated_df.filter(is_accepted()), outcomes=transform("datos", to_outcome)
    )
    group_counts = transform(array_distinct("outcomes.place"), count_outcomes).alias(
        "counts"
    )
    counts_df = accepted_df.select("post_id", "received_at", group_counts)
    return deduplicate_stream(counts_df, ["post_id"]).select(
        "received_at", inline("counts")
    )


def stream_results_to_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each accepted post of authority results to its ledger, exactly once.

    Rejected posts are quarantined. ``output`` is the directory that batch jobs take as ``ledger``;
    they can write to it and compact it between runs of this stream.
    """
    store = Store(spark, output)

    def append_results(batch_df: DataFrame, load: Load) -> None:
        write_results(store, load, batch_df, AUTHORITY_ROUTES)

    posts_df = stream_table(spark, data_dir, "result_posts", files_per_batch)
    process_available_batches(
        filter_by_values(posts_df, "route", AUTHORITY_ROUTES), store, append_results
    )
    return store.read_all(APPENDED_LEDGER)


def stream_portal_error_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count failures and flag outages per portal and tenant (1-hour windows, 15-minute slide)."""
    store = Store(spark, output)
    window_start = col("window.start")
    counts_df = (
        stream_post_counts(spark, data_dir, files_per_batch, "dominio", "cliente")
        .withColumn("failures", col("results") - col("successes"))
        .groupBy("dominio", "cliente", window("received_at", "1 hour", "15 minutes"))
        .agg(F.sum("results").alias("results"), F.sum("failures").alias("failures"))
        .withColumns(
            {"window_start": window_start, "month": truncate_to_month(window_start)}
        )
    )

    def upsert_counts(batch_df: DataFrame, load: Load) -> None:
        load.write({WINDOW_COUNTS.table: WINDOW_COUNTS.merged(store, batch_df)})

    process_available_batches(counts_df, store, upsert_counts, mode="update")
    alert = is_outage(col("results"), col("failures"))
    return WINDOW_COUNTS.read(store).drop("month").withColumn("alert", alert)


def stream_upload_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize the upload robots' posts per tenant.

    New posts are merged with the stored sessions, so a late post can extend a session or merge two.
    Spark's built-in session windows would shuffle all of a tenant's posts to a single task.
    """
    store = Store(spark, output)

    def update_sessions(batch_df: DataFrame, load: Load) -> None:
        received = col("received_at")
        posts_df = batch_df.withColumns(
            {"start": received, "end": received, "posts": lit(1)}
        )
        aggs = dict.fromkeys(["posts", "results", "successes"], F.sum)
        combined_df = union_by_name([store.read_latest(SESSIONS), posts_df])
        load.write(
            {
                SESSIONS: merge_sessions(
                    combined_df, ["cliente"], SESSION_GAP_SECONDS, aggs
                )
            }
        )

    process_available_batches(
        stream_post_counts(spark, data_dir, files_per_batch, "cliente"),
        store,
        update_sessions,
    )
    column_renames = {"start": "session_start", "end": "session_end"}
    return store.read_latest(SESSIONS).withColumnsRenamed(column_renames)


def stream_stuck_filings(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of repeatedly failing filings. Any success removes a filing permanently.

    Reads the ``filing_ledger`` input table and the results recorded under ``ledger``.
    """
    store = Store(spark, output)
    sources = [stream_table(spark, data_dir, "filing_ledger", files_per_batch)]
    if ledger:
        sources.append(
            Store(spark, ledger).stream_all(APPENDED_LEDGER, files_per_batch)
        )
    filing_keys = ["flow", "ledger_key"]
    is_failure = ~col("success")
    attempts_df = attempts(union_by_name(sources)).select(
        *filing_keys,
        "fecha_carga",
        "success",
        when(is_failure, col("detalle")).alias("detalle"),
    )
    # Streaming doesn't support distinct counts, so add a marker row per distinct failure load time.
    failures_df = attempts_df.filter(is_failure).select(*filing_keys, "fecha_carga")
    markers_df = deduplicate_stream(failures_df, failures_df.columns).withColumn(
        "attempt", lit(1)
    )
    filing_stats_df = (
        union_by_name([attempts_df, markers_df])
        .groupBy(filing_keys)
        .agg(
            count_if("success").alias("successes"),
            count("attempt").alias("attempts"),
            F.min("fecha_carga").alias("first_load"),
            F.max("fecha_carga").alias("last_load"),
            F.max(struct("fecha_carga", "detalle"))["detalle"].alias("last_detalle"),
        )
    )

    def update_stuck_filings(batch_df: DataFrame, load: Load) -> None:
        changed_df = materialize(batch_df, spark)
        stuck_df = changed_df.filter(
            (col("successes") == 0) & (col("attempts") >= STUCK_ATTEMPTS_THRESHOLD)
        )
        unchanged_df = store.read_latest(STUCK_FILINGS).join(
            changed_df, filing_keys, "left_anti"
        )
        load.write({STUCK_FILINGS: union_by_name([unchanged_df, stuck_df])})

    process_available_batches(
        filing_stats_df, store, update_stuck_filings, mode="update"
    )
    return store.read_latest(STUCK_FILINGS)
