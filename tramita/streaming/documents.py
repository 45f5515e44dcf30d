"""Streaming jobs for raw responses and document reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
)

from tramita.functions.dates import to_wall_clock_seconds, truncate_to_month
from tramita.functions.identifiers import worker_key
from tramita.operators.joins import balanced_join
from tramita.operators.shaping import filter_by_values, union_by_name
from tramita.plans.landing.pulls import (
    LANDING_TABLES,
    UNREADABLE,
    QUARANTINED_PULLS,
    land_pulls,
)
from tramita.plans.portal.documents import DOCUMENT_REPORTS, FOLDERS, MALFORMED_SCHEMA
from tramita.plans.portal.feeds import attach_requirements
from tramita.plans.portal.pending import (
    DOCUMENT_KEY,
    document_attempts,
    document_uploads,
)
from tramita.plans.results.posts import PORTAL_ROUTE, portal_results, with_verdict
from tramita.sources.store import Load, Store, Table
from tramita.sources.tables import read_table, stream_table
from tramita.streaming.runner import FILES_PER_BATCH, process_available_batches, staged
from tramita.streaming.seen import SeenRowStore

# A successful portal result confirms a document if received within this many days of its log time.
CONFIRMATION_WINDOW_DAYS = 60

LANDING_STATS_KEY = ("tenant", "report", "pull_date")
LANDING_STATS_COUNT_COLUMNS = ("pulls", "unreadable", "refused", "rows_landed")
LANDING_STATS = Table(
    "account",
    "tenant string, report string, pull_date date, pulls bigint, unreadable bigint, "
    "refused bigint, rows_landed bigint",
)
FILING_RECORDS = Table(
    "records",
    "tenant string, endpoint string, worker_key string, doc_name string, flog timestamp_ntz, "
    "requisito string, month date",
    ("month", "tenant"),
)
MALFORMED_ROWS = Table("quarantine", MALFORMED_SCHEMA, ("tenant",))
CONFIRMATIONS = Table(
    "confirmations",
    "tenant string, endpoint string, worker_key string, nombre_documento string, "
    "flog timestamp_ntz, post_id bigint, confirmed_at timestamp_ntz, hours int",
)


def stream_report_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Land raw responses as they arrive and return pull statistics per tenant, report and day."""
    store = Store(spark, output)

    def process_batch(pulls_df: DataFrame, load: Load) -> None:
        land_pulls(load, pulls_df)
        load.write({LANDING_STATS: _compute_landing_stats(pulls_df, load)})

    process_available_batches(
        stream_table(spark, data_dir, "report_pulls", files_per_batch),
        store,
        process_batch,
    )
    totals = [F.sum(name).alias(name) for name in LANDING_STATS_COUNT_COLUMNS]
    return store.read_all(LANDING_STATS).groupBy(*LANDING_STATS_KEY).agg(*totals)


def _compute_landing_stats(pulls_df: DataFrame, load: Load) -> DataFrame:
    """Compute a load's counts from its written output to avoid reparsing response bodies."""
    key_columns = ["tenant", "report", col("pulled_at").cast("date").alias("pull_date")]
    dfs = [
        pulls_df.select(*key_columns, lit(1).alias("pull")),
        load.read(QUARANTINED_PULLS).select(*key_columns, "reason"),
        *[
            load.read(table).select(*key_columns, lit(1).alias("row"))
            for table in LANDING_TABLES.values()
        ],
    ]
    return (
        union_by_name(dfs)
        .groupBy(*LANDING_STATS_KEY)
        .agg(
            count("pull").alias("pulls"),
            count_if(col("reason") == UNREADABLE).alias("unreadable"),
            count_if(col("reason") != UNREADABLE).alias("refused"),
            count("row").alias("rows_landed"),
        )
    )


def stream_documents_to_file(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one portal filing record per new document and requirement, without waiting for month end.

    Redelivered documents are deduplicated. Malformed rows are quarantined.
    """
    store = Store(spark, output)
    catalogue_df = read_table(spark, data_dir, "requirement_catalogue")
    screened_df = union_by_name(
        report.screened(stream_table(spark, data_dir, report.table, files_per_batch))
        for report in DOCUMENT_REPORTS
    )
    flog = col("flog")
    is_malformed = col("malformed")
    dedup_store = SeenRowStore(store, day=flog.cast("date"))

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with staged(
            batch_df.withColumn("malformed", flog.isNull()), spark, "malformed"
        ) as df:
            new_df, _ = dedup_store.add(
                _build_filing_records(df.filter(~is_malformed), catalogue_df),
                load.batch,
            )
            load.write(
                {FILING_RECORDS: new_df, MALFORMED_ROWS: df.filter(is_malformed)}
            )

    process_available_batches(screened_df.drop("landed_at"), store, process_batch)
    return store.read_all(FILING_RECORDS)


def _build_filing_records(df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Deduplicate documents and return one record per document, type and requirement."""
    flog = col("flog")
    # An endpoint accepts at most two document types, so the collected sets stay small.
    documents_df = (
        df.groupBy(
            "tenant",
            "endpoint",
            worker_key("rut").alias("worker_key"),
            "doc_name",
            flog,
        )
        .agg(collect_set("doc_type").alias("types"))
        .withColumn("doc_type", explode("types"))
    )
    records_df = attach_requirements(documents_df, catalogue_df).withColumn(
        "month", truncate_to_month(flog)
    )
    return records_df.select(FILING_RECORDS.struct.names)


def stream_document_confirmations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join folder report documents to the posts that confirm them, regardless of arrival order."""
    store = Store(spark, output)
    folder_report_df = stream_table(spark, data_dir, FOLDERS.table, files_per_batch)
    documents_df = document_uploads(FOLDERS.documents(folder_report_df)).dropna()
    posts_df = stream_table(spark, data_dir, "result_posts", files_per_batch)
    results_df = portal_results(with_verdict(posts_df, [PORTAL_ROUTE])).filter(
        "success"
    )
    successes_df = document_attempts(
        filter_by_values(results_df, "endpoint", FOLDERS.endpoints)
    )
    # Union both sides of the join: documents have a log time, and successes have a post ID.
    events_df = union_by_name(
        [documents_df, successes_df.withColumnRenamed("fecha_carga", "confirmed_at")]
    )
    dedup_store = SeenRowStore(
        store, day=col("doc_date"), kinds={"is_document": isnotnull("flog")}
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with staged(batch_df, spark) as df:
            new_df, previous_df = dedup_store.add(df, load.batch)
            load.write({CONFIRMATIONS: _find_new_confirmations(new_df, previous_df)})

    process_available_batches(
        events_df.select(*DOCUMENT_KEY, "flog", "post_id", "confirmed_at"),
        store,
        process_batch,
    )
    return store.read_all(CONFIRMATIONS)


def _find_new_confirmations(
    new_df: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    """Emit each document-confirmation pair once, in the batch where its second side arrives."""
    if previous_df is None:
        return _join_confirmations(new_df, new_df, _count_join_sides_by_key(new_df))
    counts_df = _count_join_sides_by_key(
        union_by_name([new_df, previous_df.filter(~col("is_document"))])
    )
    return union_by_name(
        [
            _join_confirmations(
                new_df, union_by_name([new_df, previous_df]), counts_df
            ),
            _join_confirmations(previous_df, new_df),
        ]
    )


def _count_join_sides_by_key(events_df: DataFrame) -> DataFrame:
    """Count documents and successes per join key in one pass, so the join can detect hot keys."""
    is_document = col("is_document")
    return events_df.groupBy(*DOCUMENT_KEY).agg(
        count_if(is_document).alias("left_rows"),
        count_if(~is_document).alias("right_rows"),
    )


def _join_confirmations(
    left_df: DataFrame, right_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Join documents in ``left_df`` to successes in ``right_df`` within the confirmation window."""
    flog = col("flog")
    confirmed_at = col("confirmed_at")
    is_document = col("is_document")
    documents_df = left_df.filter(is_document).select(*DOCUMENT_KEY, "flog")
    successes_df = right_df.filter(~is_document).select(
        *DOCUMENT_KEY, "post_id", confirmed_at
    )
    hours = floor(
        (to_wall_clock_seconds(confirmed_at) - to_wall_clock_seconds(flog)) / 3600
    )
    return (
        balanced_join(documents_df, successes_df, DOCUMENT_KEY, counts=counts_df)
        .filter(
            confirmed_at.between(
                flog, flog + expr(f"INTERVAL {CONFIRMATION_WINDOW_DAYS} DAYS")
            )
        )
        .withColumn("hours", hours.cast("int"))
        .withColumnRenamed("doc_name", "nombre_documento")
    )
