"""Exactly-once appends of posted results to the ledgers and the portal result table.

Each run publishes one load with the new rows, the row count and target table per route, a receipt
per post, and the rejected posts in full. Later runs use the receipts to skip posts that have
already been processed. Posts are read from the input table ``result_posts``, or from the JSON
files under the folder passed as ``files``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tramita.operators.shaping import filter_by_values, validate_choices
from tramita.plans.results.ledger import APPENDED_LEDGER
from tramita.plans.results.posts import (
    AUTHORITY_ROUTES,
    PORTAL_RESULTS,
    PORTAL_ROUTE,
    ROUTES,
    deduplicate_posts,
    is_accepted,
    extract_ledger_rows,
    portal_results,
    read_posts,
    with_verdict,
)
from tramita.sources.schemas import POSTED_RESULT
from tramita.sources.scratch import cached
from tramita.sources.store import Load, Store, Table

log = logging.getLogger(__name__)

RECEIPTS = Table(
    "receipts",
    "post_id bigint, route string, verdict string, results int, rows_inserted int, "
    "bad_dates array<string>",
)
VERDICTS = Table("verdicts", RECEIPTS.schema)
QUARANTINED_POSTS = Table(
    "quarantine",
    "post_id bigint, route string, received_at timestamp_ntz, verdict string, "
    "missing_fields array<string>, bad_dates array<string>, "
    f"datos array<{POSTED_RESULT.simpleString()}>",
)
INSERTIONS = Table(
    "insertions",
    "route string, target string, rows_inserted bigint, posts_refused bigint",
    format="json",
)


def validate_new_posts(
    store: Store, posts: DataFrame, routes: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Deduplicate and validate unprocessed posts for ``routes``, cached for the ``with`` block."""
    posts = filter_by_values(posts, "route", routes)
    new_posts = deduplicate_posts(posts)
    if store.loads(RECEIPTS):
        # Ids increase over time, so this lower bound lets the scan skip nearly all old receipts.
        (min_post_id,) = posts.agg(F.min("post_id")).first()
        receipts = store.read_all(RECEIPTS).filter(col("post_id") >= lit(min_post_id))
        new_posts = new_posts.join(receipts, "post_id", "left_anti")
    return cached(with_verdict(new_posts, routes))


def build_receipt_tables(validated_posts: DataFrame) -> dict[Table, DataFrame]:
    """Return a receipt per post, and the rejected posts with their verdict and invalid values."""
    return {
        RECEIPTS: validated_posts,
        QUARANTINED_POSTS: validated_posts.filter(~is_accepted()),
    }


def write_results(
    store: Store, load: Load, posts: DataFrame, routes: Sequence[str]
) -> None:
    """Write the results, receipts and quarantine rows for posts that are not yet in the store."""
    with validate_new_posts(store, posts, routes) as validated_posts:
        tables = build_receipt_tables(validated_posts) | {
            INSERTIONS: _count_insertions(validated_posts)
        }
        if set(routes) & set(AUTHORITY_ROUTES):
            tables[APPENDED_LEDGER] = extract_ledger_rows(validated_posts)
        if PORTAL_ROUTE in routes:
            tables[PORTAL_RESULTS] = portal_results(validated_posts)
        load.write(tables)


def record_posts(
    store: Store, posts: DataFrame, routes: Sequence[str] = tuple(ROUTES)
) -> Load:
    """Append the unprocessed posts for ``routes`` to the store, leaving existing rows unchanged."""
    validate_choices(routes, ROUTES, "routes")
    with store.new_load() as load:
        write_results(store, load, posts, routes)
    for route, table, inserted, rejected in load.read(INSERTIONS).collect():
        target = (load.folder / table).path
        log.info(
            "%s: inserted %d rows into %s, refused %d posts",
            route,
            inserted,
            target,
            rejected,
        )
    return load


def _count_insertions(validated_posts: DataFrame) -> DataFrame:
    portal_target = when(col("route") == PORTAL_ROUTE, PORTAL_RESULTS.folder_name)
    return validated_posts.groupBy(
        "route", portal_target.otherwise(APPENDED_LEDGER.folder_name).alias("target")
    ).agg(
        F.sum("rows_inserted").alias("rows_inserted"),
        count_if(~is_accepted()).alias("posts_refused"),
    )


def _record_flow(posts: DataFrame, flow: str, ledger: str | None) -> DataFrame:
    load = record_posts(Store(posts.sparkSession, ledger), posts, [flow])
    return load.read(APPENDED_LEDGER).drop("post_id", "pos", "flow")


def record_hire_results(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Append hire results from valid posts to the hire ledger and return the new rows."""
    return _record_flow(read_posts(spark, data_dir, files=files), "alta", ledger)


def record_annex_results(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Append annex results from valid posts to the annex ledger and return the new rows."""
    return _record_flow(read_posts(spark, data_dir, files=files), "anexo", ledger)


def record_termination_results(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Append termination results from valid posts to their ledger and return the new rows."""
    return _record_flow(read_posts(spark, data_dir, files=files), "baja", ledger)


def record_portal_results(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append upload results from valid posts to the portal result table and return the new rows."""
    posts = read_posts(spark, data_dir, files=files)
    load = record_posts(Store(spark, output), posts, [PORTAL_ROUTE])
    return load.read(PORTAL_RESULTS).drop("post_id", "pos")


def result_post_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the validation verdict, row counts and invalid dates for each post.

    Rejected posts are quarantined in ``output``. No results are recorded, so no receipts are stored.
    """
    validated_posts = with_verdict(read_posts(spark, data_dir, files=files))
    # Only rejected posts need their payload, so null out the others' before the shuffle.
    validated_posts = validated_posts.withColumn(
        "datos", when(~is_accepted(), col("datos"))
    )
    with Store(spark, output).new_load() as load, cached(
        deduplicate_posts(validated_posts)
    ) as posts:
        load.write({VERDICTS: posts, QUARANTINED_POSTS: posts.filter(~is_accepted())})
    return load.read(VERDICTS)
