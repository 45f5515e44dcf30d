"""One current status row per filing, updated incrementally without rescanning the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, struct, when

from tramita.operators.upsert import KeyedTable
from tramita.plans.results.ledger import Ledger, attempts
from tramita.plans.results.posts import (
    AUTHORITY_ROUTES,
    extract_ledger_rows,
    read_posts,
    with_verdict,
)
from tramita.sources.store import Store, Table

FILING_STATUS = KeyedTable(
    Table(
        "status",
        "month string, flow string, ledger_key string, first_load timestamp_ntz, "
        "latest struct<fecha_carga: timestamp_ntz, estado: string>, first_success timestamp_ntz, "
        "in_ledger boolean, posted boolean",
        ("month",),
    ),
    {
        "first_load": F.min,
        "latest": F.max,
        "first_success": F.min,
        "in_ledger": F.max,
        "posted": F.max,
    },
)


def merge_filing_status(store: Store, ledger_rows: DataFrame) -> None:
    """Upsert posted ledger rows into the status table. The merge is idempotent."""
    FILING_STATUS.merge(store, _build_status_updates(ledger_rows, posted=True))


def _build_status_updates(ledger_rows: DataFrame, posted: bool) -> DataFrame:
    # Partition by the month in the key's date suffix, as new results mostly affect recent months.
    month = regexp_extract("ledger_key", r"_(\d{4}-\d\d)-\d\d\z", 1)
    return attempts(ledger_rows).withColumns(
        {
            "month": month,
            "first_load": col("fecha_carga"),
            "latest": struct("fecha_carga", "estado"),
            "first_success": when(col("success"), col("fecha_carga")),
            "in_ledger": lit(not posted),
            "posted": lit(posted),
        }
    )


def read_filing_status(store: Store) -> DataFrame:
    """Read the status table; ``change`` shows how the posted results affected each filing."""
    change = when(~col("posted"), "unchanged").when(col("in_ledger"), "updated")
    return FILING_STATUS.read(store).select(
        "flow",
        "ledger_key",
        "first_load",
        col("latest.fecha_carga").alias("last_load"),
        col("latest.estado").alias("last_estado"),
        "first_success",
        change.otherwise("inserted").alias("change"),
    )


def filing_status_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert unprocessed ledger files, then accepted results, into the status table."""
    store = Store(spark, output)
    ledger_rows = Ledger.open(spark, data_dir, ledger).rows()
    FILING_STATUS.merge_new_files(
        store, _build_status_updates(ledger_rows, posted=False)
    )
    posts = read_posts(spark, data_dir, AUTHORITY_ROUTES)
    merge_filing_status(
        store, extract_ledger_rows(with_verdict(posts, AUTHORITY_ROUTES))
    )
    return read_filing_status(store)
