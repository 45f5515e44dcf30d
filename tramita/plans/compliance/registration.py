"""Workers rostered at a client site whose hire is not registered with the authority."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, struct, when

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.identifiers import worker_key
from tramita.plans.authority.filings import HIRE, contract_filings
from tramita.plans.results.ledger import read_attempts_with_posted
from tramita.sources.scratch import materialize
from tramita.sources.tables import read_table

log = logging.getLogger(__name__)


def unregistered_rostered_workers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    ledger: str | None = None,
) -> DataFrame:
    """Return rostered workers whose current hire is not registered.

    ``problem`` is ``no_hire``, ``never_tried`` or ``failed``. The current hire is the latest one on
    or before ``run_date``, falling back to an undated hire if there is none. Results that are
    posted but not yet recorded are included. Roster rows without a RUT can't be checked, and their
    count is logged.
    """
    roster = read_table(spark, data_dir, "roster_report")
    workers = materialize(
        roster.groupBy("tenant", worker_key("rut").alias("worker_key")).count()
    )
    (null_key_count,) = workers.filter(isnull("worker_key")).agg(F.sum("count")).first()
    level = logging.WARNING if null_key_count else logging.INFO
    log.log(
        level,
        "%d roster rows have no worker key and can't be checked",
        null_key_count or 0,
    )

    # Pre-aggregate each side to one row per key so that a hot RUT can't skew the joins.
    hires = (
        contract_filings(read_table(spark, data_dir, "contract_report"), [HIRE])
        .filter(isnull("event_date") | (col("event_date") <= run_date))
        .groupBy("worker_key")
        .agg(
            F.max("filing_id").alias("hire_id"), F.max("event_date").alias("hire_date")
        )
    )
    outcomes = (
        read_attempts_with_posted(spark, data_dir, ledger, [HIRE])
        .groupBy(col("ledger_key").alias("hire_id"))
        .agg(
            bool_or("success").alias("registered"),
            F.max(struct("fecha_carga", "detalle")).alias("last"),
        )
    )
    problem = (
        when(isnull("hire_id"), "no_hire")
        .when(isnull("registered"), "never_tried")
        .when(~col("registered"), "failed")
    )
    return (
        workers.dropna(subset=["worker_key"])
        .join(hires.join(outcomes, "hire_id", "left"), "worker_key", "left")
        .select(
            "tenant",
            "worker_key",
            "hire_id",
            "hire_date",
            problem.alias("problem"),
            col("last.fecha_carga").alias("last_tried"),
            col("last.detalle").alias("last_detalle"),
        )
        .dropna(subset=["problem"])
    )
