"""The ledger of filings with the labour authority, used to prevent duplicate filings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tramita.functions.identifiers import build_ledger_id, ledger_key
from tramita.functions.text import trim
from tramita.functions.values import is_success
from tramita.operators.shaping import (
    empty_frame,
    filter_by_values,
    union_by_name,
    with_computed_columns,
)
from tramita.operators.timelines import merge_sessions
from tramita.plans.results.posts import (
    AUTHORITY_ROUTES,
    extract_ledger_rows,
    read_posts,
    with_verdict,
)
from tramita.sources.files import Folder, source_file
from tramita.sources.schemas import SCHEMAS
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_validated_table, table_path

log = logging.getLogger(__name__)

# Identical rows loaded within this many seconds of each other are duplicates from a retried append.
RETRY_SECONDS = 60

LEDGER_COLUMNS = SCHEMAS["filing_ledger"].names
APPENDED_LEDGER = Table(
    "ledger",
    "post_id bigint, pos int, flow string, id string, rut string, fecha_contrato date, "
    "estado string, detalle string, fecha_carga timestamp_ntz",
    ("flow", "fecha_contrato"),
)
COMPACTED_LEDGER = Table(
    "compacted_ledger",
    "flow string, id string, rut string, fecha_contrato date, estado string, detalle string, "
    "fecha_carga timestamp_ntz, last_copy timestamp_ntz, copies bigint",
    ("fecha_contrato",),
)
COMPACTION_REPORT = Table(
    "compaction_report", "rows_before bigint, rows_after bigint", format="json"
)


@dataclass(frozen=True)
class Ledger:
    """The ``history`` from the input tables, combined with the rows jobs have stored since."""

    history: DataFrame
    store: Store

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        path: str | None = None,
        must_exist: bool = False,
    ) -> Ledger:
        """Open the input table ``filing_ledger`` and the results recorded under ``path``.

        Unless ``must_exist`` is set, a missing location (as on a first run) logs a warning and is
        treated as empty. An unreadable one raises: treating it as empty would refile everything.
        """
        store = Store(spark, path)
        history_folder = Folder(spark, table_path(data_dir, "filing_ledger"))
        for folder in [history_folder, store.folder] if path else [history_folder]:
            if not folder.exists():
                if must_exist:
                    raise FileNotFoundError(f"there is no ledger at {folder.path}")
                log.warning(
                    "there is no ledger at %s yet; treating it as empty", folder.path
                )
        if history_folder.exists():
            history = read_validated_table(spark, data_dir, "filing_ledger")
            file_col = source_file()
        else:
            history = empty_frame(spark, SCHEMAS["filing_ledger"])
            file_col = lit("")
        return cls(history.withColumn("file", file_col), store)

    def rows(self) -> DataFrame:
        """Return all ledger rows with their source ``file``.

        The latest compaction supersedes earlier loads and the input files it processed. Input
        files that were added or rewritten since are still read.
        """
        compactions = self.store.loads(COMPACTED_LEDGER)[-1:]
        compaction_number = compactions[0].number if compactions else 0
        dfs = [
            _to_compacted_schema(self.store.not_taken(COMPACTED_LEDGER, self.history))
        ]
        dfs += [
            load.read(COMPACTED_LEDGER).select("*", source_file())
            for load in compactions
        ]
        if any(
            load.number > compaction_number
            for load in self.store.loads(APPENDED_LEDGER)
        ):
            appended = self.store.read_all(APPENDED_LEDGER, after=compaction_number)
            dfs.append(_to_compacted_schema(appended.select("*", source_file())))
        return union_by_name(dfs)


def _to_compacted_schema(df: DataFrame) -> DataFrame:
    """Convert ledger rows to the compacted schema, with ``copies`` set to 1."""
    copies = lit(1).cast("long").alias("copies")
    return df.select(
        *LEDGER_COLUMNS, col("fecha_carga").alias("last_copy"), copies, "file"
    )


def attempts(ledger: DataFrame) -> DataFrame:
    """Add the ``ledger_key`` and a ``success`` flag to each ledger row."""
    key = ledger_key(col("id"), col("rut"), col("fecha_contrato"))
    success = is_success(col("estado"), col("detalle"))
    return with_computed_columns(ledger, ledger_key=key).withColumn("success", success)


def read_attempts(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Read attempts from the input table ``filing_ledger`` and the store at ``ledger``."""
    return attempts(Ledger.open(spark, data_dir, ledger).rows())


def read_attempts_with_posted(
    spark: SparkSession,
    data_dir: str,
    ledger: str | None = None,
    flows: Sequence[str] = AUTHORITY_ROUTES,
) -> DataFrame:
    """Read the attempts for ``flows`` plus accepted posts' results, even if already recorded."""
    posted_rows = extract_ledger_rows(
        with_verdict(read_posts(spark, data_dir, flows), flows)
    )
    ledger_rows = filter_by_values(
        Ledger.open(spark, data_dir, ledger).rows(), "flow", flows
    )
    return attempts(union_by_name([ledger_rows, posted_rows]))


def filed_ids(ledger: DataFrame) -> DataFrame:
    """Return each distinct ``flow`` and ``filing_id`` with a success, even if it later failed."""
    successes = attempts(ledger).filter("success")
    return successes.select("flow", col("ledger_key").alias("filing_id")).distinct()


def successful_filing_ids(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Return the ids that each flow has already filed and must never file again."""
    return filed_ids(Ledger.open(spark, data_dir, ledger).rows()).toDF("flow", "id")


def compact_filing_ledger(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Rewrite the ledger with one row per attempt, deduplicating retried appends.

    ``copies`` counts the rows merged into each one. The previous ledger is left in place, and
    readers use it until the new one is complete. After that, jobs that use this ``ledger`` skip
    the compacted input files. If such a file is rewritten it is read again, which can inflate
    ``copies`` but never drops a success.
    """
    filing_ledger = Ledger.open(spark, data_dir, ledger)
    attempt_keys = ["flow", "ledger_key", "fecha_contrato", "estado", "detalle"]
    with filing_ledger.store.new_load() as load:
        attempt_rows = attempts(filing_ledger.rows()).withColumns(
            {
                "id": coalesce(
                    "id", build_ledger_id(trim("rut"), col("fecha_contrato"))
                ),
                "start": col("fecha_carga"),
                "end": col("last_copy"),
            }
        )
        aggregations = {"copies": F.sum, "id": F.min, "rut": F.min}
        sessions = merge_sessions(
            attempt_rows, attempt_keys, RETRY_SECONDS, aggregations
        )
        compacted = sessions.withColumnsRenamed(
            {"start": "fecha_carga", "end": "last_copy"}
        )
        new_files = (
            filing_ledger.store.not_taken(COMPACTED_LEDGER, filing_ledger.history)
            .select("file")
            .distinct()
        )
        load.write({COMPACTED_LEDGER: compacted, COMPACTED_LEDGER.sources: new_files})
        report = load.read(COMPACTED_LEDGER).agg(
            coalesce(F.sum("copies"), lit(0)).alias("rows_before"),
            count("*").alias("rows_after"),
        )
        load.write({COMPACTION_REPORT: report})
    log.info(
        "compacted the ledger from %d to %d rows", *load.read(COMPACTION_REPORT).first()
    )
    return attempts(load.read(COMPACTED_LEDGER)).select(
        *attempt_keys, "fecha_carga", "copies"
    )
