"""Select the report rows that require a filing and derive their ledger IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tramita.functions.dates import loose_date
from tramita.functions.identifiers import filing_id, worker_key
from tramita.operators.joins import lookup_join
from tramita.operators.shaping import union_by_name, with_computed_columns
from tramita.sources.tables import read_table

HIRE, ANNEX, TERMINATION = "alta", "anexo", "baja"
CONTRACT_FLOWS = (HIRE, ANNEX)
FLOWS = (HIRE, ANNEX, TERMINATION)

# The columns that identify a filing.
FILING_KEY = ["flow", "filing_id"]

SIGNED_ON = "fecha_suscrpcion"
STARTS_ON = "fecha_ini_relaboral"
ENDED_ON = "fechafiniquito"


def contract_event_date(columns: Sequence[str]) -> Column:
    """Return the event date of a hire or annex, based on the available report columns.

    The event date is the signing date. Hires fall back to the start date if it is missing or
    unparseable; annexes fall back only if the report has no signing date column.
    """
    dates = [
        loose_date(col(name)) for name in (SIGNED_ON, STARTS_ON) if name in columns
    ]
    if len(dates) == 2:
        return coalesce(dates[0], when(col("flow") == HIRE, dates[1]))
    return dates[0] if dates else lit(None).cast("date")


def contract_filings(
    contracts: DataFrame, flows: Sequence[str] = CONTRACT_FLOWS
) -> DataFrame:
    """Return hire and annex rows with ``worker_key``, ``event_date`` and ``filing_id`` added."""
    df = contracts.filter(col("flow").isin(*flows))
    return _with_filing_id(df, "rut_trabajador", contract_event_date(contracts.columns))


def termination_filings(terminations: DataFrame) -> DataFrame:
    """Add ``flow``, ``worker_key``, ``event_date`` and ``filing_id`` to termination rows."""
    df = _with_filing_id(terminations, "rut", loose_date(col(ENDED_ON)))
    return df.withColumn("flow", lit(TERMINATION))


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the identifying columns of the filings in all three flows, without deduplicating."""
    contracts = contract_filings(read_table(spark, data_dir, "contract_report"))
    terminations = termination_filings(
        read_table(spark, data_dir, "termination_report")
    )
    return union_by_name(
        df.select(
            "flow",
            col(rut_column).alias("rut"),
            col(date_column).alias("raw_date"),
            "worker_key",
            "event_date",
            "filing_id",
        )
        for df, rut_column, date_column in [
            (contracts, "rut_trabajador", SIGNED_ON),
            (terminations, "rut", ENDED_ON),
        ]
    )


def filter_dated_filings(filings: DataFrame) -> DataFrame:
    """Return the rows that have both a worker key and an event date."""
    return filings.dropna(subset=["worker_key", "event_date"])


def exclude_filed(filings: DataFrame, filed: DataFrame) -> DataFrame:
    """Anti-join filings against the distinct IDs in ``filed``. Rows with a null ID are kept."""
    return lookup_join(filings, filed, FILING_KEY, "left_anti")


def _with_filing_id(df: DataFrame, rut_column: str, event_date: Column) -> DataFrame:
    keyed = with_computed_columns(
        df, worker_key=worker_key(rut_column), event_date=event_date
    )
    return keyed.withColumn(
        "filing_id", filing_id(col("worker_key"), col("event_date"))
    )
