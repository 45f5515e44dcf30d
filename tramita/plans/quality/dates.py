"""Format checks for the dates used to derive periods and filing ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    inline,
    lit,
    month,
    row_number,
    struct,
    when,
)

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import Period, looks_year_first, loose_date, stamp
from tramita.operators.shaping import listed, union_by_name, with_computed_columns
from tramita.plans.authority.filings import (
    ANNEX,
    ENDED_ON,
    FLOWS,
    HIRE,
    SIGNED_ON,
    STARTS_ON,
    TERMINATION,
    read_filings,
)
from tramita.plans.portal.documents import DOCUMENT_REPORTS
from tramita.sources.tables import read_table

FALLBACK = "fallback"
PROFILED_FIELDS = (
    (HIRE, SIGNED_ON),
    (HIRE, STARTS_ON),
    (HIRE, FALLBACK),
    (ANNEX, SIGNED_ON),
    (TERMINATION, ENDED_ON),
)


def report_stamp_gate(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Validate log timestamps by report and tenant, and flag reports the monthly run rejects."""
    flog = col("flog")
    has_timestamp = col("stamp").isNotNull()
    is_malformed = flog.isNotNull() & ~has_timestamp
    documents = union_by_name(
        read_table(spark, data_dir, report.table).select(
            lit(report.table).alias("report"), "tenant", "flog"
        )
        for report in DOCUMENT_REPORTS
    )
    # Taking min() of a string column directly would make Spark sort every row. Grouping by the
    # malformed value instead lets the pass over the reports use hash aggregation.
    counts = (
        with_computed_columns(documents, stamp=stamp(flog))
        .groupBy("report", "tenant", when(is_malformed, flog).alias("example"))
        .agg(
            count("*").alias("n_rows"),
            count_if(flog.isNull()).alias("null_flogs"),
            count_if(is_malformed).alias("malformed"),
            count_if(
                has_timestamp & Period.month_before(run_date).holds_text(flog)
            ).alias("in_period"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
        )
    )
    return counts.groupBy("report", "tenant").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_rows", "null_flogs", "malformed", "in_period")
        ],
        F.min("first_stamp").alias("first_stamp"),
        F.max("last_stamp").alias("last_stamp"),
        F.min("example").alias("example"),
        (F.sum("malformed") > 0).alias("refused"),
    )


def date_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, year-first, day-first and unparseable dates per flow and date field.

    The ``fallback`` field is a hire's signing date, or its start date if that is missing or
    unparseable. A day-first date is ``ambiguous`` if parsing it month-first would give a
    different valid date.
    """
    contracts = read_table(spark, data_dir, "contract_report")
    hires = _with_date_formats(
        contracts.filter(col("flow") == HIRE), SIGNED_ON, STARTS_ON
    )
    needs_fallback = col(SIGNED_ON).isin("missing", "unreadable")
    fallback = when(needs_fallback, col(STARTS_ON)).otherwise(col(SIGNED_ON))
    formats_by_flow = {
        HIRE: hires.withColumn(FALLBACK, fallback),
        ANNEX: _with_date_formats(contracts.filter(col("flow") == ANNEX), SIGNED_ON),
        TERMINATION: _with_date_formats(
            read_table(spark, data_dir, "termination_report"), ENDED_ON
        ),
    }
    unpivoted_dfs = [
        df.unpivot([], df.columns, "field", "form").withColumn("flow", lit(flow))
        for flow, df in formats_by_flow.items()
    ]
    pairs = array(*[struct(lit(flow), lit(field)) for flow, field in PROFILED_FIELDS])
    all_fields = listed(spark, inline(pairs).alias("flow", "field"))

    date_format = col("form")
    return (
        union_by_name([*unpivoted_dfs, all_fields])
        .groupBy("flow", "field")
        .agg(
            count(date_format).alias("n_rows"),
            count_if(date_format == "missing").alias("missing"),
            count_if(date_format == "year_first").alias("year_first"),
            count_if(date_format.isin("day_first", "ambiguous")).alias("day_first"),
            count_if(date_format == "unreadable").alias("unreadable"),
            count_if(date_format == "ambiguous").alias("ambiguous"),
        )
    )


def _with_date_formats(df: DataFrame, *fields: str) -> DataFrame:
    """Select only the given date fields, replacing each value with its format category."""

    def classify_format(raw_date: Column, parsed_date: Column) -> Column:
        is_ambiguous = (dayofmonth(parsed_date) <= 12) & (
            dayofmonth(parsed_date) != month(parsed_date)
        )
        return (
            when(raw_date.isNull(), "missing")
            .when(parsed_date.isNull(), "unreadable")
            .when(looks_year_first(raw_date), "year_first")
            .when(is_ambiguous, "ambiguous")
            .otherwise("day_first")
        )

    parsed = with_computed_columns(
        df, **{f"{name}_day": loose_date(col(name)) for name in fields}
    )
    return parsed.select(
        [classify_format(col(name), col(f"{name}_day")).alias(name) for name in fields]
    )


def filing_id_samples(
    spark: SparkSession, data_dir: str, *, per_flow: int = 5
) -> DataFrame:
    """Return sample rows per flow with the raw date, parsed date and filing id for spot checks."""
    filings = read_filings(spark, data_dir)
    samples = union_by_name(
        filings.filter(col("flow") == flow).limit(per_flow) for flow in FLOWS
    )
    row_num = row_number().over(
        Window.partitionBy("flow").orderBy("filing_id", "rut", "raw_date")
    )
    return samples.select(
        "flow", row_num.alias("sample_no"), "rut", "raw_date", "event_date", "filing_id"
    )
