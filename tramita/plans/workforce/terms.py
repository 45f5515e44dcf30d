"""Contract terms: change history, expiry and declared pay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lead, lit, struct, when

from tramita.config import DEFAULT_RUN_DATE
from tramita.functions.dates import loose_date, truncate_to_month
from tramita.functions.values import amount, sum_amounts
from tramita.operators.joins import equi_join
from tramita.operators.lookup import LookupRule, apply_rules
from tramita.operators.quantiles import exact_median
from tramita.operators.shaping import union_by_name, with_computed_columns
from tramita.plans.authority.filings import (
    HIRE,
    contract_event_date,
    contract_filings,
    filter_dated_filings,
    termination_filings,
)
from tramita.sources.scratch import materialize
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_table

TERMS_HISTORY = Table(
    "terms_history",
    "worker_key string, valid_from date, valid_to date, cargo string, sueldo_base double, "
    "turnos string, tipo_contrato string",
)


def contract_terms_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each worker's job, pay, shift and contract type.

    ``valid_to`` is exclusive, and null for the current terms. On a day with several rows, an annex
    overrides the hire.
    """
    contracts = apply_rules(
        filter_dated_filings(
            contract_filings(read_table(spark, data_dir, "contract_report"))
        ),
        read_table(spark, data_dir, "code_labels"),
        [LookupRule("turnos"), LookupRule("tipo_contrato")],
    )
    base_pay = amount(col("sueldo_base")).alias("sueldo_base")
    terms = struct("cargo", base_pay, "turnos", "tipo_contrato").alias("terms")
    daily_terms = contracts.groupBy(
        "worker_key", col("event_date").alias("valid_from")
    ).agg(F.max(struct(col("flow") != HIRE, terms))["terms"].alias("terms"))
    worker_window = Window.partitionBy("worker_key").orderBy("valid_from")
    history = (
        daily_terms.withColumn(
            "changed", ~col("terms").eqNullSafe(lag("terms").over(worker_window))
        )
        .filter("changed")
        .withColumn("valid_to", lead("valid_from").over(worker_window))
        .select("worker_key", "valid_from", "valid_to", "terms.*")
    )
    return Store(spark, output).publish(TERMS_HISTORY, history)


def expiring_contracts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    horizon_days: int = 30,
) -> DataFrame:
    """Find expiring or lapsed contracts, which need an annex or a termination filing.

    Uses each worker's latest hire or annex. Same-day ties are broken by the latest end date, with
    open-ended contracts ranked highest.
    """
    contracts = with_computed_columns(
        filter_dated_filings(
            contract_filings(read_table(spark, data_dir, "contract_report"))
        ),
        end_date=loose_date(col("fecha_fin_relaboral")),
    )
    terminations = filter_dated_filings(
        termination_filings(read_table(spark, data_dir, "termination_report"))
    )
    is_open_ended = col("end_date").isNull().alias("open_ended")
    contract_period = struct(
        col("event_date").alias("last_event"), is_open_ended, "end_date"
    )
    return (
        union_by_name(
            [
                contracts.select("worker_key", contract_period.alias("agreed")),
                terminations.select("worker_key", col("event_date").alias("left_on")),
            ]
        )
        .groupBy("worker_key")
        .agg(F.max("agreed").alias("agreed"), F.max("left_on").alias("left_on"))
        .filter(col("left_on").isNull() | (col("left_on") < col("agreed.last_event")))
        .select("worker_key", "agreed.last_event", "agreed.end_date")
        .withColumn("days_left", datediff("end_date", lit(run_date)))
        .filter(col("days_left") <= horizon_days)
        .withColumn(
            "status", when(col("days_left") < 0, "lapsed").otherwise("expiring")
        )
    )


def declared_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate base pay and untaxed allowances declared for hires, by month and work district.

    Report rows are deduplicated on all columns first. The median is exact.
    """
    group_keys = ["month", "faena_comuna"]
    frequency = col("n")
    hires = (
        read_table(spark, data_dir, "contract_report")
        .filter(col("flow") == HIRE)
        .distinct()
    )
    declared_pay = hires.select(
        truncate_to_month(contract_event_date(hires.columns)).alias("month"),
        "faena_comuna",
        amount(col("sueldo_base")).alias("base"),
        sum_amounts(col("monto_2"), col("monto_3")).alias("untaxed"),
    )
    code_labels = read_table(spark, data_dir, "code_labels")
    histogram = materialize(
        apply_rules(
            declared_pay, code_labels, [LookupRule("faena_comuna", dictionary="comuna")]
        )
        .groupBy(*group_keys, "base")
        .agg(count("*").alias("n"), F.sum("untaxed").alias("untaxed"))
    )
    totals = histogram.groupBy(group_keys).agg(
        F.sum(frequency).alias("hires"),
        F.sum(when(col("base").isNull(), frequency).otherwise(0)).alias(
            "unreadable_pay"
        ),
        F.sum(col("base") * frequency).alias("base_total"),
        F.sum("untaxed").alias("untaxed_total"),
    )
    medians = exact_median(histogram, group_keys, "base").withColumnRenamed(
        "median", "base_median"
    )
    return equi_join(totals, medians, group_keys, "left", null_safe=True).select(
        *group_keys,
        "hires",
        "unreadable_pay",
        "base_total",
        "base_median",
        "untaxed_total",
    )
