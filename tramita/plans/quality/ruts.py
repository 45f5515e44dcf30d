"""Checks for RUTs (tax ids) that are invalid, missing from the employee report, or placeholders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    inline,
    lit,
    when,
)

from tramita.functions.identifiers import (
    expected_check_digit,
    classify_rut_error,
    worker_key,
)
from tramita.operators.shaping import union_by_name, with_computed_columns
from tramita.operators.workers import with_worker_key
from tramita.sources.tables import read_table

RUT_COLUMNS = {
    "signature_report": "rut",
    "folder_report": "rut",
    "roster_report": "rut",
    "contract_report": "rut_trabajador",
    "employee_report": "rut_dv",
    "termination_report": "rut",
}


def rut_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worker keys from any report that have an invalid RUT format or check digit."""
    ruts = union_by_name(
        read_table(spark, data_dir, table).select(
            col(column).alias("rut"), lit(1 << bit).alias("table_bit")
        )
        for bit, (table, column) in enumerate(RUT_COLUMNS.items())
    )
    key = col("worker_key")
    # Nearly all keys are valid, so filter them out before the shuffle.
    return (
        with_computed_columns(with_worker_key(ruts), expected=expected_check_digit(key))
        .withColumn("problem", classify_rut_error(key, col("expected")))
        .dropna(subset=["problem"])
        .groupBy("worker_key", "problem", "expected")
        .agg(
            count("*").alias("n_rows"), bit_count(bit_or("table_bit")).alias("n_tables")
        )
    )


def employee_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract RUTs whose forms would lack employee data or be duplicated by the join.

    ``problem`` is ``multiple`` for several exact matches in the employee report, ``spelling``
    for a match on the normalized key only, or ``missing`` for no match.
    """
    contracts = read_table(spark, data_dir, "contract_report")
    employees = read_table(spark, data_dir, "employee_report")
    rut_sources = [
        contracts.select("rut_trabajador", lit(1).alias("contract")),
        employees.select(
            col("rut_dv").alias("rut_trabajador"), lit(1).alias("employee")
        ),
    ]
    rut_counts = (
        union_by_name(rut_sources)
        .groupBy("rut_trabajador")
        .agg(
            count("contract").alias("contract_rows"),
            count("employee").alias("exact_matches"),
        )
        .withColumn("worker_key", worker_key("rut_trabajador"))
    )
    # The window input has one row per distinct raw RUT, however often each occurs.
    matches_per_key = F.sum("exact_matches").over(Window.partitionBy("worker_key"))
    key_matches = when(col("worker_key").isNotNull(), matches_per_key).otherwise(0)
    problem = (
        when(col("exact_matches") > 1, "multiple")
        .when(col("key_matches") > 0, "spelling")
        .otherwise("missing")
    )
    return (
        rut_counts.withColumn("key_matches", key_matches)
        .filter((col("contract_rows") > 0) & (col("exact_matches") != 1))
        .withColumn("problem", problem)
        .drop("worker_key")
    )


def frequent_folder_ruts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find placeholder RUTs that account for a large share of a tenant's folder documents.

    Every RUT with at least ``min_share`` is reported, and none with less than half of that. A
    single pass builds a frequent-items sketch per tenant, so only sketches are shuffled, not RUTs.
    """
    threshold = 0.75 * min_share
    # A sketch tracking m items has an error bound of 3.5 / m of the rows: here min_share / 10.
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(35 / min_share)
    top_k = call_function("approx_top_k", col("worker_key"), lit(k), lit(max_tracked))
    return (
        with_worker_key(read_table(spark, data_dir, "folder_report"))
        .groupBy("tenant")
        .agg(top_k.alias("top"), count("*").alias("tenant_rows"))
        .select("tenant", inline("top").alias("worker_key", "est_rows"), "tenant_rows")
        .filter(col("est_rows") >= threshold * col("tenant_rows"))
    )
