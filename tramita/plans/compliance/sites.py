"""Site-level checks: missing proofs of payment and groups of sites that share staff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    to_json,
)

from tramita.config import DEFAULT_RUN_DATE, HISTORY_START
from tramita.functions.dates import (
    Period,
    truncate_to_month,
    month_sequence,
    format_spanish_month,
    stamp,
)
from tramita.functions.identifiers import worker_key
from tramita.functions.text import site_key
from tramita.operators.components import connected_components
from tramita.operators.joins import lookup_join
from tramita.operators.shaping import union_by_name
from tramita.sources.scratch import materialize
from tramita.sources.tables import read_table


def sites_without_transfer(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the closed months in which a staffed site has no proof of a wage transfer.

    Each site is checked from its first transfer onwards. Sites with no transfers are checked for
    the previous month only.
    """
    last_month = Period.month_before(run_date)
    staffed_sites = read_table(spark, data_dir, "roster_report").select(
        "tenant", "instalacion", lit(True).alias("staffed")
    )
    transfers = (
        read_table(spark, data_dir, "transfer_report")
        .filter(Period(since, last_month.last_day).holds_text(col("flog")))
        .select(
            "tenant",
            "instalacion",
            truncate_to_month(stamp(col("flog"))).alias("month"),
        )
    )
    end_month = lit(last_month.first_day)
    due_months = month_sequence(coalesce(array_min("paid"), end_month), end_month)
    # The size of the collected set is bounded by the number of months in the period.
    return (
        union_by_name([staffed_sites, transfers])
        .dropna(subset=["instalacion"])
        .withColumn("site", site_key("instalacion"))
        .groupBy("tenant", "site")
        .agg(bool_or("staffed").alias("staffed"), collect_set("month").alias("paid"))
        .filter("staffed")
        .select(
            "tenant", "site", explode(array_except(due_months, "paid")).alias("month")
        )
        .withColumn("periodo", format_spanish_month(col("month")))
    )


def shared_staff_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tenant's sites into connected components linked by shared workers.

    Sites in a group have overlapping attendance and payslip filings. Returns one row per site,
    where ``group_site`` is the group's first site by name.
    """
    assignments = materialize(
        read_table(spark, data_dir, "roster_report")
        .dropna(subset=["instalacion"])
        .withColumns({"site": site_key("instalacion"), "worker_key": worker_key("rut")})
        .select("tenant", "site", "worker_key")
        .distinct()
        .withColumn("node", to_json(array("tenant", "site")))
    )
    # Linking each of a worker's sites to the first gives the same components as linking all pairs.
    join_keys = ["tenant", "worker_key"]
    first_sites = (
        assignments.dropna(subset=["worker_key"])
        .groupBy(join_keys)
        .agg(F.min("node").alias("a"), count("*").alias("sites"))
        .filter(col("sites") > 1)
    )
    edges = lookup_join(assignments, first_sites, join_keys)
    components = connected_components(edges.withColumnRenamed("node", "b"))

    def with_component(df: DataFrame) -> DataFrame:
        labelled = lookup_join(df, components, ["node"], "left")
        return labelled.withColumn("component", coalesce("component", "node"))

    groups = (
        with_component(assignments)
        .groupBy("component")
        .agg(
            F.min("site").alias("group_site"),
            count_distinct("site").alias("group_sites"),
            count_distinct("worker_key").alias("group_workers"),
        )
    )
    sites = with_component(assignments.select("tenant", "site", "node").distinct())
    return lookup_join(sites, groups, ["component"]).drop("node", "component")
