"""Entity resolution for people registered under more than one RUT."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    row_number,
)

from tramita.config import MAX_WORKERS_PER_CONTACT
from tramita.functions.dates import loose_date
from tramita.functions.text import fold, trim
from tramita.operators.components import connected_components
from tramita.operators.joins import balanced_join, lookup_join
from tramita.operators.shaping import union_by_name
from tramita.operators.similarity import find_fuzzy_pairs
from tramita.operators.workers import with_worker_key
from tramita.sources.scratch import materialize
from tramita.sources.tables import read_table

# Sentinel value entered when the birth date is unknown.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def worker_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each worker key to a person using connected components over shared contact details.

    Keys are linked by a matching email address, phone number or foreign id. ``person_key`` is the
    smallest key in the cluster.
    """
    contracts = with_worker_key(
        read_table(spark, data_dir, "contract_report"), "rut_trabajador"
    )
    components = connected_components(_build_contact_edges(contracts))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("person_key"), count("*").alias("cluster_size")
    )
    linked_workers = lookup_join(components, clusters, ["component"])
    return (
        contracts.select("worker_key")
        .distinct()
        .join(
            linked_workers.withColumnRenamed("node", "worker_key"), "worker_key", "left"
        )
        .select(
            "worker_key",
            coalesce("person_key", "worker_key").alias("person_key"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _build_contact_edges(contracts: DataFrame) -> DataFrame:
    """Build edges linking the workers who share a contact to the smallest key among them.

    This yields the same connected components as linking every pair.
    """
    contacts = array(lower(trim("email")), trim("telefono"), trim("dni_trabajador"))
    contact_window = Window.partitionBy("kind", "contact").orderBy("worker_key")
    # One worker over the limit is enough to identify a placeholder contact. Spark applies this rank
    # limit in each task before the shuffle, so placeholders don't create skewed partitions.
    return (
        contracts.select("worker_key", posexplode(contacts).alias("kind", "contact"))
        .filter(col("contact") != "")
        .distinct()
        .withColumn("rank", row_number().over(contact_window))
        .filter(col("rank") <= MAX_WORKERS_PER_CONTACT + 1)
        .groupBy("kind", "contact")
        .agg(collect_list("worker_key").alias("users"))
        .filter(array_size("users").between(2, MAX_WORKERS_PER_CONTACT))
        .select(array_min("users").alias("a"), explode("users").alias("b"))
    )


def near_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worker key pairs with the same birth date and full names within edit distance 2.

    Matching is exhaustive. Distinct names are matched first, then joined back to worker keys.
    """
    employees = read_table(spark, data_dir, "employee_report")
    name_cols = ["nombres", "ap_paterno", "ap_materno"]
    named_employees = with_worker_key(
        employees.dropna(subset=name_cols[:2]),
        "rut_dv",
        born=loose_date(col("fecha_nacimiento")),
    )
    full_name = concat_ws(" ", *[nullif(col(column), lit("")) for column in name_cols])
    people = materialize(
        named_employees.filter(col("born") != UNKNOWN_BIRTH_DATE)
        .withColumns({column: lower(fold(column)) for column in name_cols})
        .select("born", full_name.alias("text"), "worker_key")
        .distinct()
    )

    name_counts = people.groupBy("born", "text").count()
    exact_matches = name_counts.filter(col("count") > 1).withColumn(
        "other", col("text")
    )
    matches = union_by_name([find_fuzzy_pairs(name_counts, ["born"]), exact_matches])
    matches = materialize(matches.select("born", "text", "other"))
    with_left_key = balanced_join(
        matches, people.toDF("born", "text", "a"), ["born", "text"]
    )
    return (
        balanced_join(
            with_left_key, people.toDF("born", "other", "b"), ["born", "other"]
        )
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("key_a"), greatest("a", "b").alias("key_b"))
        .distinct()
    )
