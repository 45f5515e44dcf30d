"""Validation of contract report codes against the lookup dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tramita.functions.values import map_value
from tramita.operators.lookup import LookupRule, apply_rules, entries, lookup_key
from tramita.operators.shaping import select_existing_columns
from tramita.plans.authority.forms import CONTRACT_RULES
from tramita.sources.tables import read_table

# Lookups for the home district, its zone, and the payroll codes not on the authority's form.
# Only some tenants' reports have the trade union column (sindicato).
PAYROLL_RULES = (
    LookupRule("comuna"),
    LookupRule("comuna", dictionary="zona", on_miss="null", output="zona"),
    LookupRule("rem_afp", on_miss="null"),
    LookupRule("rem_salud", folded=False, output="salud_exacta"),
    LookupRule("sindicato"),
    LookupRule("rem_anticipo"),
    LookupRule("categoria_contrato"),
    LookupRule("afecto_a"),
)


def lookup_rule_chain(
    spark: SparkSession, data_dir: str, *, rules: Sequence[LookupRule] = PAYROLL_RULES
) -> DataFrame:
    """Apply lookup rules to every contract row and return their input and output columns."""
    contracts = read_table(spark, data_dir, "contract_report")
    decoded = apply_rules(contracts, read_table(spark, data_dir, "code_labels"), rules)
    rule_cols = [name for rule in rules for name in (rule.column, rule.target)]
    return select_existing_columns(
        decoded, dict.fromkeys(["flow", "rut_trabajador", *rule_cols])
    )


def unmapped_codes(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return values of coded contract columns that have no dictionary entry, including nulls.

    With ``strict``, raise a ``ValueError`` naming the most frequent unmapped value, if any.
    """
    contracts = read_table(spark, data_dir, "contract_report")
    dictionary_by_col = {rule.column: rule.dictionary_name for rule in CONTRACT_RULES}
    known_codes = entries(
        read_table(spark, data_dir, "code_labels"), dictionary_by_col.values()
    )
    join_key = lookup_key(
        map_value(col("column_name"), dictionary_by_col), col("raw_value")
    )
    share = col("n_rows") / contracts.select(count("*")).scalar()
    unmapped = (
        contracts.unpivot([], list(dictionary_by_col), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_rows"))
        .withColumn("entry", join_key)
        .join(known_codes, "entry", "left_anti")
        .select("column_name", "raw_value", "n_rows", share.alias("share"))
    )
    if strict and (
        row := unmapped.orderBy(desc("n_rows"), "column_name", "raw_value").first()
    ):
        raise ValueError(
            f"no dictionary has a code for {row.column_name} = {row.raw_value!r}"
        )
    return unmapped
