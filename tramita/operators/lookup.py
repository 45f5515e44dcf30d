"""Map codes to labels using dictionaries stored as a (dictionary, code, label) lookup table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, raise_error

from tramita.functions.text import fold
from tramita.operators.joins import is_broadcastable
from tramita.sources.scratch import materialize

log = logging.getLogger(__name__)

MISS_POLICIES = ("keep", "null", "error")


@dataclass(frozen=True)
class LookupRule:
    """Configuration for mapping one column's codes to labels.

    ``dictionary`` and ``output`` both default to the column name. ``folded`` ignores accents and
    padding; if several codes then match, the smallest label is used. ``on_miss`` handles unmatched
    values, which always include null: ``keep`` retains the value, ``null`` replaces it with null,
    and ``error`` fails the job and reports the value.
    """

    column: str
    dictionary: str | None = None
    on_miss: str = "keep"
    folded: bool = True
    output: str | None = None

    def __post_init__(self):
        if self.on_miss not in MISS_POLICIES:
            raise ValueError(
                f"on_miss must be one of {MISS_POLICIES}; got {self.on_miss!r}"
            )

    @property
    def dictionary_name(self) -> str:
        """The name of the dictionary used for the lookup."""
        return self.dictionary or self.column

    @property
    def target(self) -> str:
        """The name of the output column."""
        return self.output or self.column


def apply_rules(
    df: DataFrame, code_labels: DataFrame, rules: Iterable[LookupRule]
) -> DataFrame:
    """Apply lookup rules in order, so later rules see earlier results. Never adds or removes rows.

    A rule whose input column is missing is logged and skipped.
    """
    batch: list[LookupRule] = []
    for rule in rules:
        if any(
            pending_rule.target in (rule.column, rule.target) for pending_rule in batch
        ):
            df, batch = _apply_independent_rules(df, code_labels, batch), []
        if rule.column in df.columns:
            log.info("dictionary %s applied to %s", rule.dictionary_name, rule.column)
            batch.append(rule)
        else:
            log.warning(
                "dictionary %s skipped: no column %s", rule.dictionary_name, rule.column
            )
    return _apply_independent_rules(df, code_labels, batch)


def lookup_key(dictionary: Column, code: Column, folded: bool = True) -> Column:
    """Combine dictionary and code into one join key, so all lookups can share one broadcast."""
    return concat(dictionary, lit("\x1f"), fold(code) if folded else code)


def entries(
    code_labels: DataFrame, dictionaries: Iterable[str], folded: bool = True
) -> DataFrame:
    """Build a lookup table for the given dictionaries, with one ``label`` per ``entry`` key."""
    key = lookup_key(col("dictionary"), col("code"), folded)
    lookup = (
        code_labels.filter(col("dictionary").isin(sorted(set(dictionaries))))
        .select(key.alias("entry"), "label")
        .groupBy("entry")
        .agg(F.min("label").alias("label"))
    )
    # AQE can split a skewed join against a materialized table, but not against an aggregate.
    return broadcast(lookup) if is_broadcastable(lookup) else materialize(lookup)


def _apply_independent_rules(
    df: DataFrame, code_labels: DataFrame, rules: Sequence[LookupRule]
) -> DataFrame:
    """Apply a batch of rules in which no rule reads or overwrites an earlier rule's output."""
    dictionaries = [rule.dictionary_name for rule in rules]
    lookups = {
        folded: entries(code_labels, dictionaries, folded)
        for folded in {rule.folded for rule in rules}
    }
    join_keys = {
        f"_entry_{i}": lookup_key(
            lit(rule.dictionary_name), col(rule.column).cast("string"), rule.folded
        )
        for i, rule in enumerate(rules)
    }
    df = df.withColumns(join_keys)
    outputs = {}
    label_columns = [f"{key}_label" for key in join_keys]
    for rule, key, label_column in zip(rules, join_keys, label_columns):
        df = df.join(lookups[rule.folded].toDF(key, label_column), key, "left")
        outputs[rule.target] = coalesce(col(label_column), _fallback_value(rule))
    return df.withColumns(outputs).drop(*join_keys, *label_columns)


def _fallback_value(rule: LookupRule) -> Column:
    value = col(rule.column).cast("string")
    if rule.on_miss == "error":
        message = f"dictionary {rule.dictionary_name} has no code for {rule.column} = "
        return raise_error(concat(lit(message), coalesce(value, lit("null"))))
    return value if rule.on_miss == "keep" else lit(None)
