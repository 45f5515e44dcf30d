"""Unsupervised clustering of failure messages by root cause.

Messages with the same cause often share no words, so text similarity is only one of three signals.
Two message patterns are linked if

* they have most of their words in common,
* they co-occur in the retries of a filing or upload far more often than expected by chance, since
  an unfixed defect fails again, or
* both occur largely during portal outages.

A cause is a connected component of the pattern graph. Each pattern contributes at most one edge per
signal, which keeps the graph sparse and prevents a generic message from merging two causes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    hour,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from tramita.functions.text import message_pattern
from tramita.operators.components import connected_components
from tramita.operators.joins import balanced_join, lookup_join
from tramita.operators.shaping import union_by_name
from tramita.plans.portal.uploads import UPLOAD_KEY, is_outage
from tramita.plans.results.ledger import attempts, read_attempts
from tramita.plans.results.posts import (
    AUTHORITY_ROUTES,
    deduplicate_posts,
    extract_ledger_rows,
    read_portal_results,
    read_posts,
    with_verdict,
)
from tramita.sources.scratch import materialize

# Threshold for each signal: Jaccard similarity of the word sets, co-occurrence lift, and the
# fraction of a pattern's portal failures that occur during outages.
MIN_WORD_OVERLAP = 0.5
MIN_LIFT = 2.0
MIN_OUTAGE_SHARE = 0.25

# Minimum support; less frequent co-occurrences are treated as noise.
MIN_OBSERVATIONS = 5

# Sentinel graph node for outages. Patterns are lowercased, so none can collide with it.
OUTAGE = "OUTAGE"


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failure pattern a ``cause``, named after its cluster's most frequent pattern."""
    outcomes_df = materialize(_load_outcomes(spark, data_dir))
    failures_df = outcomes_df.dropna(subset=["pattern"])
    patterns_df = materialize(
        failures_df.groupBy("pattern").agg(
            count("*").alias("failures"),
            count_if(col("portal_hour").isNull()).alias("authority_failures"),
            count("portal_hour").alias("portal_failures"),
        )
    )
    # Exclude empty messages, which carry no information about the cause.
    non_empty_df = failures_df.filter("pattern != ''")
    edges_df = union_by_name(
        [
            _link_by_word_overlap(patterns_df),
            _link_by_retry(non_empty_df),
            _link_by_outage(outcomes_df),
        ]
    )
    components_df = connected_components(edges_df.filter("a != ''")).withColumnRenamed(
        "node", "pattern"
    )
    clustered_df = patterns_df.join(components_df, "pattern", "left").withColumn(
        "component", coalesce("component", "pattern")
    )
    causes_df = clustered_df.groupBy("component").agg(
        _argmax("pattern", "failures").alias("cause"),
        F.sum("failures").alias("cause_failures"),
    )
    return lookup_join(clustered_df, causes_df, ["component"]).select(
        "cause", "cause_failures", *patterns_df.columns
    )


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load authority failures and all portal results. Only failures have an item and a pattern."""

    def null_unless_failed(value: Column) -> Column:
        return when(~col("success"), value)

    pattern = null_unless_failed(message_pattern("detalle")).alias("pattern")
    posts_df = deduplicate_posts(read_posts(spark, data_dir, AUTHORITY_ROUTES))
    posted_df = attempts(extract_ledger_rows(with_verdict(posts_df, AUTHORITY_ROUTES)))
    failed_filings_df = union_by_name(
        [read_attempts(spark, data_dir), posted_df]
    ).filter(~col("success"))
    uploads_df = read_portal_results(spark, data_dir)
    hour_key = xxhash64(
        "dominio", "cliente", to_date("fecha_carga"), hour("fecha_carga")
    )
    return union_by_name(
        [
            failed_filings_df.select(
                pattern, xxhash64("flow", "ledger_key").alias("item")
            ),
            uploads_df.select(
                pattern,
                null_unless_failed(xxhash64(*UPLOAD_KEY)).alias("item"),
                hour_key.alias("portal_hour"),
            ),
        ]
    )


def _argmax(value_col: str, order_col: str) -> Column:
    return F.max(struct(order_col, value_col))[value_col]


def _link_by_word_overlap(patterns_df: DataFrame) -> DataFrame:
    """Link each pattern to its best match by Jaccard similarity.

    Uses prefix filtering: joins on enough of each pattern's rarest words to miss no similar pair.
    """

    def tokenize(pattern_col: str) -> Column:
        return array_distinct(regexp_extract_all(pattern_col, lit(r"\p{L}+"), 0))

    words_df = patterns_df.select(
        col("pattern").alias("a"), explode(tokenize("pattern")).alias("word")
    )
    num_words = size("rarest_first")
    prefix_length = (num_words - ceil(num_words * MIN_WORD_OVERLAP) + 1).cast("int")
    prefixes_df = materialize(
        lookup_join(words_df, words_df.groupBy("word").count(), ["word"])
        .groupBy("a")
        .agg(
            sort_array(collect_list(struct("count", "word")))["word"].alias(
                "rarest_first"
            )
        )
        .select("a", explode(F.slice("rarest_first", 1, prefix_length)).alias("word"))
    )
    intersection = array_intersect(tokenize("a"), tokenize("b"))
    union = array_union(tokenize("a"), tokenize("b"))
    return (
        balanced_join(prefixes_df, prefixes_df.toDF("b", "word"), ["word"])
        .filter(col("a") != col("b"))
        .withColumn("overlap", try_divide(array_size(intersection), array_size(union)))
        .filter(col("overlap") >= MIN_WORD_OVERLAP)
        .groupBy("a")
        .agg(_argmax("b", "overlap").alias("b"))
    )


def _link_by_retry(failures_df: DataFrame) -> DataFrame:
    """Link patterns that co-occur across retries.

    Each pattern of a failed item is paired with the item's rarest, and most informative, pattern.
    """
    item_patterns_df = materialize(
        failures_df.select("item", col("pattern").alias("a")).distinct()
    )
    counts_df = materialize(
        item_patterns_df.groupBy("a").agg(count("*").cast("double").alias("a_items"))
    )
    with_counts_df = lookup_join(item_patterns_df, counts_df, ["a"])
    anchors_df = with_counts_df.groupBy("item").agg(
        F.min(struct("a_items", "a")).alias("anchor")
    )
    pairs_df = (
        lookup_join(with_counts_df, anchors_df, ["item"])
        .filter(col("a") != col("anchor.a"))
        .groupBy("a", col("anchor.a").alias("b"))
        .agg(
            count("*").alias("items"),
            F.max(col("a_items") * col("anchor.a_items")).alias("product"),
        )
    )
    expected_count = col("product") / anchors_df.select(count("*")).scalar()
    symmetric_edges = [
        struct(col(a).alias("a"), col(b).alias("b")) for a, b in ("ab", "ba")
    ]
    return (
        pairs_df.filter(
            col("items") >= greatest(lit(MIN_OBSERVATIONS), MIN_LIFT * expected_count)
        )
        .select(inline(array(symmetric_edges)), "items")
        .groupBy("a")
        .agg(_argmax("b", "items").alias("b"))
    )


def _link_by_outage(outcomes_df: DataFrame) -> DataFrame:
    uploads_df = outcomes_df.dropna(subset=["portal_hour"]).select(
        "portal_hour", "pattern"
    )
    is_down = is_outage(count("*"), count("pattern"))
    outage_failures = col("during")
    hourly_status_df = uploads_df.groupBy("portal_hour").agg(is_down.alias("down"))
    return (
        lookup_join(uploads_df.dropna(), hourly_status_df, ["portal_hour"])
        .groupBy(col("pattern").alias("a"))
        .agg(count_if("down").alias("during"), count("*").alias("failures"))
        .filter(
            (outage_failures >= MIN_OBSERVATIONS)
            & (outage_failures >= MIN_OUTAGE_SHARE * col("failures"))
        )
        .select("a", lit(OUTAGE).alias("b"))
    )
