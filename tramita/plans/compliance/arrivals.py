"""Document arrival metrics: volume, distinct workers and landing latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    percentile_approx,
)

from tramita.functions.dates import to_wall_clock_seconds, truncate_to_month
from tramita.operators.workers import with_worker_key
from tramita.plans.portal.documents import read_documents
from tramita.session import session_defaults
from tramita.sources.store import Store, Table

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000

# Each HyperLogLog (HLL) sketch has 2**SKETCH_BITS registers, for about 1.2% standard error.
SKETCH_BITS = 13

# By default a task falls back to sort-based aggregation at 128 groups. A sketch only takes a few
# kilobytes, so the threshold can be much higher.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 10_000
}

WORKER_SKETCHES = Table(
    "worker_sketches",
    "tenant string, endpoint string, month date, documents bigint, sketch binary",
)


def late_documents(
    spark: SparkSession, data_dir: str, *, filing_day: int = 15
) -> DataFrame:
    """Return documents that landed after their month was filed. No later run picks these up.

    Each month is filed on day ``filing_day`` of the following month.
    """
    filing_date = date_add(last_day(col("flog").cast("date")), filing_day)
    return (
        read_documents(spark, data_dir)
        .select("tenant", "endpoint", "rut", "doc_name", "flog", "landed_at")
        .withColumn("days_late", datediff("landed_at", filing_date))
        .filter(col("days_late") > 0)
    )


def approx_landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the log-to-landing lag in seconds, to help choose a filing day."""
    lag = to_wall_clock_seconds(col("landed_at")) - to_wall_clock_seconds(col("flog"))
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = percentile_approx("lag", list(percentiles.values()), QUANTILE_ACCURACY)
    return (
        read_documents(spark, data_dir)
        .withColumn("lag", lag)
        .groupBy("tenant", "endpoint")
        .agg(
            count("*").alias("documents"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
            F.max("lag").alias("max_lag"),
        )
    )


def worker_sketches(documents: DataFrame) -> DataFrame:
    """Compute the document count and an HLL sketch of workers per tenant, endpoint and month."""
    return (
        with_worker_key(documents)
        .groupBy("tenant", "endpoint", truncate_to_month(col("flog")).alias("month"))
        .agg(
            count("*").alias("documents"),
            hll_sketch_agg("worker_key", SKETCH_BITS).alias("sketch"),
        )
    )


def approx_workers_documented(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct workers with documents per tenant and endpoint.

    The monthly sketches are stored, so ``hll_union_agg`` can roll them up to any other grouping
    without rereading the reports.
    """
    sketches = worker_sketches(read_documents(spark, data_dir))
    with session_defaults(spark, SKETCH_AGGREGATION_SETTINGS):
        stored = Store(spark, output).publish(WORKER_SKETCHES, sketches)
    cumulative_window = Window.partitionBy("tenant", "endpoint").orderBy("month")
    cumulative_sketch = hll_union_agg("sketch").over(cumulative_window)
    return (
        stored.withColumn("workers", hll_sketch_estimate("sketch"))
        .withColumn("workers_to_date", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )
