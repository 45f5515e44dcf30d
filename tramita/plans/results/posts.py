"""Validation of posted result batches. Each post is accepted or rejected as a whole.

Posts are validated independently, so the logic works on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    posexplode,
    when,
)

from tramita.functions.dates import Period, date_or_time, strict_date
from tramita.functions.identifiers import build_ledger_id, build_upload_id
from tramita.functions.values import map_value, is_success
from tramita.operators.joins import anti_join
from tramita.operators.shaping import filter_by_values, union_by_name
from tramita.sources.json_files import read_post_files
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_table

ACCEPTED = "accepted"

PORTAL_RESULTS = Table(
    "portal_results",
    "id string, cliente string, dominio string, endpoint string, rut string, instalacion string, "
    "cecos string, tipo_documento string, nombre_documento string, "
    "fecha_referencia timestamp_ntz, nombre_archivo string, estado string, detalle string, "
    "fecha_carga timestamp_ntz, post_id bigint, pos int",
)


@dataclass(frozen=True)
class Route:
    """The required fields and date parser for results posted to a route."""

    date_field: str
    parse_date: Callable[[Column], Column]
    other_fields: tuple[str, ...]

    def missing_fields(self, results: Column) -> Column:
        """Return the names of the required fields that are null in any result."""
        required_fields = (self.date_field, *self.other_fields)
        missing = [
            when(exists(results[field], isnull), field) for field in required_fields
        ]
        return array_compact(array(missing))

    def bad_dates(self, results: Column) -> Column:
        """Return the non-null date strings that fail to parse, in their original order."""
        dates = results[self.date_field]
        return F.filter(
            dates, lambda text: text.isNotNull() & self.parse_date(text).isNull()
        )


AUTHORITY_ROUTES = ("alta", "anexo", "baja")
PORTAL_ROUTE = "portal"
ROUTES = {
    "alta": Route("fecha_contrato", strict_date, ("rut", "estado", "detalle")),
    "anexo": Route("fecha_contrato", strict_date, ("rut", "estado", "detalle")),
    "baja": Route("fecha_finiquito", strict_date, ("rut", "estado", "detalle")),
    PORTAL_ROUTE: Route(
        "fecha_referencia",
        date_or_time,
        ("cliente", "dominio", "endpoint", "estado", "detalle"),
    ),
}


def read_posts(
    spark: SparkSession,
    data_dir: str,
    routes: Sequence[str] | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read posts from the input table, or from the JSON files under the ``files`` folder.

    Filters by ``routes`` if given. Posts delivered more than once are not deduplicated.
    """
    posts = (
        read_post_files(spark, files)
        if files
        else read_table(spark, data_dir, "result_posts")
    )
    return filter_by_values(posts, "route", routes)


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``post_id``. Rows with the same id are assumed to be identical."""
    return posts.dropDuplicates(["post_id"])


def with_verdict(posts: DataFrame, routes: Sequence[str] = tuple(ROUTES)) -> DataFrame:
    """Add ``missing_fields``, ``bad_dates``, ``verdict``, ``results`` and ``rows_inserted``.

    The verdict names the first failed check, or is ``accepted`` if all pass. Any route not in
    ``routes`` is treated as unknown.
    """
    route = col("route")
    payload = col("datos")
    result_count = col("results")
    missing = map_value(
        route, {name: ROUTES[name].missing_fields(payload) for name in routes}
    )
    bad_dates = map_value(
        route, {name: ROUTES[name].bad_dates(payload) for name in routes}
    )
    verdict = (
        when(~route.isin(*routes), "unknown_route")
        .when(result_count == 0, "empty")
        .when(array_size("missing_fields") > 0, "missing_field")
        .when(array_size("bad_dates") > 0, "bad_date")
        .otherwise(ACCEPTED)
    )
    return (
        posts.withColumn("missing_fields", missing)
        .withColumn("bad_dates", coalesce(bad_dates, array()))
        .withColumn("results", coalesce(array_size(payload), lit(0)))
        .withColumn("verdict", verdict)
        .withColumn("rows_inserted", when(is_accepted(), result_count).otherwise(0))
    )


def is_accepted() -> Column:
    """Return whether a post passed validation, based on its ``verdict``."""
    return col("verdict") == ACCEPTED


def extract_ledger_rows(validated_posts: DataFrame) -> DataFrame:
    """Convert the results of accepted posts on the authority routes to ledger rows.

    Termination dates are also stored in ``fecha_contrato``, so all ledgers share one schema.
    """
    date_columns = {flow: col(ROUTES[flow].date_field) for flow in AUTHORITY_ROUTES}
    event_date = map_value(col("route"), date_columns).try_cast("date")
    return _explode_accepted_results(validated_posts, AUTHORITY_ROUTES).select(
        "post_id",
        "pos",
        col("route").alias("flow"),
        build_ledger_id(col("rut"), event_date).alias("id"),
        "rut",
        event_date.alias("fecha_contrato"),
        "estado",
        "detalle",
        col("received_at").alias("fecha_carga"),
    )


def portal_results(validated_posts: DataFrame) -> DataFrame:
    """Return the results of accepted portal posts, with an ``id`` and a ``success`` flag."""
    reference_ts = col("fecha_referencia")
    return (
        _explode_accepted_results(validated_posts, [PORTAL_ROUTE])
        .withColumn("fecha_referencia", reference_ts.try_cast("timestamp_ntz"))
        .withColumns(
            {
                "id": build_upload_id(
                    col("cliente"), col("endpoint"), col("rut"), reference_ts
                ),
                "success": is_success(col("estado"), col("detalle")),
                "fecha_carga": col("received_at"),
            }
        )
        .drop("route", "received_at", "fecha_contrato", "fecha_finiquito")
    )


def read_portal_results(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    recorded: str | None = None,
) -> DataFrame:
    """Read results from accepted portal posts and the ``recorded`` folder, deduplicated by post.

    If ``period`` is given, keep only the results whose reference date falls within it.
    """
    posts = read_posts(spark, data_dir, [PORTAL_ROUTE])
    if period:
        # Most posts have no results in the period, so filter them out before the shuffle.
        posts = posts.filter(exists("datos.fecha_referencia", period.holds))
    results = portal_results(with_verdict(deduplicate_posts(posts), [PORTAL_ROUTE]))
    if recorded:
        results = union_by_name(
            [
                results,
                anti_join(read_recorded_results(spark, recorded), posts, ["post_id"]),
            ]
        )
    return results.filter(period.holds(col("fecha_referencia"))) if period else results


def read_recorded_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results stored by ``record_portal_results`` and add a ``success`` flag."""
    store = Store(spark, folder)
    if not store.loads():
        raise FileNotFoundError(f"nothing has been recorded in {folder}")
    success = is_success(col("estado"), col("detalle"))
    return store.read_all(PORTAL_RESULTS).withColumn("success", success)


def _explode_accepted_results(
    validated_posts: DataFrame, routes: Sequence[str]
) -> DataFrame:
    return (
        validated_posts.filter(col("route").isin(*routes) & is_accepted())
        .select(
            "post_id",
            "route",
            "received_at",
            posexplode("datos").alias("pos", "result"),
        )
        .select("post_id", "route", "received_at", "pos", "result.*")
    )
