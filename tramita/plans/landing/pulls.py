"""Parsing and landing of pulls: raw responses whose headers vary across tenants and over time.

A pull is readable if its body is a single JSON object or an array containing only objects. A
readable pull is valid if its report is known, no two headers normalise to the same name, and no
required column is missing. Each body is parsed once, in the JVM, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from tramita.functions.text import normal_header
from tramita.functions.values import map_value
from tramita.operators.joins import anti_join
from tramita.operators.shaping import (
    filter_by_values,
    union_by_name,
    with_computed_columns,
)
from tramita.sources.json_files import read_pull_files
from tramita.sources.schemas import SCHEMAS, text_schema
from tramita.sources.store import Load, Store, Table
from tramita.sources.tables import read_table

# The HR system's report name for each table, and each report's required columns.
REPORT_BY_TABLE = {
    "signature_report": "firmas",
    "folder_report": "carpeta",
    "roster_report": "asistencia",
    "transfer_report": "transferencias",
}
REPORT_COLUMNS = {
    report: [
        name for name in SCHEMAS[table].names if name not in ("tenant", "landed_at")
    ]
    for table, report in REPORT_BY_TABLE.items()
}
ALL_COLUMNS = [
    *dict.fromkeys(
        name for names in REPORT_COLUMNS.values() for name in names if name != "flog"
    ),
    "flog",
]

UNREADABLE = "unreadable"

# Spark's JSON parser reformats numbers other than plain integers, such as 1.10 or 1e3. To preserve
# them, they are quoted and prefixed with a sentinel before parsing. The pattern consumes all other
# tokens, so a match never starts inside a string.
_NUMBER_SENTINEL = "\ufdd0number"
_REFORMATTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:0|-?[1-9]\d*+)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=[ \t\r\n]*+[,}\]])"
)

_TYPES = {"pull_id": LongType(), "pos": IntegerType(), "pulled_at": TimestampNTZType()}
_PULL_METADATA_COLUMNS = ["pull_id", "tenant", "report", "pulled_at"]
LANDING_TABLES = {
    report: Table(
        report,
        text_schema([*_PULL_METADATA_COLUMNS, "pos", *names], **_TYPES),
        ("tenant",),
    )
    for report, names in REPORT_COLUMNS.items()
}
QUARANTINED_PULLS = Table(
    "quarantine",
    text_schema([*_PULL_METADATA_COLUMNS, "reason", "body"], **_TYPES),
    ("tenant",),
)


def parse_pull_bodies(pulls: DataFrame) -> DataFrame:
    """Parse each body into ``objects`` (maps), distinct ``raw_headers`` and normalised ``headers``.

    All three columns are null for an unreadable pull.
    """
    body, parsed = col("body"), col("_parsed")
    is_single_object = body.rlike(r"^[ \t\r\n]*+\{")
    # Spark's parser stops after the first JSON value and ignores the rest. Wrapping the body in an
    # array that ends with a checksum forces it to keep reading, so trailing text is an error.
    checksum = xxhash64(body).cast("string")
    body_array = when(is_single_object, concat(lit("["), body, lit("]"))).otherwise(
        body
    )
    wrapped_json = concat(
        lit("["), body_array, lit(',[{"seal":"'), checksum, lit('"}]]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    escaped_json = regexp_replace(
        wrapped_json, _REFORMATTED_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    parse_expr = from_json(
        escaped_json, "array<array<map<string, string>>>", strict_options
    )
    parsed_pulls = with_computed_columns(pulls, _parsed=parse_expr)

    objects = get(parsed, 0)
    is_readable = (
        (array_size(parsed) == 2)
        & (get(get(parsed, 1), 0)["seal"] == checksum)
        & forall(objects, lambda item: item.isNotNull())
        & (~is_single_object | (array_size(objects) == 1))
    )
    keys = array_distinct(flatten(transform("objects", map_keys)))
    return (
        parsed_pulls.withColumn("objects", when(is_readable, objects))
        .withColumn("raw_headers", keys)
        .withColumn("headers", transform("raw_headers", normal_header))
        .drop("_parsed")
    )


def explode_pulls(pulls: DataFrame) -> DataFrame:
    """Explode each valid pull into one row per JSON object.

    An invalid pull yields a single row with its rejection ``reason`` and raw ``body``.
    """
    report = col("report")
    headers = col("headers")
    expected = expected_headers(report)
    reason = (
        when(col("objects").isNull(), UNREADABLE)
        .when(expected.isNull(), "unknown_report")
        .when(
            array_size(array_distinct(headers)) < array_size(headers),
            "colliding_headers",
        )
        .when(
            (array_size("objects") > 0)
            & (array_size(array_except(expected, headers)) > 0),
            "missing_column",
        )
    )

    def get_raw_header(name: str) -> Column:
        report_names = [
            report_name
            for report_name, names in REPORT_COLUMNS.items()
            if name in names
        ]
        return when(
            report.isin(report_names),
            _get_value_by_key(col("raw_headers"), headers, name),
        )

    def get_field_value(name: str) -> Column:
        return _get_value_by_key(col("values"), col("keys"), col(name))

    # Until the objects are exploded, each column holds the raw header used to look up its value.
    validated = parse_pull_bodies(pulls).withColumns(
        {"reason": reason, **{name: get_raw_header(name) for name in ALL_COLUMNS}}
    )
    is_valid = col("reason").isNull()
    items = when(is_valid, col("objects")).otherwise(array(lit(None)))
    # Reverse the entries so that the last value is used when an object has duplicate keys.
    keys = reverse(map_keys("item"))
    values = reverse(map_values("item"))
    return (
        validated.withColumn("body", when(~is_valid, col("body")))
        .select(
            *_PULL_METADATA_COLUMNS,
            "reason",
            "body",
            *ALL_COLUMNS,
            posexplode(items).alias("pos", "item"),
        )
        .withColumns({"keys": keys, "values": values})
        .withColumns({name: get_field_value(name) for name in ALL_COLUMNS})
        .withColumns({name: _strip_number_sentinel(col(name)) for name in ALL_COLUMNS})
        .drop("item", "keys", "values")
    )


def _strip_number_sentinel(value: Column) -> Column:
    stripped = regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1")
    return when(value.contains(_NUMBER_SENTINEL), stripped).otherwise(value)


def expected_headers(report: Column) -> Column:
    """Return a report's required columns as an array, or null for an unknown report."""
    return map_value(
        report, {name: lit(columns) for name, columns in REPORT_COLUMNS.items()}
    )


def _get_value_by_key(values: Column, keys: Column, key: Column | str) -> Column:
    """Return the value at the first index of ``key`` in ``keys``, or null if it is absent."""
    return get(values, (array_position(keys, key) - 1).cast("int"))


def land_pulls(load: Load, pulls: DataFrame) -> None:
    """Write one table per report and quarantine invalid pulls, all partitioned by tenant."""
    target_table = when(col("reason").isNull(), col("report")).otherwise(
        QUARANTINED_PULLS.name
    )
    load.write_routed(
        explode_pulls(pulls).withColumn("table", target_table), ["tenant"]
    )


def filter_new_pulls(store: Store, pulls: DataFrame) -> DataFrame:
    """Return the pulls that have not yet been landed or quarantined in the store."""
    tables = [
        table
        for table in (*LANDING_TABLES.values(), QUARANTINED_PULLS)
        if store.loads(table)
    ]
    existing_ids = [store.read_all(table).select("pull_id") for table in tables]
    return (
        anti_join(pulls, union_by_name(existing_ids), ["pull_id"])
        if existing_ids
        else pulls
    )


def land_new_pulls(store: Store, pulls: DataFrame) -> None:
    """Publish a load containing the pulls that are not yet in the store."""
    with store.new_load() as load:
        land_pulls(load, filter_new_pulls(store, pulls))


def read_landed(
    store: Store, report: str, tenants: Sequence[str] | None = None
) -> DataFrame:
    """Read a landed report for the given tenants. An empty result still has the full schema."""
    table = LANDING_TABLES[report]
    return (
        store.read_all(table)
        if tenants is None
        else store.read_partitions(table, tenants)
    )


def land_report_pulls(
    spark: SparkSession,
    data_dir: str,
    *,
    tenants: Sequence[str] | None = None,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Land raw responses as report tables with normalised headers, quarantining invalid ones.

    Responses are read from ``report_pulls``, or from the JSON files under the ``files`` directory
    if given. Those already in ``output`` are skipped. Returns the union of all four reports, with
    nulls in the columns that don't belong to a row's report.
    """
    store = Store(spark, output)
    pulls = (
        read_pull_files(spark, files)
        if files
        else read_table(spark, data_dir, "report_pulls")
    )
    land_new_pulls(store, filter_by_values(pulls, "tenant", tenants))
    landed = union_by_name(
        read_landed(store, report, tenants) for report in LANDING_TABLES
    )
    return landed.select("pull_id", "pos", "tenant", "report", *ALL_COLUMNS)


def report_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw headers per tenant and report, flagging unexpected or colliding ones."""
    sorted_headers = sort_array("headers")
    duplicate_headers = F.filter(
        "ordered", lambda header, i: header == get("ordered", i + 1)
    )
    header_pairs = inline(arrays_zip("raw_headers", "headers")).alias(
        "raw_header", "header"
    )
    is_expected = array_contains(expected_headers(col("report")), col("header"))
    return (
        parse_pull_bodies(read_table(spark, data_dir, "report_pulls"))
        .withColumn("ordered", sorted_headers)
        .withColumn("repeated", array_distinct(duplicate_headers))
        .select("tenant", "report", "pulled_at", "repeated", header_pairs)
        .groupBy("tenant", "report", "raw_header", "header")
        .agg(
            count("*").alias("pulls"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
            coalesce(is_expected, lit(False)).alias("expected"),
            count_if(array_contains("repeated", col("header"))).alias("collisions"),
        )
    )
