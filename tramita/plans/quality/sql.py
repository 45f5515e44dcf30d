"""DuckDB reference queries for this package's jobs, used as expected results in tests."""

from tramita.functions.sql import (
    lookup_label,
    fold,
    label,
    parse_lenient_date,
    truncate_to_month,
    trim,
    worker_key,
)
from tramita.plans.portal.sql import DOCUMENT_ROWS

LOOKUP_RULE_CHAIN = f"""
SELECT flow, rut_trabajador, district AS comuna, {label("zona", "c.district")} AS zona,
    {label("rem_afp", "c.rem_afp")} AS rem_afp, rem_salud,
    coalesce((SELECT label FROM code_labels WHERE dictionary = 'rem_salud' AND code = c.rem_salud),
        c.rem_salud) AS salud_exacta,
    {lookup_label("rem_anticipo", "c.rem_anticipo")} AS rem_anticipo,
    {lookup_label("categoria_contrato", "c.categoria_contrato")} AS categoria_contrato,
    {lookup_label("afecto_a", "c.afecto_a")} AS afecto_a
FROM (SELECT *, {lookup_label("comuna", "comuna")} AS district FROM contract_report) c
"""

UNMAPPED_CODES = f"""
SELECT column_name, raw_value, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM contract_report) AS share
FROM contract_report UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    comuna, comuna_celebracion, faena_comuna, rem_periodo_pago, rem_forma_pago, grat_forma_pago,
    rem_afp, rem_anticipo, rem_salud, tipo_jornada, turnos, tipo_contrato, categoria_contrato,
    afecto_a))
WHERE NOT EXISTS (
    SELECT 1 FROM code_labels
    WHERE dictionary = if(contains(column_name, 'comuna'), 'comuna', column_name)
        AND {fold("code")} = {fold("raw_value")})
GROUP BY column_name, raw_value
"""

REPORT_STAMP_GATE = f"""
SELECT report, tenant, count(*) AS n_rows, count(*) - count(flog) AS null_flogs,
    count(flog) - count(stamp) AS malformed,
    count(*) FILTER ({truncate_to_month("stamp")} = DATE '2025-09-01') AS in_period,
    min(stamp) AS first_stamp, max(stamp) AS last_stamp,
    min(flog) FILTER (stamp IS NULL) AS example, malformed > 0 AS refused
FROM ({DOCUMENT_ROWS}) GROUP BY report, tenant
"""

DATE_PARSE_PROFILE = f"""
WITH texts AS (
    SELECT flow, 'fecha_suscrpcion' AS field, fecha_suscrpcion AS text FROM contract_report
    UNION ALL SELECT flow, 'fecha_ini_relaboral', fecha_ini_relaboral FROM contract_report
    UNION ALL SELECT flow, 'fallback',
        if({parse_lenient_date("fecha_suscrpcion")} IS NULL, fecha_ini_relaboral, fecha_suscrpcion)
        FROM contract_report
    UNION ALL SELECT 'baja', 'fechafiniquito', fechafiniquito FROM termination_report),
readings AS (
    SELECT *, 1 AS seen, {parse_lenient_date("text")} AS parsed,
        substr({trim("text")}, 3, 1) IN ('-', '/') AS starts_short
    FROM texts)
SELECT flow, field, count(seen) AS n_rows, count(seen) - count(text) AS missing,
    count(parsed) FILTER (NOT starts_short) AS year_first,
    count(parsed) FILTER (starts_short) AS day_first, count(text) - count(parsed) AS unreadable,
    count(*) FILTER (starts_short AND day(parsed) <= 12 AND day(parsed) <> month(parsed))
        AS ambiguous
FROM (VALUES ('alta', 'fecha_suscrpcion'), ('alta', 'fecha_ini_relaboral'), ('alta', 'fallback'),
    ('anexo', 'fecha_suscrpcion'), ('baja', 'fechafiniquito')) fields(flow, field)
LEFT JOIN readings USING (flow, field) GROUP BY flow, field
"""

UNCATALOGUED_DOCUMENT_TYPES = f"""
SELECT *, (SELECT min(documento_cr_carpeta2) FROM requirement_catalogue
    WHERE lower({fold("documento_cr_carpeta2")}) = lower({fold("doc_type")})) AS suggestion
FROM (
    SELECT report, doc_type, count(*) AS n_rows, count(DISTINCT tenant) AS tenants
    FROM ({DOCUMENT_ROWS}) ANTI JOIN requirement_catalogue ON documento_cr_carpeta2 = doc_type
    GROUP BY report, doc_type)
"""


def edit_distances(pairs_query: str) -> str:
    """Build SQL that adds the Levenshtein ``distance`` between ``a`` and ``b`` to ``pairs_query``.

    DuckDB counts edits in bytes, so each pair's characters are first mapped to single-byte ones.
    """
    return f"""
    SELECT *, levenshtein(translate(a, letters, stand_ins), translate(b, letters, stand_ins))::INT
        AS distance
    FROM (
        SELECT *, array_to_string(list_transform(range(length(letters)),
            lambda i: chr(i::INT + 1)), '') AS stand_ins
        FROM (
            SELECT *, array_to_string(list_sort(list_distinct(string_split(a || b || ' ', ''))), '')
                AS letters
            FROM ({pairs_query}) WHERE abs(length(a) - length(b)) <= 2))
    """


_SITES_AND_CODES = f"""
SELECT *, upper({fold("instalacion")}) AS a, upper({fold("code")}) AS b
FROM unnamed JOIN code_labels ON dictionary = 'sitios:' || tenant
"""

SITE_ALIAS_SUGGESTIONS = f"""
WITH unnamed AS (
    SELECT tenant, instalacion, count(*) AS n_rows
    FROM (SELECT tenant, instalacion FROM roster_report
        UNION ALL SELECT tenant, instalacion FROM transfer_report)
    ANTI JOIN code_labels ON dictionary = 'sitios:' || tenant AND code = instalacion
    WHERE instalacion IS NOT NULL AND 'sitios:' || tenant IN (SELECT dictionary FROM code_labels)
    GROUP BY ALL)
SELECT tenant, instalacion, unnamed.n_rows, code AS suggested_code, label AS suggested_alias,
    distance
FROM unnamed
LEFT JOIN (SELECT * FROM ({edit_distances(_SITES_AND_CODES)}) WHERE distance <= 2)
    USING (tenant, instalacion)
QUALIFY row_number() OVER (PARTITION BY tenant, instalacion ORDER BY distance, code) = 1
"""

RUT_VALIDITY_AUDIT = f"""
WITH keys AS (
    SELECT {worker_key("rut")} AS worker_key, count(*) AS n_rows,
        count(DISTINCT source)::INT AS n_tables
    FROM (SELECT rut, 1 AS source FROM signature_report UNION ALL SELECT rut, 2 FROM folder_report
        UNION ALL SELECT rut, 3 FROM roster_report UNION ALL SELECT rut, 4 FROM termination_report
        UNION ALL SELECT rut_trabajador, 5 FROM contract_report
        UNION ALL SELECT rut_dv, 6 FROM employee_report)
    GROUP BY ALL),
checked AS (
    SELECT *, CASE WHEN regexp_full_match(worker_key, '[1-9][0-9]{{0,8}}-[0-9K]') THEN
        11 - list_sum(list_transform(string_split(reverse(split_part(worker_key, '-', 1)), ''),
            lambda digit, place: try_cast(digit AS INT) * (2 + (place - 1) % 6))) % 11 END AS rest
    FROM keys WHERE worker_key IS NOT NULL)
SELECT worker_key, if(rest IS NULL, 'shape', 'check_digit') AS problem,
    CASE rest WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE rest::VARCHAR END AS expected, n_rows, n_tables
FROM checked WHERE expected IS DISTINCT FROM right(worker_key, 1)
"""

EMPLOYEE_MATCH_AUDIT = f"""
SELECT *, CASE WHEN exact_matches > 1 THEN 'multiple' WHEN key_matches > 0 THEN 'spelling'
    ELSE 'missing' END AS problem
FROM (
    SELECT rut_trabajador, contract_rows,
        (SELECT count(*) FROM employee_report WHERE rut_dv IS NOT DISTINCT FROM rut_trabajador)
            AS exact_matches,
        (SELECT count(*) FROM employee_report
            WHERE {worker_key("rut_dv")} = {worker_key("rut_trabajador")}) AS key_matches
    FROM (SELECT rut_trabajador, count(*) AS contract_rows FROM contract_report GROUP BY ALL))
WHERE exact_matches <> 1
"""

FOLDER_RUT_COUNTS = f"""
SELECT *, (sum(n_rows) OVER (PARTITION BY tenant))::BIGINT AS tenant_rows FROM (
    SELECT tenant, {worker_key("rut")} AS worker_key, count(*) AS n_rows
    FROM folder_report WHERE worker_key IS NOT NULL GROUP BY ALL)
"""

WORKER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE workers AS (
    SELECT *, {worker_key("rut_trabajador")} AS worker_key
    FROM contract_report WHERE worker_key IS NOT NULL),
contacts AS (
    SELECT * FROM (
        SELECT worker_key, 1 AS kind, lower({trim("email")}) AS contact FROM workers
        UNION SELECT worker_key, 2, {trim("telefono")} FROM workers
        UNION SELECT worker_key, 3, {trim("dni_trabajador")} FROM workers)
    WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10),
links AS (
    SELECT DISTINCT x.worker_key AS a, y.worker_key AS b
    FROM contacts x JOIN contacts y USING (kind, contact)),
reached(worker_key, other) AS (
    SELECT worker_key, worker_key FROM workers
    UNION SELECT worker_key, b FROM reached JOIN links ON a = other)
SELECT worker_key, min(other) AS person_key, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

_SAME_BIRTH_DATE_PAIRS = """
SELECT x.worker_key AS key_a, y.worker_key AS key_b, x.name AS a, y.name AS b
FROM people x JOIN people y ON x.born = y.born AND x.worker_key < y.worker_key
"""

NEAR_DUPLICATE_EMPLOYEES = f"""
WITH people AS MATERIALIZED (
    SELECT {worker_key("rut_dv")} AS worker_key, {parse_lenient_date("fecha_nacimiento")} AS born,
        concat_ws(' ', nullif(lower({fold("nombres")}), ''),
            nullif(lower({fold("ap_paterno")}), ''),
            nullif(lower({fold("ap_materno")}), '')) AS name
    FROM employee_report
    WHERE nombres IS NOT NULL AND ap_paterno IS NOT NULL AND born <> DATE '1900-01-01')
SELECT DISTINCT key_a, key_b FROM ({edit_distances(_SAME_BIRTH_DATE_PAIRS)}) WHERE distance <= 2
"""
