"""DuckDB reference queries that the tests compare this package's job results against."""

from tramita.functions.sql import (
    IS_SUCCESS,
    LEDGER_KEY,
    parse_date_or_timestamp,
    message_pattern,
    parse_strict_date,
)

POSTS = "SELECT DISTINCT ON (post_id) * FROM result_posts"

POSTED_RESULTS = f"""
SELECT *,
    CASE route WHEN 'portal' THEN {parse_date_or_timestamp("day_text")} ELSE {parse_strict_date("day_text")} END
        AS moment,
    day_text IS NULL OR estado IS NULL OR detalle IS NULL OR CASE route
        WHEN 'portal' THEN cliente IS NULL OR dominio IS NULL OR endpoint IS NULL
        ELSE rut IS NULL END AS incomplete
FROM (
    SELECT post_id, route, received_at, pos::INT AS pos, item.*,
        CASE route WHEN 'portal' THEN item.fecha_referencia WHEN 'baja' THEN item.fecha_finiquito
            ELSE item.fecha_contrato END AS day_text
    FROM (SELECT *, unnest(datos) AS item, unnest(range(len(datos))) AS pos FROM ({POSTS}))
    WHERE route IN ('alta', 'anexo', 'baja', 'portal'))
"""

RESULT_POST_VERDICTS = f"""
WITH faults AS (
    SELECT post_id, bool_or(incomplete) AS incomplete,
        list(day_text ORDER BY pos) FILTER (day_text IS NOT NULL AND moment IS NULL) AS invalid
    FROM ({POSTED_RESULTS}) GROUP BY post_id)
SELECT post_id, route,
    CASE WHEN route NOT IN ('alta', 'anexo', 'baja', 'portal') THEN 'unknown_route'
        WHEN coalesce(len(datos), 0) = 0 THEN 'empty'
        WHEN incomplete THEN 'missing_field'
        WHEN len(invalid) > 0 THEN 'bad_date'
        ELSE 'accepted' END AS verdict,
    coalesce(len(datos), 0)::INT AS results,
    CASE verdict WHEN 'accepted' THEN results ELSE 0 END AS rows_inserted,
    coalesce(invalid, []) AS bad_dates
FROM ({POSTS}) LEFT JOIN faults USING (post_id)
"""

ACCEPTED_RESULTS = f"""
SELECT * FROM ({POSTED_RESULTS})
QUALIFY NOT bool_or(incomplete OR moment IS NULL) OVER (PARTITION BY post_id)
"""

POSTED_LEDGER_ROWS = f"""
SELECT post_id, pos, route AS flow, rut || '_' || day_text AS id, rut,
    moment::DATE AS fecha_contrato, estado, detalle, received_at AS fecha_carga
FROM ({ACCEPTED_RESULTS}) WHERE route <> 'portal'
"""

POSTED_UPLOADS = f"""
SELECT post_id, pos, {IS_SUCCESS} AS success,
    cliente || '_' || endpoint || '_' || coalesce(rut, '') || '_' || left(day_text, 10) AS id,
    cliente, dominio, endpoint, rut, instalacion, cecos, tipo_documento, nombre_documento,
    moment AS fecha_referencia, nombre_archivo, estado, detalle, received_at AS fecha_carga
FROM ({ACCEPTED_RESULTS}) WHERE route = 'portal'
"""

_APPENDED = f"SELECT * EXCLUDE (post_id, pos, flow) FROM ({POSTED_LEDGER_ROWS})"
RECORD_HIRE_RESULTS = f"{_APPENDED} WHERE flow = 'alta'"
RECORD_ANNEX_RESULTS = f"{_APPENDED} WHERE flow = 'anexo'"
RECORD_TERMINATION_RESULTS = f"{_APPENDED} WHERE flow = 'baja'"
RECORD_PORTAL_RESULTS = (
    f"SELECT * EXCLUDE (post_id, pos, success) FROM ({POSTED_UPLOADS})"
)

ATTEMPTS = (
    f"SELECT *, {LEDGER_KEY} AS ledger_key, {IS_SUCCESS} AS success FROM filing_ledger"
)

ATTEMPTS_WITH_POSTED = f"""
SELECT *, {LEDGER_KEY} AS ledger_key, {IS_SUCCESS} AS success
FROM (SELECT * FROM filing_ledger UNION ALL BY NAME {POSTED_LEDGER_ROWS})
"""

SUCCESSFUL_FILING_IDS = (
    f"SELECT DISTINCT flow, ledger_key AS id FROM ({ATTEMPTS}) WHERE success"
)

FILING_STATUS_UPSERT = f"""
SELECT flow, ledger_key, min(fecha_carga) AS first_load, max(fecha_carga) AS last_load,
    first(estado ORDER BY fecha_carga DESC, estado DESC) AS last_estado,
    min(fecha_carga) FILTER (success) AS first_success,
    CASE count(post_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS change
FROM ({ATTEMPTS_WITH_POSTED}) GROUP BY flow, ledger_key
"""

COMPACT_FILING_LEDGER = f"""
WITH marked AS (
    SELECT *, coalesce(fecha_carga > lag(fecha_carga) OVER alike + INTERVAL 60 SECOND, true)
        AS fresh
    FROM ({ATTEMPTS})
    WINDOW alike AS (PARTITION BY flow, ledger_key, fecha_contrato, estado, detalle
        ORDER BY fecha_carga)),
appends AS (
    SELECT *, max(fecha_carga) FILTER (fresh) OVER (
        PARTITION BY flow, ledger_key, fecha_contrato, estado, detalle ORDER BY fecha_carga)
        AS began
    FROM marked)
SELECT flow, ledger_key, fecha_contrato, estado, detalle, began AS fecha_carga, count(*) AS copies
FROM appends GROUP BY ALL
"""

DOUBLE_FILINGS = f"""
SELECT flow, ledger_key, first_success, count(DISTINCT fecha_carga) AS later_loads,
    count(DISTINCT fecha_carga) FILTER (success) AS later_successes, max(fecha_carga) AS last_load
FROM (
    SELECT *, min(fecha_carga) FILTER (success) OVER (PARTITION BY flow, ledger_key)
        AS first_success
    FROM ({ATTEMPTS}))
WHERE fecha_carga > first_success + INTERVAL 60 SECOND
GROUP BY flow, ledger_key, first_success
"""

FILING_ERROR_PATTERNS = f"""
SELECT flow, {message_pattern("detalle")} AS pattern, count(*) AS failures,
    count(DISTINCT ledger_key) AS filings,
    count(DISTINCT ledger_key) FILTER (NOT resolved) AS unresolved, max(fecha_carga) AS last_seen
FROM (SELECT *, bool_or(success) OVER (PARTITION BY flow, ledger_key) AS resolved FROM ({ATTEMPTS}))
WHERE NOT success GROUP BY ALL
"""
