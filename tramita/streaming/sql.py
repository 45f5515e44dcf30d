"""DuckDB reference queries used in tests to verify the streaming jobs' final results."""

from tramita.functions.sql import truncate_to_month, worker_key
from tramita.plans.landing.sql import VALIDATED_PULLS
from tramita.plans.portal.sql import PORTAL_DOCUMENTS
from tramita.plans.results.sql import ATTEMPTS, POSTED_LEDGER_ROWS, POSTED_UPLOADS

STREAM_RESULTS_TO_LEDGER = POSTED_LEDGER_ROWS

STREAM_REPORT_LANDING = f"""
SELECT tenant, report, pulled_at::DATE AS pull_date, count(*) AS pulls,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND NOT usable) AS refused,
    sum(if(usable, len(items), 0))::BIGINT AS rows_landed
FROM ({VALIDATED_PULLS}) GROUP BY ALL
"""

STREAM_DOCUMENTS_TO_FILE = f"""
SELECT DISTINCT tenant, endpoint, worker_key, doc_name, stamp AS flog, requisito,
    {truncate_to_month("stamp")} AS month
FROM ({PORTAL_DOCUMENTS}) LEFT JOIN requirement_catalogue ON documento_cr_carpeta2 = doc_type
"""

STREAM_DOCUMENT_CONFIRMATIONS = f"""
SELECT DISTINCT d.tenant, d.endpoint, d.worker_key, r.nombre_documento, d.stamp AS flog, r.post_id,
    r.fecha_carga AS confirmed_at, date_sub('hour', d.stamp, r.fecha_carga)::INT AS hours
FROM ({PORTAL_DOCUMENTS}) d JOIN ({POSTED_UPLOADS}) r
    ON r.cliente = d.tenant AND r.endpoint = d.endpoint AND {worker_key("r.rut")} = d.worker_key
    AND r.nombre_documento = d.doc_name AND r.fecha_referencia::DATE = d.stamp::DATE
WHERE d.report = 'folder_report' AND r.success
    AND r.fecha_carga BETWEEN d.stamp AND d.stamp + INTERVAL 60 DAY
"""

STREAM_PORTAL_ERROR_RATES = f"""
SELECT dominio, cliente,
    time_bucket(INTERVAL 15 MINUTE, fecha_carga) - to_minutes(earlier) AS window_start,
    count(*) AS results, count(*) FILTER (NOT success) AS failures,
    results >= 10 AND failures / results > 0.5 AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({POSTED_UPLOADS})) GROUP BY 1, 2, 3
"""

STREAM_UPLOAD_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(fecha_carga > lag(fecha_carga) OVER own + INTERVAL 30 MINUTE, true) AS fresh
    FROM ({POSTED_UPLOADS}) WINDOW own AS (PARTITION BY cliente ORDER BY fecha_carga)),
sessions AS (
    SELECT *, max(fecha_carga) FILTER (fresh) OVER (PARTITION BY cliente ORDER BY fecha_carga)
        AS session_start
    FROM marked)
SELECT cliente, session_start, max(fecha_carga) AS session_end, count(DISTINCT post_id) AS posts,
    count(*) AS results, count(*) FILTER (success) AS successes
FROM sessions GROUP BY ALL
"""

STREAM_STUCK_FILINGS = f"""
SELECT flow, ledger_key, count(DISTINCT fecha_carga) AS attempts, min(fecha_carga) AS first_load,
    max(fecha_carga) AS last_load, last(detalle ORDER BY fecha_carga, detalle) AS last_detalle
FROM ({ATTEMPTS}) GROUP BY flow, ledger_key HAVING attempts >= 3 AND NOT bool_or(success)
"""
