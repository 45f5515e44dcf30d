"""DuckDB reference queries for this package's jobs, used as expected results in tests."""

from tramita.functions.sql import truncate_to_month, stamp, worker_key
from tramita.plans.landing.sql import LAND_REPORT_PULLS
from tramita.plans.results.sql import POSTED_UPLOADS

DOCUMENT_ROWS = f"""
SELECT *, {stamp("flog")} AS stamp, {worker_key("rut")} AS worker_key FROM (
    SELECT 'signature_report' AS report, tenant, rut, flog, landed_at,
        nombre_del_documento AS doc_name,
        CASE WHEN tipo_del_documento = 'AnexoPersonalizado'
            AND doc_name = 'KIT PREVENCION DE RIESGOS' THEN doc_name
            ELSE tipo_del_documento END AS doc_type,
        CASE WHEN firma_del_colaborador = 'Firmado Colaborador' THEN CASE doc_type
            WHEN 'KIT PREVENCION DE RIESGOS' THEN 'kpr'
            WHEN 'Contrato' THEN 'contrato' END END AS endpoint
    FROM signature_report
    UNION ALL
    SELECT 'folder_report', tenant, rut, flog, landed_at, nombre_documento, tipo_documento,
        CASE tipo_documento
            WHEN 'Finiquito' THEN 'finiquito'
            WHEN 'Entrega de EPP' THEN 'epp'
            WHEN 'Certificado Curso' THEN 'os10'
            WHEN 'Certificado Antecedentes' THEN 'antecedentes'
            WHEN 'Cedula Identidad' THEN 'cedula'
            WHEN 'CARTAS DESPIDO' THEN 'cdrv'
            WHEN 'RENUNCIA VOLUNTARIA' THEN 'cdrv'
            WHEN 'Capacitacion Uso EPP' THEN 'cuepp'
            WHEN 'AnexoTraslado' THEN 'anexotraslado' END
    FROM folder_report)
"""

PORTAL_DOCUMENTS = f"""
SELECT * FROM ({DOCUMENT_ROWS}) WHERE stamp IS NOT NULL AND endpoint IS NOT NULL
"""

REJECTED_TENANTS = f"""
SELECT DISTINCT report, tenant FROM ({DOCUMENT_ROWS}) WHERE flog IS NOT NULL AND stamp IS NULL
"""

LAST_MONTHS_RECORDS = f"""
SELECT * FROM ({PORTAL_DOCUMENTS})
ANTI JOIN ({REJECTED_TENANTS}) USING (report, tenant)
LEFT JOIN requirement_catalogue ON documento_cr_carpeta2 = doc_type
WHERE {truncate_to_month("stamp")} = DATE '2025-09-01'
"""

_SIGNED = f"""
SELECT tenant, rut, modulo, tablero, documento_cr_carpeta, doc_type AS tipo_del_documento,
    doc_name AS nombre_del_documento, requisito, stamp AS flog
FROM ({LAST_MONTHS_RECORDS})
"""
SIGNED_SAFETY_KITS = f"{_SIGNED} WHERE endpoint = 'kpr'"
SIGNED_CONTRACTS = f"{_SIGNED} WHERE endpoint = 'contrato'"

_FOLDER = f"""
SELECT tenant, rut, modulo, tablero, documento_cr_carpeta, doc_type AS tipo_documento,
    doc_name AS nombre_documento, requisito, stamp AS flog
FROM ({LAST_MONTHS_RECORDS})
"""
FOLDER_SETTLEMENTS = f"{_FOLDER} WHERE endpoint = 'finiquito'"
FOLDER_PPE_DELIVERIES = f"{_FOLDER} WHERE endpoint = 'epp'"
FOLDER_COURSE_CERTIFICATES = f"{_FOLDER} WHERE endpoint = 'os10'"
FOLDER_BACKGROUND_CHECKS = f"{_FOLDER} WHERE endpoint = 'antecedentes'"
FOLDER_IDENTITY_CARDS = f"{_FOLDER} WHERE endpoint = 'cedula'"
FOLDER_EXIT_LETTERS = f"{_FOLDER} WHERE endpoint = 'cdrv'"
FOLDER_PPE_TRAININGS = f"{_FOLDER} WHERE endpoint = 'cuepp'"
FOLDER_RELOCATION_ANNEXES = f"{_FOLDER} WHERE endpoint = 'anexotraslado'"

_PORTAL_SITE = """
CASE WHEN 'sitios:' || tenant IN (SELECT dictionary FROM code_labels)
    THEN (SELECT label FROM code_labels
        WHERE dictionary = 'sitios:' || tenant AND code = instalacion)
    ELSE instalacion END AS instalacion_portal
"""

ATTENDANCE_BOOKS = f"""
SELECT tenant, rut, cliente, instalacion, cecos, 'Asistencia' AS tipo_documento, requisito, modulo,
    tablero, documento_cr_carpeta, '01-09-2025' AS Desde, '30-09-2025' AS Hasta, {_PORTAL_SITE}
FROM roster_report LEFT JOIN requirement_catalogue ON documento_cr_carpeta = 'Asistencia'
WHERE faceid_enrolado = 'SI'
"""

PAYSLIP_SITES = f"""
SELECT tenant, instalacion, cecos, modulo, tablero, requisito, 'Septiembre 2025' AS periodo,
    {_PORTAL_SITE}
FROM (SELECT DISTINCT tenant, cliente, instalacion, cecos FROM roster_report)
LEFT JOIN requirement_catalogue ON tablero = 'Liquidaciones'
"""

BANK_TRANSFER_PROOFS = f"""
SELECT tenant, instalacion, codcecoscr, modulo, tablero, 'TRANSFERENCIA' AS tipo_documento,
    nombre_archivo, requisito, flog, {_PORTAL_SITE}
FROM transfer_report LEFT JOIN requirement_catalogue ON documento_cr_carpeta = 'TRANSFERENCIA'
"""

MONTHLY_PORTAL_RUN = f"""
WITH tenants AS (
    SELECT tenant FROM signature_report UNION SELECT tenant FROM folder_report
    UNION SELECT tenant FROM roster_report UNION SELECT tenant FROM transfer_report),
calls AS (
    SELECT tenant, unnest(['kpr', 'contrato', 'finiquito', 'epp', 'os10', 'antecedentes', 'cedula',
        'cdrv', 'cuepp', 'anexotraslado', 'asistencia', 'liquidaciones', 'transferencias'])
        AS endpoint
    FROM tenants),
gated AS (
    SELECT *, CASE WHEN endpoint IN ('kpr', 'contrato') THEN 'signature_report'
        WHEN endpoint NOT IN ('asistencia', 'liquidaciones', 'transferencias') THEN 'folder_report'
        END AS report
    FROM calls),
counts AS (
    SELECT tenant, endpoint, count(*) AS n FROM (
        SELECT tenant, endpoint FROM ({LAST_MONTHS_RECORDS})
        UNION ALL SELECT tenant, 'asistencia' FROM ({ATTENDANCE_BOOKS})
        UNION ALL SELECT tenant, 'liquidaciones' FROM ({PAYSLIP_SITES})
        UNION ALL SELECT tenant, 'transferencias' FROM ({BANK_TRANSFER_PROOFS}))
    GROUP BY ALL)
SELECT tenant, endpoint, refused IS NULL AS ok,
    CASE WHEN ok AND report IS NOT NULL THEN '2025-09-01T00:00:00'
        WHEN endpoint = 'asistencia' THEN '01-09-2025' END AS desde,
    CASE WHEN ok AND report IS NOT NULL THEN '2025-09-30T23:59:59'
        WHEN endpoint = 'asistencia' THEN '30-09-2025' END AS hasta,
    CASE WHEN endpoint = 'liquidaciones' THEN 'September 2025' END AS periodo,
    CASE WHEN ok THEN coalesce(n, 0) END AS total_registros
FROM gated
LEFT JOIN (SELECT *, true AS refused FROM ({REJECTED_TENANTS})) USING (tenant, report)
LEFT JOIN counts USING (tenant, endpoint)
"""

PORTAL_RUN_WITH_PULLS = f"""
WITH landed AS MATERIALIZED (
    SELECT l.*, pulled_at FROM ({LAND_REPORT_PULLS}) l JOIN report_pulls USING (pull_id)),
relisted AS (
    SELECT *, {worker_key("rut")} AS worker FROM landed
    WHERE report = 'asistencia' AND worker IS NOT NULL AND instalacion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, worker, instalacion
        ORDER BY pulled_at DESC, pull_id DESC, pos DESC) = 1),
signature_report AS (
    FROM main.signature_report UNION ALL
    SELECT tenant, rut, nombre_del_documento, tipo_del_documento, firma_del_colaborador, flog,
        pulled_at
    FROM landed WHERE report = 'firmas'),
folder_report AS (
    FROM main.folder_report UNION ALL
    SELECT tenant, rut, tipo_documento, nombre_documento, flog, pulled_at
    FROM landed WHERE report = 'carpeta'),
transfer_report AS (
    FROM main.transfer_report UNION ALL
    SELECT tenant, instalacion, codcecoscr, nombre_archivo, flog
    FROM landed WHERE report = 'transferencias'),
roster_report AS (
    FROM main.roster_report o WHERE NOT EXISTS (
        SELECT 1 FROM relisted n WHERE n.tenant = o.tenant AND n.instalacion = o.instalacion
            AND n.worker = {worker_key("o.rut")})
    UNION ALL SELECT tenant, rut, cliente, instalacion, cecos, faceid_enrolado FROM relisted
    UNION ALL SELECT tenant, rut, cliente, instalacion, cecos, faceid_enrolado FROM landed
    WHERE report = 'asistencia' AND ({worker_key("rut")} IS NULL OR instalacion IS NULL))
FROM ({MONTHLY_PORTAL_RUN})
"""

BACKFILL_PORTAL_MONTHS = f"""
SELECT tenant, {truncate_to_month("stamp")} AS month, endpoint, count(*) AS documents,
    sum(greatest(1, (SELECT count(*) FROM requirement_catalogue
        WHERE documento_cr_carpeta2 = doc_type)))::BIGINT AS records,
    count(DISTINCT worker_key) AS workers
FROM ({PORTAL_DOCUMENTS}) WHERE stamp < TIMESTAMP '2025-10-01' GROUP BY 1, 2, 3
"""

PORTAL_UPLOADS_PENDING = f"""
SELECT d.tenant, d.endpoint, d.worker_key, d.doc_name, d.doc_date, count(r.post_id) AS failures,
    max(r.fecha_carga) AS last_tried
FROM (
    SELECT DISTINCT tenant, endpoint, worker_key, doc_name, stamp::DATE AS doc_date
    FROM ({PORTAL_DOCUMENTS}) WHERE {truncate_to_month("stamp")} = DATE '2025-09-01') d
LEFT JOIN ({POSTED_UPLOADS}) r
    ON r.cliente = d.tenant AND r.endpoint = d.endpoint AND {worker_key("r.rut")} = d.worker_key
    AND r.nombre_documento = d.doc_name AND r.fecha_referencia::DATE = d.doc_date
GROUP BY ALL HAVING count(*) FILTER (r.success) = 0
"""

SITE_UPLOADS_PENDING = f"""
SELECT d.*, count(r.post_id) AS failures, max(r.fecha_carga) AS last_tried
FROM (
    SELECT tenant, 'asistencia' AS endpoint, instalacion, cecos, {worker_key("rut")} AS worker_key,
        NULL::VARCHAR AS nombre_archivo, false AS undated
    FROM roster_report WHERE faceid_enrolado = 'SI'
    UNION SELECT tenant, 'liquidaciones', instalacion, cecos, NULL, NULL, false FROM roster_report
    UNION SELECT tenant, 'transferencias', instalacion, codcecoscr, NULL, nombre_archivo,
        {stamp("flog")} IS NULL AS undated
    FROM transfer_report WHERE undated OR {truncate_to_month(stamp("flog"))} = DATE '2025-09-01') d
LEFT JOIN ({POSTED_UPLOADS}) r
    ON r.cliente = d.tenant AND r.endpoint = d.endpoint AND NOT d.undated
    AND {truncate_to_month("r.fecha_referencia")} = DATE '2025-09-01'
    AND r.instalacion IS NOT DISTINCT FROM d.instalacion AND r.cecos IS NOT DISTINCT FROM d.cecos
    AND (d.endpoint <> 'asistencia' OR {worker_key("r.rut")} = d.worker_key)
GROUP BY ALL HAVING count(*) FILTER (r.success) = 0
"""

UNEXPECTED_PORTAL_SUCCESSES = f"""
WITH confirmed AS (
    SELECT cliente AS tenant, endpoint, {worker_key("rut")} AS worker_key,
        nombre_documento AS doc_name, fecha_referencia::DATE AS doc_date, count(*) AS successes,
        min(fecha_carga) AS first_confirmed, max(fecha_carga) AS last_confirmed,
        count(DISTINCT fecha_carga::DATE) AS days
    FROM ({POSTED_UPLOADS})
    WHERE success AND worker_key IS NOT NULL AND doc_name IS NOT NULL
        AND endpoint IN ('kpr', 'contrato', 'finiquito', 'epp', 'os10', 'antecedentes', 'cedula',
            'cdrv', 'cuepp', 'anexotraslado')
    GROUP BY ALL),
reported AS (
    SELECT tenant, endpoint, worker_key, doc_name, stamp::DATE AS doc_date, count(*) AS n
    FROM ({PORTAL_DOCUMENTS}) GROUP BY ALL)
SELECT tenant, endpoint, worker_key, doc_name, doc_date, coalesce(n, 0) AS documents, successes,
    first_confirmed, last_confirmed, if(n IS NULL, 'no_document', 'uploaded_again') AS problem
FROM confirmed LEFT JOIN reported USING (tenant, endpoint, worker_key, doc_name, doc_date)
WHERE n IS NULL OR days > 1
"""

PORTAL_OUTCOME_ROLLUP = f"""
SELECT (3 - grouping(dominio) - grouping(cliente) - grouping(endpoint))::INT AS depth,
    dominio, cliente, endpoint, count(*) AS results, count(*) FILTER (success) AS successes,
    count(DISTINCT {worker_key("rut")}) AS workers, successes / results AS success_rate
FROM ({POSTED_UPLOADS}) GROUP BY ROLLUP (dominio, cliente, endpoint) HAVING count(*) > 0
"""

PORTAL_STATUS_UPSERT = f"""
SELECT id, instalacion, cecos, nombre_documento, nombre_archivo,
    last(estado ORDER BY fecha_carga, post_id, pos) AS estado,
    last(detalle ORDER BY fecha_carga, post_id, pos) AS detalle,
    max(fecha_carga) AS fecha_carga, count(DISTINCT post_id) AS posts
FROM ({POSTED_UPLOADS}) GROUP BY ALL
"""
