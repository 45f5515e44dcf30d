"""DuckDB reference queries that compute the expected results for this package's tests."""

from tramita.functions.sql import fold, truncate_to_month, stamp, worker_key
from tramita.plans.authority.sql import FILING_ROWS
from tramita.plans.portal.sql import PORTAL_DOCUMENTS
from tramita.plans.results.sql import ATTEMPTS_WITH_POSTED, POSTED_UPLOADS

ROSTER_ROWS = f"""
SELECT *, {worker_key("rut")} AS worker_key, upper({fold("instalacion")}) AS site FROM roster_report
"""

WORKER_REQUIREMENT_GAPS = f"""
WITH required AS (
    SELECT requisito, documento_cr_carpeta2 AS doc_type FROM requirement_catalogue
    WHERE doc_type IN ('KIT PREVENCION DE RIESGOS', 'Contrato', 'Entrega de EPP',
        'Certificado Curso', 'Certificado Antecedentes', 'Cedula Identidad',
        'Capacitacion Uso EPP')),
fulfilled AS (
    SELECT DISTINCT tenant, worker_key, requisito
    FROM ({PORTAL_DOCUMENTS}) JOIN required USING (doc_type)),
gaps AS (
    SELECT tenant, worker_key, unnest((SELECT list(requisito) FROM required)) AS requisito
    FROM ({ROSTER_ROWS}) WHERE worker_key IS NOT NULL
    EXCEPT SELECT * FROM fulfilled)
SELECT *, EXISTS (SELECT 1 FROM fulfilled f
    WHERE f.worker_key = gaps.worker_key AND f.requisito = gaps.requisito) AS held_elsewhere
FROM gaps
"""

SITE_COMPLIANCE_SCORECARD = f"""
WITH held AS (
    SELECT tenant, worker_key, count(DISTINCT endpoint) AS endpoints FROM ({PORTAL_DOCUMENTS})
    WHERE endpoint IN ('kpr', 'contrato', 'epp', 'os10', 'antecedentes', 'cedula', 'cuepp')
    GROUP BY ALL),
sites AS (
    SELECT tenant, instalacion, count(DISTINCT worker_key) AS workers,
        count(DISTINCT worker_key) FILTER (faceid_enrolado = 'SI') AS enrolled,
        count(DISTINCT worker_key) FILTER (endpoints = 7) AS complete, complete / workers AS share
    FROM ({ROSTER_ROWS}) LEFT JOIN held USING (tenant, worker_key)
    WHERE worker_key IS NOT NULL GROUP BY tenant, instalacion)
SELECT *, (rank() OVER (PARTITION BY tenant ORDER BY share DESC))::INT AS site_rank FROM sites
"""

LATEST_WORKER_DOCUMENTS = f"""
SELECT tenant, worker_key, endpoint,
    first(doc_name ORDER BY stamp DESC, doc_name DESC NULLS LAST) AS doc_name, max(stamp) AS flog,
    count(*) AS versions, (DATE '2025-10-15' - max(stamp)::DATE)::INT AS age_days
FROM (SELECT DISTINCT tenant, worker_key, endpoint, stamp, doc_name FROM ({PORTAL_DOCUMENTS}))
WHERE worker_key IS NOT NULL GROUP BY tenant, worker_key, endpoint
"""

UNSIGNED_DOCUMENTS = f"""
WITH states AS (
    SELECT *, {worker_key("rut")} AS worker_key, {stamp("flog")} AS stamp
    FROM signature_report WHERE worker_key IS NOT NULL AND stamp IS NOT NULL),
waiting AS (
    SELECT * FROM states
    QUALIFY coalesce(stamp > max(stamp) FILTER (firma_del_colaborador = 'Firmado Colaborador')
        OVER (PARTITION BY tenant, worker_key, tipo_del_documento, nombre_del_documento), true))
SELECT tenant, worker_key, tipo_del_documento, nombre_del_documento, min(stamp) AS waiting_since,
    first(firma_del_colaborador ORDER BY stamp DESC, firma_del_colaborador DESC NULLS LAST)
        AS last_state,
    (DATE '2025-10-15' - min(stamp)::DATE)::INT AS days_waiting
FROM waiting GROUP BY ALL
"""

HIRE_SIGNATURE_LAG = f"""
SELECT h.worker_key, h.event_date, min(stamp) FILTER (endpoint = 'contrato') AS contract_signed,
    min(stamp) FILTER (endpoint = 'kpr') AS kit_signed,
    (contract_signed::DATE - h.event_date)::INT AS contract_days,
    (kit_signed::DATE - h.event_date)::INT AS kit_days
FROM ({FILING_ROWS}) h LEFT JOIN ({PORTAL_DOCUMENTS}) d
    ON d.worker_key = h.worker_key AND stamp::DATE BETWEEN h.event_date - 7 AND h.event_date + 60
WHERE h.flow = 'alta' AND h.worker_key IS NOT NULL AND h.event_date IS NOT NULL
GROUP BY h.worker_key, h.event_date
"""

_ORDER_BY_NEAREST = "ORDER BY abs(stamp::DATE - t.event_date), stamp, doc_type"

EXIT_PAPERWORK_CHECK = f"""
SELECT t.worker_key, t.event_date AS end_date,
    first(stamp {_ORDER_BY_NEAREST}) FILTER (endpoint = 'finiquito') AS settlement_flog,
    first(stamp {_ORDER_BY_NEAREST}) FILTER (endpoint = 'cdrv') AS letter_flog,
    first(doc_type {_ORDER_BY_NEAREST}) FILTER (endpoint = 'cdrv') AS letter_type,
    settlement_flog IS NOT NULL AND letter_flog IS NOT NULL AS complete
FROM ({FILING_ROWS}) t LEFT JOIN ({PORTAL_DOCUMENTS}) d
    ON d.worker_key = t.worker_key AND stamp::DATE BETWEEN t.event_date - 30 AND t.event_date + 30
WHERE t.flow = 'baja' AND t.worker_key IS NOT NULL AND t.event_date IS NOT NULL
GROUP BY t.worker_key, t.event_date
"""

LATE_DOCUMENTS = f"""
SELECT tenant, endpoint, rut, doc_name, stamp AS flog, landed_at,
    (landed_at::DATE - (({truncate_to_month("stamp")} + INTERVAL 1 MONTH)::DATE + 14))::INT AS days_late
FROM ({PORTAL_DOCUMENTS}) WHERE days_late >= 1
"""

SORTED_LANDING_LAGS = f"""
SELECT tenant, endpoint,
    list_sort(list(date_diff('second', stamp, date_trunc('second', landed_at)))) AS lags
FROM ({PORTAL_DOCUMENTS}) GROUP BY ALL
"""

EXACT_WORKERS_DOCUMENTED = f"""
WITH documents AS (
    SELECT tenant, endpoint, worker_key, {truncate_to_month("stamp")} AS month,
        min(month) OVER (PARTITION BY tenant, endpoint, worker_key) AS first_month
    FROM ({PORTAL_DOCUMENTS}) WHERE worker_key IS NOT NULL)
SELECT tenant, endpoint, month, count(*) AS documents, count(DISTINCT worker_key) AS workers,
    (sum(count(DISTINCT worker_key) FILTER (month = first_month))
        OVER (PARTITION BY tenant, endpoint ORDER BY month))::BIGINT AS workers_to_date
FROM documents GROUP BY tenant, endpoint, month
"""

SITES_WITHOUT_TRANSFER = f"""
WITH paid AS (
    SELECT tenant, upper({fold("instalacion")}) AS site, {truncate_to_month(stamp("flog"))} AS month
    FROM transfer_report WHERE month BETWEEN DATE '2024-01-01' AND DATE '2025-09-01'),
due AS (
    SELECT tenant, site, unnest(generate_series(coalesce(min(month), DATE '2025-09-01'),
        DATE '2025-09-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT tenant, site FROM ({ROSTER_ROWS}) WHERE site IS NOT NULL)
    LEFT JOIN paid USING (tenant, site) GROUP BY tenant, site)
SELECT *, ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
    'Octubre', 'Noviembre', 'Diciembre'][month(month)] || ' ' || year(month) AS periodo
FROM (SELECT * FROM due EXCEPT SELECT * FROM paid)
"""

SHARED_STAFF_SITE_GROUPS = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT tenant, site, worker_key FROM ({ROSTER_ROWS}) WHERE site IS NOT NULL),
links AS (
    SELECT DISTINCT tenant, x.site AS other, y.site AS neighbour
    FROM listings x JOIN listings y USING (tenant, worker_key)),
reached(tenant, site, other) AS (
    SELECT tenant, site, site FROM listings
    UNION SELECT tenant, site, neighbour FROM reached JOIN links USING (tenant, other))
SELECT r.tenant, r.site, min(other) AS group_site, count(DISTINCT other) AS group_sites,
    count(DISTINCT worker_key) AS group_workers
FROM reached r JOIN listings l ON l.tenant = r.tenant AND l.site = r.other
GROUP BY r.tenant, r.site
"""

UNREGISTERED_ROSTERED_WORKERS = f"""
SELECT tenant, worker_key, hire_id, hire_date,
    CASE WHEN hire_id IS NULL THEN 'no_hire' WHEN count(a.flow) = 0 THEN 'never_tried'
        ELSE 'failed' END AS problem,
    max(a.fecha_carga) AS last_tried,
    first(a.detalle ORDER BY a.fecha_carga DESC, a.detalle DESC) AS last_detalle
FROM (SELECT DISTINCT tenant, worker_key FROM ({ROSTER_ROWS}) WHERE worker_key IS NOT NULL) w
LEFT JOIN (
    SELECT worker_key, filing_id AS hire_id, event_date AS hire_date FROM ({FILING_ROWS})
    WHERE flow = 'alta' AND (event_date IS NULL OR event_date <= DATE '2025-10-15')
    QUALIFY row_number() OVER (PARTITION BY worker_key ORDER BY filing_id DESC) = 1
    ) h USING (worker_key)
LEFT JOIN ({ATTEMPTS_WITH_POSTED}) a ON a.flow = 'alta' AND a.ledger_key = hire_id
GROUP BY tenant, worker_key, hire_id, hire_date HAVING count(*) FILTER (a.success) = 0
"""

WORKER_DOSSIERS = f"""
WITH sites AS (
    SELECT worker_key,
        list(struct_pack(tenant, instalacion) ORDER BY tenant, instalacion NULLS FIRST) AS entries
    FROM (SELECT DISTINCT worker_key, tenant, instalacion FROM ({ROSTER_ROWS}))
    GROUP BY worker_key),
filings AS (
    SELECT worker_key, list(struct_pack(flow, event_date, registered_at)
        ORDER BY flow, event_date NULLS FIRST) AS entries
    FROM (
        SELECT worker_key, f.flow, event_date, min(a.fecha_carga) AS registered_at
        FROM ({FILING_ROWS}) f LEFT JOIN ({ATTEMPTS_WITH_POSTED}) a
            ON a.flow = f.flow AND a.ledger_key = f.filing_id AND a.success
        GROUP BY ALL)
    GROUP BY worker_key),
portals AS (
    SELECT worker_key, list(struct_pack(tenant, endpoint, documents, confirmed, last_stamp)
        ORDER BY tenant, endpoint) AS entries
    FROM (
        SELECT worker_key, tenant, d.endpoint, count(DISTINCT (doc_name, stamp::DATE)) AS documents,
            count(DISTINCT (doc_name, stamp::DATE)) FILTER (r.success) AS confirmed,
            max(stamp) AS last_stamp
        FROM ({PORTAL_DOCUMENTS}) d LEFT JOIN ({POSTED_UPLOADS}) r
            ON r.cliente = tenant AND r.endpoint = d.endpoint AND r.nombre_documento = doc_name
            AND {worker_key("r.rut")} = worker_key AND r.fecha_referencia::DATE = stamp::DATE
        GROUP BY ALL)
    GROUP BY worker_key)
SELECT worker_key, coalesce(sites.entries, []) AS sites, coalesce(filings.entries, []) AS filings,
    coalesce(portals.entries, []) AS portals
FROM sites FULL JOIN filings USING (worker_key) FULL JOIN portals USING (worker_key)
WHERE worker_key IS NOT NULL
"""
