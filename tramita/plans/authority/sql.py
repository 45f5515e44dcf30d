"""DuckDB reference queries used by the tests to verify this package's jobs."""

from tramita.config import EXAMPLE_EMPLOYER
from tramita.functions.sql import (
    parse_amount,
    lookup_label,
    label,
    parse_lenient_date,
    truncate_to_month,
    trim,
    worker_key,
)
from tramita.plans.quality.sql import RUT_VALIDITY_AUDIT
from tramita.plans.results.sql import (
    ATTEMPTS,
    ATTEMPTS_WITH_POSTED,
    SUCCESSFUL_FILING_IDS,
)

_FILING_ID = "worker_key || '_' || coalesce(event_date::VARCHAR, '') AS filing_id"

CONTRACT_FILINGS = f"""
SELECT *, {_FILING_ID} FROM (
    SELECT *, {worker_key("rut_trabajador")} AS worker_key,
        coalesce({parse_lenient_date("fecha_suscrpcion")},
            CASE flow WHEN 'alta' THEN {parse_lenient_date("fecha_ini_relaboral")} END) AS event_date
    FROM contract_report WHERE flow IN ('alta', 'anexo'))
"""

TERMINATION_FILINGS = f"""
SELECT *, {_FILING_ID} FROM (
    SELECT *, 'baja' AS flow, {worker_key("rut")} AS worker_key,
        {parse_lenient_date("fechafiniquito")} AS event_date
    FROM termination_report)
"""

FILING_ROWS = f"""
SELECT flow, rut_trabajador AS rut, fecha_suscrpcion AS raw_date, worker_key, event_date, filing_id
FROM ({CONTRACT_FILINGS})
UNION ALL
SELECT flow, rut, fechafiniquito, worker_key, event_date, filing_id FROM ({TERMINATION_FILINGS})
"""

NOT_FILED = f"""
NOT EXISTS (SELECT 1 FROM ({SUCCESSFUL_FILING_IDS}) s WHERE s.flow = c.flow AND s.id = c.filing_id)
"""

EMPLOYER_FIELDS = f"""
'{EXAMPLE_EMPLOYER.name}' AS NOMBRE_EMPRESA,
'{EXAMPLE_EMPLOYER.rut}' AS RUT_EMPRESA,
'{EXAMPLE_EMPLOYER.representative_rut}' AS RUT_REP_LEG,
'{EXAMPLE_EMPLOYER.representative_email}' AS MAIL_REP_LEG,
'{EXAMPLE_EMPLOYER.representative_phone}' AS FONO_REP_LEG,
'{EXAMPLE_EMPLOYER.representative_address}' AS DOMICILIO_REP_LEG
"""


def yes_no_label(flag: str) -> str:
    """Return a SQL expression mapping a 0/1 flag to the authority's ``No``/``Si`` labels."""
    return f"CASE {flag} WHEN '0' THEN 'No' WHEN '1' THEN 'Si' ELSE {flag} END"


_WORKS_SUNDAYS = (
    "regexp_matches(lower(cargo), 'guardia|operador cctv|recepcionista|jefe de grupo')"
)

PENDING_CONTRACT_FORMS = f"""
SELECT flow, {EMPLOYER_FIELDS},
    {lookup_label("comuna", "c.comuna_celebracion")} AS COMUNA_CELEBRACION,
    c.fecha_suscrpcion AS FECHA_SUSCRPCION, c.rut_trabajador AS RUT_TRABAJADOR,
    c.dni_trabajador AS DNI_TRABAJADOR, e.fecha_nacimiento AS FECHA_NACIMIENTO,
    e.nombres AS NOMBRES, e.ap_paterno || ' ' || e.ap_materno AS APELLIDOS, e.sexo AS SEXO,
    e.nacionalidad AS NACIONALIDAD, c.email AS EMAIL_TRABAJADOR, c.telefono AS TELEFONO,
    c.region AS REGION, {lookup_label("comuna", "c.comuna")} AS COMUNA, c.calle AS CALLE,
    c.numero AS NUMERO, c.dpto AS DPTO, 'No' AS CAMBIO_DOMICILIO,
    {yes_no_label("c.declaracion_discapacidad")} AS DECLARACION_DISCAPACIDAD,
    if(c.declaracion_discapacidad = '1', c.fecha_suscrpcion, '') AS NOTIFICACION_DISCAPACIDAD,
    {yes_no_label("c.declaracion_invalidez")} AS DECLARACION_INVALIDEZ,
    if(c.declaracion_invalidez = '1', c.fecha_suscrpcion, '') AS NOTIFICACION_INVALIDEZ,
    c.cargo AS CARGO_TRABAJADORES, c.funciones AS FUNCIONES,
    {yes_no_label("c.subcontratacion")} AS SUBCONTRATACION,
    c.rut_empresa_principal AS RUT_EMPRESA_PRINCIPAL, {yes_no_label("c.est")} AS EST,
    c.rut_empresa_usuaria AS RUT_EMPRESA_USUARIA, e.region1 AS FAENA_REGION,
    {lookup_label("comuna", "c.faena_comuna")} AS FAENA_COMUNA, c.faena_calle AS FAENA_CALLE,
    c.faena_numero AS FAENA_NUMERO, c.faena_dpto AS FAENA_DPTO, c.sueldo_base AS SUELDO_BASE,
    c.monto_imponible AS MONTO_IMPONIBLE,
    coalesce({parse_amount("monto_2")}, 0) + coalesce({parse_amount("monto_3")}, 0) AS MONTO_NO_IMPONIBLE,
    {lookup_label("rem_periodo_pago", "c.rem_periodo_pago")} AS REM_PERIODO_PAGO,
    {lookup_label("rem_forma_pago", "c.rem_forma_pago")} AS REM_FORMA_PAGO,
    {lookup_label("grat_forma_pago", "c.grat_forma_pago")} AS GRAT_FORMA_PAGO,
    'PAGO MENSUAL POR TRANSFERENCIA, GRATIFICACION ART. 47 DEL CODIGO DEL TRABAJO'
        AS REM_Y_ASIGNACIONES,
    {lookup_label("tipo_jornada", "c.tipo_jornada")} AS TIPO_JORNADA,
    if({_WORKS_SUNDAYS}, 'Si', 'No') AS ARTICULO_38, c.nro_resolucion AS NRO_RESOLUCION,
    c.fecha_resolucion AS FECHA_RESOLUCION, 44 AS DURACION_JORNADA,
    {lookup_label("turnos", "c.turnos")} AS TURNOS,
    'Lunes,Martes,Miercoles,Jueves,Viernes' || if({_WORKS_SUNDAYS}, ',Sabado,Domingo', '')
        AS DISTRIBUCION_JORNADA,
    c.nro_dias_dist_jor AS DIAS_DIST_JOR, '' AS OTRAS_ESTIPULACIONES,
    {lookup_label("tipo_contrato", "c.tipo_contrato")} AS TIPO_CONTRATO,
    c.fecha_ini_relaboral AS FECHA_INI_RELABORAL, c.fecha_fin_relaboral AS FECHA_FIN_RELABORAL
FROM ({CONTRACT_FILINGS}) c
LEFT JOIN employee_report e ON e.rut_dv IS NOT DISTINCT FROM c.rut_trabajador
WHERE {NOT_FILED}
"""

HIRES_TO_FILE = (
    f"SELECT * EXCLUDE (flow) FROM ({PENDING_CONTRACT_FORMS}) WHERE flow = 'alta'"
)

ANNEXES_TO_FILE = f"""
SELECT * EXCLUDE (flow, MONTO_NO_IMPONIBLE, REM_Y_ASIGNACIONES, ARTICULO_38, DURACION_JORNADA,
    DISTRIBUCION_JORNADA, OTRAS_ESTIPULACIONES)
FROM ({PENDING_CONTRACT_FORMS}) WHERE flow = 'anexo'
"""

TERMINATIONS_TO_FILE = f"""
SELECT '{EXAMPLE_EMPLOYER.rut}' AS rut_empresa, rut, fechaingreso, fechafiniquito AS fecharetiro,
    descripcion_causal AS causal, causal_finiquito AS comentario, descuento_afc
FROM ({TERMINATION_FILINGS}) c WHERE {NOT_FILED}
"""

AUTHORITY_FILING_RUN = f"""
WITH forms AS (
    SELECT flow, event_date, {NOT_FILED} AS pending
    FROM ({FILING_ROWS}) c
    LEFT JOIN (SELECT rut_dv, unnest(['alta', 'anexo']) AS for_flow FROM employee_report)
        ON rut_dv IS NOT DISTINCT FROM c.rut AND for_flow = c.flow)
SELECT f.flow,
    (SELECT count(*) FROM ({SUCCESSFUL_FILING_IDS}) s WHERE s.flow = f.flow) AS successful_ids,
    count(pending) AS rows_before, count(pending) FILTER (event_date IS NULL) AS undated,
    count(*) FILTER (NOT pending) AS rows_removed, count(*) FILTER (pending) AS rows_to_file
FROM (VALUES ('alta'), ('anexo'), ('baja')) f(flow) LEFT JOIN forms USING (flow)
GROUP BY f.flow
"""

REFILE_AFTER_RESULTS = f"""
SELECT flow, rut, event_date, filing_id FROM ({FILING_ROWS}) c
WHERE NOT EXISTS (
    SELECT 1 FROM ({ATTEMPTS_WITH_POSTED}) a
    WHERE a.success AND a.flow = c.flow AND a.ledger_key = c.filing_id)
"""

LEDGER_RECONCILIATION = f"""
WITH reported AS (
    SELECT DISTINCT flow, filing_id, event_date, true AS reported
    FROM ({FILING_ROWS}) WHERE filing_id IS NOT NULL),
tried AS (
    SELECT flow, ledger_key AS filing_id, min(fecha_contrato) AS ledger_date,
        bool_or(success) AS success
    FROM ({ATTEMPTS}) GROUP BY ALL)
SELECT flow, {truncate_to_month("if(reported, event_date, ledger_date)")} AS month,
    count(*) FILTER (reported AND success) AS filed,
    count(*) FILTER (reported AND NOT success) AS failed,
    count(*) FILTER (success IS NULL) AS never_tried,
    count(*) FILTER (reported IS NULL) AS ledger_only
FROM reported FULL JOIN tried USING (flow, filing_id) GROUP BY ALL
"""

DATED_FILINGS = f"""
SELECT c.flow, c.filing_id, c.worker_key, c.event_date, min(a.fecha_carga)::DATE AS filed_on
FROM ({FILING_ROWS}) c
LEFT JOIN ({ATTEMPTS}) a ON a.success AND a.flow = c.flow AND a.ledger_key = c.filing_id
WHERE c.worker_key IS NOT NULL AND c.event_date IS NOT NULL GROUP BY ALL
"""

FILING_DELAY_BY_MONTH = f"""
SELECT flow, month, filings, filed, within_15, delays[(filed + 1) // 2]::INT AS median_days,
    delays[(9 * filed + 9) // 10]::INT AS p90_days
FROM (
    SELECT flow, {truncate_to_month("event_date")} AS month, count(*) AS filings, count(filed_on) AS filed,
        count(*) FILTER (filed_on - event_date <= 15) AS within_15,
        list_sort(list(filed_on - event_date) FILTER (filed_on IS NOT NULL)) AS delays
    FROM ({DATED_FILINGS}) GROUP BY ALL)
"""

DAILY_FILING_BACKLOG = f"""
SELECT flow, on_date, count(*) FILTER (event_date = on_date) AS opened,
    count(*) FILTER (closes_on = on_date) AS closed,
    count(*) FILTER (event_date <= on_date AND (closes_on IS NULL OR closes_on > on_date))
        AS backlog
FROM (
    SELECT unnest(['alta', 'anexo', 'baja']) AS flow, range::DATE AS on_date
    FROM range(DATE '2024-01-01', DATE '2025-10-15', INTERVAL 1 DAY))
LEFT JOIN (
    SELECT flow, event_date, if(filed_on < event_date, event_date, filed_on) AS closes_on
    FROM ({DATED_FILINGS})) USING (flow)
GROUP BY ALL
"""

FILINGS_AWAITING_HIRE = f"""
WITH filings AS MATERIALIZED ({DATED_FILINGS})
SELECT f.flow, f.filing_id, f.event_date, h.filing_id AS hire_id,
    h.filing_id IN (SELECT ledger_key FROM ({ATTEMPTS}) a WHERE a.flow = 'alta') AS hire_tried
FROM filings f
JOIN filings h ON h.flow = 'alta' AND h.worker_key = f.worker_key AND h.event_date <= f.event_date
WHERE f.flow <> 'alta' AND f.filed_on IS NULL
QUALIFY h.filed_on IS NULL
    AND row_number() OVER (PARTITION BY f.flow, f.filing_id ORDER BY h.event_date DESC) = 1
"""

PENDING_FORM_DEFECTS = f"""
WITH contracts AS MATERIALIZED (
    SELECT *, nullif(lower({trim("email")}), '') AS address FROM ({CONTRACT_FILINGS}))
SELECT DISTINCT * FROM (
    SELECT flow, filing_id, event_date, unnest([
        if(worker_key IS NULL, 'no_rut', NULL),
        if(event_date IS NULL, 'unreadable_date', NULL),
        if(worker_key IN (SELECT worker_key FROM ({RUT_VALIDITY_AUDIT})), 'invalid_rut', NULL),
        if(address IS NULL, 'no_email', NULL),
        if((SELECT count(DISTINCT worker_key) FROM contracts o WHERE o.address = c.address) > 10,
            'placeholder_email', NULL),
        if({parse_amount("sueldo_base")} IS NULL, 'unreadable_pay', NULL),
        if(rut_trabajador IN (SELECT rut_dv FROM employee_report), NULL, 'no_employee'),
        if({label("comuna", "c.comuna")} IS NULL, 'unknown_comuna', NULL),
        if({label("comuna", "c.faena_comuna")} IS NULL, 'unknown_faena_comuna', NULL)]) AS defect
    FROM contracts c WHERE {NOT_FILED})
WHERE defect IS NOT NULL
"""

CONFLICTING_CONTRACTS = f"""
SELECT flow, filing_id, column_name, count(*) AS n_rows, count(*) - count(cell) AS blank_rows,
    min(cell) AS least_value, max(cell) AS greatest_value
FROM (
    SELECT * EXCLUDE (rut_trabajador, worker_key, event_date) FROM ({CONTRACT_FILINGS})
    WHERE filing_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (flow, filing_id))))
GROUP BY ALL HAVING count(DISTINCT cell) + sign(blank_rows) > 1
"""


def _normalize_rut(rut: str) -> str:
    return f"nullif(ltrim(regexp_replace(upper({rut}), '[^0-9K]', '', 'g'), '0'), '')"


REFILING_RISKS = f"""
WITH suspects AS (
    SELECT * FROM ({ATTEMPTS}) a WHERE success AND NOT EXISTS (
        SELECT 1 FROM ({FILING_ROWS}) c WHERE c.flow = a.flow AND c.filing_id = a.ledger_key))
SELECT p.flow, p.filing_id, s.ledger_key, abs(s.fecha_contrato - p.event_date)::INT AS days_apart
FROM ({DATED_FILINGS}) p
JOIN suspects s ON s.flow = p.flow AND {_normalize_rut("s.rut")} = {_normalize_rut("p.worker_key")}
WHERE p.filed_on IS NULL AND days_apart <= 10
QUALIFY row_number() OVER (PARTITION BY p.flow, p.filing_id ORDER BY days_apart, s.ledger_key) = 1
"""
